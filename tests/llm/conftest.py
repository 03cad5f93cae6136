import pytest
from hypothesis import settings
from pyspark.sql import functions as F

from chainmill.llm.queries import TOKENIZER_FILE
from chainmill.llm.vocabulary import Vocabulary
from tests.llm.invented import CONFLICTING_COLUMN_NAMES

# Disable the Hypothesis deadline because lazy imports slow down the first example.
settings.register_profile("untimed", deadline=None, database=None)
settings.load_profile("untimed")


@pytest.fixture
def table(spark):
    """Return a DataFrame factory that adds columns colliding with the operators' internal names."""

    def create_df(rows, schema: str = "doc_id long, text string"):
        df = spark.createDataFrame(
            spark.sparkContext.parallelize(list(rows), 2), schema
        )
        extra_columns = {
            name: F.lit("x")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
        return df.withColumns(extra_columns)

    return create_df


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(TOKENIZER_FILE)
