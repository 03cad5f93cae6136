import os
import sys
from contextlib import contextmanager
from pathlib import Path

import pytest

from chainmill.session import get_session
from chainmill.storage.table import Store
from chainmill.storage.transaction import Transaction
from tests import awkward


@pytest.fixture(scope="session")
def spark():
    repo_root = str(Path(__file__).resolve().parents[1])
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [repo_root, os.environ.get("PYTHONPATH")])
    )
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use an unusual session time zone to verify that no result depends on it.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.build_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stopped_at(monkeypatch):
    """Return a context manager that injects a failure after N per-chain commits to a table."""
    original_publish = Transaction._publish

    @contextmanager
    def inject_failure(table_name: str, allowed_commits: int = 0):
        remaining_commits = iter(range(allowed_commits))

        def publish_or_fail(transaction, chain, edits):
            changed_tables = [
                key.partition(".")[2]
                for key, edit in edits.items()
                if edit.changes_parts
            ]
            if table_name in changed_tables and next(remaining_commits, None) is None:
                raise OSError("stopped by the test")
            original_publish(transaction, chain, edits)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Transaction, "_publish", publish_or_fail)
            yield

    return inject_failure


@pytest.fixture
def counted(spark):
    """Return a function that instruments a DataFrame with an accumulator counting every row read."""

    def track_reads(df):
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema), rows_read

    return track_reads
