"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of input tables.
All stages except the last return the same columns as ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmill.llm import mixing, near_duplicates, quality, queries, repeats
from chainmill.llm.jobs import save


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier using the ``labels`` table and drop low-quality documents."""
    model = quality.co_train(docs, queries.read_table(spark, sf_dir, "labels"))
    return quality.filter_by_quality(docs, model, queries.QUALITY_THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the first per cluster."""
    return near_duplicates.drop_near_duplicates(
        docs, near_duplicates.SimilarityConfig(percent=80)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage and recompute ``n_chars``."""
    deduplicated_df = repeats.remove_repeats(docs, queries.REPEAT_WORDS)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Up- or downsample sources to their target weights and shuffle. Copies keep ``doc_id``."""
    return mixing.mix_sources(docs, queries.SOURCE_WEIGHTS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document, including copies, and pack the chunks into training sequences."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so
    losing an executor requires recomputing at most the current stage.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = save(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs
