"""Spark session setup and recommended settings. None of the settings affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics that enable data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A refresh runs hundreds of distinct stages, more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A job's shuffle size is at most roughly its compressed input size.
INPUT_BYTES_PER_PARTITION = 256 * 2**20
MAX_SHUFFLE_PARTITIONS = 100_000

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value in Spark's configuration."""
    builder = SparkSession.builder.appName("chainmill")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Raise the initial shuffle partition count to fit the input size, unless it is already set.

    Adaptive query execution (AQE) coalesces small partitions but cannot increase their number.
    """
    required_partitions = min(
        input_bytes // INPUT_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
    )
    configured_partitions = spark.conf.get(_INITIAL_PARTITIONS, None)
    if not configured_partitions and required_partitions > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(_INITIAL_PARTITIONS, required_partitions)
