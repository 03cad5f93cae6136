"""Spark utilities shared by the corpus operators."""

from __future__ import annotations

import contextlib
import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmill.scratch import Saved
from chainmill.shipping import ship_package

Batches = Iterator[pa.RecordBatch]

_WRITE_CONF = {
    # Upstream shuffle files are no longer needed once the rows are written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextlib.contextmanager
def _override_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def save(df: DataFrame) -> Saved:
    """Write a DataFrame to shared storage and clean up its shuffle files on the executors."""
    with _override_conf(df.sparkSession, _WRITE_CONF):
        return Saved(df)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function from this package to each partition's Arrow batches."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply a function from this package to each group. The caller must bound the group size."""
    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def compute_num_splits(spark: SparkSession, total: float, split_size: int) -> int:
    """Return the split count needed for ``split_size``, with at least one per shuffle partition."""
    return max(
        math.ceil(total / split_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark would otherwise recompute it for every element that a lambda in ``body`` processes.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def normalize_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"[\x09-\x0D]\s*| \s+", " "))
