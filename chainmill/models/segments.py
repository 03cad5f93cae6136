"""Segment senders by behaviour using unsupervised k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill.functions.abi import ZERO_ADDRESS
from chainmill.functions.dates import UTC_DATE
from chainmill.operators.activity import deduplicate_transactions
from chainmill.scratch import materialize

NUM_SEGMENTS = 8

METRIC_COLUMNS = (
    "transaction_count",
    "distinct_recipients",
    "active_days",
    "mean_gas_used",
    "mean_input_bytes",
)


def compute_sender_metrics(transactions: DataFrame) -> DataFrame:
    """Compute activity metrics per chain and sender from deduplicated transactions."""
    deduplicated = deduplicate_transactions(
        transactions,
        "from_address AS eoa",
        f"coalesce(to_address, {ZERO_ADDRESS}) AS recipient",
        f"{UTC_DATE} AS date",
        "gas_used",
        "n_input_bytes",
    )
    return deduplicated.groupBy("chain", "eoa").agg(
        F.expr("count(*) AS transaction_count"),
        F.expr("count(DISTINCT recipient) AS distinct_recipients"),
        F.expr("count(DISTINCT date) AS active_days"),
        F.expr("avg(gas_used) AS mean_gas_used"),
        F.expr("avg(n_input_bytes) AS mean_input_bytes"),
    )


def _add_scaled_features(senders: DataFrame) -> DataFrame:
    """Log-transform and standardize the heavy-tailed metrics into a ``features`` vector."""
    stat_exprs = (
        f"array(avg(log1p({name})), stddev_pop(log1p({name})))"
        for name in METRIC_COLUMNS
    )
    scaled_columns = {
        f"{name}_score": (
            (F.log1p(name) - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(
            METRIC_COLUMNS, senders.selectExpr(*stat_exprs).first()
        )
    }
    assembler = VectorAssembler(inputCols=list(scaled_columns), outputCol="features")
    return assembler.transform(senders.withColumns(scaled_columns))


def sender_segments(
    transactions: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 1
) -> DataFrame:
    """Return each sender's metrics and ``segment``, fitting a single model across all chains."""
    senders = materialize(compute_sender_metrics(transactions))
    if senders.isEmpty():
        return senders.withColumn("segment", F.lit(0))
    features = _add_scaled_features(senders)
    # The block solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=50,
        tol=0.02,
        solver="row",
        predictionCol="segment",
    )
    return kmeans.fit(features).transform(features).select(*senders.columns, "segment")
