"""Mix sources to target weights by Poisson replication.

Each source gets a sampling rate that achieves its target share of the mix. Each document's copy
count is then drawn from a Poisson distribution with that mean, by inverse transform sampling on a
hash of its id. Documents are sampled independently, so large sources cause no skew, and reruns or
task retries produce the same mix in the same order. Replication of a small, heavily upsampled
source is spread across many tasks, regardless of its number of input files.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmill.llm.jobs import save, compute_num_splits, text_or_empty
from chainmill.operators.skew import lookup_join

PARTITION_BYTES = 128 * 2**20
# Above HIGH_RATE, replication is split into chunks of about LOT_BYTES and repartitioned first.
HIGH_RATE = 16
LOT_BYTES = 8 * 2**20

_ROW_BYTES = 64
# At or above this count, Stirling's series gives the log-factorial to full double precision.
_STIRLING_THRESHOLD = 1000

Weights = Mapping[str | None, float] | Callable[[Column], Column]


def temperature_weights(exponent: float) -> Weights:
    """Weight sources by ``size ** exponent``: 1 preserves their proportions, and 0 is uniform."""
    return lambda size: F.pow(size, F.lit(exponent))


def _add_weights(sizes: DataFrame, weights: Weights) -> DataFrame:
    if callable(weights):
        return sizes.withColumn("weight", weights(F.col("size")))
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    weights_df = sizes.sparkSession.createDataFrame(
        [(name, float(weight)) for name, weight in weights.items()],
        "name string, weight double",
    )
    return (
        sizes.join(weights_df, F.expr("source <=> name"), "left")
        .drop("name")
        .fillna(0.0, "weight")
    )


def compute_sampling_rates(
    docs: DataFrame,
    weights: Weights,
    *,
    scale: float = 1.0,
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return each ``source`` with its ``size``, target ``share`` of the mix and sampling ``rate``.

    Sizes are bytes of text plus one per document, and the mix is ``scale`` times the corpus size.
    ``weights`` is a mapping keyed by source name, or a function of the size. Weights are normalised
    over the sources present. Unlisted sources have weight 0; the null source's key is None.
    """
    if not 0 <= scale < math.inf:
        raise ValueError("scale must be finite and not negative")
    sizes = docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(
        F.sum(F.octet_length(text_or_empty(text_col)) + 1).alias("size")
    )
    sources = save(_add_weights(sizes, weights)).rows
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * (scale * (total_size or 0)) / F.col("size")
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def _poisson_log_pmf(rate: Column, count: Column) -> Column:
    """Return the Poisson log probability of ``count``, which must be 0 or large."""
    delta = rate - count
    stirling = (
        F.log(2 * math.pi * count) / 2 + 1 / (12 * count) - F.pow(count, -3) / 360
    )
    return F.when(count == 0, -rate).otherwise(
        count * F.log1p(delta / count) - delta - stirling
    )


def poisson_quantile(rate: Column, quantile: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds ``quantile``.

    Probabilities are updated in log space to avoid underflow at high rates. The sum skips tails
    that are negligible at double precision, so it has O(sqrt(rate)) terms.
    """

    def accumulate_cdf(acc: Column, count: Column) -> Column:
        cdf = acc["total"] + F.exp(acc["log_mass"])
        return F.struct(
            (acc["log_mass"] + F.log(rate / (count + 1))).alias("log_mass"),
            cdf.alias("total"),
            (acc["below"] + (cdf <= quantile).cast("long")).alias("below"),
        )

    margin = 9 * F.sqrt(rate) + 12
    min_count = F.when(
        rate - margin >= _STIRLING_THRESHOLD, F.floor(rate - margin)
    ).otherwise(0)
    counts = F.sequence(min_count, F.ceil(rate + margin))
    initial = F.struct(
        _poisson_log_pmf(rate, min_count).alias("log_mass"),
        F.lit(0.0).alias("total"),
        min_count.alias("below"),
    )
    return F.when(
        rate > 0, F.aggregate(counts, initial, accumulate_cdf)["below"]
    ).otherwise(0)


def _hash_to_uniform(*cols: str) -> Column:
    """Hash the given columns to a deterministic uniform value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(2**53)


def _replicate_rows(df: DataFrame) -> DataFrame:
    """Replicate each ``row`` ``count`` times, with a 0-based ``copy`` index."""
    indices_expr = "IF(count > 0, sequence(0L, count - 1), NULL)"
    return df.selectExpr("row", "draw", f"explode({indices_expr}) AS copy")


def _replicate_rows_balanced(
    df: DataFrame, row_bytes: Column, partitions: int
) -> DataFrame:
    """Return the same rows as :func:`_replicate_rows`, balancing the work across tasks."""
    n_chunks = F.least(F.ceil(F.col("count") * (row_bytes / LOT_BYTES)), F.col("count"))
    return (
        df.withColumn("n_lots", n_chunks)
        .withColumn(
            "lot", F.expr("explode(IF(count > 0, sequence(0L, n_lots - 1), NULL))")
        )
        .repartition(partitions, "draw", "lot")
        .selectExpr("row", "draw", "explode(sequence(lot, count - 1, n_lots)) AS copy")
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    scale: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    copy_col: str | None = None,
    position_col: str | None = None,
) -> DataFrame:
    """Return the resampled documents, with all their columns, in a global random order.

    See :func:`compute_sampling_rates` for ``weights`` and ``scale``. ``copy_col`` holds the 0-based
    copy index, and ``position_col`` holds the sort key in [0, 1). Each is added only if specified,
    replacing any existing column of that name. Positions are uniform, so rows can be range
    partitioned without the sampling pass that a general sort needs.

    Null text is treated as empty, and rows with a null id are sampled by a hash of their text.
    Duplicate rows hash identically, so each produces the same copies. Position ties are broken by
    id. No rows are returned if the input is empty or all its sources have weight 0.
    """
    rates = compute_sampling_rates(
        docs, weights, scale=scale, source_col=source_col, text_col=text_col
    )
    mix_bytes, max_rate = (
        rates.selectExpr("sum(size * rate)", "max(rate)").fillna(0.0).first()
    )
    partitions = compute_num_splits(docs.sparkSession, mix_bytes, PARTITION_BYTES)

    fallback_key = F.when(F.col(id_col).isNull(), text_or_empty(text_col))
    keyed_df = docs.select(
        F.struct("*").alias("row"),
        F.xxhash64(F.lit(seed), F.col(id_col), fallback_key).alias("draw"),
        # Wrap the join key in an array so that null sources also match.
        F.array(F.col(source_col).cast("string")).alias("source"),
    )
    with_rates = lookup_join(
        keyed_df, rates.selectExpr("array(source) AS source", "rate"), ["source"]
    )
    with_counts = with_rates.withColumn(
        "count", poisson_quantile(F.col("rate"), _hash_to_uniform("draw"))
    )
    copies = _replicate_rows(with_counts.filter(F.col("rate") <= HIGH_RATE))
    if max_rate > HIGH_RATE:
        text_bytes = F.octet_length(F.col("row")[text_col].cast("string"))
        row_bytes = F.coalesce(text_bytes, F.lit(0)) + _ROW_BYTES
        high_rate_df = with_counts.filter(F.col("rate") > HIGH_RATE)
        copies = copies.unionByName(
            _replicate_rows_balanced(high_rate_df, row_bytes, partitions)
        )
    mixed_df = (
        copies.select("row", "copy", _hash_to_uniform("draw", "copy").alias("position"))
        .repartitionById(partitions, (F.col("position") * partitions).cast("int"))
        .sortWithinPartitions("position", F.col("row")[id_col], "copy")
    )
    row = F.col("row")
    for output_col, internal_col in ((copy_col, "copy"), (position_col, "position")):
        row = row.withField(output_col, F.col(internal_col)) if output_col else row
    return mixed_df.select(row.alias("row")).select("row.*")
