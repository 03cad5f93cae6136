"""Join and ranking operators for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKING_SALT_BUCKETS = 1024


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a fact table with skewed keys to a lookup table of unknown size.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution
    splits the skewed fact partitions, but only if both sides read directly from a shuffle, which
    is not the case for a lookup just aggregated by the same keys. Adding a hash to the join keys
    forces that shuffle. Unlike ``chain``, the hash is also a good sort prefix.
    """
    hash_expr = f"xxhash64({', '.join(keys)}) AS key_hash"
    joined_df = fact_df.selectExpr("*", hash_expr).join(
        lookup_df.selectExpr("*", hash_expr), ["key_hash", *keys], how
    )
    return joined_df.drop("key_hash")


def with_chain_totals(
    df: DataFrame, source_df: DataFrame, *agg_exprs: str
) -> DataFrame:
    """Add per-chain SQL aggregates computed over ``source_df`` to each row.

    The totals are broadcast, which is safe because there is one row per configured chain.
    """
    return df.join(
        F.broadcast(source_df.groupBy("chain").agg(*map(F.expr, agg_exprs))), "chain"
    )


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    k: int,
    spread_by: str,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked from 1 by the SQL ordering ``order_by``.

    No single task processes a whole group. Spark rewrites the row number filter as a map-side
    group limit, so each map task shuffles at most ``k`` rows per group. If ``k`` exceeds the
    threshold for that optimisation, each group is first salted with a hash of ``spread_by`` and
    reduced to the top ``k`` rows per salt bucket.
    """

    def limit_per_group(candidates: DataFrame, *partition_by: str) -> DataFrame:
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by})"
        return candidates.withColumn(rank_col, F.expr(rank_expr)).filter(
            f"{rank_col} <= {k}"
        )

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df, f"pmod(xxhash64({spread_by}), {RANKING_SALT_BUCKETS})", *keys
        )
    return limit_per_group(df, *keys)
