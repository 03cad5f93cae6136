"""DEX pool statistics. Volumes are exact, in raw token units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill.functions import wide
from chainmill.functions.dates import UTC_DATE, UTC_HOUR
from chainmill.operators.rollup import Rollup

POOL_DAY_KEYS = ("chain", "pool", "date")


def _aggregate_partial_v3_stats(swaps: DataFrame, *extra_keys: str) -> DataFrame:
    df = swaps.withColumns(
        {
            "date": F.expr(UTC_DATE),
            "limbs0": wide.to_limbs("amount0"),
            "limbs1": wide.to_limbs("amount1"),
            "sign0": wide.sign("amount0"),
            "sign1": wide.sign("amount1"),
        }
    )
    return wide.agg(
        df.groupBy(*POOL_DAY_KEYS, *extra_keys),
        F.expr("count(*) AS swap_count"),
        volume0=wide.sum_limbs("limbs0", "sign0"),
        volume1=wide.sum_limbs("limbs1", "sign1"),
    )


def _merge_v3_stats(partials: DataFrame) -> DataFrame:
    df = partials.withColumns(
        {"limbs0": wide.to_limbs("volume0"), "limbs1": wide.to_limbs("volume1")}
    )
    return _aggregate_by_pool_day(df, "sum(swap_count)")


def _aggregate_by_pool_day(df: DataFrame, swap_count_sql: str) -> DataFrame:
    return wide.agg(
        df.groupBy(*POOL_DAY_KEYS),
        F.expr(f"{swap_count_sql} AS swap_count"),
        volume0=wide.sum_limbs("limbs0"),
        volume1=wide.sum_limbs("limbs1"),
    )


v3_stats = Rollup(_aggregate_partial_v3_stats, _merge_v3_stats)
"""Swap counts and volumes (sums of absolute amounts) per V3 pool and UTC date."""


def get_first_creation_events(
    creation_events: DataFrame, *extra_fields: str
) -> DataFrame:
    """Return each pool's first creation event, as anyone can emit another with different tokens."""
    fields = ["factory", "token0", "token1", *extra_fields]
    return (
        creation_events.groupBy("pool", "chain")
        .agg(
            F.expr(
                f"min(struct(block_number, log_index, {', '.join(fields)})) AS first"
            )
        )
        .select("chain", "pool", *(f"first.{field}" for field in fields))
    )


def compute_v2_stats(swaps: DataFrame, v2_pools: DataFrame) -> DataFrame:
    """Compute swap counts and volumes (in plus out) per V2 pool and UTC date, with pool tokens."""
    df = swaps.withColumns(
        {
            "date": F.expr(UTC_DATE),
            "limbs0": wide.add_as_limbs("amount0_in", "amount0_out"),
            "limbs1": wide.add_as_limbs("amount1_in", "amount1_out"),
        }
    )
    return (
        _aggregate_by_pool_day(df, "count(*)")
        .join(get_first_creation_events(v2_pools), ["pool", "chain"], "left")
        .select(
            *POOL_DAY_KEYS,
            "factory",
            "token0",
            "token1",
            "swap_count",
            "volume0",
            "volume1",
        )
    )


def pool_tokens(v2_pools: DataFrame, v3_pools: DataFrame) -> DataFrame:
    """Return each pool's token pair, with one row per chain, pool and version."""
    columns = ["chain", "pool", "token0", "token1"]
    v2_tokens = get_first_creation_events(v2_pools).selectExpr(*columns, "2 AS version")
    return v2_tokens.unionByName(v3_pools.selectExpr(*columns, "3 AS version"))


def compute_v3_candles(swaps: DataFrame) -> DataFrame:
    """Compute hourly OHLC candles per pool, in raw units of token1 per raw unit of token0."""
    swap_prices = (
        swaps.filter(f"sqrt_price_x96 != {wide.ZERO}")
        .withColumn("root", wide.to_double("sqrt_price_x96"))
        .selectExpr(
            "chain",
            "pool",
            f"{UTC_HOUR} AS hour_start",
            "block_number",
            "log_index",
            "pow(root / pow(2, 96), 2) AS price",
            "tick",
            "liquidity",
        )
        .distinct()
    )
    return (
        swap_prices.groupBy("pool", "hour_start", "chain")
        .agg(
            F.expr("min(struct(block_number, log_index, price)) AS open"),
            F.expr(
                "max(struct(block_number, log_index, price, tick, liquidity)) AS close"
            ),
            F.expr("max(price) AS high_price"),
            F.expr("min(price) AS low_price"),
            F.expr("count(*) AS swap_count"),
        )
        .selectExpr(
            "chain",
            "pool",
            "hour_start",
            "open.price AS open_price",
            "high_price",
            "low_price",
            "close.price AS close_price",
            "swap_count",
            "close.tick AS close_tick",
            "close.liquidity AS close_liquidity",
        )
    )


def compute_v2_closing_reserves(syncs: DataFrame, v2_pools: DataFrame) -> DataFrame:
    """Compute each V2 pool's closing reserves and price for every UTC date with a reserve update."""
    return (
        syncs.groupBy("pool", "chain", F.expr(f"{UTC_DATE} AS date"))
        .agg(F.expr("max(struct(block_number, log_index, reserve0, reserve1)) AS last"))
        .join(get_first_creation_events(v2_pools), ["pool", "chain"], "left")
        .select(*POOL_DAY_KEYS, "token0", "token1", "last.reserve0", "last.reserve1")
        .withColumn(
            "price",
            F.try_divide(wide.to_double("reserve1"), wide.to_double("reserve0")),
        )
    )


def build_v3_registry(creation_events: DataFrame, v3_pools: DataFrame) -> DataFrame:
    """List every V3 pool that has a creation event or swaps, reconciling the two sources.

    ``status`` is 'unused' without a swap, 'unannounced' without a creation event, 'conflicting' if
    the pool reports a token that differs from its creation event, and 'active' otherwise.
    """
    reported_tokens = v3_pools.selectExpr(
        "chain", "pool", "struct(token0, token1) AS own"
    )
    return (
        get_first_creation_events(creation_events, "fee", "tick_spacing")
        .join(reported_tokens, ["pool", "chain"], "full")
        .selectExpr(
            "chain",
            "pool",
            "factory",
            "coalesce(own.token0, token0) AS token0",
            "coalesce(own.token1, token1) AS token1",
            "fee",
            "tick_spacing",
            """CASE WHEN own IS NULL THEN 'unused'
                WHEN factory IS NULL THEN 'unannounced'
                WHEN own.token0 != token0 OR own.token1 != token1 THEN 'conflicting'
                ELSE 'active' END AS status""",
        )
    )
