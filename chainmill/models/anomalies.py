"""Detect likely wash trading and price manipulation in daily pool activity.

Each pool's baseline is the median of its daily metrics, and its scale is their median absolute
deviation (MAD), so both are robust to outliers. Scores are modified z-scores, which scale the MAD
to match a standard deviation (Iglewicz and Hoaglin, "How to detect and handle outliers", 1993).
The shorter a pool's history, the more both statistics are shrunk towards the chain-wide values,
so even a pool with a single day of activity can be scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmill.functions import wide
from chainmill.functions.dates import UTC_DATE
from chainmill.operators.skew import with_chain_totals
from chainmill.scratch import materialize

OUTLIER_SCORE = 3.5

# Pool and chain statistics have equal weight when a pool has this many days besides the scored one.
PRIOR_DAYS = 3

# Wash trading thresholds: buy/sell pairs by a single trader, and the round-trip share of daily
# volume. A single pair may just be a sandwich attack or an ordinary position reversal.
WASH_MIN_REVERSALS = 2
WASH_MIN_SHARE = 0.5

# Price manipulation thresholds. Either one trader's buy/sell imbalance is large, both as a count
# and as a share of daily trades, or the swing is extreme and mostly reverts by the end of the day.
PUSH_MIN_TRADES = 4
PUSH_MIN_SHARE = 0.1
SPIKE_SCORE = 2 * OUTLIER_SCORE
LASTING_SHARE = 0.5

# Each score has a metric expression and a minimum scale for low-variance pools. Volumes are in
# pool-specific units, so they are normalized by the pool's median to be comparable across pools.
_POOL_WINDOW = "OVER (PARTITION BY pool, chain, version)"
_SCORE_SPECS = {
    "volume_score": (f"ln(volume0) - median(ln(volume0)) {_POOL_WINDOW}", 0.25),
    "wash_score": ("wash_share", 0.05),
    "swing_score": ("price_swing", 0.02),
}


def compute_daily_pool_stats(trades: DataFrame) -> DataFrame:
    """Aggregate trades per pool and UTC date. The input must have a ``trader`` column.

    ``wash_share`` is the fraction of token0 volume bought and sold by the same trader that day.
    ``most_reversals`` is the maximum number of buy/sell pairs by one trader, and ``longest_push``
    is the maximum difference between one trader's buy and sell counts. ``price_swing`` is
    ``ln(high / low)`` and ``price_move`` is ``ln(close / open)``, both from execution prices.
    """
    amounts = {"paid": wide.to_double("amount_in"), "got": wide.to_double("amount_out")}
    priced_trades = trades.withColumns(amounts).selectExpr(
        "*",
        f"{UTC_DATE} AS date",
        "ln(IF(zero_for_one, got / paid, paid / got)) AS price",
    )
    trader_stats = priced_trades.groupBy(
        "pool", "chain", "version", "date", "trader"
    ).agg(
        F.expr("count_if(zero_for_one) AS sells"),
        F.expr("count_if(NOT zero_for_one) AS buys"),
        F.expr("sum(IF(zero_for_one, paid, 0)) AS sold"),
        F.expr("sum(IF(zero_for_one, 0, got)) AS bought"),
        F.expr("min(price) AS low"),
        F.expr("max(price) AS high"),
        F.expr("min(struct(block_number, log_index, price)) AS open"),
        F.expr("max(struct(block_number, log_index, price)) AS close"),
    )
    round_trip_volume = "IF(trader IS NULL, 0, 2 * least(sold, bought))"
    return trader_stats.groupBy("pool", "chain", "version", "date").agg(
        F.expr("sum(sells + buys) AS trade_count"),
        F.expr("count(trader) AS trader_count"),
        F.expr("max(IF(trader IS NULL, 0, least(sells, buys))) AS most_reversals"),
        F.expr("max(IF(trader IS NULL, 0, abs(sells - buys))) AS longest_push"),
        F.expr("sum(sold + bought) AS volume0"),
        F.expr(f"sum({round_trip_volume}) / sum(sold + bought) AS wash_share"),
        F.expr("max(high) - min(low) AS price_swing"),
        F.expr("max(close).price - min(open).price AS price_move"),
    )


def _add_anomaly_scores(daily_stats: DataFrame) -> DataFrame:
    """Add modified z-scores. Pool medians are exact (one row per date); chain medians are approximate."""
    metrics = {name: F.expr(expr) for name, (expr, _) in _SCORE_SPECS.items()}
    daily_stats = materialize(daily_stats.withColumns(metrics))
    daily_stats = with_chain_totals(
        daily_stats,
        daily_stats,
        *(f"approx_percentile({name}, 0.5) AS usual_{name}" for name in _SCORE_SPECS),
    )
    mad_exprs = (
        f"approx_percentile(abs({n} - usual_{n}), 0.5) AS spread_{n}"
        for n in _SCORE_SPECS
    )
    daily_stats = with_chain_totals(daily_stats, daily_stats, *mad_exprs)

    def apply_shrinkage(pool_stat: str, chain_stat: str) -> str:
        return f"(trust * {pool_stat} + (1 - trust) * {chain_stat})"

    def compute_z_score(name: str, min_scale: float) -> Column:
        mad = apply_shrinkage(
            f"median(abs({name} - own_{name})) {_POOL_WINDOW}", f"spread_{name}"
        )
        baseline = apply_shrinkage(f"own_{name}", f"usual_{name}")
        return F.expr(
            f"({name} - {baseline}) / greatest(1.4826D * {mad}, {min_scale}D)"
        )

    return daily_stats.selectExpr(
        "*",
        f"(count(*) {_POOL_WINDOW} - 1) / (count(*) {_POOL_WINDOW} - 1 + {PRIOR_DAYS}) AS trust",
        *(f"median({name}) {_POOL_WINDOW} AS own_{name}" for name in _SCORE_SPECS),
    ).withColumns(
        {
            name: compute_z_score(name, min_scale)
            for name, (_, min_scale) in _SCORE_SPECS.items()
        }
    )


def swap_anomalies(trades: DataFrame, pool_tokens: DataFrame) -> DataFrame:
    """Return metrics, scores and anomaly flags for each pool and date.

    ``wash_trading`` flags days dominated by round-trip trades, if either their share or the total
    volume is an outlier for the pool. ``price_manipulation`` flags an outlier price swing driven by
    one trader, as in a pump or a dump, or a spike that mostly reverts by the end of the day. A move
    spread across many traders is treated as legitimate activity.
    """
    scored = _add_anomaly_scores(compute_daily_pool_stats(trades))
    return scored.join(pool_tokens, ["pool", "chain", "version"], "left").selectExpr(
        "chain",
        "pool",
        "version",
        "token0",
        "token1",
        "date",
        "trade_count",
        "trader_count",
        "most_reversals",
        "longest_push",
        "volume0",
        "wash_share",
        "price_swing",
        "price_move",
        *_SCORE_SPECS,
        f"""most_reversals >= {WASH_MIN_REVERSALS} AND wash_share >= {WASH_MIN_SHARE}
            AND greatest(wash_score, volume_score) >= {OUTLIER_SCORE} AS wash_trading""",
        f"""(swing_score >= {OUTLIER_SCORE}
                AND longest_push >= greatest({PUSH_MIN_TRADES}, {PUSH_MIN_SHARE} * trade_count))
            OR (swing_score >= {SPIKE_SCORE} AND abs(price_move) <= {LASTING_SHARE} * price_swing)
            AS price_manipulation""",
    )
