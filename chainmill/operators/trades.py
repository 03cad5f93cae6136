"""Normalise V2 and V3 swaps into trades and detect MEV patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill.functions import wide
from chainmill.operators.events import POSITION_COLUMNS
from chainmill.operators.skew import lookup_join

_SWAP_COLUMNS = ("chain", *POSITION_COLUMNS, "pool")


def _normalise_v2_swaps(swaps: DataFrame) -> DataFrame:
    return swaps.filter("""(amount0_in > amount0_out AND amount1_in < amount1_out)
        OR (amount0_in < amount0_out AND amount1_in > amount1_out)""").selectExpr(
        *_SWAP_COLUMNS,
        "2 AS version",
        "amount0_in > amount0_out AS zero_for_one",
        "IF(zero_for_one, amount0_in, amount1_in) AS sold",
        "IF(zero_for_one, amount0_out, amount1_out) AS less_sold",
        "IF(zero_for_one, amount1_out, amount0_out) AS bought",
        "IF(zero_for_one, amount1_in, amount0_in) AS less_bought",
    )


def _normalise_v3_swaps(swaps: DataFrame) -> DataFrame:
    """Normalise V3 swaps. Amounts compare as bytes, so positive values sort below negative ones."""
    normalised_swaps = swaps.selectExpr(
        *_SWAP_COLUMNS,
        "3 AS version",
        "amount0 < amount1 AS zero_for_one",
        "least(amount0, amount1) AS sold",
        f"{wide.ZERO} AS less_sold",
        f"{wide.ZERO} AS bought",
        "greatest(amount0, amount1) AS less_bought",
    )
    return normalised_swaps.filter(
        wide.is_positive("sold") & (wide.sign("less_bought") == -1)
    )


def swap_trades(v2_swaps: DataFrame, v3_swaps: DataFrame) -> DataFrame:
    """Return one row per distinct swap in which the pool receives one token and pays out the other.

    ``amount_in`` is the pool's net inflow and ``amount_out`` its net outflow. ``zero_for_one`` is
    true when token0 is the input token.
    """
    swaps = (
        _normalise_v2_swaps(v2_swaps)
        .unionByName(_normalise_v3_swaps(v3_swaps))
        .distinct()
    )
    return swaps.select(
        *_SWAP_COLUMNS,
        "version",
        "zero_for_one",
        wide.subtract("sold", "less_sold").alias("amount_in"),
        wide.subtract("bought", "less_bought").alias("amount_out"),
    )


def with_tokens(trades: DataFrame, pool_tokens: DataFrame) -> DataFrame:
    """Add ``token_in`` and ``token_out``, null where the pool's tokens are unknown."""
    return lookup_join(trades, pool_tokens, ["chain", "pool", "version"]).selectExpr(
        *trades.columns,
        "IF(zero_for_one, token0, token1) AS token_in",
        "IF(zero_for_one, token1, token0) AS token_out",
    )


def with_trader(df: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add the transaction sender as ``trader``, null where the sender is unknown."""
    senders = transactions.selectExpr(
        "transaction_hash", "chain", "from_address AS trader"
    )
    deduplicated_senders = senders.dropDuplicates(["transaction_hash", "chain"])
    return df.join(deduplicated_senders, ["transaction_hash", "chain"], "left")


def detect_sandwich_attacks(trades: DataFrame) -> DataFrame:
    """Find front-run and back-run trades by one trader in the same pool and block.

    The back-run is the trader's next trade and must reverse the front-run. Victims are the trades
    in between that share the front-run's direction. They are counted as the difference of two
    running counts, which avoids a self-join.
    """
    pool_window = "PARTITION BY block_number, pool, chain ORDER BY log_index"
    trader_window = "PARTITION BY block_number, pool, chain, trader ORDER BY log_index"
    back_run_struct = "struct(log_index, zero_for_one, amount_out, sells, buys)"
    return (
        trades.filter("trader IS NOT NULL")
        .selectExpr(
            "*",
            f"count_if(zero_for_one) OVER ({pool_window}) AS sells",
            f"count_if(NOT zero_for_one) OVER ({pool_window}) AS buys",
        )
        .selectExpr("*", f"lead({back_run_struct}) OVER ({trader_window}) AS back")
        .selectExpr(
            "*",
            "IF(zero_for_one, back.sells - sells, back.buys - buys) AS victim_trades",
        )
        .filter("back.zero_for_one != zero_for_one AND victim_trades > 0")
        .withColumn("gross_profit", wide.subtract("back.amount_out", "amount_in"))
        .selectExpr(
            "chain",
            "block_number",
            "log_index AS front_log_index",
            "back.log_index AS back_log_index",
            "pool",
            "trader AS attacker",
            "victim_trades",
            "gross_profit",
        )
    )


def detect_arbitrage_cycles(trades: DataFrame) -> DataFrame:
    """Find transactions whose trades form a multi-hop route that returns to its starting token.

    Each transaction's trades are collected into one array, which the gas limit keeps small.
    """
    hop_struct = "struct(log_index, pool, token_in, token_out, amount_in, amount_out)"
    return (
        trades.groupBy("transaction_hash", "chain")
        .agg(F.expr(f"sort_array(collect_list({hop_struct})) AS hops"))
        .filter(
            """size(hops) > 1 AND size(array_compact(hops.token_in)) = size(hops)
            AND hops.token_out = slice(concat(hops.token_in, hops.token_in), 2, size(hops))"""
        )
        .selectExpr(
            "chain",
            "transaction_hash",
            "hops[0].token_in AS token",
            "size(hops) AS hop_count",
            "array_join(transform(hops, hop -> hex(hop.pool)), ',') AS route",
            "hops[0].amount_in AS paid",
            "element_at(hops, -1).amount_out AS received",
        )
        .withColumn("gross_profit", wide.subtract("received", "paid"))
        .drop("received", "paid")
    )
