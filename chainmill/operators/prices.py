"""Token prices in the native coin, derived from trades, and valuations based on them.

Prices are in raw units of the wrapped native token per raw unit of the token.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill.functions import wide
from chainmill.functions.dates import UTC_DATE
from chainmill.operators.ordered import as_of_join
from chainmill.operators.skew import lookup_join, with_chain_totals
from chainmill.operators.standards import is_wrapped_native
from chainmill.scratch import materialize


def pricing_trades(trades: DataFrame, wrapped_native: Mapping[str, bytes]) -> DataFrame:
    """Select trades in either direction between the wrapped native token and another known token."""
    is_native_in = is_wrapped_native("token_in", wrapped_native)
    is_native_out = is_wrapped_native("token_out", wrapped_native)
    return (
        trades.filter(f"token_in != token_out AND ({is_native_in} OR {is_native_out})")
        .withColumns(
            {"paid": wide.to_double("amount_in"), "got": wide.to_double("amount_out")}
        )
        .selectExpr(
            "chain",
            "block_number",
            "log_index",
            "timestamp",
            "transaction_hash",
            f"{is_native_in} AS buys",
            f"IF({is_native_in}, token_out, token_in) AS token",
            f"IF({is_native_in}, amount_out, amount_in) AS units",
            f"IF({is_native_in}, paid, got) AS native_amount",
            f"IF({is_native_in}, got, paid) AS token_amount",
        )
    )


def _select_quotes(native_trades: DataFrame) -> DataFrame:
    price_sql = "native_amount / token_amount AS price"
    return native_trades.selectExpr(
        "chain", "token AS contract", "block_number", "log_index", price_sql
    )


def compute_daily_prices(native_trades: DataFrame) -> DataFrame:
    """Compute the VWAP per token and UTC date, forward-filling dates without trades."""
    daily_prices = materialize(
        native_trades.groupBy("chain", "token", F.expr(f"{UTC_DATE} AS traded_on")).agg(
            F.expr("count(*) AS trades"),
            F.expr("sum(native_amount) / sum(token_amount) AS price"),
        )
    )
    next_trade_date = (
        "lead(traded_on) OVER (PARTITION BY token, chain ORDER BY traded_on)"
    )
    return (
        with_chain_totals(daily_prices, daily_prices, "max(traded_on) AS last_date")
        .selectExpr(
            "*", f"coalesce(date_sub({next_trade_date}, 1), last_date) AS valid_until"
        )
        .selectExpr(
            "*", "explode(sequence(0, datediff(valid_until, traded_on))) AS age"
        )
        .selectExpr(
            "chain",
            "token",
            "date_add(traded_on, age) AS date",
            "IF(age = 0, trades, 0) AS trade_count",
            "price",
        )
    )


def compute_transfer_values(
    transfers: DataFrame, native_trades: DataFrame, wrapped_native: Mapping[str, bytes]
) -> DataFrame:
    """Value each distinct transfer at the latest earlier trade price, or null if there is none."""
    amounts = transfers.select(
        "chain",
        "contract",
        "block_number",
        "log_index",
        wide.to_double("value").alias("amount"),
    ).distinct()
    join_inputs = materialize(amounts), materialize(_select_quotes(native_trades))
    joined = as_of_join(*join_inputs, ["contract", "chain"], "quote")
    return joined.selectExpr(
        "chain",
        "block_number",
        "log_index",
        "contract",
        f"IF({is_wrapped_native('contract', wrapped_native)}, 1D, quote.price) AS price",
        "quote.block_number AS price_block",
        "amount * price AS native_value",
    )


def compute_portfolio_values(
    holdings: DataFrame, native_trades: DataFrame, wrapped_native: Mapping[str, bytes]
) -> DataFrame:
    """Value each address's holdings at the latest prices, or null if no holding has a price."""
    latest_prices = (
        _select_quotes(native_trades)
        .groupBy("contract", "chain")
        .agg(F.expr("max_by(price, struct(block_number, log_index)) AS last_price"))
    )
    price_sql = f"IF({is_wrapped_native('contract', wrapped_native)}, 1D, last_price)"
    balances = holdings.withColumn("balance", wide.to_double("balance"))
    return (
        lookup_join(balances, latest_prices, ["chain", "contract"])
        .groupBy("chain", "address")
        .agg(
            F.expr("count(*) AS token_count"),
            F.expr(f"count({price_sql}) AS priced_token_count"),
            F.expr(f"sum(balance * {price_sql}) AS native_value"),
        )
    )
