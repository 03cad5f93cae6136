"""Trader profits on a FIFO cost basis: each sale is matched to the oldest unsold purchases.

Sales and purchases need not be paired explicitly. Regardless of sale order, the units sold are the
first ones bought, and each sale is matched up to the available inventory. A busy trader's history
is split into segments of blocks. A lightweight pass over the segment summaries computes each
segment's opening inventory and how many of its purchased units are eventually sold, so that
segments can be valued independently. Totals can exceed 256 bits, so amounts are computed as Python
integers and serialised as decimal strings.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from chainmill.operators.skew import lookup_join
from chainmill.scratch import materialize
from chainmill.shipping import ship_package

SEGMENT_BLOCKS = 8192

_POSITION_KEYS = ["trader", "token", "chain"]


def _summarise_trades(trades: list[dict]) -> dict:
    """Return the units bought and sold, and the minimum opening inventory that covers all sales."""
    bought = sold = required_inventory = 0
    for trade in trades:
        if trade["buys"]:
            bought += int.from_bytes(trade["units"])
        else:
            sold += int.from_bytes(trade["units"])
            required_inventory = max(required_inventory, sold - bought)
    return {"bought": str(bought), "sold": str(sold), "needed": str(required_inventory)}


def _merge_segment_summaries(summaries: list[dict]) -> dict:
    """Compute a position's totals and the opening state of each of its segments."""
    inventory = 0
    bought = 0
    unmatched = 0
    opening_states = []
    for summary in summaries:
        opening_states.append((summary["segment"], inventory, bought))
        shortfall = max(0, int(summary["needed"]) - inventory)
        inventory += int(summary["bought"]) - int(summary["sold"]) + shortfall
        bought += int(summary["bought"])
        unmatched += shortfall
    matched = bought - inventory
    return {
        "matched_amount": str(matched),
        "unmatched_amount": str(unmatched),
        "open_amount": str(inventory),
        "openings": [
            {
                "segment": segment,
                "on_hand": str(opening_inventory),
                "to_sell": str(max(0, matched - bought_before)),
            }
            for segment, opening_inventory, bought_before in opening_states
        ],
    }


def _compute_segment_values(segment: dict) -> dict:
    inventory = int(segment["on_hand"])
    to_sell = int(segment["to_sell"])
    cost = proceeds = open_cost = 0.0
    for trade in segment["trades"]:
        units = int.from_bytes(trade["units"])
        price = trade["native_amount"] / units
        if trade["buys"]:
            matched_units = min(units, to_sell)
            cost += price * matched_units
            open_cost += price * (units - matched_units)
            inventory = inventory + units
            to_sell = to_sell - matched_units
        else:
            proceeds += price * min(units, inventory)
            inventory = max(0, inventory - units)
    return {"cost": cost, "proceeds": proceeds, "open_cost": open_cost}


def _apply_arrow_udf(
    func: Callable[..., dict], schema_ddl: str, input_col: Column
) -> Column:
    return_type = DataType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(return_type)

    def apply_to_batch(values: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in values], arrow_type)

    return F.arrow_udf(apply_to_batch, return_type)(input_col)


def compute_fifo_profits(native_trades: DataFrame) -> DataFrame:
    """Compute realised profit and open position per chain, trader and token, in the native coin.

    Only pricing trades with a non-null ``trader`` are used. Units sold in excess of inventory are
    reported as unmatched and are never matched to later purchases.
    """
    ship_package(native_trades.sparkSession)
    trade_struct = "struct(block_number, log_index, buys, units, native_amount)"
    summary = _apply_arrow_udf(
        _summarise_trades, "bought string, sold string, needed string", F.col("trades")
    )
    segments = materialize(
        native_trades.where("trader IS NOT NULL")
        .groupBy(
            *_POSITION_KEYS, F.expr(f"block_number DIV {SEGMENT_BLOCKS} AS segment")
        )
        .agg(
            F.expr(f"sort_array(collect_list({trade_struct})) AS trades"),
            F.count("*").alias("count"),
        )
        .withColumn("summary", summary)
    )
    amount_cols = ["matched_amount", "unmatched_amount", "open_amount"]
    position_schema = ", ".join(f"{name} string" for name in amount_cols)
    position_schema += (
        ", openings array<struct<segment: bigint, on_hand: string, to_sell: string>>"
    )
    positions = materialize(
        segments.selectExpr(
            *_POSITION_KEYS, "count", "struct(segment, summary.*) AS summary"
        )
        .groupBy(*_POSITION_KEYS)
        .agg(
            F.sum("count").alias("trade_count"),
            F.collect_list("summary").alias("summaries"),
        )
        .withColumn(
            "settled",
            _apply_arrow_udf(
                _merge_segment_summaries, position_schema, F.sort_array("summaries")
            ),
        )
        .select(*_POSITION_KEYS, "trade_count", "settled.*")
    )
    opening_states = positions.select(*_POSITION_KEYS, F.inline("openings"))
    segment_input = F.struct("trades", "on_hand", "to_sell")
    segment_value = _apply_arrow_udf(
        _compute_segment_values,
        "cost double, proceeds double, open_cost double",
        segment_input,
    )
    profits = (
        lookup_join(segments, opening_states, [*_POSITION_KEYS, "segment"], "inner")
        .withColumn("value", segment_value)
        .groupBy(*_POSITION_KEYS)
        .agg(
            F.expr("sum(value.cost) AS realised_cost"),
            F.expr("sum(value.proceeds) - sum(value.cost) AS realised_profit"),
            F.expr("sum(value.open_cost) AS open_cost"),
        )
    )
    return positions.join(profits, _POSITION_KEYS).select(
        "chain",
        "trader",
        "token",
        "trade_count",
        *amount_cols,
        *profits.columns[len(_POSITION_KEYS) :],
    )
