"""Summaries of the accounts that send transactions.

All metrics merge by sum, minimum or maximum, except the distinct recipient count, which has two
state representations. The exact one counts recipients missing from a table of all previously seen
sender-recipient pairs. The approximate one is a bounded-size HyperLogLog sketch and needs no table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill.columns import U256
from chainmill.functions import wide
from chainmill.functions.abi import ZERO_ADDRESS
from chainmill.operators.rollup import Rollup

# 2^13 registers: at most 8 KB per sketch and a standard error of 1.2%. Small sets stay exact.
SKETCH_PRECISION = 13

STATE_COLUMNS = {
    "number_of_transactions": "bigint",
    "first_transaction_time": "timestamp",
    "last_transaction_time": "timestamp",
    "total_gas_used": "bigint",
    "total_value_transferred": U256,
    "max_transaction_value": U256,
    "min_transaction_value": U256,
    "number_of_contracts_created": "bigint",
}
_MERGE_FUNCTIONS = {
    "number_of_transactions": "sum",
    "first_transaction_time": "min",
    "last_transaction_time": "max",
    "total_gas_used": "sum",
    "max_transaction_value": "max",
    "min_transaction_value": "min",
    "number_of_contracts_created": "sum",
}


def _to_initial_state(transactions: DataFrame, *extra_keys: str) -> DataFrame:
    """Map each raw transaction to a state row. Contract creations use the zero address as recipient."""
    return transactions.selectExpr(
        "chain",
        *extra_keys,
        "from_address AS eoa",
        f"coalesce(to_address, {ZERO_ADDRESS}) AS recipient",
        "1L AS number_of_transactions",
        "timestamp AS first_transaction_time",
        "timestamp AS last_transaction_time",
        "gas_used AS total_gas_used",
        "value AS total_value_transferred",
        "value AS max_transaction_value",
        "value AS min_transaction_value",
        "bigint(contract_address IS NOT NULL) AS number_of_contracts_created",
    )


def _merge_state(
    state: DataFrame, extra_keys: Sequence[str], *extra_agg_exprs: str
) -> DataFrame:
    agg_exprs = [
        f"{agg_func}({name}) AS {name}" for name, agg_func in _MERGE_FUNCTIONS.items()
    ]
    with_limbs = state.withColumn("limbs", wide.to_limbs("total_value_transferred"))
    return wide.agg(
        with_limbs.groupBy("eoa", "chain", *extra_keys),
        *map(F.expr, [*agg_exprs, *extra_agg_exprs]),
        total_value_transferred=wide.sum_limbs("limbs"),
    )


def _finalize_summary(senders: DataFrame, recipient_count_expr: str) -> DataFrame:
    return senders.withColumn(
        "total", wide.to_double("total_value_transferred")
    ).selectExpr(
        "chain",
        "eoa",
        "number_of_transactions",
        "first_transaction_time",
        "last_transaction_time",
        "total_gas_used",
        "total_value_transferred",
        "total / number_of_transactions AS average_transaction_value",
        "max_transaction_value",
        "min_transaction_value",
        f"{recipient_count_expr} AS number_of_unique_to",
        "number_of_contracts_created",
    )


def aggregate_sender_pairs(
    transactions: DataFrame, known_pairs: DataFrame | None = None
) -> DataFrame:
    """Aggregate state per sender and recipient, setting ``is_new`` if not in ``known_pairs``."""
    pairs = _merge_state(_to_initial_state(transactions), ["recipient"])
    if known_pairs is None:
        return pairs.withColumn("is_new", F.lit(True))
    joined = pairs.join(
        known_pairs.withColumn("is_new", F.lit(False)), known_pairs.columns, "left"
    )
    return joined.fillna({"is_new": True})


def aggregate_sender_state(pairs: DataFrame) -> DataFrame:
    """Roll up :func:`aggregate_sender_pairs` output into exact incremental state per sender."""
    return _merge_state(pairs, [], "count_if(is_new) AS new_recipients")


def _merge_exact(state: DataFrame) -> DataFrame:
    return _merge_state(state, [], "sum(new_recipients) AS new_recipients")


def _finalize_exact(state: DataFrame) -> DataFrame:
    return _finalize_summary(state, "new_recipients")


def _build_partial_sketches(transactions: DataFrame, *extra_keys: str) -> DataFrame:
    sketch_expr = f"hll_sketch_agg(recipient, {SKETCH_PRECISION}) AS recipients"
    return _merge_state(
        _to_initial_state(transactions, *extra_keys), extra_keys, sketch_expr
    )


def _merge_sketches(state: DataFrame) -> DataFrame:
    return _merge_state(state, [], "hll_union_agg(recipients) AS recipients")


def _finalize_sketches(state: DataFrame) -> DataFrame:
    return _finalize_summary(state, "hll_sketch_estimate(recipients)")


exact_eoa_summary = Rollup(None, _merge_exact, _finalize_exact)
sketched_eoa_summary = Rollup(
    _build_partial_sketches, _merge_sketches, _finalize_sketches
)


def eoa_summary(transactions: DataFrame) -> DataFrame:
    """Compute the exact per-sender summary in a single scan."""
    return _finalize_exact(aggregate_sender_state(aggregate_sender_pairs(transactions)))


def cross_chain_senders(transactions: DataFrame) -> DataFrame:
    """Return senders active on multiple chains, with their chains ordered by first transaction."""
    per_chain = transactions.groupBy(F.col("from_address").alias("eoa"), "chain").agg(
        F.expr("count(*) AS sent"), F.expr("min(timestamp) AS since")
    )
    return (
        per_chain.groupBy("eoa")
        .agg(
            F.expr("array_sort(collect_list(struct(since, chain))) AS arrivals"),
            F.expr("sum(sent) AS transaction_count"),
            F.expr("min(struct(-sent, chain)).chain AS main_chain"),
        )
        .filter("size(arrivals) > 1")
        .selectExpr(
            "eoa",
            "size(arrivals) AS chain_count",
            "transaction_count",
            "array_join(arrivals.chain, ',') AS chain_order",
            "main_chain",
            "arrivals[0].since AS first_transaction_time",
        )
    )
