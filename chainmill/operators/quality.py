"""Data quality checks for extracts: duplicate, orphaned, missing and undecoded records."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill.datasets import BLOCKS, TRANSACTIONS, Dataset
from chainmill.functions import wide
from chainmill.operators.activity import deduplicate_transactions
from chainmill.operators.ordered import (
    merge_block_ranges,
    to_single_block_ranges,
    with_next_value,
)
from chainmill.operators.skew import lookup_join


def _select_audit_columns(extract: DataFrame, dataset: Dataset) -> DataFrame:
    """Select the row key and audit columns, using the same schema for all datasets."""
    has_amount = "value_string" in dataset.columns
    is_valid = wide.is_valid_amount("value_string") if has_amount else F.lit(True)
    return extract.withColumn("valid", is_valid).selectExpr(
        "chain",
        f"'{dataset.name}' AS dataset",
        "block_number",
        f"{dataset.order[-1]} AS position",
        f"{'binary(NULL)' if dataset is BLOCKS else 'transaction_hash'} AS transaction_hash",
        "valid",
    )


def audit_extracts(extracts: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Count the rows that a load would duplicate, orphan or drop, per chain and dataset."""
    projections = (
        _select_audit_columns(extract, dataset) for dataset, extract in extracts.items()
    )
    audit_rows = reduce(DataFrame.unionByName, projections)
    blocks = (
        extracts[BLOCKS]
        .selectExpr("chain", "block_number", "true AS has_block")
        .distinct()
    )
    transaction_statuses = deduplicate_transactions(extracts[TRANSACTIONS], "success")
    distinct_rows = audit_rows.groupBy(*audit_rows.columns).agg(
        F.expr("count(*) AS copies")
    )
    block_stats = (
        lookup_join(distinct_rows, transaction_statuses, ["chain", "transaction_hash"])
        .groupBy("chain", "dataset", "block_number")
        .agg(
            F.expr("sum(copies) AS copies"),
            F.expr("count(*) AS rows"),
            F.expr("count(transaction_hash) - count(success) AS orphaned"),
            F.expr("count_if(NOT success) AS failed"),
            F.expr("count_if(NOT valid) AS invalid"),
        )
    )
    return (
        block_stats.join(blocks, ["block_number", "chain"], "left")
        .groupBy("chain", "dataset")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(copies - rows) AS repeated_rows"),
            F.expr("min(block_number) AS first_block"),
            F.expr("max(block_number) AS last_block"),
            F.expr("sum(IF(has_block, 0, rows)) AS without_block"),
            F.expr("sum(orphaned) AS without_transaction"),
            F.expr("sum(failed) AS of_failed_transaction"),
            F.expr("sum(invalid) AS invalid_amounts"),
        )
    )


def block_gaps(blocks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Find block ranges that are 'missing' or 'incomplete' (block and transaction gas differ).

    Missing ranges are computed by subtracting the existing blocks from each chain's full range.
    Missing blocks are never enumerated, so a gap of a billion blocks costs no more than a gap of
    one.
    """
    gas_totals = (
        deduplicate_transactions(transactions, "block_number", "gas_used")
        .groupBy("block_number", "chain")
        .agg(F.expr("sum(gas_used) AS gas_found"))
    )
    existing_blocks = blocks.groupBy("block_number", "chain").agg(
        F.expr("max(gas_used) AS gas_used")
    )
    incomplete_blocks = existing_blocks.join(
        gas_totals, ["block_number", "chain"], "left"
    ).filter("gas_used != coalesce(gas_found, 0)")
    chain_ranges = blocks.groupBy("chain").agg(
        F.expr("min(block_number) AS first_block"),
        F.expr("max(block_number) AS last_block"),
        F.expr("1 AS weight"),
    )
    missing_ranges = chain_ranges.unionByName(
        to_single_block_ranges(existing_blocks, weight=-1)
    )
    ranges = missing_ranges.withColumn("problem", F.lit("missing")).unionByName(
        to_single_block_ranges(incomplete_blocks, weight=1).withColumn(
            "problem", F.lit("incomplete")
        )
    )
    return merge_block_ranges(ranges, ["chain", "problem"]).select(
        "chain", "first_block", "last_block", "problem", "block_count"
    )


def nonce_gaps(transactions: DataFrame) -> DataFrame:
    """Find gaps in each sender's nonce sequence. Each skipped nonce is a missing transaction.

    Nonces are consecutive across all of a sender's transactions, including failed ones.
    """
    nonces = transactions.selectExpr(
        "from_address AS sender", "chain", "nonce"
    ).distinct()
    return (
        with_next_value(nonces, ["sender", "chain"], ["nonce"], "nonce", "next_nonce")
        .filter("next_nonce - nonce > 1")
        .selectExpr(
            "chain",
            "sender",
            "nonce + 1 AS first_nonce",
            "next_nonce - 1 AS last_nonce",
            "next_nonce - nonce - 1 AS missing_transactions",
        )
    )


def event_catalog(logs: DataFrame) -> DataFrame:
    """Return counts and the top emitter per event signature and topic count, ignoring duplicates."""
    event_keys = ["chain", "topic0", "topic_count"]
    topic_count = " + ".join(f"int(topic{index} IS NOT NULL)" for index in range(4))
    emitter_stats = (
        logs.selectExpr(
            "chain",
            "block_number",
            "log_index",
            "address",
            "topic0",
            f"{topic_count} AS topic_count",
            "length(data) AS bytes",
        )
        .distinct()
        .groupBy(*event_keys, "address")
        .agg(
            F.expr("count(*) AS logs"),
            F.expr("min(bytes) AS shortest"),
            F.expr("max(bytes) AS longest"),
            F.expr("count_if(bytes % 32 != 0) AS ragged"),
        )
    )
    return emitter_stats.groupBy(*event_keys).agg(
        F.expr("sum(logs) AS log_count"),
        F.expr("count(*) AS emitter_count"),
        F.expr("min(shortest) AS min_data_bytes"),
        F.expr("max(longest) AS max_data_bytes"),
        F.expr("sum(ragged) AS ragged_logs"),
        F.expr("min(struct(-logs, address)).address AS top_emitter"),
    )
