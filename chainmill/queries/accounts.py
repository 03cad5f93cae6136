"""Sender summaries, recipient activity and recipient rankings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chainmill.functions.display import format_for_display
from chainmill.operators import accounts, labels, recipients
from chainmill.plans import backfill
from chainmill.plans.refresh import refresh_snapshot
from chainmill.queries.inputs import (
    open_inputs,
    read_formatted_table,
    create_scratch_store,
)
from chainmill.storage import catalog


def active_eoa_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity, first and last seen, gas, value, recipients and deployments per sender."""
    table = create_scratch_store(spark)[catalog.ACTIVE_EOA_SUMMARY]
    pairs = accounts.aggregate_sender_pairs(
        open_inputs(spark, data_dir).raw_transactions()
    )
    table.replace(accounts.aggregate_sender_state(pairs))
    return read_formatted_table(table)


def backfill_eoa_summary(
    spark: SparkSession, data_dir: str, chunk_rows: int = backfill.CHUNK_ROWS
) -> DataFrame:
    """Backfill the account summary in chunks, then update it incrementally."""
    inputs = open_inputs(spark, data_dir)
    table = create_scratch_store(spark)[catalog.ACTIVE_EOA_SKETCHES]
    transactions = inputs.raw_transactions()
    chunker = backfill.chunk_by_rows(chunk_rows)
    backfill.backfill(table, transactions, inputs.earlier_ends, chunker)
    backfilled = table.current().selectExpr(
        "chain", "eoa", "number_of_transactions AS backfilled_transactions"
    )
    backfill.backfill(table, transactions, inputs.open_ends, chunker)
    summary = table.current().join(backfilled, ["chain", "eoa"], "left")
    return format_for_display(
        summary.fillna({"backfilled_transactions": 0}), **table.spec.columns
    )


def cross_chain_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return senders active on multiple chains, with the chain each one used first."""
    return format_for_display(
        accounts.cross_chain_senders(open_inputs(spark, data_dir).raw_transactions())
    )


def hot_contracts(
    spark: SparkSession,
    data_dir: str,
    days: int = recipients.WINDOW_DAYS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return each chain's top 1,000 recipients by distinct senders in the window, with labels."""
    inputs = open_inputs(spark, data_dir)
    store = create_scratch_store(spark)
    transactions = inputs.successful_transactions()
    named_labels = inputs.named_labels()
    snapshot = refresh_snapshot(
        store, transactions, inputs.erc20_meta(), named_labels, days, as_of
    )
    return read_formatted_table(store[snapshot])


def recipient_activity(
    spark: SparkSession, data_dir: str, days: int = 30, as_of: datetime | None = None
) -> DataFrame:
    """Return recent activity per recipient, with its deployment timestamp and an ERC-20 flag."""
    inputs = open_inputs(spark, data_dir)
    recent_df = recipients.filter_recent_days(
        inputs.successful_transactions(), days, as_of
    )
    activity = recipients.with_deployment_timestamp(
        recipients.recipient_activity(recent_df), recent_df
    )
    result_df = recipients.flag_erc20(activity, inputs.erc20_meta()).select(
        "chain",
        "address",
        "deployment_timestamp",
        "transaction_count",
        "unique_senders_count",
        "is_erc20",
        "erc20_name",
    )
    return format_for_display(result_df)


def recent_deployments(
    spark: SparkSession,
    data_dir: str,
    days: int = recipients.WINDOW_DAYS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return contracts recently deployed by transactions, including those not yet called."""
    transactions = open_inputs(spark, data_dir).successful_transactions()
    recent_df = recipients.filter_recent_days(transactions, days, as_of)
    return format_for_display(recipients.recent_deployments(recent_df))


def hot_contracts_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling 7-day recipient ranking for each past day, to track rank changes."""
    transactions = open_inputs(spark, data_dir).successful_transactions()
    return format_for_display(recipients.compute_ranking_history(transactions))


def approx_hot_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chain's all-time top recipients by approximate distinct sender count."""
    transactions = open_inputs(spark, data_dir).successful_transactions()
    return format_for_display(recipients.compute_approximate_ranking(transactions))


def label_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sender and recipient address, enriched with its labels and their entities."""
    inputs = open_inputs(spark, data_dir)
    activity = labels.compute_address_activity(inputs.successful_transactions())
    labelled_df = labels.label_addresses(activity, inputs.named_labels())
    return format_for_display(
        labelled_df.select(*activity.columns, "label", "entity_id", "entity")
    )
