"""Chain usage queries: activity, fees, native token flows and deployed contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainmill import datasets
from chainmill.columns import I256, U256
from chainmill.functions.display import format_for_display
from chainmill.operators import activity, contracts, fees, flows
from chainmill.queries.inputs import open_inputs, create_scratch_store
from chainmill.storage import catalog


def daily_chain_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily transactions, active and new senders, deployments, gas and fees per chain."""
    return activity.daily_activity(open_inputs(spark, data_dir).all_transactions())


def sender_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of new senders."""
    return activity.weekly_retention(
        open_inputs(spark, data_dir).successful_transactions()
    )


def approx_active_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active senders from stored daily sketches."""
    table = create_scratch_store(spark)[catalog.DAILY_SENDER_SKETCHES]
    transactions = open_inputs(spark, data_dir).successful_transactions()
    table.replace(activity.daily_sender_sketches(transactions))
    return activity.active_senders(table.current())


def block_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each block's fees into the burned base fee and producer revenue."""
    inputs = open_inputs(spark, data_dir)
    return format_for_display(
        fees.block_fees(inputs.extract(datasets.BLOCKS), inputs.all_transactions())
    )


def gas_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate gas price quantiles per chain and day."""
    return fees.gas_price_quantiles(
        open_inputs(spark, data_dir).successful_transactions()
    )


def contract_gas_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate call counts and gas usage by contract and method."""
    return format_for_display(
        fees.gas_by_method(open_inputs(spark, data_dir).successful_transactions())
    )


def contract_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group contracts by identical bytecode and summarize each family's deployers and usage."""
    inputs = open_inputs(spark, data_dir)
    return format_for_display(
        contracts.code_families(inputs.creations(), inputs.successful_transactions())
    )


def native_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute native token flows per address, including internal transfers and rewards."""
    totals = flows.compute_net_flows(open_inputs(spark, data_dir).native_transfers())
    return format_for_display(totals, received=U256, sent=U256, net_flow=I256)


def entity_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly native token flows among labelled entities and with unlabelled addresses."""
    inputs = open_inputs(spark, data_dir)
    labels = inputs.address_labels()
    entities = inputs.entities()
    weekly_flows = flows.entity_flows(inputs.native_transfers(), labels, entities)
    return format_for_display(weekly_flows, total_value=U256)
