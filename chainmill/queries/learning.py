"""Reports from machine learning models trained on the input data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainmill.functions.display import format_for_display
from chainmill.models import anomalies, categories, gas, segments
from chainmill.operators import ingest, standards
from chainmill.operators.trades import swap_trades, with_trader
from chainmill.queries.inputs import open_inputs


def sender_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sender's account category from the behaviour of labelled senders."""
    inputs = open_inputs(spark, data_dir)
    transactions = inputs.successful_transactions()
    labels = inputs.address_labels()
    return format_for_display(categories.predict_categories(transactions, labels))


def sender_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster senders into eight behavioural segments."""
    transactions = open_inputs(spark, data_dir).successful_transactions()
    return format_for_display(segments.sender_segments(transactions))


def gas_used_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the gas used by each newer transaction from its chain's historical data."""
    inputs = open_inputs(spark, data_dir)
    return format_for_display(
        gas.predict_gas(inputs.successful_transactions(), inputs.is_history)
    )


def swap_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pool's daily trading against its baseline and flag anomalies.

    Swaps from the optional ``market_logs`` table are included when it exists.
    """
    inputs = open_inputs(spark, data_dir)
    market_logs = ingest.build_raw_logs(inputs.market_logs())
    market_trades = swap_trades(
        standards.V2_SWAP.decoder(market_logs), standards.V3_SWAP.decoder(market_logs)
    )
    trades = with_trader(inputs.swap_trades(), inputs.all_transactions()).unionByName(
        with_trader(market_trades, market_logs.filter("from_address IS NOT NULL"))
    )
    return format_for_display(anomalies.swap_anomalies(trades, inputs.pool_tokens()))
