"""Data quality reports on the extracts, for review before loading or refetching."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from chainmill import datasets
from chainmill.datasets import Dataset
from chainmill.functions.display import format_for_display
from chainmill.operators import quality
from chainmill.plans.load import append_raw, get_side_tables
from chainmill.plans.parallel import run_concurrently
from chainmill.queries.inputs import open_inputs, create_scratch_store
from chainmill.storage import catalog


def extract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit extracts for duplicates, orphaned rows, failures and invalid amounts."""
    inputs = open_inputs(spark, data_dir)
    return quality.audit_extracts(
        {dataset: inputs.extract(dataset) for dataset in datasets.DATASETS}
    )


def block_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find block ranges below the highest block that are missing or lack transactions."""
    inputs = open_inputs(spark, data_dir)
    return quality.block_gaps(
        inputs.extract(datasets.BLOCKS), inputs.all_transactions()
    )


def event_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the event types and layouts in the logs to help choose what to decode next."""
    return format_for_display(
        quality.event_catalog(open_inputs(spark, data_dir).logs())
    )


def nonce_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect transactions missing from the extracts using gaps in sender nonces."""
    return format_for_display(
        quality.nonce_gaps(open_inputs(spark, data_dir).all_transactions())
    )


def quarantined_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transactions and native transfers quarantined on load for invalid amounts."""
    inputs = open_inputs(spark, data_dir)
    store = create_scratch_store(spark)

    def load_and_get_quarantined(dataset: Dataset) -> DataFrame:
        append_raw(store, dataset, inputs.extract)
        side_tables_df = reduce(
            DataFrame.unionByName, (store[t].read() for t in get_side_tables(dataset))
        )
        return side_tables_df.filter("value_string IS NOT NULL").selectExpr(
            "chain",
            f"'{dataset.name}' AS dataset",
            "block_number",
            f"{dataset.order[-1]} AS position",
            "transaction_hash",
            "value_string",
        )

    return format_for_display(
        reduce(
            DataFrame.unionByName,
            run_concurrently(spark, catalog.QUARANTINE, load_and_get_quarantined),
        )
    )
