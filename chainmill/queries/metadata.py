"""Dimension tables populated by calling each newly discovered contract once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmill.functions.display import format_for_display
from chainmill.operators.events import decode_logs
from chainmill.plans.decoding import get_decoder
from chainmill.plans.refresh import DIMENSIONS, SOURCE_TABLES, load_new_dimension_keys
from chainmill.queries.inputs import Inputs, read_formatted_table, create_scratch_store
from chainmill.storage import catalog
from chainmill.storage.layout import TableSpec


def _load_dimension_incrementally(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    """Load a dimension table from historical blocks, then add keys first seen in newer blocks."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(spark)
    events = get_decoder(SOURCE_TABLES[spec], inputs.wrapped_native)(inputs.logs())
    chains = [chain.name for chain in inputs.chains]
    for batch_filter in (inputs.is_history, f"NOT {inputs.is_history}"):
        with store.transaction() as txn:
            load_new_dimension_keys(
                txn, {spec: events.filter(batch_filter)}, chains, inputs.nodes.call
            )
    return read_formatted_table(store[spec])


def erc20_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the name, symbol and decimals of each ERC-20 token with at least one transfer."""
    return _load_dimension_incrementally(spark, data_dir, catalog.ERC20_META)


def erc721_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the name and symbol of each ERC-721 collection with at least one transfer."""
    return _load_dimension_incrementally(spark, data_dir, catalog.ERC721_META)


def amm_v3_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the token pair of each V3 pool with at least one swap."""
    return _load_dimension_incrementally(spark, data_dir, catalog.AMM_V3_POOLS)


def discover_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens, collections and pools that still need a lookup after the historical load.

    That load covers exactly the keys first seen in historical blocks, so a single pass is enough.
    """
    inputs = Inputs(spark, data_dir)
    decoders = {
        spec.name: get_decoder(SOURCE_TABLES[spec], inputs.wrapped_native)
        for spec in DIMENSIONS
    }
    new_keys = (
        decode_logs(inputs.logs(), decoders, "dimension")
        .groupBy("chain", "dimension", F.coalesce("contract", "pool").alias("address"))
        .agg(F.min("block_number").alias("block_number"))
        .filter(f"NOT {inputs.is_history}")
    )
    return format_for_display(new_keys.withColumnRenamed("block_number", "first_block"))
