"""Decoded event tables and decoding of user-defined events."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from chainmill.columns import U256
from chainmill.functions.display import format_for_display
from chainmill.operators import standards
from chainmill.operators.events import Event, decode_field_values
from chainmill.plans.decoding import EVENT_TABLES
from chainmill.queries.inputs import (
    open_inputs,
    read_formatted_table,
    create_scratch_store,
)
from chainmill.storage import catalog
from chainmill.storage.layout import TableSpec

EXAMPLE_EVENTS = (
    standards.ERC20_APPROVAL,
    standards.V2_SYNC,
    standards.V3_POOL_CREATED,
    replace(
        standards.V3_SWAP,
        fields=tuple(
            field for field in standards.V3_SWAP.fields if field.name == "amount0"
        ),
    ),
)


def _stored(df: DataFrame, spec: TableSpec) -> DataFrame:
    table = create_scratch_store(df.sparkSession)[spec]
    table.replace(df)
    return read_formatted_table(table)


def _build_event_table(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    return _stored(open_inputs(spark, data_dir).events(*EVENT_TABLES[spec]), spec)


def erc20_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERC-20 transfers, with wrapped-native deposits as mints and withdrawals as burns."""
    return _stored(
        open_inputs(spark, data_dir).erc20_transfers(), catalog.ERC20_TRANSFERS
    )


def wrapped_native_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chain's wrapped-native deposits and withdrawals, with account and amount."""
    inputs = open_inputs(spark, data_dir)
    return format_for_display(
        standards.decode_wrapping_events(inputs.logs(), inputs.wrapped_native),
        value=U256,
    )


def erc721_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERC-721 (NFT) transfers."""
    return _build_event_table(spark, data_dir, catalog.ERC721_TRANSFERS)


def erc1155_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERC-1155 ``TransferSingle`` events."""
    return _build_event_table(spark, data_dir, catalog.ERC1155_TRANSFERS)


def erc1155_batch_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERC-1155 ``TransferBatch`` events, exploded to one row per token."""
    transfers = standards.erc1155_batch_transfers(
        open_inputs(spark, data_dir).logs()
    ).select(
        "chain",
        "contract",
        "block_number",
        "log_index",
        "batch_index",
        "operator",
        "from_address",
        "to_address",
        "token_id",
        "value",
    )
    return format_for_display(transfers, token_id=U256, value=U256)


def amm_v2_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return AMM v2 ``PairCreated`` events from all factories."""
    return _build_event_table(spark, data_dir, catalog.AMM_V2_POOLS)


def amm_v2_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return AMM v2 swaps."""
    return _build_event_table(spark, data_dir, catalog.AMM_V2_SWAPS)


def amm_v3_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return AMM v3 swaps, with signed amounts, price, liquidity and tick."""
    return _build_event_table(spark, data_dir, catalog.AMM_V3_SWAPS)


def decode_event_fields(
    spark: SparkSession, data_dir: str, events: Sequence[Event] = EXAMPLE_EVENTS
) -> DataFrame:
    """Decode the given events into one row per log and field, without a custom decoder."""
    return decode_field_values(open_inputs(spark, data_dir).logs(), events)
