"""Queries that run streaming jobs until all available extract files are processed."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from chainmill import datasets
from chainmill.plans.decoding import EVENT_TABLES
from chainmill.queries.inputs import Inputs, read_formatted_table, create_scratch_store
from chainmill.storage import catalog
from chainmill.storage.layout import TableSpec
from chainmill.storage.table import Store
from chainmill.streaming.extracts import follow_native_transfers
from chainmill.streaming.logs import stream_logs
from chainmill.streaming.transactions import stream_sender_summary


def _build_store_from_logs(
    inputs: Inputs, wrapped_native: Mapping[str, bytes], *tables: TableSpec
) -> Store:
    store = create_scratch_store(inputs.spark)
    stream_logs(
        inputs.stream(datasets.LOGS), store, wrapped_native, tables
    ).awaitTermination()
    return store


def stream_decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream logs into the six event tables and list each event with comma-separated values."""
    inputs = Inputs(spark, data_dir)
    store = _build_store_from_logs(inputs, inputs.wrapped_native, *EVENT_TABLES)

    def format_events(table: TableSpec) -> DataFrame:
        event = EVENT_TABLES[table][0]
        values_sql = ", ".join(f"string({field.name})" for field in event.fields)
        return read_formatted_table(store[table]).selectExpr(
            "chain",
            f"'{table.name}' AS table_name",
            f"{event.emitter_column} AS emitter",
            "block_number",
            "log_index",
            f"array_join(array({values_sql}), ',', '') AS decoded",
        )

    return reduce(DataFrame.unionByName, map(format_events, EVENT_TABLES))


def stream_erc20_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain ERC-20 transfers and balances from a log stream and return the balances."""
    inputs = Inputs(spark, data_dir)
    tables = (catalog.ERC20_TRANSFERS, catalog.ERC20_BALANCES)
    return read_formatted_table(
        _build_store_from_logs(inputs, inputs.wrapped_native, *tables)[
            catalog.ERC20_BALANCES
        ]
    )


def stream_amm_v3_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain V3 swaps and daily totals from a log stream, with no cutoff for late data."""
    store = _build_store_from_logs(
        Inputs(spark, data_dir), {}, catalog.AMM_V3_SWAPS, catalog.AMM_V3_STATS
    )
    return read_formatted_table(store[catalog.AMM_V3_STATS])


def stream_erc721_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each ERC-721 token's current owner from logs that may arrive out of order."""
    store = _build_store_from_logs(Inputs(spark, data_dir), {}, catalog.ERC721_OWNERS)
    return read_formatted_table(store[catalog.ERC721_OWNERS])


def stream_eoa_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the EOA summary from a transaction stream. Recipient counts are approximate."""
    store = create_scratch_store(spark)
    stream_sender_summary(
        Inputs(spark, data_dir).stream(datasets.TRANSACTIONS), store
    ).awaitTermination()
    return read_formatted_table(store[catalog.ACTIVE_EOA_SKETCHES])


def stream_native_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each streamed native transfer once its block arrives on the block stream."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(spark)
    follow_native_transfers(
        inputs.stream(datasets.NATIVE_TRANSFERS),
        inputs.stream(datasets.BLOCKS),
        inputs.extract(datasets.TRANSACTIONS),
        store,
    ).awaitTermination()
    return read_formatted_table(store[catalog.RAW[datasets.NATIVE_TRANSFERS]])
