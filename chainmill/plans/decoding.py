"""Route logs to event tables for both batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from chainmill.operators import standards
from chainmill.operators.events import Decoder, decode_logs, select_events
from chainmill.storage import catalog
from chainmill.storage.layout import TableSpec

EVENT_TABLES = {
    catalog.ERC20_TRANSFERS: (
        standards.ERC20_TRANSFER,
        standards.DEPOSIT,
        standards.WITHDRAWAL,
    ),
    catalog.ERC721_TRANSFERS: (standards.ERC721_TRANSFER,),
    catalog.ERC1155_TRANSFERS: (standards.ERC1155_TRANSFER,),
    catalog.AMM_V2_POOLS: (standards.V2_PAIR_CREATED,),
    catalog.AMM_V2_SWAPS: (standards.V2_SWAP,),
    catalog.AMM_V3_SWAPS: (standards.V3_SWAP,),
}


def filter_logs_for_tables(logs: DataFrame, tables: Iterable[TableSpec]) -> DataFrame:
    """Filter logs to the events used by any of the given tables."""
    return select_events(
        logs, *(event for table in tables for event in EVENT_TABLES[table])
    )


def get_decoder(table: TableSpec, wrapped_native: Mapping[str, bytes]) -> Decoder:
    if table is catalog.ERC20_TRANSFERS:
        return standards.build_erc20_decoder(wrapped_native)
    return EVENT_TABLES[table][0].decoder


def decode_event_rows(
    logs: DataFrame, tables: Iterable[TableSpec], wrapped_native: Mapping[str, bytes]
) -> DataFrame:
    """Decode logs in a single scan, tagging each row with its ``destination`` event table."""
    decoders = {table.key: get_decoder(table, wrapped_native) for table in tables}
    return decode_logs(logs, decoders, "destination")
