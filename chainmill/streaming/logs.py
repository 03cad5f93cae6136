"""Incremental updates of event tables and their aggregates from a stream of logs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chainmill import datasets
from chainmill.operators import ingest
from chainmill.plans import decoding
from chainmill.plans.parallel import run_concurrently
from chainmill.scratch import cached
from chainmill.storage import catalog
from chainmill.storage.layout import TableSpec
from chainmill.storage.manifest import MicroBatch
from chainmill.storage.table import Store
from chainmill.streaming import runner

# Maps each aggregate table to its source event table.
AGGREGATE_SOURCES = {
    catalog.ERC20_BALANCES: catalog.ERC20_TRANSFERS,
    catalog.ERC721_OWNERS: catalog.ERC721_TRANSFERS,
    catalog.AMM_V3_STATS: catalog.AMM_V3_SWAPS,
}


def stream_logs(
    logs: DataFrame,
    store: Store,
    wrapped_native: Mapping[str, bytes],
    tables: Iterable[TableSpec] = (*decoding.EVENT_TABLES, *AGGREGATE_SOURCES),
    name: str = "logs",
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the given event tables and aggregates, reading each log file once.

    Aggregates use the decoded rows of the same micro-batch, not a second stream over the event
    table. To backfill a table that is added later, start a stream with a new ``name``.
    """
    tables = list(tables)
    event_tables = [table for table in tables if table not in AGGREGATE_SOURCES]
    aggregates = {
        table: AGGREGATE_SOURCES[table]
        for table in tables
        if table in AGGREGATE_SOURCES
    }
    # These aggregates reuse their event table's staged rows. The others need the logs cached.
    dependent_aggregates = [
        table
        for table, source in aggregates.items()
        if source in tables and store[table].batch_ends() == store[source].batch_ends()
    ]
    num_scans = bool(event_tables) + len(aggregates) - len(dependent_aggregates)
    backfilled_filter = " OR ".join(
        f"(destination = '{table.key}' AND {runner.backfilled_blocks_filter(store[table])})"
        for table in event_tables
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        def append_partial_aggregates(table: TableSpec) -> None:
            if table in dependent_aggregates:
                events_df = txn.new_rows(aggregates[table])
            else:
                decoded_df = decoding.get_decoder(aggregates[table], wrapped_native)(
                    batch_df
                )
                events_df = runner.exclude_backfilled(store[table], decoded_df)
            txn.append(table, table.rollup.partial(events_df))

        with cached(batch_df) if num_scans > 1 else nullcontext(), store.transaction(
            batch
        ) as txn:
            if event_tables:
                routed_df = decoding.decode_event_rows(
                    batch_df, event_tables, wrapped_native
                )
                txn.distribute(
                    event_tables, routed_df.filter(f"NOT ({backfilled_filter})")
                )
            run_concurrently(
                batch_df.sparkSession, aggregates, append_partial_aggregates
            )
        for table in tables:
            store[table].compact(catalog.MAX_PARTS)

    # Filter here: predicates inside foreachBatch are not pushed down to the Parquet scan.
    filtered_df = decoding.filter_logs_for_tables(
        logs, dict.fromkeys([*event_tables, *aggregates.values()])
    )
    validated_df = ingest.build_raw_logs(
        ingest.require_non_null(filtered_df, datasets.LOGS)
    )
    return runner.start(validated_df, store, name, write_batch, interval)
