"""Helpers for starting streaming queries that write to a store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chainmill.functions.literals import build_block_range_filter
from chainmill.storage.manifest import MicroBatch
from chainmill.storage.table import Store, Table


def start(
    stream_df: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[DataFrame, MicroBatch], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch`` for each micro-batch, resuming from the checkpoint for ``name``.

    Without a trigger ``interval`` such as ``"1 minute"``, the query stops once it has processed
    all available data.

    Batches are tagged with the query ID from the checkpoint. If the checkpoint is lost, or another
    stream writes to the same table, batch IDs restart; the different query ID lets the table reject
    those batches instead of mistaking them for replays.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, MicroBatch(f"stream_{query_id[:8]}", batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.root}/_checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def backfilled_blocks_filter(table: Table) -> str:
    """Build a SQL predicate for the blocks that batch jobs loaded before streaming started."""
    return build_block_range_filter(
        {chain: range(end) for chain, end in table.batch_ends().items()}
    )


def exclude_backfilled(table: Table, df: DataFrame) -> DataFrame:
    return df.filter(f"NOT {backfilled_blocks_filter(table)}")
