"""Incremental updates of the account summary from a stream of transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chainmill import datasets
from chainmill.operators import ingest
from chainmill.storage import catalog
from chainmill.storage.manifest import MicroBatch
from chainmill.storage.table import Store
from chainmill.streaming import runner


def stream_sender_summary(
    transactions: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Aggregate each micro-batch into one bounded-size row per sender."""
    table = store[catalog.ACTIVE_EOA_SKETCHES]

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with store.transaction(batch) as txn:
            txn.append(table.spec, table.spec.rollup.partial(batch_df))
        table.compact(catalog.MAX_PARTS)

    validated_df = ingest.require_non_null(transactions, datasets.TRANSACTIONS)
    # Select here: column pruning inside foreachBatch doesn't reach the scan, and calldata is large.
    projected_df = runner.exclude_backfilled(
        table, ingest.raw_transactions(validated_df)
    ).select(
        "chain",
        "timestamp",
        "from_address",
        "to_address",
        "contract_address",
        "gas_used",
        "value",
    )
    return runner.start(projected_df, store, "senders", write_batch, interval)
