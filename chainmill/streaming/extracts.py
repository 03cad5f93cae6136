"""Streaming ingestion of extracts into raw tables. Datasets may arrive in any order.

A block can arrive arbitrarily late, so a stream-stream join could never evict rows and would keep
every transfer in state indefinitely. Instead, only transfers and contract creations whose block
has not arrived are buffered, in a block-ordered table. Each micro-batch reads only the affected
block buckets and rewrites only the files it deletes rows from.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainmill import datasets
from chainmill.datasets import BLOCKS, NATIVE_TRANSFERS, TRANSACTIONS, Dataset
from chainmill.functions.literals import (
    NO_BLOCK_LIMIT,
    BlockRanges,
    build_block_range_filter,
    build_chain_filter,
)
from chainmill.operators import ingest
from chainmill.operators.metadata import ContractCaller
from chainmill.plans import load
from chainmill.plans.parallel import run_concurrently
from chainmill.plans.refresh import refresh_derived
from chainmill.scratch import cached
from chainmill.sources.chains import Chain
from chainmill.storage import catalog
from chainmill.storage.manifest import MicroBatch
from chainmill.storage.table import Store
from chainmill.storage.transaction import Transaction
from chainmill.streaming import runner


def _union_streams(streams: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Union the streams into ``chain``, ``block_number`` and one struct column per dataset."""
    tagged_dfs = (
        ingest.require_non_null(df, dataset).select(
            "chain", "block_number", F.struct("*").alias(dataset.name)
        )
        for dataset, df in streams.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def _get_affected_block_ranges(batch_df: DataFrame) -> dict[str, list[range]]:
    width, block_ranges = catalog.BUCKET_BLOCKS, {}
    buckets_df = batch_df.selectExpr(
        "chain", f"block_number DIV {width} * {width}"
    ).distinct()
    for chain, start in buckets_df.collect():
        block_ranges.setdefault(chain, []).append(range(start, start + width))
    return block_ranges


def _ingest_new_rows(
    txn: Transaction,
    dataset: Dataset,
    read_batch: load.ExtractReader,
    block_ranges: BlockRanges,
    chain_filter: str,
) -> None:
    """Write a dataset's new rows for the chains matching the SQL predicate ``chain_filter``.

    Block times and failed transactions are stored for all chains, since other datasets need them.
    """
    store, raw_spec = txn.store, catalog.RAW[dataset]
    tables = [raw_spec, *load.get_side_tables(dataset)]
    ready_df = None
    if dataset is BLOCKS:
        excluded_blocks = read_batch(BLOCKS).filter(f"NOT {chain_filter}")
        txn.append(catalog.BLOCK_TIMES, ingest.block_times(excluded_blocks))
    if dataset in datasets.TRACE_DATASETS:
        tables.append(pending_spec := catalog.WAITING[dataset])
        new_blocks = read_batch(BLOCKS).select("chain", "block_number")
        ready_df = (
            store[pending_spec]
            .read(block_ranges)
            .join(new_blocks, new_blocks.columns, "left_semi")
        )
        txn.withdraw(pending_spec, new_blocks, block_ranges)
        txn.withdraw(
            raw_spec, ingest.get_failed_hashes(read_batch(TRANSACTIONS)), block_ranges
        )
    routed_df = load.route_rows(store, dataset, read_batch, block_ranges, ready_df)
    write_filter = (
        f"{chain_filter} OR destination = '{catalog.FAILED_TRANSACTIONS.key}'"
    )
    txn.distribute(
        tables,
        runner.exclude_backfilled(store[raw_spec], routed_df.filter(write_filter)),
    )


def _start_stream(
    streams: Mapping[Dataset, DataFrame],
    static_dfs: Mapping[Dataset, DataFrame],
    chain_filters: Mapping[Dataset, str],
    store: Store,
    name: str,
    interval: str | None,
    after_batch: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        def read_batch(dataset: Dataset) -> DataFrame:
            if dataset in static_dfs:
                return static_dfs[dataset].filter(
                    build_block_range_filter(block_ranges)
                )
            return batch_df.filter(F.isnotnull(dataset.name)).select(
                f"{dataset.name}.*"
            )

        with cached(batch_df), store.transaction(batch) as txn:
            block_ranges = _get_affected_block_ranges(batch_df)
            run_concurrently(
                batch_df.sparkSession,
                streams,
                lambda dataset: _ingest_new_rows(
                    txn, dataset, read_batch, block_ranges, chain_filters[dataset]
                ),
            )
        for dataset in streams:
            load.compact_raw(store, dataset)
        for table in (catalog.BLOCK_TIMES, *catalog.WAITING.values()):
            store[table].compact(catalog.MAX_PARTS)
        after_batch()

    return runner.start(_union_streams(streams), store, name, write_batch, interval)


def follow_native_transfers(
    transfers: DataFrame,
    blocks: DataFrame,
    transactions: DataFrame,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Append transfers to the raw table, using the static ``transactions`` to identify failures."""
    streams = {NATIVE_TRANSFERS: transfers, BLOCKS: blocks}
    chain_filters = {NATIVE_TRANSFERS: "true", BLOCKS: "false"}
    static_dfs = {TRANSACTIONS: transactions}
    return _start_stream(
        streams, static_dfs, chain_filters, store, "native_transfers", interval
    )


def stream_chains(
    store: Store,
    chains: Iterable[Chain],
    read_stream: load.ExtractReader,
    call_contract: ContractCaller,
    names: DataFrame,
    families: Iterable[str] | None = None,
    ends: Mapping[str, int] | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the chains' raw and derived tables from streams of all five datasets.

    Backfilled tables resume where the batch loads ended, and streamed rows below that block are
    ignored. Rows at or above ``ends`` are permanently skipped. After each micro-batch, the derived
    tables are refreshed from the new raw rows, just as after a batch load.
    """
    chains, ends = list(chains), ends or {}
    block_ranges = {
        chain.name: range(ends.get(chain.name, NO_BLOCK_LIMIT)) for chain in chains
    }
    chains_by_dataset = {dataset: [] for dataset in datasets.DATASETS}
    with store.transaction() as txn:
        for chain in chains:
            for dataset in datasets.get_datasets(chain.datasets):
                chains_by_dataset[dataset].append(chain.name)
                txn.create(catalog.RAW[dataset], [chain.name])
    return _start_stream(
        {
            dataset: load.filter_extracts_by_blocks(read_stream, block_ranges)(dataset)
            for dataset in chains_by_dataset
        },
        {},
        {
            dataset: build_chain_filter(chain_names)
            for dataset, chain_names in chains_by_dataset.items()
        },
        store,
        "extracts",
        interval,
        lambda: refresh_derived(store, chains, call_contract, names, families),
    )
