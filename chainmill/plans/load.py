"""Incrementally load extracts into the raw tables, above each table's high-water mark."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill import datasets
from chainmill.datasets import BLOCKS, LOGS, NATIVE_TRANSFERS, TRANSACTIONS, Dataset
from chainmill.functions.literals import BlockRanges, build_block_range_filter
from chainmill.operators import ingest
from chainmill.operators.ingest import Outcome
from chainmill.plans.parallel import run_concurrently
from chainmill.sources.chains import Chain, filter_reachable
from chainmill.storage import catalog
from chainmill.storage.layout import TableSpec
from chainmill.storage.table import Store
from chainmill.storage.transaction import Transaction

ExtractReader = Callable[[Dataset], DataFrame]
"""Reads a dataset's extract rows, e.g. ``InputFolder.extract``."""


@dataclass(frozen=True)
class LoadResult:
    """The result of a load for one chain and dataset."""

    chain: str
    dataset: str
    blocks: range
    rows_added: int


def get_side_tables(dataset: Dataset) -> list[TableSpec]:
    """Return the tables that store rows excluded from a dataset's raw table."""
    tables = [*catalog.QUARANTINE.values(), catalog.FAILED_TRANSACTIONS]
    return [table for table in tables if table.name == dataset.name]


def route_rows(
    store: Store,
    dataset: Dataset,
    reader: ExtractReader,
    block_ranges: BlockRanges | None = None,
    deferred_df: DataFrame | None = None,
) -> DataFrame:
    """Validate a dataset's extract, convert it to the raw schema and add a ``destination`` column.

    Transfers and contract creations are classified using the blocks and failed transactions from
    both the extracts and the stored rows in ``block_ranges``. Rows deferred earlier
    (``deferred_df``) are reclassified along with them.
    """

    def read_validated(source: Dataset) -> DataFrame:
        return ingest.require_non_null(reader(source), source)

    def union_with_stored(df: DataFrame, *tables: TableSpec) -> DataFrame:
        stored_dfs = (
            store[table].read(block_ranges).select(df.columns) for table in tables
        )
        return reduce(DataFrame.unionByName, stored_dfs, df)

    df = read_validated(dataset)
    if dataset in (BLOCKS, LOGS):
        raw_df = (
            ingest.build_raw_blocks(df)
            if dataset is BLOCKS
            else ingest.build_raw_logs(df)
        )
        df = raw_df.withColumn("outcome", F.lit(Outcome.RAW.value))
    elif dataset is TRANSACTIONS:
        df = ingest.classify_transactions(df)
    else:
        df = ingest.filter_non_zero_transfers(df) if dataset is NATIVE_TRANSFERS else df
        if deferred_df is not None:
            df = df.unionByName(deferred_df.select(df.columns))
        block_times = ingest.convert_epoch_timestamp(
            read_validated(BLOCKS).select(*catalog.BLOCK_TIMES.columns)
        )
        transactions = read_validated(TRANSACTIONS).select(
            "chain", "transaction_hash", "success"
        )
        df = ingest.classify_traces(
            df,
            union_with_stored(
                block_times, catalog.RAW[BLOCKS], catalog.BLOCK_TIMES
            ).distinct(),
            union_with_stored(transactions, catalog.FAILED_TRANSACTIONS),
        )
    return df.withColumn("destination", F.expr(f"outcome || '.{dataset.name}'")).drop(
        "outcome"
    )


def _write_routed_rows(
    txn: Transaction,
    dataset: Dataset,
    reader: ExtractReader,
    block_ranges: BlockRanges | None,
) -> None:
    """Write the raw table and its side tables in one pass.

    Blocks without a raw row stay above the high-water mark and are reread by the next run, so
    side table rows are deduplicated against stored rows by their on-chain position.
    """
    store = txn.store
    key_cols = ["chain", *dataset.order]
    routed_df = route_rows(store, dataset, reader, block_ranges)
    for table in get_side_tables(dataset):
        if block_ranges and store[table].parts_with(block_ranges):
            existing_df = (
                store[table]
                .read(block_ranges)
                .select(*key_cols, F.lit(table.key).alias("destination"))
            )
            routed_df = routed_df.join(existing_df, existing_df.columns, "left_anti")
    txn.distribute([catalog.RAW[dataset], *get_side_tables(dataset)], routed_df)


def append_raw(store: Store, dataset: Dataset, reader: ExtractReader) -> None:
    """Validate, convert and append all extract rows, regardless of what is already stored."""
    with store.transaction() as txn:
        _write_routed_rows(txn, dataset, reader, None)


def next_block_range(
    store: Store, dataset: Dataset, end_blocks: Mapping[str, int]
) -> dict[str, range]:
    """Return each chain's range of blocks above its high-water mark and below its end block."""
    return store[catalog.RAW[dataset]].blocks_until(end_blocks)


def filter_extracts_by_blocks(
    reader: ExtractReader, block_ranges: BlockRanges
) -> ExtractReader:
    """Return a reader restricted to the given block ranges.

    Rows with a null chain or block number are kept so that validation rejects them.
    """
    predicate = f"{build_block_range_filter(block_ranges)} OR chain IS NULL OR block_number IS NULL"
    return lambda dataset: reader(dataset).filter(predicate)


def compact_raw(store: Store, dataset: Dataset) -> None:
    for table in (catalog.RAW[dataset], *get_side_tables(dataset)):
        store[table].compact(catalog.MAX_PARTS)


def load_dataset(
    store: Store, dataset: Dataset, reader: ExtractReader, end_blocks: Mapping[str, int]
) -> list[LoadResult]:
    """Load a dataset's new blocks below each chain's end block, using one job for all chains."""
    table = catalog.RAW[dataset]
    with store.transaction() as txn:
        block_ranges = next_block_range(store, dataset, end_blocks)
        txn.create(table, end_blocks)
        store[table].note_batch_ends(txn, end_blocks)
        if any(block_ranges.values()):
            _write_routed_rows(
                txn,
                dataset,
                filter_extracts_by_blocks(reader, block_ranges),
                block_ranges,
            )
    compact_raw(store, dataset)
    rows_added = txn.row_counts(table)
    return [
        LoadResult(chain, dataset.name, span, rows_added[chain])
        for chain, span in block_ranges.items()
    ]


def incremental_ingest(
    store: Store,
    chains: Iterable[Chain],
    reader: ExtractReader,
    end_blocks: Mapping[str, int] | None = None,
) -> list[LoadResult]:
    """Load each reachable chain's configured datasets up to its safe end block.

    ``end_blocks`` overrides the end block per chain.
    """
    chains = filter_reachable(chains)
    enabled_datasets = datasets.get_datasets(
        name for chain in chains for name in chain.datasets
    )
    end_blocks = {chain.name: chain.safe_end for chain in chains} | dict(
        end_blocks or {}
    )

    def load(dataset: Dataset) -> list[LoadResult]:
        chain_names = [chain.name for chain in chains if dataset.name in chain.datasets]
        return load_dataset(
            store, dataset, reader, {name: end_blocks[name] for name in chain_names}
        )

    block_results = load(BLOCKS) if BLOCKS in enabled_datasets else []
    other_results = run_concurrently(
        store.spark,
        (dataset for dataset in enabled_datasets if dataset is not BLOCKS),
        load,
    )
    return block_results + [result for results in other_results for result in results]
