"""Reprocessing of block ranges below the high-water mark."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill import datasets
from chainmill.datasets import Dataset
from chainmill.functions.literals import BlockRanges, merge_block_ranges
from chainmill.operators import ingest
from chainmill.operators.metadata import ContractCaller
from chainmill.plans import load
from chainmill.plans.parallel import run_concurrently
from chainmill.plans.refresh import refresh_derived
from chainmill.sources.chains import Chain, filter_reachable
from chainmill.storage import catalog
from chainmill.storage.table import Store
from chainmill.storage.transaction import Transaction


def _clip_ranges_to_watermark(
    store: Store, dataset: Dataset, chains: list[Chain], ranges: BlockRanges
) -> dict[str, list[range]]:
    """Clip ranges to the high-water mark, since loading later rows would advance it past a gap."""
    watermarks = store[catalog.RAW[dataset]].batch_ends()
    clipped = {}
    for chain in (chain for chain in chains if dataset.name in chain.datasets):
        end = min(chain.safe_end, watermarks.get(chain.name, 0))
        requested = merge_block_ranges(ranges.get(chain.name, ()))
        clipped[chain.name] = merge_block_ranges(
            range(span.start, min(span.stop, end)) for span in requested
        )
    return clipped


def _repair_raw(
    txn: Transaction,
    dataset: Dataset,
    read_extract: load.ExtractReader,
    blocks: BlockRanges,
) -> None:
    """Insert extracted rows missing from the store, preserving duplicates (``EXCEPT ALL``)."""
    store = txn.store
    read_extract = load.filter_extracts_by_blocks(read_extract, blocks)
    tables = [catalog.RAW[dataset], *load.get_side_tables(dataset)]
    source_df = load.route_rows(store, dataset, read_extract, blocks)
    existing_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (
            store[table].read(blocks).withColumn("destination", F.lit(table.key))
            for table in tables
        ),
    )
    txn.distribute(tables, source_df.select(existing_df.columns).exceptAll(existing_df))
    if dataset in datasets.TRACE_DATASETS:
        failed_hashes = ingest.get_failed_hashes(read_extract(datasets.TRANSACTIONS))
        txn.withdraw(catalog.RAW[dataset], failed_hashes, blocks)


def repair_block_ranges(
    store: Store,
    chains: Iterable[Chain],
    ranges: BlockRanges,
    read_extract: load.ExtractReader,
    call: ContractCaller,
    named_labels: DataFrame,
    families: Iterable[str] | None = None,
) -> None:
    """Reconcile the block ranges as if the initial load had read these extracts.

    A single atomic commit inserts missing raw rows and deletes the transfers and contract creations
    of transactions now known to have failed. The derived tables then pick up the new rows through
    the usual refresh. The repair is idempotent: ranges may overlap or already be complete.
    """
    chains = filter_reachable(chains)
    enabled_datasets = datasets.get_datasets(
        name for chain in chains for name in chain.datasets
    )
    with store.transaction() as txn:
        blocks = {
            dataset: _clip_ranges_to_watermark(store, dataset, chains, ranges)
            for dataset in enabled_datasets
        }
        datasets_to_repair = [
            dataset for dataset in enabled_datasets if any(blocks[dataset].values())
        ]
        run_concurrently(
            store.spark,
            datasets_to_repair,
            lambda dataset: _repair_raw(txn, dataset, read_extract, blocks[dataset]),
        )
    for dataset in datasets_to_repair:
        load.compact_raw(store, dataset)
    refresh_derived(store, chains, call, named_labels, families)
