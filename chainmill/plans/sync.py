"""Sync from chain nodes: read the heads, fetch and load pending blocks, refresh derived tables.

The store tracks pending block ranges per dataset, the last of which is unbounded. A block is removed
from them in the same transaction that loads it, so blocks with missing responses are retried on
every run and no block is loaded twice.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill import datasets
from chainmill.datasets import Dataset
from chainmill.functions.literals import build_chain_filter, create_literal_df
from chainmill.operators import replies
from chainmill.operators.ordered import merge_block_ranges, to_single_block_ranges
from chainmill.plans import load
from chainmill.plans.parallel import run_concurrently
from chainmill.plans.refresh import refresh_derived
from chainmill.scratch import Saved
from chainmill.sources.chains import Chain, filter_reachable, with_heads
from chainmill.sources.nodes import Nodes
from chainmill.sources.rpc import NodeUnavailable
from chainmill.storage import catalog
from chainmill.storage.table import Store

log = logging.getLogger(__name__)

# Blocks to fetch and load per batch. Limits the work lost if a long sync is interrupted.
STEP_BLOCKS = 100_000

_UNBOUNDED_END_BLOCK = 2**62
_TRACKED_DATASETS_KEY = "tracked_datasets"


@dataclass(frozen=True)
class Synced:
    """A chain with the head its node reported, and the error message if the node later failed."""

    chain: Chain
    failure: str | None = None


def _get_required_methods(*requested_datasets: Dataset) -> list[replies.Method]:
    """Return the datasets' RPC methods, always including the block method for row timestamps."""
    methods = (
        method
        for dataset in requested_datasets
        for method in replies.EXTRACTORS[dataset].methods
    )
    return list(dict.fromkeys([replies.BLOCK, *methods]))


def _register_new_datasets(store: Store, chains: Sequence[Chain]) -> None:
    """Mark all blocks above the high-water mark as pending for datasets not yet tracked."""
    table = catalog.WAITING_BLOCKS
    with store.transaction() as txn:
        tracked_by_chain = store[table].marks(_TRACKED_DATASETS_KEY)
        new_ranges = []
        for chain in chains:
            tracked = tracked_by_chain.get(chain.name, [])
            for dataset in datasets.get_datasets(chain.datasets):
                [blocks] = load.next_block_range(
                    store, dataset, {chain.name: _UNBOUNDED_END_BLOCK}
                ).values()
                if dataset.name not in tracked:
                    txn.create(catalog.RAW[dataset], [chain.name])
                    new_ranges.append(
                        (chain.name, dataset.name, blocks.start, blocks.stop)
                    )
            txn.mark(
                table,
                _TRACKED_DATASETS_KEY,
                {chain.name: sorted({*tracked, *chain.datasets})},
            )
        if new_ranges:
            txn.append(table, create_literal_df(store.spark, table.columns, new_ranges))


def _get_pending_ranges(store: Store, chain: Chain, blocks: range) -> DataFrame:
    """Return the pending ranges of the chain's enabled datasets, clipped to ``blocks``."""
    return (
        store[catalog.WAITING_BLOCKS]
        .read()
        .filter(build_chain_filter([chain.name]))
        .filter(F.col("dataset").isin(*chain.datasets))
        .withColumn("first_block", F.greatest("first_block", F.lit(blocks.start)))
        .withColumn("last_block", F.least("last_block", F.lit(blocks.stop - 1)))
        .filter("first_block <= last_block")
    )


def _fetch_block_responses(
    nodes: Nodes, chain: Chain, batch: range, pending_df: DataFrame
) -> Saved:
    """Fetch responses for pending (dataset, block) pairs, calling each method once per block."""
    enabled_datasets = datasets.get_datasets(chain.datasets)
    methods_col = F.lit(None)
    for dataset in enabled_datasets:
        method_names = F.lit([method.name for method in _get_required_methods(dataset)])
        methods_col = F.when(F.col("dataset") == dataset.name, method_names).otherwise(
            methods_col
        )
    requests = pending_df.withColumn("rpc_method", F.explode(methods_col))
    methods = _get_required_methods(*enabled_datasets)
    try:
        return Saved(
            replies.answers(
                nodes.replies({chain.name: batch}, methods, requests), methods
            )
        )
    except (PySparkException, Py4JJavaError) as error:
        if NodeUnavailable.__name__ not in str(error):
            raise
        raise NodeUnavailable(
            f"the node stopped answering from block {batch.start}"
        ) from error


def _extract_rows(answered: DataFrame, loading: Dataset, dataset: Dataset) -> DataFrame:
    """Extract rows only for ``loading`` and its blocks, as nodes report no failed transactions."""
    if dataset in (loading, datasets.BLOCKS):
        return replies.EXTRACTORS[dataset].rows(answered)
    return create_literal_df(answered.sparkSession, dataset.columns, []).limit(0)


def _fetch_and_load(store: Store, nodes: Nodes, chain: Chain, batch: range) -> None:
    """Fetch a batch's pending blocks and, per dataset, load those with complete responses."""
    blocks = {chain.name: batch}
    join_keys = ["block_number", "chain"]
    table = catalog.WAITING_BLOCKS
    with store.transaction() as txn:
        pending_df = _get_pending_ranges(store, chain, batch).selectExpr(
            "chain",
            "dataset",
            "explode(sequence(first_block, last_block)) AS block_number",
        )
        responses = _fetch_block_responses(nodes, chain, batch, pending_df)

        def load_complete_blocks(dataset: Dataset) -> DataFrame:
            raw_table = catalog.RAW[dataset]
            complete_df = responses.rows.filter(
                replies.is_complete(_get_required_methods(dataset))
            )
            resolved_df = complete_df.join(
                pending_df.filter(pending_df.dataset == dataset.name),
                join_keys,
                "left_semi",
            )
            # A block may have been loaded from files since it was marked pending.
            new_df = resolved_df.join(
                store[raw_table].read(blocks), join_keys, "left_anti"
            )
            routed_df = load.route_rows(
                store, dataset, partial(_extract_rows, new_df, dataset), {}
            )
            txn.distribute([raw_table, *load.get_side_tables(dataset)], routed_df)
            store[raw_table].note_batch_ends(txn, {chain.name: batch.stop})
            return to_single_block_ranges(resolved_df, weight=-1).withColumn(
                "dataset", F.lit(dataset.name)
            )

        try:
            resolved_ranges = run_concurrently(
                store.spark, datasets.get_datasets(chain.datasets), load_complete_blocks
            )
            pending_ranges = (
                store[table].read().filter(build_chain_filter([chain.name]))
            )
            weighted_ranges = reduce(
                DataFrame.unionByName,
                resolved_ranges,
                pending_ranges.withColumn("weight", F.lit(1)),
            )
            txn.replace(
                table,
                merge_block_ranges(weighted_ranges, ["dataset", "chain"]),
                [chain.name],
            )
        finally:
            responses.discard()
    for dataset in datasets.get_datasets(chain.datasets):
        load.compact_raw(store, dataset)


def _sync_chain(store: Store, nodes: Nodes, chain: Chain, batch_size: int) -> Synced:
    batch_bounds = _get_pending_ranges(store, chain, range(chain.safe_end)).selectExpr(
        f"first_block DIV {batch_size}", f"last_block DIV {batch_size} + 1"
    )
    batch_ids = sorted(
        {
            batch_id
            for bounds in batch_bounds.distinct().collect()
            for batch_id in range(*bounds)
        }
    )
    try:
        for batch_id in batch_ids and nodes.worth_asking(
            chain.name, batch_ids, batch_size
        ):
            blocks = range(
                batch_id * batch_size, min((batch_id + 1) * batch_size, chain.safe_end)
            )
            _fetch_and_load(store, nodes, chain, blocks)
    except NodeUnavailable as error:
        log.warning("chain %s stays behind: %s", chain.name, error)
        return Synced(chain, str(error))
    return Synced(chain)


def sync(
    store: Store,
    chains: Iterable[Chain],
    nodes: Nodes,
    named_labels: DataFrame,
    families: Iterable[str] | None = None,
    step_blocks: int = STEP_BLOCKS,
) -> list[Synced]:
    """Sync the store up to each reachable node's head, minus the safety margin.

    A failed node is reported and retried on the next run, while the other chains continue.
    """
    reachable = filter_reachable(with_heads(chains, nodes.head))
    _register_new_datasets(store, reachable)
    results = run_concurrently(
        store.spark,
        reachable,
        lambda chain: _sync_chain(store, nodes, chain, step_blocks),
    )
    refresh_derived(store, reachable, nodes.call, named_labels, families)
    return results


def summarise_backlog(store: Store, chains: Iterable[Chain]) -> DataFrame:
    """Count pending keys and blocks below ``safe_end`` as ``waiting``, per chain and table."""
    safe_ends = [(chain.name, chain.safe_end) for chain in chains]
    pending_blocks = (
        store[catalog.WAITING_BLOCKS]
        .read()
        .join(
            create_literal_df(
                store.spark, {"chain": "string", "end": "bigint"}, safe_ends
            ),
            "chain",
        )
        .selectExpr(
            "chain",
            "dataset AS table_name",
            "greatest(least(last_block + 1, end) - first_block, 0) AS waiting",
        )
    )
    pending_keys = (
        store[table]
        .read()
        .selectExpr("chain", f"'{table.name}' AS table_name", "1L AS waiting")
        for table in catalog.WAITING_KEYS.values()
    )
    by_table = reduce(DataFrame.unionByName, pending_keys, pending_blocks).groupBy(
        "chain", "table_name"
    )
    return by_table.agg(F.sum("waiting").alias("waiting"))
