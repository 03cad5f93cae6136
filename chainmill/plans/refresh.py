"""Incremental refresh of the derived tables from the raw tables.

Each table has one source table and processes the source parts in its backlog. A new table's backlog
is the full history, so backfills, incremental updates and repairs share the same code path.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill import datasets
from chainmill.functions.dates import SECONDS_PER_DAY
from chainmill.functions.literals import build_chain_filter
from chainmill.operators import accounts, metadata, recipients
from chainmill.operators.metadata import ContractCaller
from chainmill.plans import decoding
from chainmill.plans.load import ExtractReader, incremental_ingest
from chainmill.plans.parallel import run_concurrently
from chainmill.scratch import saved
from chainmill.sources.chains import Chain, filter_reachable, get_wrapped_native_tokens
from chainmill.storage import catalog
from chainmill.storage.layout import TableSpec
from chainmill.storage.table import Store
from chainmill.storage.transaction import Transaction

# Metadata keys for a snapshot's input versions and the wrapped native token used in transfers.
_SNAPSHOT_INPUTS_KEY = "inputs"
WRAPPED_NATIVE_KEY = "wrapped_native"

# Initial number of blocks to scan when searching for the start of a time window.
INITIAL_LOOKBACK_BLOCKS = 100_000

_RAW_LOGS = catalog.RAW[datasets.LOGS]
_RAW_TRANSACTIONS = catalog.RAW[datasets.TRANSACTIONS]

TABLE_FAMILIES = {
    "token": (
        catalog.ERC20_TRANSFERS,
        catalog.ERC20_META,
        catalog.ERC20_BALANCES,
        catalog.ERC721_TRANSFERS,
        catalog.ERC721_META,
        catalog.ERC1155_TRANSFERS,
    ),
    "amm": (
        catalog.AMM_V2_SWAPS,
        catalog.AMM_V2_POOLS,
        catalog.AMM_V3_SWAPS,
        catalog.AMM_V3_POOLS,
        catalog.AMM_V3_STATS,
    ),
    "account": (catalog.ACTIVE_EOA_SUMMARY, catalog.HOT_CONTRACTS),
}

SOURCE_TABLES = {
    **dict.fromkeys(decoding.EVENT_TABLES, _RAW_LOGS),
    catalog.ERC20_META: catalog.ERC20_TRANSFERS,
    catalog.ERC20_BALANCES: catalog.ERC20_TRANSFERS,
    catalog.ERC721_META: catalog.ERC721_TRANSFERS,
    catalog.AMM_V3_POOLS: catalog.AMM_V3_SWAPS,
    catalog.AMM_V3_STATS: catalog.AMM_V3_SWAPS,
    catalog.ACTIVE_EOA_SUMMARY: _RAW_TRANSACTIONS,
}

DIMENSIONS = {
    catalog.ERC20_META: metadata.ERC20_META,
    catalog.ERC721_META: metadata.ERC721_META,
    catalog.AMM_V3_POOLS: metadata.V3_POOL_TOKENS,
}


def load_new_dimension_keys(
    txn: Transaction,
    events_by_table: Mapping[TableSpec, DataFrame],
    chains: Sequence[str],
    call: ContractCaller,
) -> None:
    """Insert new contracts from the events into each dimension table, fetching each one once.

    A contract with any missing call response is queued for retry on the next run instead.
    """
    store, lookups = txn.store, {}
    for table, events_df in events_by_table.items():
        pending_table = catalog.WAITING_KEYS[table]
        pending_df = store[pending_table].read().filter(build_chain_filter(chains))
        keys_df = (
            events_df.select(pending_df.columns).unionByName(pending_df).distinct()
        )
        new_keys_df = keys_df.join(store[table].read(), pending_df.columns, "left_anti")
        lookups[table.name] = new_keys_df, DIMENSIONS[table]
        txn.clear(pending_table, chains)
    layer = f"IF(answered, '{catalog.DERIVED_LAYER}', '{catalog.WAITING_LAYER}')"
    destination = F.expr(f"{layer} || '.' || dimension")
    fetched_df = metadata.fetch_dimensions(lookups, call).withColumn(
        "destination", destination
    )
    txn.distribute(
        [*events_by_table, *(catalog.WAITING_KEYS[table] for table in events_by_table)],
        fetched_df,
    )


def refresh_snapshot(
    store: Store,
    transactions: DataFrame,
    erc20_meta: DataFrame,
    names: DataFrame,
    days: int = recipients.WINDOW_DAYS,
    as_of: datetime | None = None,
    chains: Iterable[str] | None = None,
) -> TableSpec:
    """Overwrite the hot contracts snapshot for one window length and return its table spec."""
    table = catalog.hot_contracts(days)
    recent_df = recipients.filter_recent_days(transactions, days, as_of)
    store[table].replace(recipients.hot_contracts(recent_df, erc20_meta, names), chains)
    return table


def _consume_backlog(
    txn: Transaction, table: TableSpec, chains: Sequence[str]
) -> DataFrame:
    """Return a table's unprocessed source rows and mark them as consumed in the transaction."""
    backlog = txn.store[table].backlog(chains)
    txn.create(table, chains, SOURCE_TABLES[table])
    txn.consume(table, backlog)
    return txn.store[SOURCE_TABLES[table]].read_parts(backlog)


def _decode_new_logs(
    store: Store, tables: Sequence[TableSpec], chains: Sequence[Chain]
) -> None:
    """Decode new logs into event tables. Tables with the same backlog share one scan and write."""
    chain_names = [chain.name for chain in chains]
    tables_by_backlog = {}
    for table in tables:
        if backlog := store[table].backlog(chain_names):
            tables_by_backlog.setdefault(backlog, []).append(table)
    for group in tables_by_backlog.values():
        with store.transaction() as txn:
            logs, *_ = [_consume_backlog(txn, table, chain_names) for table in group]
            txn.distribute(
                group,
                decoding.decode_event_rows(
                    logs, group, get_wrapped_native_tokens(chains)
                ),
            )


def _refresh_dimensions(
    store: Store,
    tables: Sequence[TableSpec],
    chains: Sequence[str],
    call: ContractCaller,
) -> None:
    def needs_refresh(table: TableSpec) -> bool:
        pending_parts = store[catalog.WAITING_KEYS[table]].parts()
        return bool(store[table].backlog(chains) or pending_parts.keys() & set(chains))

    with store.transaction() as txn:
        if events_by_table := {
            t: _consume_backlog(txn, t, chains) for t in tables if needs_refresh(t)
        }:
            load_new_dimension_keys(txn, events_by_table, chains, call)


def _refresh_aggregate(store: Store, table: TableSpec, chains: Sequence[str]) -> None:
    if not store[table].backlog(chains):
        return
    with store.transaction() as txn:
        new_rows = _consume_backlog(txn, table, chains)
        if table is not catalog.ACTIVE_EOA_SUMMARY:
            txn.append(table, table.rollup.partial(new_rows))
            return
        existing_pairs = store[catalog.SENDER_RECIPIENTS].read()
        with saved(accounts.aggregate_sender_pairs(new_rows, existing_pairs)) as pairs:
            txn.append(catalog.SENDER_RECIPIENTS, pairs.filter("is_new"))
            txn.append(table, accounts.aggregate_sender_state(pairs))


def _read_recent_transactions(
    store: Store, chains: Sequence[str], days: int
) -> DataFrame:
    """Read at least the last ``days`` days of raw transactions, avoiding a full table scan."""
    table = store[_RAW_TRANSACTIONS]
    end_blocks = {
        chain: end for chain, end in table.next_blocks().items() if chain in chains
    }
    blocks, chains_to_extend, lookback = {}, list(end_blocks), INITIAL_LOOKBACK_BLOCKS
    while chains_to_extend:
        blocks |= {
            chain: range(max(0, end_blocks[chain] - lookback), end_blocks[chain])
            for chain in chains_to_extend
        }
        time_spans = (
            table.read(
                {
                    chain: blocks[chain]
                    for chain in chains_to_extend
                    if blocks[chain].start
                }
            )
            .groupBy("chain")
            .agg(F.expr("unix_seconds(max(timestamp)) - unix_seconds(min(timestamp))"))
        )
        chains_to_extend = [
            chain
            for chain, seconds in time_spans.collect()
            if seconds <= days * SECONDS_PER_DAY
        ]
        lookback *= 8
    return table.read(blocks)


def _refresh_snapshots(store: Store, chains: Sequence[str], names: DataFrame) -> None:
    """Rebuild each window's snapshot for chains whose transactions, tokens or labels changed."""
    checksum_df = names.agg(
        F.expr("string(sum(CAST(xxhash64(to_json(struct(*))) AS DECIMAL(28, 0))))")
    )
    sources = [
        store[table].entries() for table in (_RAW_TRANSACTIONS, catalog.ERC20_META)
    ]
    [labels_checksum] = checksum_df.first()
    input_versions = {
        chain: [
            labels_checksum,
            *(entries[chain].version if chain in entries else 0 for entries in sources),
        ]
        for chain in chains
    }
    for days in catalog.parse_snapshot_windows(store.table_keys()):
        table = catalog.hot_contracts(days)
        stored_versions = store[table].marks(_SNAPSHOT_INPUTS_KEY)
        if stale := {
            chain: current
            for chain, current in input_versions.items()
            if stored_versions.get(chain) != current
        }:
            transactions = _read_recent_transactions(store, list(stale), days)
            erc20_meta = store[catalog.ERC20_META].read()
            refresh_snapshot(store, transactions, erc20_meta, names, days, chains=stale)
            with store.transaction() as txn:
                txn.mark(table, _SNAPSHOT_INPUTS_KEY, stale)


def refresh_derived(
    store: Store,
    chains: Sequence[Chain],
    call: ContractCaller,
    names: DataFrame,
    families: Iterable[str] | None = None,
) -> None:
    """Refresh the given table families (default: all). ``names`` holds labels with entity names.

    The account family includes the hot contracts snapshot for every window length in the store.
    """
    families = set(families or TABLE_FAMILIES)
    if unknown := families.difference(TABLE_FAMILIES):
        raise ValueError(
            f"unknown family {sorted(unknown)}; choose from {[*TABLE_FAMILIES]}"
        )
    tables = [
        table
        for family in TABLE_FAMILIES
        if family in families
        for table in TABLE_FAMILIES[family]
    ]
    chain_names = [chain.name for chain in chains]
    with store.transaction() as txn:
        for table in tables:
            txn.create(table, chain_names, SOURCE_TABLES.get(table))
        if catalog.ERC20_TRANSFERS in tables:
            wrapped_tokens = {
                chain: token.hex()
                for chain, token in get_wrapped_native_tokens(chains).items()
            }
            txn.mark(catalog.ERC20_TRANSFERS, WRAPPED_NATIVE_KEY, wrapped_tokens)

    _decode_new_logs(
        store, [table for table in tables if table in decoding.EVENT_TABLES], chains
    )
    dimensions = [table for table in tables if table in DIMENSIONS]
    jobs = [partial(_refresh_dimensions, store, dimensions, chain_names, call)]
    jobs += [
        partial(_refresh_aggregate, store, t, chain_names) for t in tables if t.rollup
    ]
    run_concurrently(store.spark, jobs, lambda job: job())
    for table in (*tables, catalog.SENDER_RECIPIENTS):
        store[table].compact(catalog.MAX_PARTS)
    if catalog.HOT_CONTRACTS in tables:
        _refresh_snapshots(store, chain_names, names)


def refresh_chains(
    store: Store,
    chains: Iterable[Chain],
    read_extract: ExtractReader,
    call: ContractCaller,
    names: DataFrame,
    families: Iterable[str] | None = None,
) -> None:
    """Ingest new blocks for every reachable chain, then refresh its derived tables."""
    chains = filter_reachable(chains)
    incremental_ingest(store, chains, read_extract)
    refresh_derived(store, chains, call, names, families)
