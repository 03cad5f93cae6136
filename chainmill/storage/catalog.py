"""Table catalog: the schema, sort order and partial aggregate merge logic of every table."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Mapping
from dataclasses import replace

from chainmill import datasets
from chainmill.columns import ADDRESS, I256, U256
from chainmill.datasets import Dataset
from chainmill.operators import (
    accounts,
    balances,
    metadata,
    nfts,
    pools,
    recipients,
    standards,
)
from chainmill.operators.events import POSITION_COLUMNS, Event
from chainmill.operators.ingest import Outcome
from chainmill.operators.metadata import Dimension
from chainmill.operators.rollup import Rollup
from chainmill.storage.layout import TableSpec

RAW_LAYER = Outcome.RAW.value
DERIVED_LAYER = "derived"
FINISHED_LAYER = "finished"
STATE_LAYER = "state"
WAITING_LAYER = Outcome.WAITING.value

# Jobs compact a chain's table when it has more parts than this.
MAX_PARTS = 16

# Maximum blocks per file, for tables with many and few rows per block respectively.
BUCKET_BLOCKS = 10_000
LARGE_BUCKET_BLOCKS = 1_000_000


def _raw_table(dataset: Dataset) -> TableSpec:
    """Build a raw table spec from the extract's columns, with a timestamp and a numeric amount."""
    columns = {"chain": "string", "block_number": "bigint", "timestamp": "timestamp"}
    for name, dtype in dataset.columns.items():
        if name == "value_string":
            columns["value"] = U256
        else:
            columns.setdefault(name, dtype)
    bucket_size = LARGE_BUCKET_BLOCKS if dataset is datasets.BLOCKS else BUCKET_BLOCKS
    return TableSpec(
        dataset.name, RAW_LAYER, columns, dataset.order, stretch_blocks=bucket_size
    )


def _side_table(dataset: Dataset, outcome: Outcome) -> TableSpec:
    """Build a side output spec from the raw schema, preserving invalid amounts as strings."""
    extra_columns = (
        {"value_string": "string"} if "value_string" in dataset.columns else {}
    )
    return replace(
        RAW[dataset],
        layer=outcome.value,
        columns={**RAW[dataset].columns, **extra_columns},
    )


def _event_table(name: str, event: Event, key: str) -> TableSpec:
    sort_keys = (key, "timestamp", "block_number", "log_index")
    return TableSpec(name, DERIVED_LAYER, event.columns, sort_keys, by_month=True)


def _dimension_table(name: str, dimension: Dimension) -> TableSpec:
    keys = (dimension.key,)
    return TableSpec(
        name, DERIVED_LAYER, dimension.columns, keys, shuffle_increments=False
    )


def _aggregate_table(
    name: str, rollup: Rollup, keys: Mapping[str, str], state: Mapping[str, str]
) -> TableSpec:
    """Build an aggregate table spec.

    Partial aggregates are already partitioned by key, so they are written without another shuffle.
    """
    columns = {"chain": "string", **keys, **state}
    return TableSpec(
        name,
        DERIVED_LAYER,
        columns,
        tuple(keys),
        shuffle_increments=False,
        rollup=rollup,
    )


RAW = {dataset: _raw_table(dataset) for dataset in datasets.DATASETS}

# Side outputs for rows excluded from the raw tables: invalid amounts, failed transactions, and
# streamed rows whose block has not arrived yet.
QUARANTINE = {
    dataset: _side_table(dataset, Outcome.QUARANTINE)
    for dataset in (datasets.TRANSACTIONS, datasets.NATIVE_TRANSFERS)
}
FAILED_TRANSACTIONS = _side_table(datasets.TRANSACTIONS, Outcome.FAILED)
WAITING = {
    dataset: _side_table(dataset, Outcome.WAITING)
    for dataset in datasets.TRACE_DATASETS
}

ERC20_TRANSFERS = _event_table("erc20_transfers", standards.ERC20_TRANSFER, "contract")
ERC721_TRANSFERS = _event_table(
    "erc721_transfers", standards.ERC721_TRANSFER, "contract"
)
ERC1155_TRANSFERS = _event_table(
    "erc1155_transfers", standards.ERC1155_TRANSFER, "contract"
)
AMM_V2_POOLS = _event_table("amm_v2_pools", standards.V2_PAIR_CREATED, "pool")
AMM_V2_SWAPS = _event_table("amm_v2_swaps", standards.V2_SWAP, "pool")
AMM_V3_SWAPS = _event_table("amm_v3_swaps", standards.V3_SWAP, "pool")

ERC20_META = _dimension_table("erc20_meta", metadata.ERC20_META)
ERC721_META = _dimension_table("erc721_meta", metadata.ERC721_META)
AMM_V3_POOLS = _dimension_table("amm_v3_pools", metadata.V3_POOL_TOKENS)

# Keys of each dimension table that still have pending contract calls.
WAITING_KEYS = {
    table: replace(
        table,
        layer=WAITING_LAYER,
        columns={"chain": "string", table.cluster_by[0]: ADDRESS},
    )
    for table in (ERC20_META, ERC721_META, AMM_V3_POOLS)
}

ERC20_BALANCES = _aggregate_table(
    "erc20_balances",
    balances.erc20_balances,
    keys={"contract": ADDRESS, "address": ADDRESS},
    state={"partial_rows": "bigint", "balance": I256},
)
ERC721_OWNERS = _aggregate_table(
    "erc721_owners",
    nfts.current_owners,
    keys={"contract": ADDRESS, "token_id": U256},
    state={"owner": ADDRESS, "block_number": "bigint", "log_index": "bigint"},
)
AMM_V3_STATS = _aggregate_table(
    "amm_v3_stats",
    pools.v3_stats,
    keys={"pool": ADDRESS, "date": "date"},
    state={"swap_count": "bigint", "volume0": U256, "volume1": U256},
)

# The exact account summary relies on a state table of sender-recipient pairs. The sketch-based
# variant needs no such table and approximates the distinct recipient count.
ACTIVE_EOA_SUMMARY = _aggregate_table(
    "active_eoa_summary",
    accounts.exact_eoa_summary,
    keys={"eoa": ADDRESS},
    state={"new_recipients": "bigint", **accounts.STATE_COLUMNS},
)
SENDER_RECIPIENTS = TableSpec(
    "sender_recipients",
    STATE_LAYER,
    {"chain": "string", "eoa": ADDRESS, "recipient": ADDRESS},
    ("eoa", "recipient"),
    shuffle_increments=False,
)
ACTIVE_EOA_SKETCHES = _aggregate_table(
    "active_eoa_sketches",
    accounts.sketched_eoa_summary,
    keys={"eoa": ADDRESS},
    state={"recipients": "binary", **accounts.STATE_COLUMNS},
)

DAILY_SENDER_SKETCHES = TableSpec(
    "daily_sender_sketches",
    DERIVED_LAYER,
    {"chain": "string", "date": "date", "senders": "binary"},
    ("date",),
)

# Block timestamps kept as streaming state for chains without a raw blocks table.
BLOCK_TIMES = TableSpec(
    "block_times",
    STATE_LAYER,
    {"chain": "string", "block_number": "bigint", "timestamp": "timestamp"},
    ("block_number",),
    stretch_blocks=LARGE_BUCKET_BLOCKS,
)

# Inclusive block ranges of each dataset that are still awaiting a reply from the chain's node.
WAITING_BLOCKS = TableSpec(
    "block_ranges",
    WAITING_LAYER,
    {
        "chain": "string",
        "dataset": "string",
        "first_block": "bigint",
        "last_block": "bigint",
    },
    ("dataset", "first_block"),
)

DEX_TRADES = TableSpec(
    "dex_trades",
    DERIVED_LAYER,
    {
        "chain": "string",
        **POSITION_COLUMNS,
        "version": "int",
        "pool": ADDRESS,
        "trader": ADDRESS,
        "zero_for_one": "boolean",
        "token_in": ADDRESS,
        "token_out": ADDRESS,
        "amount_in": U256,
        "amount_out": U256,
    },
    ("pool", "block_number", "log_index"),
    by_month=True,
)
ERC20_TOP_HOLDERS = TableSpec(
    "erc20_top_holders",
    DERIVED_LAYER,
    {
        "chain": "string",
        "contract": ADDRESS,
        "holder_rank": "int",
        "address": ADDRESS,
        "balance": U256,
        "share": "double",
    },
    ("contract", "holder_rank"),
)


@functools.cache
def hot_contracts(days: int) -> TableSpec:
    """Return the spec for a snapshot of the top recipients, with one table per window length."""
    columns = {
        "chain": "string",
        "address": ADDRESS,
        "entity": "string",
        "label": "string",
        "deployment_timestamp": "timestamp",
        "transaction_count": "bigint",
        "unique_senders_count": "bigint",
        "is_erc20": "boolean",
        "erc20_name": "string",
    }
    sort_keys = ("unique_senders_count", "transaction_count")
    return TableSpec(f"hot_contracts_{days}d", DERIVED_LAYER, columns, sort_keys)


HOT_CONTRACTS = hot_contracts(recipients.WINDOW_DAYS)

TABLES = {
    table.key: table
    for table in (
        *RAW.values(),
        *QUARANTINE.values(),
        FAILED_TRANSACTIONS,
        *WAITING.values(),
        *WAITING_KEYS.values(),
        WAITING_BLOCKS,
        ERC20_TRANSFERS,
        ERC20_META,
        ERC20_BALANCES,
        ERC721_TRANSFERS,
        ERC721_META,
        ERC721_OWNERS,
        ERC1155_TRANSFERS,
        AMM_V2_POOLS,
        AMM_V2_SWAPS,
        AMM_V3_POOLS,
        AMM_V3_SWAPS,
        AMM_V3_STATS,
        ACTIVE_EOA_SUMMARY,
        ACTIVE_EOA_SKETCHES,
        SENDER_RECIPIENTS,
        HOT_CONTRACTS,
        DAILY_SENDER_SKETCHES,
        BLOCK_TIMES,
        DEX_TRADES,
        ERC20_TOP_HOLDERS,
    )
}


def parse_snapshot_windows(keys: Iterable[str]) -> list[int]:
    """Parse the window lengths of any hot-contract snapshots from ``<layer>.<name>`` keys."""
    matches = (
        re.fullmatch(rf"{DERIVED_LAYER}\.hot_contracts_(\d+)d", key) for key in keys
    )
    return [int(match[1]) for match in matches if match]


def get_table_spec(key: str) -> TableSpec:
    """Look up a table spec by its ``<layer>.<name>`` key."""
    if windows := parse_snapshot_windows([key]):
        return hot_contracts(*windows)
    if key not in TABLES:
        raise ValueError(f"unknown table {key}; choose from {sorted(TABLES)}")
    return TABLES[key]
