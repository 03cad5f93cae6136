"""Extract file schemas for the five chain datasets.

In extracts, ``timestamp`` is in epoch seconds and native amounts are strings in ``value_string``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from chainmill.columns import ADDRESS, HASH, WEI


@dataclass(frozen=True, eq=False)
class Dataset:
    """A dataset schema with its on-chain sort key (``order``) and nullable columns (``optional``)."""

    name: str
    columns: Mapping[str, str]
    order: tuple[str, ...]
    optional: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]


BLOCKS = Dataset(
    "blocks",
    {
        "chain": "string",
        "block_number": "bigint",
        "timestamp": "bigint",
        "block_hash": HASH,
        "author": ADDRESS,
        "gas_used": "bigint",
        "base_fee_per_gas": WEI,
        "extra_data": "binary",
    },
    order=("block_number",),
    optional=("base_fee_per_gas",),
)

TRANSACTIONS = Dataset(
    "transactions",
    {
        "chain": "string",
        "block_number": "bigint",
        "timestamp": "bigint",
        "transaction_hash": HASH,
        "transaction_index": "bigint",
        "nonce": "bigint",
        "from_address": ADDRESS,
        "to_address": ADDRESS,
        "contract_address": ADDRESS,
        "value_string": "string",
        "input": "binary",
        "gas_limit": "bigint",
        "gas_used": "bigint",
        "gas_price": WEI,
        "transaction_type": "bigint",
        "max_priority_fee_per_gas": WEI,
        "max_fee_per_gas": WEI,
        "success": "boolean",
        "n_input_bytes": "bigint",
        "n_input_zero_bytes": "bigint",
        "n_input_nonzero_bytes": "bigint",
    },
    order=("block_number", "transaction_index"),
    optional=(
        "to_address",
        "contract_address",
        "gas_price",
        "max_priority_fee_per_gas",
        "max_fee_per_gas",
    ),
)

LOGS = Dataset(
    "logs",
    {
        "chain": "string",
        "block_number": "bigint",
        "timestamp": "bigint",
        "transaction_hash": HASH,
        "transaction_index": "bigint",
        "log_index": "bigint",
        "address": ADDRESS,
        "topic0": HASH,
        "topic1": HASH,
        "topic2": HASH,
        "topic3": HASH,
        "data": "binary",
    },
    order=("block_number", "log_index"),
    optional=("topic0", "topic1", "topic2", "topic3"),
)

NATIVE_TRANSFERS = Dataset(
    "native_transfers",
    {
        "chain": "string",
        "block_number": "bigint",
        "transaction_hash": HASH,
        "transaction_index": "bigint",
        "transfer_index": "bigint",
        "from_address": ADDRESS,
        "to_address": ADDRESS,
        "value_string": "string",
    },
    order=("block_number", "transfer_index"),
    optional=("transaction_hash", "transaction_index"),
)

CONTRACTS = Dataset(
    "contracts",
    {
        "chain": "string",
        "block_number": "bigint",
        "transaction_hash": HASH,
        "create_index": "bigint",
        "contract_address": ADDRESS,
        "deployer": ADDRESS,
        "factory": ADDRESS,
        "init_code": "binary",
        "code": "binary",
        "init_code_hash": HASH,
        "n_init_code_bytes": "bigint",
        "n_code_bytes": "bigint",
        "code_hash": HASH,
    },
    order=("block_number", "create_index"),
)

DATASETS = (BLOCKS, TRANSACTIONS, LOGS, NATIVE_TRANSFERS, CONTRACTS)

# Trace rows inherit their block's timestamp and are invalid if their transaction failed.
TRACE_DATASETS = (NATIVE_TRANSFERS, CONTRACTS)


def get_datasets(names: Iterable[str]) -> list[Dataset]:
    """Return the named datasets in load order, with blocks first."""
    requested_names = set(names)
    valid_names = [dataset.name for dataset in DATASETS]
    if unknown_names := requested_names.difference(valid_names):
        raise ValueError(
            f"unknown dataset {sorted(unknown_names)}; choose from {valid_names}"
        )
    return [dataset for dataset in DATASETS if dataset.name in requested_names]
