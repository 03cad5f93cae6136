"""Builders for test input rows and folders. All addresses, hashes and amounts are synthetic."""

from __future__ import annotations

import hashlib
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# The topic0 of each event: the Keccak-256 hash of its signature.
TRANSFER = bytes.fromhex(
    "ddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
)
APPROVAL = bytes.fromhex(
    "8c5be1e5ebec7d5bd14f71427d1e84f3dd0314c0f7b2291e5b200ac8c7c3b925"
)
DEPOSIT = bytes.fromhex(
    "e1fffcc4923d04b559f4d29a8bfc6cda04eb5b0d3c460751c2402c5c5cc9109c"
)
WITHDRAWAL = bytes.fromhex(
    "7fcf532c15f0a6db0bd6d0e038bea71d30d808c7d98cb3bf7268a95bf5081b65"
)
TRANSFER_SINGLE = bytes.fromhex(
    "c3d58168c5ae7397731d063d5bbf3d657854427343f4c083240f7aacaa2d0f62"
)
TRANSFER_BATCH = bytes.fromhex(
    "4a39dc06d4c0dbc64b70af90fd698a233a518aa5d07e595d983b8c0526c8f7fb"
)
PAIR_CREATED = bytes.fromhex(
    "0d3648bd0f6ba80134a33ba9275ac585d9d315f0ad8355cddefde31afa28d0e9"
)
V2_SWAP = bytes.fromhex(
    "d78ad95fa46c994b6551d0da85fc275fe613ce37657fb8d5e3d130840159d822"
)
SYNC = bytes.fromhex("1c411e9a96e071241c2f21f7726b17ae89e3cab4c78be50e062b03a9fffbbad1")
POOL_CREATED = bytes.fromhex(
    "783cca1c0412dd0d695e784568c96da2e9c22ff989357a2e8b1d9b2b4e6b7118"
)
V3_SWAP = bytes.fromhex(
    "c42079f94a6350d7e6235f29174924f928cc2ac818eb64fed8004e115fbcca67"
)

# The 4-byte function selector of each getter.
SELECTORS = {
    "name": bytes.fromhex("06fdde03"),
    "symbol": bytes.fromhex("95d89b41"),
    "decimals": bytes.fromhex("313ce567"),
    "token0": bytes.fromhex("0dfe1681"),
    "token1": bytes.fromhex("d21220a7"),
}

CHAIN = "alpha"
BASE_TIMESTAMP = 1_704_672_000
SECONDS_PER_DAY = 86_400

_ARROW_TYPES = {
    "text": pa.string(),
    "bytes": pa.binary(),
    "long": pa.int64(),
    "int": pa.int32(),
    "wei": pa.decimal128(20, 0),
    "flag": pa.bool_(),
    "texts": pa.list_(pa.string()),
}
_BLOCK_KEY_COLUMNS = "chain:text block_number:long"
_COLUMNS = {
    "chains": """chain:text datasets:texts safe_block_margin:long wrapped_native:bytes
        head_block:long earlier_end:long""",
    "evm_blocks": f"""{_BLOCK_KEY_COLUMNS} timestamp:long block_hash:bytes author:bytes gas_used:long
        base_fee_per_gas:wei extra_data:bytes""",
    "evm_transactions": f"""{_BLOCK_KEY_COLUMNS} timestamp:long transaction_hash:bytes transaction_index:long
        nonce:long from_address:bytes to_address:bytes contract_address:bytes value_string:text
        input:bytes gas_limit:long gas_used:long gas_price:wei transaction_type:long
        max_priority_fee_per_gas:wei max_fee_per_gas:wei success:flag n_input_bytes:long
        n_input_zero_bytes:long n_input_nonzero_bytes:long""",
    "evm_logs": f"""{_BLOCK_KEY_COLUMNS} timestamp:long transaction_hash:bytes transaction_index:long
        log_index:long address:bytes topic0:bytes topic1:bytes topic2:bytes topic3:bytes
        data:bytes""",
    "evm_native_transfers": f"""{_BLOCK_KEY_COLUMNS} transaction_hash:bytes transaction_index:long
        transfer_index:long from_address:bytes to_address:bytes value_string:text""",
    "evm_contracts": f"""{_BLOCK_KEY_COLUMNS} transaction_hash:bytes create_index:long contract_address:bytes
        deployer:bytes factory:bytes init_code:bytes code:bytes init_code_hash:bytes
        n_init_code_bytes:long n_code_bytes:long code_hash:bytes""",
    "node_replies": f"{_BLOCK_KEY_COLUMNS} rpc_method:text attempt:int body:text",
    "trace_replies": f"{_BLOCK_KEY_COLUMNS} rpc_method:text attempt:int body:text",
    "node_heads": "chain:text poll:int head_block:long",
    "node_calls": "chain:text contract:bytes selector:bytes attempt:int outcome:text result:bytes",
    "repair_ranges": "chain:text first_block:long last_block:long missed:texts",
    "call_results": "chain:text contract:bytes selector:bytes result:bytes",
    "address_labels": "address:bytes label:text entity_id:long category:text",
    "entities": "entity_id:long entity_name:text",
}
SCHEMAS = {
    table: pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in (c.split(":") for c in columns.split())
    )
    for table, columns in _COLUMNS.items()
}


def add_files(folder: Path, **tables: list[dict] | pa.Table) -> str:
    """Append a new Parquet file to each given table in the folder."""
    for name, rows in tables.items():
        table = (
            rows
            if isinstance(rows, pa.Table)
            else pa.Table.from_pylist(rows, SCHEMAS[name])
        )
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table, folder / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet"
        )
    return str(folder)


def create_input_folder(folder: Path, **tables: list[dict] | pa.Table) -> str:
    """Create all input tables. Omitted tables are empty, except `chains` (one default chain)."""
    return add_files(
        folder, **{**dict.fromkeys(SCHEMAS, []), "chains": [chain()], **tables}
    )


def address(number: int) -> bytes:
    return number.to_bytes(20)


def words(*values: int | bytes) -> bytes:
    return b"".join(
        (
            value.rjust(32, b"\0")
            if isinstance(value, bytes)
            else (value % 2**256).to_bytes(32)
        )
        for value in values
    )


def abi_encode_string(text: bytes) -> bytes:
    return words(32, len(text)) + text + bytes(-len(text) % 32)


def digest(*parts) -> bytes:
    return hashlib.sha256(repr(parts).encode()).digest()


def chain(name: str = CHAIN, **overrides) -> dict:
    settings = {
        "chain": name,
        "datasets": ["blocks", "transactions", "logs"],
        "safe_block_margin": 100,
        "head_block": 1000,
        "earlier_end": 0,
    }
    return settings | overrides


def _block_fields(number: int) -> dict:
    return {
        "chain": CHAIN,
        "block_number": number,
        "timestamp": BASE_TIMESTAMP + 12 * number,
    }


def _transaction_fields(number: int, index: int) -> dict:
    return _block_fields(number) | {
        "transaction_hash": digest(number, index),
        "transaction_index": index,
    }


def block(number: int, **overrides) -> dict:
    row = {
        "block_hash": digest(number),
        "author": address(9),
        "gas_used": 0,
        "extra_data": b"",
    }
    return _block_fields(number) | row | overrides


def transaction(number: int, index: int = 0, **overrides) -> dict:
    data = overrides.get("input", b"")
    row = {
        "nonce": 0,
        "from_address": address(1),
        "to_address": address(2),
        "value_string": "1",
        "input": data,
        "gas_limit": 90_000,
        "gas_used": 21_000,
        "gas_price": 7,
        "transaction_type": 0,
        "success": True,
        "n_input_bytes": len(data),
        "n_input_zero_bytes": data.count(0),
        "n_input_nonzero_bytes": len(data) - data.count(0),
    }
    return _transaction_fields(number, index) | row | overrides


def log(
    number: int,
    index: int,
    emitter: bytes,
    topics: list,
    data: bytes = b"",
    **overrides,
) -> dict:
    row = {
        f"topic{i}": words(topic) for i, topic in enumerate(topics) if topic is not None
    }
    row |= {"log_index": index, "address": emitter, "data": data}
    return _transaction_fields(number, 0) | row | overrides


def token_transfer(
    number: int, sender: int, recipient: int, value: int, **overrides
) -> dict:
    return log(
        number,
        0,
        address(100),
        [TRANSFER, sender, recipient],
        words(value),
        **overrides,
    )


def native_transfer(number: int, index: int = 0, **overrides) -> dict:
    row = {"from_address": address(1), "to_address": address(2), "value_string": "5"}
    return (
        _transaction_fields(number, index) | row | {"transfer_index": index} | overrides
    )


def creation(
    number: int, index: int, created_address: bytes, factory: bytes, **overrides
) -> dict:
    code = overrides.get("code", b"")
    row = {
        "create_index": index,
        "contract_address": created_address,
        "deployer": address(1),
        "factory": factory,
        "init_code": b"\x60" + code,
        "code": code,
        "init_code_hash": digest("init", code),
        "n_init_code_bytes": len(code) + 1,
        "n_code_bytes": len(code),
        "code_hash": digest(code),
    }
    return _transaction_fields(number, index) | row | overrides


def call_result(
    contract: bytes, getter: str, result: bytes | None, chain: str = CHAIN
) -> dict:
    return {
        "chain": chain,
        "contract": contract,
        "selector": SELECTORS[getter],
        "result": result,
    }
