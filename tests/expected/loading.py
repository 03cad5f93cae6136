"""Expected results for extraction, ingestion and store-wide refreshes."""

import hashlib
import json
from decimal import Decimal
from itertools import pairwise

from chainmill.storage.views import database_name
from tests.expected import accounts, events, exchanges, tokens
from tests.expected.world import ZERO_ADDRESS, Row, fields, with_fields
from tests.made_up import SCHEMAS, SELECTORS

DERIVED_TABLES = {
    "erc20_transfers": ("token", events.erc20_transfers),
    "erc20_meta": ("token", events.erc20_meta),
    "erc20_balances": ("token", tokens.erc20_balances),
    "erc721_transfers": ("token", events.erc721_transfers),
    "erc721_meta": ("token", events.erc721_meta),
    "erc1155_transfers": ("token", events.erc1155_transfers),
    "amm_v2_swaps": ("amm", events.amm_v2_swaps),
    "amm_v2_pools": ("amm", events.amm_v2_pools),
    "amm_v3_swaps": ("amm", events.amm_v3_swaps),
    "amm_v3_pools": ("amm", events.amm_v3_pools),
    "amm_v3_stats": ("amm", exchanges.amm_v3_stats),
    "active_eoa_summary": ("account", accounts.active_eoa_summary),
    "hot_contracts_7d": ("account", accounts.hot_contracts),
}


def ingest_blocks(world):
    for row in world.raw["blocks"]:
        header = fields(row, "chain block_number timestamp block_hash author gas_used")
        yield *header, row.base_fee_per_gas or 0, row.extra_data


def ingest_transactions(world):
    columns = """chain block_number timestamp transaction_hash transaction_index nonce from_address
        to_address contract_address value input gas_limit gas_used gas_price transaction_type
        max_priority_fee_per_gas max_fee_per_gas success
        n_input_bytes n_input_zero_bytes n_input_nonzero_bytes"""
    for row in world.raw["transactions"]:
        yield fields(
            with_fields(row, value=str(row.value), gas_price=row.gas_price or 0),
            columns,
        )


def ingest_logs(world):
    columns = """chain block_number timestamp transaction_hash transaction_index log_index address
        topic0 topic1 topic2 topic3 data"""
    return [fields(row, columns) for row in world.raw["logs"]]


def ingest_native_transfers(world):
    columns = """chain block_number timestamp transaction_hash transaction_index transfer_index
        from_address to_address"""
    return [
        (*fields(row, columns), str(row.value)) for row in world.raw["native_transfers"]
    ]


stream_native_transfers = ingest_native_transfers


def ingest_contracts(world):
    columns = """chain block_number timestamp transaction_hash create_index contract_address deployer
        factory init_code code init_code_hash n_init_code_bytes n_code_bytes code_hash"""
    return [fields(row, columns) for row in world.raw["contracts"]]


def _rows_before_block(world, dataset, chain, end):
    return [
        row
        for row in world.raw[dataset]
        if row.chain == chain and row.block_number < end
    ]


def incremental_ingest(world):
    for chain, settings in world.chains.items():
        end_blocks = settings.earlier_end, world.safe_end(chain), world.safe_end(chain)
        for dataset in settings.datasets if settings.head_block else []:
            stored_blocks = []
            for run, end in enumerate(end_blocks, start=1):
                start = max(stored_blocks, default=-1) + 1
                available_blocks = (
                    row.block_number
                    for row in _rows_before_block(world, dataset, chain, end)
                )
                new_blocks = [block for block in available_blocks if block >= start]
                stored_blocks += new_blocks
                yield chain, dataset, run, start, end, len(new_blocks), len(
                    stored_blocks
                )


def get_loaded_data(world, chain):
    """Return a reachable chain's raw rows per configured dataset, and a world restricted to them."""
    datasets = world.chains[chain].datasets
    raw = {
        name: _rows_before_block(world, name, chain, world.safe_end(chain))
        for name in datasets
    }
    return raw, world.narrowed(raw.get("transactions", []), raw.get("logs", []))


def refresh_chains(world):
    for chain in (
        name for name, settings in world.chains.items() if settings.head_block
    ):
        raw, loaded_world = get_loaded_data(world, chain)
        yield from ((chain, "raw", name, len(rows)) for name, rows in raw.items())
        for name, (_, build) in DERIVED_TABLES.items():
            yield chain, "derived", name, len(list(build(loaded_world)))


def refresh_derived_tables(world):
    for chain, settings in world.chains.items():
        for run, end in ((1, settings.earlier_end), (2, 2**63)):
            raw = (
                _rows_before_block(world, name, chain, end)
                for name in ("transactions", "logs")
            )
            loaded_world = world.narrowed(*raw)
            for name, (family, build) in DERIVED_TABLES.items():
                if run == 2 or family == "token":
                    yield chain, run, family, name, len(list(build(loaded_world)))


def get_valid_rpc_results(world, method, table="node_replies"):
    results = {}
    for row in sorted(world.table(table), key=lambda row: row.attempt):
        if row.rpc_method == method and row.block_number < world.safe_end(row.chain):
            try:
                result = json.loads(row.body or "").get("result")
            except ValueError:
                continue
            if result is not None:
                results[row.chain, row.block_number] = result
    return results


def get_complete_blocks(world, methods=("eth_getBlockReceipts", "trace_block")):
    def covers_all_transactions(block, entries):
        roots = (entry for entry in entries if not entry.get("traceAddress"))
        tx_hashes = [_parse_hex_bytes(entry, "transactionHash") for entry in roots]
        return all(
            _parse_hex_bytes(tx, "hash") in tx_hashes for tx in block["transactions"]
        )

    method_results = [get_valid_rpc_results(world, method) for method in methods]
    return {
        key
        for key, block in get_valid_rpc_results(world, "eth_getBlockByNumber").items()
        if all(
            key in results and covers_all_transactions(block, results[key])
            for results in method_results
        )
    }


def unanswered_blocks(world):
    complete_blocks = get_complete_blocks(world)
    for chain in world.chains:
        block_numbers = sorted(
            number for name, number in complete_blocks if name == chain
        )
        for prev_block, next_block in pairwise(
            [-1, *block_numbers, world.safe_end(chain)]
        ):
            if next_block > prev_block + 1:
                yield chain, prev_block + 1, next_block - 1, next_block - prev_block - 1


def _parse_hex_ints(source, *names):
    return [int(source[name], 16) for name in names]


def _parse_hex_prices(source, *names):
    return [source.get(name) and Decimal(int(source[name], 16)) for name in names]


def _parse_hex_bytes(source, *names):
    return [source.get(name) and bytes.fromhex(source[name][2:]) for name in names]


def extract_blocks(world):
    for key, block in get_valid_rpc_results(world, "eth_getBlockByNumber").items():
        yield (
            *key,
            *_parse_hex_ints(block, "timestamp"),
            *_parse_hex_bytes(block, "hash", "miner"),
            *_parse_hex_ints(block, "gasUsed"),
            *_parse_hex_prices(block, "baseFeePerGas"),
            *_parse_hex_bytes(block, "extraData"),
        )


def _successful_receipts(world):
    receipts = get_valid_rpc_results(world, "eth_getBlockReceipts")
    for key, block in get_valid_rpc_results(world, "eth_getBlockByNumber").items():
        for receipt in receipts.get(key, []):
            if receipt["status"] == "0x1":
                yield (*key, *_parse_hex_ints(block, "timestamp")), block, receipt


def extract_transactions(world):
    for block_metadata, block, receipt in _successful_receipts(world):
        for tx in block["transactions"]:
            if tx["hash"].lower() != receipt["transactionHash"].lower():
                continue
            [data] = _parse_hex_bytes(tx, "input")
            yield (
                *block_metadata,
                *_parse_hex_bytes(tx, "hash"),
                *_parse_hex_ints(tx, "transactionIndex", "nonce"),
                *_parse_hex_bytes(tx, "from", "to"),
                *_parse_hex_bytes(receipt, "contractAddress"),
                str(int(tx["value"], 16)),
                data,
                *_parse_hex_ints(tx, "gas"),
                *_parse_hex_ints(receipt, "gasUsed"),
                *_parse_hex_prices(tx, "gasPrice"),
                *_parse_hex_ints(tx, "type"),
                *_parse_hex_prices(tx, "maxPriorityFeePerGas", "maxFeePerGas"),
                len(data),
                data.count(0),
                len(data) - data.count(0),
            )


def extract_logs(world):
    for block_metadata, _, receipt in _successful_receipts(world):
        for log in receipt["logs"]:
            yield (
                *block_metadata,
                *_parse_hex_bytes(receipt, "transactionHash"),
                *_parse_hex_ints(receipt, "transactionIndex"),
                *_parse_hex_ints(log, "logIndex"),
                *_parse_hex_bytes(log, "address"),
                *_parse_hex_bytes(dict(enumerate(log["topics"])), 0, 1, 2, 3),
                *_parse_hex_bytes(log, "data"),
            )


def _reverts_trace(failed_trace, trace):
    tx_hash, failed_tx_hash = (
        _parse_hex_bytes(entry, "transactionHash") for entry in (trace, failed_trace)
    )
    failed_path = failed_trace["traceAddress"]
    is_in_subtree = trace["traceAddress"][: len(failed_path)] == failed_path
    return failed_trace is trace or (
        tx_hash == failed_tx_hash != [None] and is_in_subtree
    )


def extract_native_transfers(world):
    for key, traces in get_valid_rpc_results(world, "trace_block").items():
        failures = [trace for trace in traces if trace.get("error") is not None]
        for index, trace in enumerate(traces):
            action = trace["action"]
            if any(_reverts_trace(failed_trace, trace) for failed_trace in failures):
                continue
            if trace["type"] == "reward":
                parties = ZERO_ADDRESS, *_parse_hex_bytes(action, "author")
            elif trace["type"] == "create":
                parties = *_parse_hex_bytes(action, "from"), *_parse_hex_bytes(
                    trace.get("result") or {}, "address"
                )
            elif action.get("callType") == "call":
                parties = _parse_hex_bytes(action, "from", "to")
            else:
                continue
            position = (
                *_parse_hex_bytes(trace, "transactionHash"),
                trace.get("transactionPosition"),
                index,
            )
            yield *key, *position, *parties, str(int(action["value"], 16))


def extract_contracts(world):
    for key, traces in get_valid_rpc_results(
        world, "trace_block", "trace_replies"
    ).items():
        failures = [trace for trace in traces if trace.get("error") is not None]
        roots = (trace for trace in traces if not trace["traceAddress"])
        root_actions = {
            _parse_hex_bytes(root, "transactionHash")[0]: root["action"]
            for root in roots
        }
        for index, trace in enumerate(
            trace for trace in traces if trace["type"] == "create"
        ):
            contract, code = _parse_hex_bytes(
                trace.get("result") or {}, "address", "code"
            )
            if contract is None or any(
                _reverts_trace(failed_trace, trace) for failed_trace in failures
            ):
                continue
            [tx_hash] = _parse_hex_bytes(trace, "transactionHash")
            factory, init_code = _parse_hex_bytes(trace["action"], "from", "init")
            init_code, code = init_code or b"", code or b""
            parties = (
                contract,
                *_parse_hex_bytes(root_actions.get(tx_hash, {}), "from"),
                factory,
            )
            init_code_hash, code_hash = (
                hashlib.sha256(bytecode).digest() for bytecode in (init_code, code)
            )
            yield *key, tx_hash, index, *parties, init_code, code, init_code_hash, len(
                init_code
            ), len(code), code_hash


RPC_DATASETS = {
    "blocks": (extract_blocks, []),
    "transactions": (extract_transactions, ["eth_getBlockReceipts"]),
    "logs": (extract_logs, ["eth_getBlockReceipts"]),
    "native_transfers": (extract_native_transfers, ["trace_block"]),
    "contracts": (extract_contracts, ["trace_block"]),
}
GETTERS = {
    "erc20_meta": ["name", "symbol", "decimals"],
    "erc721_meta": ["name", "symbol"],
    "amm_v3_pools": ["token0", "token1"],
}


def live_node_sync(world):
    synced_blocks = {name: set() for name in RPC_DATASETS}
    extracts = {f"evm_{name}": [] for name in RPC_DATASETS}
    for run in (1, 2, 3):
        heads = {
            row.chain: row.head_block
            for row in world.table("node_heads")
            if row.poll == run
        }
        chains = [
            with_fields(row, head_block=heads.get(row.chain))
            for row in world.table("chains")
        ]
        responses = [row for row in world.table("node_replies") if row.attempt <= run]
        polled_world = world.replaced(
            chains=chains, node_replies=responses, trace_replies=responses
        )
        for name, (extract, methods) in RPC_DATASETS.items():
            new_blocks = (
                get_complete_blocks(polled_world, methods) - synced_blocks[name]
            )
            synced_blocks[name] |= new_blocks
            columns = [
                column for column in SCHEMAS[f"evm_{name}"].names if column != "success"
            ]
            rows = (
                dict(zip(columns, row))
                for row in extract(polled_world)
                if row[:2] in new_blocks
            )
            extracts[f"evm_{name}"] += [Row(**row, success=True) for row in rows]
        completed_calls = {
            (row.chain, row.contract, row.selector)
            for row in world.table("node_calls")
            if row.attempt <= run and row.outcome in ("ok", "reverted")
        }
        # Rows are not deleted when the chain head moves backwards, so count every row fetched so far.
        unbounded_chains = [
            with_fields(row, head_block=row.head_block and 2**62) for row in chains
        ]
        stored_world = polled_world.replaced(chains=unbounded_chains, **extracts)
        for chain, layer, name, count in refresh_chains(stored_world):
            end, pending = polled_world.safe_end(chain), 0
            if layer == "raw":
                pending = max(end, 0) - sum(
                    chain_name == chain and n < end
                    for chain_name, n in synced_blocks[name]
                )
            elif name in GETTERS:
                keys = (
                    row[:2]
                    for row in DERIVED_TABLES[name][1](
                        get_loaded_data(stored_world, chain)[1]
                    )
                )
                required_calls = (
                    {(*key, SELECTORS[getter]) for getter in GETTERS[name]}
                    for key in keys
                )
                pending = sum(not calls <= completed_calls for calls in required_calls)
                count -= pending
            yield chain, run, name, count, pending


def diff_worlds(before, after):
    """Return the table row counts of both worlds' stores and the aggregate rows that differ."""
    key_value_extractors = {
        "erc20_balances": lambda row: (row[1:3], row[3:]),
        "amm_v3_stats": lambda row: (row[1:3], row[3:]),
        "active_eoa_summary": lambda row: (row[1:2], [row[2], row[6], row[10]]),
    }

    def format_values(values):
        return ",".join(
            v.hex().upper() if isinstance(v, bytes) else str(v) for v in values
        )

    def take_snapshot(world):
        snapshot = {}
        for chain, _, name, count in refresh_chains(world):
            snapshot[chain, name, "rows"] = str(count)
            for row in (
                DERIVED_TABLES[name][1](get_loaded_data(world, chain)[1])
                if name in key_value_extractors
                else ()
            ):
                key, value = map(format_values, key_value_extractors[name](row))
                snapshot[chain, name, key] = value
        return snapshot

    old = take_snapshot(before)
    new = take_snapshot(after)
    rows = ((*key, old.get(key), new.get(key)) for key in old | new)
    return [row for row in rows if row[2] == "rows" or row[3] != row[4]]


def backfill_then_follow(world):
    extracts = (f"evm_{name}" for name in RPC_DATASETS)
    history = {
        name: list(filter(world.is_history, world.table(name))) for name in extracts
    }
    return diff_worlds(world.replaced(**history), world)


def publish_databases(world):
    block_columns = {
        name: 2 for name in DERIVED_TABLES if name.endswith(("transfers", "swaps"))
    }
    block_columns |= {"amm_v2_pools": 2, "dex_trades": 1}
    for chain in (
        name for name, settings in world.chains.items() if settings.head_block
    ):
        raw, loaded_world = get_loaded_data(world, chain)
        derived = {
            name: list(build(loaded_world))
            for name, (_, build) in DERIVED_TABLES.items()
        }
        derived |= {
            f"hot_contracts_{n}d": list(accounts.hot_contracts(loaded_world, n))
            for n in (1, 30)
        }
        derived["dex_trades"] = list(exchanges.dex_trades(loaded_world))
        derived["erc20_top_holders"] = list(tokens.erc20_top_holders(loaded_world))
        for layer, tables in {"raw": raw, "derived": derived}.items():
            for name, rows in tables.items():
                blocks = [row.block_number for row in rows if layer == "raw"]
                blocks += [
                    row[block_columns[name]] for row in rows if name in block_columns
                ]
                total = (
                    sum(row[5] for row in rows if name.startswith("hot_contracts"))
                    or None
                )
                block_range = min(blocks, default=None), max(blocks, default=None)
                yield database_name(chain, layer), name, len(rows), *block_range, total
