"""Generate a small synthetic dataset covering the edge cases found in real chain data.

All data is generated for the tests, including the malformed responses and strings. The dataset has
skewed addresses, boundary amounts, malformed events, duplicate rows, rows with no matching block,
and block numbers that jump across segment and chunk boundaries and past 2^31.
"""

from __future__ import annotations

import json
import random
from collections import defaultdict
from itertools import count
from pathlib import Path

from tests import made_up as make
from tests.made_up import SECONDS_PER_DAY, abi_encode_string, address, words

ZERO_ADDRESS = address(0)
ACCOUNTS = [ZERO_ADDRESS, *(make.digest("person", number)[:20] for number in range(40))]
TOKENS = [make.digest("token", number)[:20] for number in range(7)]
POOLS = [make.digest("pool", number)[:20] for number in range(8)]
CREATED_CONTRACTS = [make.digest("made", number)[:20] for number in range(25)]
WRAPPED_NATIVE = TOKENS[0]
POOL_TOKEN_PAIRS = dict(
    zip(POOLS, [(0, 1), (1, 0), (1, 2), (2, 3), (3, 1), (4, 5), (2, 2), (0, 6)])
)

EDGE_AMOUNTS = [0, 1, 2**64 - 1, 2**64, 10**38, 2**128, 2**255 - 1, 2**255, 2**256 - 1]
INVALID_AMOUNTS = [
    "",
    "-1",
    "+1",
    " 1",
    "1\n",
    "0x10",
    "1.0",
    "1e3",
    "١٢",
    str(2**256),
    "9" * 90,
]
EDGE_TEXTS = [
    b"Coin",
    b"",
    b" 'a' \\ \"b\" \0\n",
    "\U0001f680é".encode(),
    b"\xff\xfe",
    b"\xed\xa0\x80",
]
ALL_DATASETS = ["contracts", "logs", "native_transfers", "transactions", "blocks"]


class _DatasetBuilder:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.tables = defaultdict(list)

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def add(self, table: str, row: dict, lost: float = 0.0) -> None:
        if not self.sometimes(lost):
            self.tables[table] += [row] * self.pick([1] * 8 + [2, 3])

    def person(self) -> bytes:
        return self.pick(ACCOUNTS[:5] if self.sometimes(0.6) else ACCOUNTS)

    def amount(self) -> int:
        if self.sometimes(0.15):
            return self.pick(EDGE_AMOUNTS)
        return self.pick([5, 10, self.random.getrandbits(self.pick([30, 70, 110]))])

    def value_string(self) -> str:
        if self.sometimes(0.12):
            return self.pick(INVALID_AMOUNTS)
        return "0" * self.pick([0, 0, 0, 2, 30, 100]) + str(self.amount())

    def swap(self, pool: bytes, zero_for_one: bool) -> tuple:
        amount_in = self.amount()
        amount_out = self.amount()
        direction = 1 if zero_for_one else -1
        parties = [self.person(), self.person()]
        if self.sometimes(0.5):
            inputs = [amount_in, self.pick([0, 0, 3])]
            outputs = [self.pick([0, 0, 3]), amount_out]
            return (
                pool,
                [make.V2_SWAP, *parties],
                words(*inputs[::direction], *outputs[::direction]),
            )
        pool_state = (
            self.amount(),
            self.amount(),
            self.pick([-887272, 0, 2**31, 2**40 + 5]),
        )
        return (
            pool,
            [make.V3_SWAP, *parties],
            words(*[amount_in, -amount_out][::direction], *pool_state),
        )

    def batch_data(self) -> bytes:
        ids = [self.pick([1, 2, 2**255]) for _ in range(self.pick([0, 1, 3]))]
        values = [self.amount() for _ in range(len(ids) + self.sometimes(0.15))]
        padding = bytes(self.pick([0, 0, 5]))
        ids_offset = (
            self.pick([2**255, 2**31 - 1, 0])
            if self.sometimes(0.15)
            else 64 + len(padding)
        )
        offsets = words(ids_offset, 96 + len(padding) + 32 * len(ids))
        return offsets + padding + words(len(ids), *ids, len(values), *values)

    def events(self) -> list[tuple]:
        """Generate the logs of one transaction as (emitter, topics, data) tuples."""
        token = self.pick([*TOKENS[:3], ZERO_ADDRESS])
        pool = self.pick(POOLS)
        sender = self.person()
        recipient = self.person()
        value = words(self.amount())
        pair = [
            TOKENS[index]
            for index in POOL_TOKEN_PAIRS[self.pick([pool] * 4 + [POOLS[0]])]
        ]
        token_id = self.pick([0, 1, 2, 2**256 - 1])
        weighted_events = [
            (6, [(token, [make.TRANSFER, sender, recipient], value)]),
            (
                3,
                [(token, [make.TRANSFER, sender, recipient, token_id], b"")]
                * self.pick([1, 1, 2]),
            ),
            (2, [(self.pick([WRAPPED_NATIVE, token]), [make.DEPOSIT, sender], value)]),
            (
                2,
                [
                    (
                        self.pick([WRAPPED_NATIVE, token]),
                        [make.WITHDRAWAL, sender],
                        value,
                    )
                ],
            ),
            (2, [(token, [make.APPROVAL, sender, recipient], value)]),
            (1, [(token, [make.APPROVAL, sender, recipient, token_id], b"")]),
            (
                2,
                [
                    (
                        token,
                        [make.TRANSFER_SINGLE, sender, sender, recipient],
                        words(token_id) + value,
                    )
                ],
            ),
            (
                3,
                [
                    (
                        token,
                        [make.TRANSFER_BATCH, recipient, sender, recipient],
                        self.batch_data(),
                    )
                ],
            ),
            (4, [(sender, [make.PAIR_CREATED, *pair], words(pool) + value)]),
            (1, [(sender, [make.POOL_CREATED, *pair, 3000], words(-60, pool))]),
            (2, [(pool, [make.SYNC], value + words(self.amount()))]),
            (4, [self.swap(pool, self.sometimes(0.5))]),
            (
                4,
                [
                    self.swap(hop_pool, True)
                    for hop_pool in self.pick([POOLS[:2], POOLS[2:5]])
                ],
            ),
        ]
        weights, options = zip(*weighted_events)
        sampled_events = self.random.choices(options, weights, k=self.pick([1, 1, 2]))
        return [self.damaged(*event) for events in sampled_events for event in events]

    def damaged(self, emitter: bytes, topics: list, data: bytes) -> tuple:
        if self.sometimes(0.06):
            index = self.random.randrange(len(topics))
            topics = self.pick(
                [topics[:index], [*topics[:index], None, *topics[index + 1 :]]]
            )
        if self.sometimes(0.12):
            data = self.pick([b"", data[:2], data[:20], data[:-7], data + words(7)])
        return emitter, topics, data

    def airdrops(self, recipient: bytes) -> list[tuple]:
        """Generate mints so that three tokens share all recipients and a fourth shares most."""
        tokens = TOKENS[3:] if self.sometimes(0.8) else TOKENS[3:6]
        return [
            (token, [make.TRANSFER, ZERO_ADDRESS, recipient], words(1))
            for token in tokens
        ]

    def transaction(self, block_fields: dict, index: int) -> dict:
        is_creation = self.sometimes(0.12)
        return make.transaction(
            block_fields["block_number"],
            index,
            **block_fields,
            nonce=self.random.randrange(12),
            from_address=self.person() if index < 5 else self.pick(ACCOUNTS[1:4]),
            to_address=(
                None
                if is_creation
                else self.pick([self.person(), *TOKENS[:2], *CREATED_CONTRACTS[:2]])
            ),
            contract_address=self.pick(CREATED_CONTRACTS[:3]) if is_creation else None,
            value_string=self.value_string(),
            input=self.pick(
                [b"", b"\0\1", b"\xa9\5\0\xbb", b"\xf0\0\0\3" + words(self.amount())]
            ),
            gas_used=self.pick([0, 21_000, 54_321, 30_000_000]),
            gas_price=self.pick([None, 0, 7, 10**10, 2**63 + 1, 2**64 - 1]),
            max_fee_per_gas=self.pick([None, 2**64 - 1]),
            success=self.sometimes(0.88),
        )

    def block(self, chain: str, number: int, timestamp: int) -> None:
        block_fields = {"chain": chain, "block_number": number, "timestamp": timestamp}
        transactions = [
            self.transaction(block_fields, index)
            for index in range(self.pick([0, 1, 3, 6, 12]))
        ]
        log_index = count()
        transfer_index = count()
        logs = defaultdict(list)
        for index, row in enumerate(transactions):
            tx_fields = block_fields | {
                name: row[name] for name in ("transaction_hash", "transaction_index")
            }
            self.add("evm_transactions", row, lost=0.06)
            events = self.events() + (
                self.airdrops(self.pick(ACCOUNTS)) if index == 1 else []
            )
            events += [self.swap(POOLS[0], self.sometimes(0.5))] * (index >= 5)
            for event in events if row["success"] else []:
                logs[index].append(
                    make.log(number, next(log_index), *event, **tx_fields)
                )
                self.add("evm_logs", logs[index][-1])
            sellers = [
                log["topic1"][12:]
                for log in logs[index]
                if {"topic1", "topic3"} <= {*log}
            ]
            for seller in [None] * self.pick([0, 1, 1]) + sellers * self.pick(
                [0, 1, 2]
            ):
                parties = [
                    self.pick(
                        [*ACCOUNTS, WRAPPED_NATIVE, WRAPPED_NATIVE, WRAPPED_NATIVE]
                    )
                    for _ in range(2)
                ]
                parties[1] = seller or parties[1]
                transfer_fields = dict(zip(["from_address", "to_address"], parties))
                transfer_fields["value_string"] = self.value_string()
                transfer_row = make.native_transfer(
                    number, next(transfer_index), **tx_fields, **transfer_fields
                )
                self.add("evm_native_transfers", transfer_row)
            if self.sometimes(0.25):
                contract_index = self.random.randrange(len(CREATED_CONTRACTS))
                factory = self.pick(
                    [
                        CREATED_CONTRACTS[contract_index - 1],
                        CREATED_CONTRACTS[contract_index // 2],
                        self.person(),
                    ]
                )
                contract_fields = dict(
                    deployer=row["from_address"],
                    code=self.pick([b"", b"\0", b"\xfe\1"]),
                )
                contract_row = make.creation(
                    number,
                    index,
                    CREATED_CONTRACTS[contract_index],
                    factory,
                    **tx_fields,
                    **contract_fields,
                )
                self.add("evm_contracts", contract_row)
        if self.sometimes(0.3):
            reward_fields = dict(
                transaction_hash=None, transaction_index=None, from_address=ZERO_ADDRESS
            )
            reward_row = make.native_transfer(
                number, next(transfer_index), **block_fields, **reward_fields
            )
            self.add("evm_native_transfers", reward_row)
        header = make.block(
            number,
            **block_fields,
            gas_used=sum(row["gas_used"] for row in transactions),
            base_fee_per_gas=self.pick([None, 9, 2**64 - 1]),
            extra_data=self.pick(EDGE_TEXTS),
        )
        self.add("evm_blocks", header, lost=0.1)
        self.record(
            block_fields,
            "eth_getBlockByNumber",
            make_block_result(header, transactions),
        )
        self.record(
            block_fields,
            "eth_getBlockReceipts",
            make_receipts_result(transactions, logs)[::-1],
        )
        self.record(block_fields, "trace_block", self.traces(transactions))

    def traces(self, transactions: list[dict]) -> list[dict]:
        traces = [
            {
                "type": "reward",
                "action": {"author": self.person(), "value": 2},
                "traceAddress": [],
            }
            for _ in range(2)
        ]
        for row in transactions:
            for trace_address in self.random.sample(
                [[], [0], [0, 0], [1], [1, 0], [1, 0, 2], [10], [2]], 4
            ):
                call_type = self.pick(["call", "call", "call", "delegatecall", None])
                action = {
                    "from": self.person(),
                    "to": self.person(),
                    "value": self.amount(),
                }
                trace = {
                    "type": "call" if call_type else "create",
                    "action": action | {"callType": call_type},
                    "result": {"address": self.pick(CREATED_CONTRACTS)},
                    "traceAddress": trace_address,
                    "transactionHash": row["transaction_hash"],
                    "transactionPosition": row["transaction_index"],
                }
                traces.append(trace)
        return [
            trace | {"error": self.pick([None] * 7 + ["Reverted"])} for trace in traces
        ]

    def record(
        self, block_fields: dict, method: str, result, table: str = "node_replies"
    ) -> None:
        for attempt in range(1, self.pick([2, 2, 3, 4])):
            body = make_rpc_response(result, upper_case=self.sometimes(0.3))
            invalid_bodies = [
                None,
                "",
                body[:-1],
                body[: len(body) // 2],
                make_rpc_response(None),
                BUSY_BODY,
            ]
            if self.sometimes(0.25):
                body = self.pick(
                    invalid_bodies + [make_rpc_response([])] * isinstance(result, list)
                )
            self.add(
                table,
                block_fields | dict(rpc_method=method, attempt=attempt, body=body),
            )

    def creation_traces(self, chain: str, number: int) -> None:
        traces = []
        for index in range(3):
            for trace_address in [
                [],
                *self.random.sample([[0], [0, 0], [1], [1, 0], [10], [2]], 4),
            ]:
                action = {
                    "from": self.person(),
                    "init": self.pick([None, b"", b"\xab"]),
                }
                result = {
                    "address": self.pick([None, *CREATED_CONTRACTS[:3]]),
                    "code": self.pick([None, b"\1"]),
                }
                trace = {
                    "type": self.pick(["create", "create", "call"]),
                    "action": action,
                }
                trace |= {
                    "result": self.pick([result] * 5 + [None]),
                    "traceAddress": trace_address,
                }
                trace |= {"error": self.pick([None] * 7 + ["Reverted"])}
                traces.append(trace | {"transactionHash": make.digest(number, index)})
        self.random.shuffle(traces)
        block_fields = {"chain": chain, "block_number": number}
        self.record(block_fields, "trace_block", traces, "trace_replies")

    def polls(self, chain: dict, block_numbers: list[int]) -> None:
        """Add head polls that regress or are null, and calls that succeed on retry, repeatedly or never."""
        heads = [
            block_numbers[len(block_numbers) // 2],
            self.pick([block_numbers[1], None]),
            block_numbers[-1],
        ]
        for poll, block in enumerate(heads, start=1):
            head = block and block + chain["safe_block_margin"]
            self.add(
                "node_heads",
                {"chain": chain["chain"], "poll": poll, "head_block": head},
            )
        calls = {
            (row["contract"], row["selector"]): row
            for row in self.tables["call_results"]
            if row["chain"] == chain["chain"]
        }
        for call in calls.values():
            for attempt in range(1, 5):
                outcome = self.pick(["ok", "ok", "ok", "reverted", "timeout", "busy"])
                result = call["result"] if outcome == "ok" else None
                self.add(
                    "node_calls",
                    call | dict(attempt=attempt, outcome=outcome, result=result),
                )

    def repair_ranges(self, chain: str, block_numbers: list[int]) -> None:
        for _ in range(len(block_numbers) // 3):
            first_block = self.pick(block_numbers)
            block_range = {
                "first_block": first_block,
                "last_block": first_block + self.pick([-1, 0, 2, 4000]),
            }
            missed_datasets = self.random.sample(
                ALL_DATASETS, self.pick([0, 1, 1, 2, 5])
            )
            self.add(
                "repair_ranges",
                {"chain": chain, "missed": missed_datasets, **block_range},
            )

    def call_results(self, chain: str) -> None:
        for token in [ZERO_ADDRESS, *TOKENS]:
            for getter in ("name", "symbol"):
                encoded = abi_encode_string(self.pick(EDGE_TEXTS))
                malformed_results = [
                    None,
                    b"",
                    encoded[:40],
                    encoded[:66],
                    words(2**255),
                    words(32, 2**255),
                ]
                result = (
                    self.pick(malformed_results) if self.sometimes(0.3) else encoded
                )
                self.add(
                    "call_results",
                    make.call_result(token, getter, result, chain),
                    lost=0.1,
                )
            decimals = self.pick(
                [words(18), words(0), words(255, 1), words(256), b"\x12", None]
            )
            self.add(
                "call_results", make.call_result(token, "decimals", decimals, chain)
            )
        for pool, pair in POOL_TOKEN_PAIRS.items():
            for getter, index in zip(("token0", "token1"), pair):
                encoded = words(TOKENS[index]) + self.pick([b"", b"\1"])
                is_malformed = pool != POOLS[0] and self.sometimes(0.15)
                result = (
                    self.pick([None, encoded[:31], b"\1" + encoded[1:]])
                    if is_malformed
                    else encoded
                )
                self.add("call_results", make.call_result(pool, getter, result, chain))

    def chain(self, name: str, number: int, num_blocks: int) -> list[int]:
        block_numbers = []
        timestamp = make.BASE_TIMESTAMP - 1
        for index in range(num_blocks):
            self.block(name, number, timestamp)
            block_numbers.append(number)
            number += (
                1_500_000 if index % 17 == 16 else self.pick([1, 1, 1, 1, 2, 700, 3000])
            )
            timestamp += (
                40 * SECONDS_PER_DAY
                if index == 9
                else self.pick(
                    [
                        0,
                        1,
                        12,
                        3600,
                        SECONDS_PER_DAY,
                        SECONDS_PER_DAY,
                        7 * SECONDS_PER_DAY,
                    ]
                )
            )
        self.call_results(name)
        return block_numbers

    def labels(self) -> None:
        categories = [
            None,
            "holder",
            "trader",
            "trader",
            "bot",
            "exchange",
            "app",
            "Phishing",
        ]
        rows = [
            (self.pick([*ACCOUNTS, *TOKENS]), self.pick(categories)) for _ in range(36)
        ]
        rows += [
            (ACCOUNTS[7], "phishing"),
            (ACCOUNTS[8], "phishing"),
            (ACCOUNTS[8], "exchange"),
        ]
        for account, category in rows:
            label = self.pick([None, "", "a", "A ", "é", "\U0001f680", "￿"])
            entity_id = self.pick([None, 0, 1, 2, 3, 99])
            row = dict(
                address=account, label=label, entity_id=entity_id, category=category
            )
            self.add("address_labels", row)
        for entity_id, name in [
            (0, "Zero"),
            (1, "b"),
            (1, "B"),
            (2, None),
            (3, "b"),
            (3, None),
        ]:
            self.add("entities", {"entity_id": entity_id, "entity_name": name})


BUSY_BODY = json.dumps(
    {"jsonrpc": "2.0", "id": 1, "error": {"code": -32005, "message": "busy"}}
)


def make_rpc_response(result, upper_case: bool = False) -> str:
    """Build a JSON-RPC response, hex-encoding bytes and integers as a node would."""

    def encode(value, field_name=None):
        if (
            field_name in ("traceAddress", "transactionPosition")
            or value is None
            or type(value) is str
        ):
            return value
        if isinstance(value, dict):
            return {key: encode(item, key) for key, item in value.items()}
        if isinstance(value, list):
            return [encode(item) for item in value]
        hex_digits = value.hex() if isinstance(value, bytes) else f"{value:x}"
        return "0x" + (hex_digits.upper() if upper_case else hex_digits)

    return json.dumps({"jsonrpc": "2.0", "id": 1, "result": encode(result)})


def _select_and_rename(row: dict, **field_mapping: str) -> dict:
    return {
        new: row[old] for new, old in field_mapping.items() if row.get(old) is not None
    }


def make_block_result(header: dict, transactions: list[dict]) -> dict:
    rpc_transactions = [
        _select_and_rename(
            row,
            hash="transaction_hash",
            transactionIndex="transaction_index",
            nonce="nonce",
        )
        | _select_and_rename(
            row, to="to_address", input="input", gas="gas_limit", gasPrice="gas_price"
        )
        | _select_and_rename(
            row, type="transaction_type", maxFeePerGas="max_fee_per_gas"
        )
        | {
            "from": row["from_address"],
            "value": EDGE_AMOUNTS[row["nonce"] % len(EDGE_AMOUNTS)],
        }
        for row in transactions
    ]
    return (
        _select_and_rename(
            header, number="block_number", hash="block_hash", timestamp="timestamp"
        )
        | _select_and_rename(
            header, miner="author", gasUsed="gas_used", extraData="extra_data"
        )
        | _select_and_rename(header, baseFeePerGas="base_fee_per_gas")
        | {"transactions": rpc_transactions}
    )


def make_receipts_result(
    transactions: list[dict], logs: dict[int, list[dict]]
) -> list[dict]:
    def to_rpc_log(log: dict) -> dict:
        topics = [
            log[name]
            for name in ("topic0", "topic1", "topic2", "topic3")
            if name in log
        ]
        fields = _select_and_rename(
            log, logIndex="log_index", address="address", data="data"
        )
        return fields | {"topics": topics}

    return [
        _select_and_rename(
            row,
            transactionHash="transaction_hash",
            transactionIndex="transaction_index",
        )
        | _select_and_rename(
            row, gasUsed="gas_used", contractAddress="contract_address"
        )
        | {
            "status": int(row["success"]),
            "logs": [to_rpc_log(log) for log in logs.get(index, [])],
        }
        for index, row in enumerate(transactions)
    ]


def build_dataset(data_dir: Path, seed: int = 1) -> str:
    builder = _DatasetBuilder(seed)
    main_blocks = builder.chain("main", 2**31 - 5000, 60)
    special_char_name = "l2/ü 'x'=1%*"
    l2_blocks = builder.chain(special_char_name, 0, 30)
    numeric_chain_blocks = builder.chain("007", 5, 14)
    builder.chain("offline", 900, 14)
    builder.labels()
    chains = [
        make.chain("main", datasets=ALL_DATASETS, wrapped_native=WRAPPED_NATIVE)
        | {"head_block": main_blocks[-3] + 100, "earlier_end": main_blocks[40]},
        make.chain(
            special_char_name,
            datasets=["native_transfers", "logs"],
            wrapped_native=TOKENS[1],
        )
        | {"head_block": l2_blocks[20] + 100, "earlier_end": l2_blocks[25]},
        make.chain(
            "007",
            head_block=numeric_chain_blocks[-1] + 1,
            safe_block_margin=0,
            earlier_end=numeric_chain_blocks[2],
        ),
        make.chain("offline", head_block=None, wrapped_native=WRAPPED_NATIVE),
        make.chain("unborn", head_block=0),
        make.chain("young", head_block=30, wrapped_native=WRAPPED_NATIVE),
    ]
    for chain, block_numbers in zip(
        chains, (main_blocks, l2_blocks, numeric_chain_blocks)
    ):
        builder.polls(chain, block_numbers[:16])
        builder.repair_ranges(chain["chain"], block_numbers)
        for number in block_numbers[-6:]:
            builder.creation_traces(chain["chain"], number)
    for rows in builder.tables.values():
        builder.random.shuffle(rows)
    second_batch = {name: rows[::2] for name, rows in builder.tables.items()}
    make.add_files(
        data_dir, **{name: rows[1::2] for name, rows in builder.tables.items()}
    )
    return make.add_files(data_dir, chains=chains, **second_batch)
