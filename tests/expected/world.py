"""In-memory source tables and decoded rows shared by the reference report implementations."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from functools import cached_property
from operator import attrgetter
from types import SimpleNamespace as Row

import pyarrow.parquet as pq

from tests import made_up

ZERO_ADDRESS = bytes(20)
chain_order = attrgetter("block_number", "log_index")


def unsigned(number: int) -> str:
    return str(number % 2**256)


def wrap_int256(number: int) -> int:
    return (number + 2**255) % 2**256 - 2**255


def format_int256(number: int) -> str:
    return str(wrap_int256(number))


def to_utc_datetime(seconds: int | None) -> datetime | None:
    return None if seconds is None else datetime.fromtimestamp(seconds, UTC)


def day(row: Row) -> date:
    return to_utc_datetime(row.timestamp).date()


def week(row: Row) -> date:
    return day(row) - timedelta(day(row).weekday())


def date_range(first: date, last: date) -> list[date]:
    return [first + timedelta(offset) for offset in range((last - first).days + 1)]


def amount(row: Row) -> int | None:
    if re.fullmatch("[0-9]+", row.value_string) and int(row.value_string) < 2**256:
        return int(row.value_string)
    return None


def word(log: Row, index: int) -> int:
    return int.from_bytes(log.data[32 * index : 32 * index + 32])


def address(topic: bytes | None) -> bytes | None:
    return topic and topic[12:]


def has_all_topics(log: Row) -> bool:
    return None not in (log.topic1, log.topic2, log.topic3)


def group_by(rows, *keys) -> dict[tuple, list]:
    """Group rows by the given keys, each an attribute name or a function of the row."""
    getters = [attrgetter(key) if isinstance(key, str) else key for key in keys]
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(getter(row) for getter in getters)].append(row)
    return dict(groups)


def deduplicate(rows) -> list[Row]:
    return list({tuple(vars(row).values()): row for row in rows}.values())


def with_fields(row: Row, **fields) -> Row:
    return Row(**{**vars(row), **fields})


def fields(row: Row, names: str) -> tuple:
    """Return the named attributes, with ``timestamp`` converted to a UTC datetime."""
    values = {
        **vars(row),
        "timestamp": to_utc_datetime(getattr(row, "timestamp", None)),
    }
    return tuple(values[name] for name in names.split())


def net_amounts(transfers, *keys: str) -> dict[tuple, int]:
    """Compute received minus sent, grouped by chain, contract, the given keys and address."""
    totals = defaultdict(int)
    for row in transfers:
        key = (row.chain, row.address, *(getattr(row, name) for name in keys))
        totals[*key, row.sender] -= row.value
        totals[*key, row.recipient] += row.value
    return {key: wrap_int256(total) for key, total in totals.items()}


class World:
    def __init__(self, folder: str):
        self.folder = folder
        self._tables = {}

    def table(self, name: str) -> list[Row]:
        if name not in self._tables:
            rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
            self._tables[name] = [Row(**row) for row in rows]
        return self._tables[name]

    def logs_of(self, topic0: bytes) -> list[Row]:
        return [log for log in self.table("evm_logs") if log.topic0 == topic0]

    @cached_property
    def chains(self) -> dict[str, Row]:
        return {row.chain: row for row in self.table("chains")}

    def is_history(self, row: Row) -> bool:
        return row.block_number < self.chains[row.chain].earlier_end

    def safe_end(self, chain: str) -> int:
        settings = self.chains[chain]
        return (settings.head_block or 0) - settings.safe_block_margin

    def replaced(self, **tables: list[Row]) -> World:
        world = World(self.folder)
        world._tables = {**self._tables, **tables}
        return world

    def narrowed(self, transactions: list[Row], logs: list[Row]) -> World:
        """Return a copy that models a store with only these transactions and logs loaded."""
        return self.replaced(evm_transactions=transactions, evm_logs=logs)

    @cached_property
    def successful(self) -> list[Row]:
        return [row for row in self.table("evm_transactions") if row.success]

    def _took_effect(self, rows) -> list[Row]:
        block_timestamps = {
            (b.chain, b.block_number): b.timestamp for b in self.table("evm_blocks")
        }
        transactions = self.table("evm_transactions")
        failed = {(t.chain, t.transaction_hash) for t in transactions if not t.success}
        return [
            with_fields(row, timestamp=block_timestamps[row.chain, row.block_number])
            for row in rows
            if (row.chain, row.block_number) in block_timestamps
            and (row.chain, row.transaction_hash) not in failed
        ]

    @cached_property
    def raw(self) -> dict[str, list[Row]]:
        transfers = self._took_effect(self.table("evm_native_transfers"))
        valid = [row for row in self.successful if amount(row) is not None]
        return {
            "blocks": self.table("evm_blocks"),
            "transactions": [with_fields(row, value=amount(row)) for row in valid],
            "logs": self.table("evm_logs"),
            "native_transfers": [
                with_fields(row, value=amount(row)) for row in transfers if amount(row)
            ],
            "contracts": self._took_effect(self.table("evm_contracts")),
        }

    @cached_property
    def erc20(self) -> list[Row]:
        transfers = []
        for log in self.table("evm_logs"):
            is_wrapped_native = (
                log.topic1 and log.address == self.chains[log.chain].wrapped_native
            )
            if (
                log.topic0 == made_up.TRANSFER
                and log.topic1
                and log.topic2
                and not log.topic3
            ):
                sender = address(log.topic1)
                recipient = address(log.topic2)
            elif is_wrapped_native and log.topic0 == made_up.DEPOSIT:
                sender = ZERO_ADDRESS
                recipient = address(log.topic1)
            elif is_wrapped_native and log.topic0 == made_up.WITHDRAWAL:
                sender = address(log.topic1)
                recipient = ZERO_ADDRESS
            else:
                continue
            value = int.from_bytes(log.data[-32:])
            transfers.append(
                with_fields(log, sender=sender, recipient=recipient, value=value)
            )
        return transfers

    @cached_property
    def holdings(self) -> list[Row]:
        return [
            Row(chain=chain, contract=contract, holder=holder, balance=balance)
            for (chain, contract, holder), balance in net_amounts(self.erc20).items()
            if balance > 0 and holder != ZERO_ADDRESS
        ]

    @cached_property
    def erc721(self) -> list[Row]:
        return [
            with_fields(
                log,
                sender=address(log.topic1),
                recipient=address(log.topic2),
                token_id=str(int.from_bytes(log.topic3)),
            )
            for log in self.logs_of(made_up.TRANSFER)
            if has_all_topics(log)
        ]

    @cached_property
    def v2_pools(self) -> list[Row]:
        return [
            with_fields(
                log,
                pool=log.data[12:32].ljust(20, b"\0"),
                token0=address(log.topic1),
                token1=address(log.topic2),
            )
            for log in self.logs_of(made_up.PAIR_CREATED)
        ]

    @cached_property
    def first_v2_pools(self) -> dict[tuple, Row]:
        by_pool = group_by(self.v2_pools, "chain", "pool")
        return {key: min(rows, key=chain_order) for key, rows in by_pool.items()}

    @cached_property
    def v3_swaps(self) -> list[Row]:
        return [
            with_fields(
                log,
                amount0=wrap_int256(word(log, 0)),
                amount1=wrap_int256(word(log, 1)),
                root=word(log, 2),
                liquidity=word(log, 3) % 2**128,
                tick=(word(log, 4) + 2**31) % 2**32 - 2**31,
            )
            for log in self.logs_of(made_up.V3_SWAP)
        ]

    @cached_property
    def _results(self) -> dict[tuple, bytes | None]:
        return {
            (r.chain, r.contract, r.selector): r.result
            for r in self.table("call_results")
        }

    def _result(self, chain: str, contract: bytes, getter: str) -> bytes:
        return self._results.get((chain, contract, made_up.SELECTORS[getter])) or b""

    def text(self, chain: str, contract: bytes, getter: str) -> str | None:
        result = self._result(chain, contract, getter)
        start = int.from_bytes(result[:32]) + 32
        if len(result) < start:
            return None
        end = start + int.from_bytes(result[start - 32 : start])
        try:
            return result[start:end].decode() if end <= len(result) else None
        except UnicodeDecodeError:
            return None

    def decimals(self, chain: str, contract: bytes) -> int | None:
        result = self._result(chain, contract, "decimals")
        return result[31] if len(result) >= 32 and not any(result[:31]) else None

    def v3_tokens(self, chain: str, pool: bytes) -> tuple:
        results = (self._result(chain, pool, getter) for getter in ("token0", "token1"))
        return tuple(
            r[12:32] if len(r) >= 32 and not any(r[:12]) else None for r in results
        )

    def v2_tokens(self, chain: str, pool: bytes) -> tuple:
        creation_log = self.first_v2_pools.get((chain, pool))
        return (
            (creation_log.token0, creation_log.token1) if creation_log else (None, None)
        )

    @cached_property
    def trades(self) -> list[Row]:
        transactions = self.table("evm_transactions")
        senders = {(t.chain, t.transaction_hash): t.from_address for t in transactions}
        swaps = [
            (log, 2, (word(log, 0) - word(log, 2), word(log, 1) - word(log, 3)))
            for log in deduplicate(self.logs_of(made_up.V2_SWAP))
        ] + [(log, 3, (log.amount0, log.amount1)) for log in deduplicate(self.v3_swaps)]
        trades = []
        for log, version, pool_deltas in swaps:
            if pool_deltas[0] * pool_deltas[1] >= 0:
                continue
            tokens = (self.v2_tokens if version == 2 else self.v3_tokens)(
                log.chain, log.address
            )
            input_index = pool_deltas.index(max(pool_deltas))
            trade = with_fields(
                log,
                version=version,
                trader=senders.get((log.chain, log.transaction_hash)),
                zero_for_one=input_index == 0,
                token_in=tokens[input_index],
                token_out=tokens[1 - input_index],
                amount_in=max(pool_deltas),
                amount_out=-min(pool_deltas),
            )
            trades.append(trade)
        return sorted(trades, key=chain_order)

    @cached_property
    def pricing(self) -> dict[tuple, list[Row]]:
        """Trades against the wrapped native token, grouped by chain and token, in chain order."""
        pricing_trades = []
        for trade in self.trades:
            sides = {trade.token_in: trade.amount_in, trade.token_out: trade.amount_out}
            wrapped_native = self.chains[trade.chain].wrapped_native
            if len(sides) == 2 and None not in sides and wrapped_native in sides:
                native_amount = sides.pop(wrapped_native)
                [(token, token_amount)] = sides.items()
                pricing_trades.append(
                    with_fields(
                        trade, token=token, native=native_amount, units=token_amount
                    )
                )
        return group_by(pricing_trades, "chain", "token")

    @cached_property
    def _labels(self) -> dict[tuple, list[Row]]:
        return group_by(self.table("address_labels"), "address")

    def labels(self, account: bytes | None) -> list[Row]:
        return self._labels.get((account,), [])

    def categories(self, account: bytes) -> set[str]:
        return {row.category for row in self.labels(account)} - {None}

    def entity_names(self, entity_id: int | None) -> list[str | None]:
        return [
            row.entity_name
            for row in self.table("entities")
            if row.entity_id == entity_id
        ]

    def names(self, account: bytes | None) -> list[tuple]:
        """Left-join the account's labels to entity names, returning (label, entity_id, entity)."""
        return [
            (row.label, row.entity_id, name)
            for row in self.labels(account)
            for name in self.entity_names(row.entity_id) or [None]
        ] or [(None, None, None)]
