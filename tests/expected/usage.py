"""Expected results for the activity, fee, flow, contract and data quality reports."""

from collections import Counter
from itertools import pairwise
from statistics import median_low

from tests.expected.world import (
    amount,
    date_range,
    day,
    group_by,
    to_utc_datetime,
    deduplicate,
    with_fields,
    format_int256,
    unsigned,
    week,
)


def _distinct_senders(rows):
    return {row.from_address for row in rows}


def _total_gas_used(rows):
    return sum(row.gas_used for row in rows)


def _total_fees(rows):
    return sum(row.gas_used * int(row.gas_price or 0) for row in rows)


def daily_chain_activity(world):
    for (chain,), transactions in group_by(
        deduplicate(world.table("evm_transactions")), "chain"
    ).items():
        seen = set()
        for (date,), rows in sorted(group_by(transactions, day).items()):
            successful = [row for row in rows if row.success]
            senders = _distinct_senders(successful)
            counts = (
                len(successful),
                len(rows) - len(successful),
                len(senders),
                len(senders - seen),
            )
            created = sum(row.contract_address is not None for row in successful)
            yield chain, date, *counts, created, _total_gas_used(successful), str(
                _total_fees(successful)
            )
            seen |= senders


def sender_retention(world):
    for (chain,), rows in group_by(world.successful, "chain").items():
        active = {
            monday: _distinct_senders(week_rows)
            for (monday,), week_rows in group_by(rows, week).items()
        }
        seen = set()
        for cohort_week in sorted(active):
            cohort = active[cohort_week] - seen
            seen |= cohort
            for offset, activity_week in enumerate(
                date_range(cohort_week, max(active))[::7] if cohort else []
            ):
                retained = len(cohort & active.get(activity_week, set()))
                yield chain, cohort_week, offset, len(cohort), retained, retained / len(
                    cohort
                )


def approx_active_senders(world):
    for (chain,), rows in group_by(world.successful, "chain").items():
        activity = {(day(row), row.from_address) for row in rows}
        for date in date_range(min(activity)[0], max(activity)[0]):
            ages = [
                ((date - active_date).days, sender) for active_date, sender in activity
            ]
            yield chain, date, *(
                len({s for age, s in ages if 0 <= age < n}) for n in (1, 7, 30)
            )


def _transactions_by_block(world):
    return group_by(
        deduplicate(world.table("evm_transactions")), "chain", "block_number"
    )


def block_fees(world):
    by_block = _transactions_by_block(world)
    for block in deduplicate(world.table("evm_blocks")):
        rows = by_block.get((block.chain, block.block_number), [])
        burned = _total_gas_used(rows) * int(block.base_fee_per_gas or 0)
        prices = [row.gas_price for row in rows if row.gas_price is not None]
        amounts = map(str, (_total_fees(rows), burned, _total_fees(rows) - burned))
        median = median_low(prices) if prices else None
        yield block.chain, block.block_number, block.author, len(rows), *amounts, median


def contract_gas_by_method(world):
    calls = [
        row
        for row in deduplicate(world.successful)
        if row.to_address and len(row.input) >= 4
    ]
    for key, contract_calls in group_by(calls, "chain", "to_address").items():
        total = _total_gas_used(contract_calls)
        for (selector,), rows in group_by(
            contract_calls, lambda row: row.input[:4]
        ).items():
            share = _total_gas_used(rows) / total if total else None
            gas_stats = _total_gas_used(rows), max(row.gas_used for row in rows), share
            yield *key, selector, len(rows), len(_distinct_senders(rows)), *gas_stats


def contract_code_families(world):
    calls = Counter(
        (row.chain, row.to_address) for row in deduplicate(world.successful)
    )
    ordered = sorted(
        world.raw["contracts"], key=lambda row: (row.block_number, row.create_index)
    )
    latest_deployments = {(row.chain, row.contract_address): row for row in ordered}
    for key, rows in group_by(
        latest_deployments.values(), "chain", "code_hash"
    ).items():
        call_counts = [calls[row.chain, row.contract_address] for row in rows]
        creator_counts = len({row.deployer for row in rows}), len(
            {row.factory for row in rows}
        )
        first_deployed_at = to_utc_datetime(min(row.timestamp for row in rows))
        yield *key, len(rows), *creator_counts, first_deployed_at, sum(
            call_counts
        ), sum(map(bool, call_counts))


def native_net_flows(world):
    transfers = deduplicate(world.raw["native_transfers"])
    incoming, outgoing = (
        group_by(transfers, "chain", f"{side}_address") for side in ("to", "from")
    )
    for key in {*incoming, *outgoing}:
        inflows, outflows = incoming.get(key, []), outgoing.get(key, [])
        received = sum(row.value for row in inflows)
        sent = sum(row.value for row in outflows)
        counterparties = (
            _distinct_senders(inflows) | {row.to_address for row in outflows}
        ) - {key[1]}
        totals = unsigned(received), unsigned(sent), format_int256(received - sent)
        yield *key, len(inflows), len(outflows), *totals, len(counterparties)


def entity_flows(world):
    def min_non_null(values):
        return min((value for value in values if value is not None), default=None)

    def resolve_entity_id(address):
        return min_non_null(row.entity_id for row in world.labels(address))

    transfers = [
        with_fields(
            row,
            payer=resolve_entity_id(row.from_address),
            payee=resolve_entity_id(row.to_address),
        )
        for row in deduplicate(world.raw["native_transfers"])
    ]
    for key, rows in group_by(transfers, "chain", week, "payer", "payee").items():
        if key[2] != key[3]:
            names = (
                min_non_null(world.entity_names(entity_id)) for entity_id in key[2:]
            )
            yield *key, *names, len(rows), unsigned(sum(row.value for row in rows))


def extract_audit(world):
    blocks = group_by(world.table("evm_blocks"), "chain", "block_number")
    success_by_tx = {
        (t.chain, t.transaction_hash): t.success
        for t in world.table("evm_transactions")
    }
    for dataset in world.raw:
        for (chain,), raw_rows in group_by(
            world.table(f"evm_{dataset}"), "chain"
        ).items():
            rows = deduplicate(raw_rows)
            hashes = [
                h for row in rows if (h := getattr(row, "transaction_hash", None))
            ]
            yield (
                chain,
                dataset,
                len(raw_rows),
                len(raw_rows) - len(rows),
                min(row.block_number for row in rows),
                max(row.block_number for row in rows),
                sum((chain, row.block_number) not in blocks for row in rows),
                sum((chain, h) not in success_by_tx for h in hashes),
                sum(success_by_tx.get((chain, h)) is False for h in hashes),
                sum(
                    hasattr(row, "value_string") and amount(row) is None for row in rows
                ),
            )


def block_gaps(world):
    by_block = _transactions_by_block(world)
    for (chain,), blocks in group_by(
        deduplicate(world.table("evm_blocks")), "chain"
    ).items():
        for prev_block, next_block in pairwise(
            sorted(block.block_number for block in blocks)
        ):
            if next_block > prev_block + 1:
                yield chain, prev_block + 1, next_block - 1, "missing", next_block - prev_block - 1
        incomplete = {
            block.block_number
            for block in blocks
            if block.gas_used
            != _total_gas_used(by_block.get((chain, block.block_number), []))
        }
        range_starts = sorted(
            number for number in incomplete if number - 1 not in incomplete
        )
        range_ends = sorted(
            number for number in incomplete if number + 1 not in incomplete
        )
        for first, last in zip(range_starts, range_ends):
            yield chain, first, last, "incomplete", last - first + 1


def event_catalog(world):
    def count_topics(log):
        return 4 - (log.topic0, log.topic1, log.topic2, log.topic3).count(None)

    for key, logs in group_by(
        deduplicate(world.table("evm_logs")), "chain", "topic0", count_topics
    ).items():
        emitters, sizes = Counter(log.address for log in logs), [
            len(log.data) for log in logs
        ]
        top_emitter = min(emitters, key=lambda emitter: (-emitters[emitter], emitter))
        unaligned_count = sum(size % 32 > 0 for size in sizes)
        yield *key, len(logs), len(emitters), min(sizes), max(
            sizes
        ), unaligned_count, top_emitter


def nonce_gaps(world):
    for key, rows in group_by(
        world.table("evm_transactions"), "chain", "from_address"
    ).items():
        for prev_nonce, next_nonce in pairwise(sorted(row.nonce for row in rows)):
            if next_nonce > prev_nonce + 1:
                yield *key, prev_nonce + 1, next_nonce - 1, next_nonce - prev_nonce - 1


def quarantined_amounts(world):
    index_columns = {
        "transactions": "transaction_index",
        "native_transfers": "transfer_index",
    }
    for dataset, index_column in index_columns.items():
        for row in world.table(f"evm_{dataset}"):
            if amount(row) is None:
                row_key = (
                    row.block_number,
                    getattr(row, index_column),
                    row.transaction_hash,
                )
                yield row.chain, dataset, *row_key, row.value_string
