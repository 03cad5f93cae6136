"""Reference implementations of the sender and recipient reports."""

from collections import Counter

from tests.expected.world import (
    ZERO_ADDRESS,
    date_range,
    day,
    group_by,
    to_utc_datetime,
)


def _count_distinct(rows, name):
    return len({getattr(row, name) for row in rows})


def active_eoa_summary(world):
    for key, rows in group_by(
        world.raw["transactions"], "chain", "from_address"
    ).items():
        timestamps = [row.timestamp for row in rows]
        values = [row.value for row in rows]
        total_value = sum(values) % 2**256
        yield (
            *key,
            len(rows),
            to_utc_datetime(min(timestamps)),
            to_utc_datetime(max(timestamps)),
            sum(row.gas_used for row in rows),
            str(total_value),
            total_value / len(rows),
            str(max(values)),
            str(min(values)),
            len({row.to_address or ZERO_ADDRESS for row in rows}),
            sum(row.contract_address is not None for row in rows),
        )


stream_eoa_summary = active_eoa_summary


def backfill_eoa_summary(world):
    historical_rows = filter(world.is_history, world.raw["transactions"])
    backfilled_counts = Counter(
        (row.chain, row.from_address) for row in historical_rows
    )
    return [(*row, backfilled_counts[row[:2]]) for row in active_eoa_summary(world)]


def cross_chain_senders(world):
    for (sender,), rows in group_by(world.raw["transactions"], "from_address").items():
        counts = Counter(row.chain for row in rows)
        activity = sorted((row.timestamp, row.chain) for row in rows)
        if len(counts) > 1:
            chain_order = ",".join(dict.fromkeys(chain for _, chain in activity))
            main_chain = min(counts, key=lambda chain: (-counts[chain], chain))
            yield sender, len(counts), len(
                rows
            ), chain_order, main_chain, to_utc_datetime(activity[0][0])


def recipient_activity(world, days=30, as_of=None):
    tokens = group_by(world.erc20, "chain", "address")
    for (chain,), rows in group_by(world.successful, "chain").items():
        window_end = as_of.timestamp() if as_of else max(row.timestamp for row in rows)
        window_rows = [
            row
            for row in rows
            if window_end - days * 86400 <= row.timestamp <= window_end
        ]
        deployments = group_by(
            [row for row in window_rows if row.contract_address], "contract_address"
        )
        for (recipient,), calls in group_by(window_rows, "to_address").items():
            deployed_at = min(
                (row.timestamp for row in deployments.get((recipient,), [])),
                default=None,
            )
            is_token = recipient != ZERO_ADDRESS and (chain, recipient) in tokens
            token_name = world.text(chain, recipient, "name") if is_token else None
            sender_count = _count_distinct(calls, "from_address")
            yield chain, recipient, to_utc_datetime(deployed_at), len(
                calls
            ), sender_count, is_token, token_name


def hot_contracts(world, days=7, as_of=None, size=1000):
    def sort_key(row):
        _, recipient, entity, label, _, tx_count, sender_count, _, _ = row
        return (
            -sender_count,
            -tx_count,
            *((value is None, value) for value in (recipient, label, entity)),
        )

    rows = [
        (chain, recipient, entity, label, *rest)
        for chain, recipient, *rest in recipient_activity(world, days, as_of)
        for label, _, entity in world.names(recipient)
    ]
    for chain_rows in group_by(rows, lambda row: row[0]).values():
        yield from sorted(chain_rows, key=sort_key)[:size]


def _rank_by_calls(calls, size):
    recipient_stats = [
        (recipient, _count_distinct(rows, "from_address"), len(rows))
        for (recipient,), rows in group_by(calls, "to_address").items()
    ]
    return list(
        enumerate(
            sorted(recipient_stats, key=lambda x: (-x[1], -x[2], x[0]))[:size], start=1
        )
    )


def _calls_by_chain(world):
    return group_by(
        [row for row in world.successful if row.to_address], "chain"
    ).items()


def hot_contracts_history(world, days=7, size=1000):
    for (chain,), calls in _calls_by_chain(world):
        dated_calls, previous_ranks = [(day(row), row) for row in calls], {}
        for date in date_range(min(map(day, calls)), max(map(day, calls))):
            ranking = _rank_by_calls(
                [
                    row
                    for call_date, row in dated_calls
                    if 0 <= (date - call_date).days < days
                ],
                size,
            )
            for rank, stats in ranking:
                yield chain, date, rank, *stats, previous_ranks.get(stats[0])
            previous_ranks = {stats[0]: rank for rank, stats in ranking}


def approx_hot_contracts(world):
    for (chain,), calls in _calls_by_chain(world):
        for rank, (recipient, sender_count, tx_count) in _rank_by_calls(calls, 1000):
            yield chain, recipient, rank, sender_count, tx_count


def label_addresses(world):
    sent_counts = Counter((row.chain, row.from_address) for row in world.successful)
    received_counts = Counter(
        (row.chain, row.to_address) for row in world.successful if row.to_address
    )
    for key in {*sent_counts, *received_counts}:
        for label_fields in world.names(key[1]):
            yield *key, sent_counts[key], received_counts[key], *label_fields


def recent_deployments(world):
    for (chain,), rows in group_by(world.successful, "chain").items():
        window_start = max(row.timestamp for row in rows) - 7 * 86400
        deployments = [
            row
            for row in rows
            if row.contract_address and row.timestamp >= window_start
        ]
        for (contract,), contract_rows in group_by(
            deployments, "contract_address"
        ).items():
            yield chain, contract, to_utc_datetime(
                min(row.timestamp for row in contract_rows)
            )
