"""Expected results for balances and token reports."""

from collections import Counter, defaultdict
from itertools import zip_longest

from tests import made_up
from tests.expected.events import batch_transfers, single_transfers
from tests.expected.world import (
    ZERO_ADDRESS,
    address,
    chain_order,
    day,
    fields,
    group_by,
    to_utc_datetime,
    net_amounts,
    deduplicate,
    format_int256,
    unsigned,
    word,
    wrap_int256,
)


def erc20_balances(world):
    return [
        (*key, str(total)) for key, total in net_amounts(world.erc20).items() if total
    ]


stream_erc20_balances = erc20_balances


def backfill_erc20_balances(world):
    historical_balances = net_amounts(filter(world.is_history, world.erc20))
    for key, total in net_amounts(world.erc20).items():
        if total or historical_balances.get(key):
            yield *key, str(historical_balances.get(key, 0)), str(total)


def merge_partials(world):
    partial_counts = Counter(
        key for rows in group_by(world.erc20, day).values() for key in net_amounts(rows)
    )
    return [
        (*key, partial_counts[key], str(total))
        for key, total in net_amounts(world.erc20).items()
    ]


def erc20_balance_history(world):
    balances = defaultdict(int)
    changes = net_amounts(world.erc20, "block_number")
    for (chain, contract, block, holder), change in sorted(changes.items()):
        balances[chain, contract, holder] += change
        yield chain, contract, holder, block, str(change), format_int256(
            balances[chain, contract, holder]
        )


def erc20_top_holders(world, count=100):
    for token, rows in group_by(world.holdings, "chain", "contract").items():
        total = sum(row.balance for row in rows)
        for rank, row in enumerate(
            sorted(rows, key=lambda r: (-r.balance, r.holder))[:count], 1
        ):
            yield *token, rank, row.holder, str(row.balance), row.balance / total


def erc20_token_summary(world):
    holder_counts = Counter((row.chain, row.contract) for row in world.holdings)
    for token, rows in group_by(world.erc20, "chain", "address").items():
        minted = sum(row.value for row in rows if row.sender == ZERO_ADDRESS)
        burned = sum(row.value for row in rows if row.recipient == ZERO_ADDRESS)
        decimals = world.decimals(*token)
        supply = wrap_int256(minted - burned)
        yield (
            *token,
            world.text(*token, "symbol"),
            decimals,
            len(rows),
            holder_counts[token],
            unsigned(minted),
            unsigned(burned),
            str(supply),
            None if decimals is None else supply / 10**decimals,
        )


def erc20_daily_stats(world):
    for token, transfers in group_by(world.erc20, "chain", "address").items():
        balances, prev_holders = defaultdict(int), set()
        for (date,), rows in sorted(group_by(transfers, day).items()):
            for (_, _, holder), change in net_amounts(rows).items():
                balances[holder] += change
            holders = {
                holder for holder, total in balances.items() if wrap_int256(total) > 0
            } - {ZERO_ADDRESS}
            volume = unsigned(sum(row.value for row in rows))
            yield *token, date, len(rows), volume, len(holders), len(
                holders - prev_holders
            ), len(prev_holders - holders)
            prev_holders = holders


def wrapped_native_reconciliation(world):
    daily_totals = defaultdict(Counter)
    for row in deduplicate(world.erc20):
        if row.topic0 != made_up.TRANSFER:
            daily_totals[row.chain, day(row)][row.topic0] += row.value
    for row in deduplicate(world.raw["native_transfers"]):
        for column in ("to_address", "from_address"):
            if getattr(row, column) == world.chains[row.chain].wrapped_native:
                daily_totals[row.chain, day(row)][column] += row.value
    running_difference = Counter()
    for (chain, date), totals in sorted(daily_totals.items()):
        flow_types = (made_up.DEPOSIT, made_up.WITHDRAWAL, "to_address", "from_address")
        deposited, withdrawn, inflow, outflow = sums = [
            totals[flow_type] for flow_type in flow_types
        ]
        difference = (inflow - outflow) - (deposited - withdrawn)
        running_difference[chain] += difference
        yield chain, date, *map(unsigned, sums), format_int256(
            difference
        ), format_int256(running_difference[chain])


def _nft_histories(world):
    sorted_transfers = sorted(deduplicate(world.erc721), key=chain_order)
    return group_by(sorted_transfers, "chain", "address", "token_id")


def erc721_ownership_history(world):
    for nft, rows in _nft_histories(world).items():
        for row, next_row in zip_longest(rows, rows[1:]):
            if row.recipient != ZERO_ADDRESS:
                valid_to = next_row and to_utc_datetime(next_row.timestamp)
                acquisition = fields(row, "recipient block_number log_index timestamp")
                yield *nft, *acquisition, valid_to, valid_to is None


def stream_erc721_owners(world):
    for nft, (*_, latest) in _nft_histories(world).items():
        if latest.recipient != ZERO_ADDRESS:
            yield *nft, latest.recipient, latest.block_number, latest.log_index


def erc721_collection_stats(world):
    owner_balances = defaultdict(Counter)
    for chain, contract, _, owner, _, _ in stream_erc721_owners(world):
        owner_balances[chain, contract][owner] += 1
    for key, rows in group_by(deduplicate(world.erc721), "chain", "address").items():
        yield (
            *key,
            world.text(*key, "name"),
            len(rows),
            sum(row.sender == ZERO_ADDRESS for row in rows),
            sum(row.recipient == ZERO_ADDRESS for row in rows),
            owner_balances[key].total(),
            len(owner_balances[key]),
            max(owner_balances[key].values(), default=0),
        )


def erc1155_balances(world):
    totals = net_amounts(
        [*single_transfers(world), *batch_transfers(world)], "token_id"
    )
    return [(*key, str(total)) for key, total in totals.items() if total]


def transfer_legs(world):
    for row in world.erc20:
        token = (row.chain, row.address)
        position = fields(row, "block_number timestamp log_index")
        yield *token, row.sender, *position, "debit", row.recipient, str(row.value)
        yield *token, row.recipient, *position, "credit", row.sender, str(row.value)


def erc20_allowances(world):
    balances = {
        (row.chain, row.contract, row.holder): row.balance for row in world.holdings
    }
    latest_approvals = {
        (log.chain, log.address, address(log.topic1), address(log.topic2)): log
        for log in sorted(world.logs_of(made_up.APPROVAL), key=chain_order)
        if log.topic1 and log.topic2 and not log.topic3
    }
    for key, log in latest_approvals.items():
        if allowance := word(log, 0):
            exposure = min(allowance, balances.get(key[:3], 0))
            yield *key, to_utc_datetime(log.timestamp), str(
                allowance
            ), allowance >= 2**255, str(exposure)


def erc721_sales(world):
    payments = group_by(
        deduplicate(world.raw["native_transfers"]),
        "chain",
        "transaction_hash",
        "to_address",
    )
    transfers = [
        row
        for row in deduplicate(world.erc721)
        if len({row.sender, row.recipient, ZERO_ADDRESS}) == 3
    ]
    for sale_key, rows in group_by(
        transfers, "chain", "transaction_hash", "sender"
    ).items():
        proceeds = sum(payment.value for payment in payments.get(sale_key, []))
        columns = (
            "chain address token_id block_number timestamp log_index sender recipient"
        )
        for row in rows if proceeds else []:
            yield *fields(row, columns), len(rows), unsigned(
                proceeds
            ), proceeds % 2**256 / len(rows)


def token_impersonators(world):
    holder_counts = Counter((row.chain, row.contract) for row in world.holdings)
    originals = {}
    for token in sorted(
        group_by(world.erc20, "chain", "address"), key=lambda t: (-holder_counts[t], t)
    ):
        symbol = world.text(*token, "symbol")
        if normalized_symbol := (symbol or "").replace(" ", "").upper():
            original = originals.setdefault((token[0], normalized_symbol), token)
            if original != token:
                yield *token, symbol, holder_counts[token], original[1], holder_counts[
                    original
                ]
