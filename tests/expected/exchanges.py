"""Expected results for DEX pools, trades and prices."""

from collections import deque
from fractions import Fraction
from itertools import pairwise

from tests import made_up
from tests.expected.world import (
    address,
    chain_order,
    date_range,
    day,
    fields,
    group_by,
    to_utc_datetime,
    deduplicate,
    format_int256,
    unsigned,
    word,
)


def amm_v3_stats(world):
    for key, rows in group_by(world.v3_swaps, "chain", "address", day).items():
        volumes = sum(abs(row.amount0) for row in rows), sum(
            abs(row.amount1) for row in rows
        )
        yield *key, len(rows), *map(unsigned, volumes)


stream_amm_v3_stats = amm_v3_stats


def amm_v2_stats(world):
    for key, rows in group_by(
        world.logs_of(made_up.V2_SWAP), "chain", "address", day
    ).items():
        creation_event = world.first_v2_pools.get(key[:2])
        volumes = (
            sum(word(row, side) + word(row, side + 2) for row in rows)
            for side in (0, 1)
        )
        pool_metadata = creation_event and creation_event.address, *world.v2_tokens(
            *key[:2]
        )
        yield *key, *pool_metadata, len(rows), *map(unsigned, volumes)


def amm_v3_candles(world):
    swaps = sorted(
        (row for row in deduplicate(world.v3_swaps) if row.root), key=chain_order
    )
    hourly_swaps = group_by(
        swaps,
        "chain",
        "address",
        lambda row: to_utc_datetime(row.timestamp // 3600 * 3600),
    )
    for key, rows in hourly_swaps.items():
        prices = [row.root**2 / 2**192 for row in rows]
        candle = prices[0], max(prices), min(prices), prices[-1]
        yield *key, *candle, len(rows), rows[-1].tick, str(rows[-1].liquidity)


def dex_trades(world):
    columns = """chain block_number timestamp transaction_hash transaction_index log_index
        version address trader zero_for_one token_in token_out"""
    for row in world.trades:
        yield *fields(row, columns), str(row.amount_in), str(row.amount_out)


def sandwich_swaps(world):
    attributed_trades = [row for row in world.trades if row.trader]
    for (chain, block, pool), rows in group_by(
        attributed_trades, "chain", "block_number", "address"
    ).items():
        for trader_swaps in group_by(rows, "trader").values():
            for front, back in pairwise(trader_swaps):
                swaps_between = [
                    row
                    for row in rows
                    if front.log_index < row.log_index < back.log_index
                ]
                victim_count = sum(
                    row.zero_for_one == front.zero_for_one for row in swaps_between
                )
                if victim_count and back.zero_for_one != front.zero_for_one:
                    log_indexes = front.log_index, back.log_index
                    profit = format_int256(back.amount_out - front.amount_in)
                    yield chain, block, *log_indexes, pool, front.trader, victim_count, profit


def arbitrage_transactions(world):
    for key, hops in group_by(world.trades, "chain", "transaction_hash").items():
        first, last = hops[0], hops[-1]
        token_matches = (
            a.token_out and a.token_out == b.token_in
            for a, b in pairwise([*hops, first])
        )
        if len(hops) > 1 and all(token_matches):
            route = ",".join(hop.address.hex().upper() for hop in hops)
            profit = format_int256(last.amount_out - first.amount_in)
            yield *key, first.trader, first.token_in, len(hops), route, profit


def token_prices_daily(world):
    for (chain, token), trades in world.pricing.items():
        last_date = max(
            day(rows[-1]) for key, rows in world.pricing.items() if key[0] == chain
        )
        trades_by_date = group_by(trades, day)
        for date in date_range(day(trades[0]), last_date):
            if rows := trades_by_date.get((date,), []):
                price = sum(row.native for row in rows) / sum(row.units for row in rows)
            yield chain, token, date, len(rows), price


def transfer_values_asof(world):
    for row in deduplicate(world.erc20):
        trades = world.pricing.get((row.chain, row.address), [])
        prior_trades = [
            trade for trade in trades if chain_order(trade) < chain_order(row)
        ]
        price, price_block = None, None
        if row.address == world.chains[row.chain].wrapped_native:
            price = 1.0
        elif prior_trades:
            price = prior_trades[-1].native / prior_trades[-1].units
            price_block = prior_trades[-1].block_number
        transfer_key = fields(row, "chain block_number log_index address")
        yield *transfer_key, price, price_block, price and row.value * price


def wallet_portfolios(world):
    def get_native_value(row):
        if row.contract == world.chains[row.chain].wrapped_native:
            return float(row.balance)
        trades = world.pricing.get((row.chain, row.contract))
        return trades and row.balance * trades[-1].native / trades[-1].units

    for key, rows in group_by(world.holdings, "chain", "holder").items():
        values = [value for value in map(get_native_value, rows) if value]
        yield *key, len(rows), len(values), sum(values) if values else None


def amm_v2_reserves(world):
    for key, rows in group_by(
        world.logs_of(made_up.SYNC), "chain", "address", day
    ).items():
        reserve0, reserve1 = (
            word(max(rows, key=chain_order), side) % 2**128 for side in (0, 1)
        )
        price = reserve1 / reserve0 if reserve0 else None
        yield *key, *world.v2_tokens(*key[:2]), str(reserve0), str(reserve1), price


def amm_v3_pool_registry(world):
    logs_desc = sorted(
        world.logs_of(made_up.POOL_CREATED), key=chain_order, reverse=True
    )
    creation_logs = {
        (log.chain, (word(log, 1) % 2**160).to_bytes(20)): log for log in logs_desc
    }
    traded_pools = {
        key: world.v3_tokens(*key)
        for key in group_by(world.v3_swaps, "chain", "address")
    }
    for key in traded_pools.keys() - creation_logs.keys():
        yield *key, None, *traded_pools[key], None, None, "unannounced"
    for key, log in creation_logs.items():
        tokens = list(
            zip(
                traded_pools.get(key, (None, None)),
                map(address, (log.topic1, log.topic2)),
            )
        )
        has_conflict = any(
            pool_token and log_token and pool_token != log_token
            for pool_token, log_token in tokens
        )
        status = (
            "unused"
            if key not in traded_pools
            else "conflicting" if has_conflict else "active"
        )
        fee = log.topic3 and str(int.from_bytes(log.topic3))
        spacing = (word(log, 0) + 2**31) % 2**32 - 2**31
        yield *key, log.address, *(
            pool_token or log_token for pool_token, log_token in tokens
        ), fee, spacing, status


def trader_profits(world):
    attributed_trades = [
        trade for trades in world.pricing.values() for trade in trades if trade.trader
    ]
    for key, trades in group_by(attributed_trades, "chain", "trader", "token").items():
        lots, matched, unmatched, cost, proceeds = deque(), 0, 0, 0, 0
        for trade in trades:
            units = trade.units
            price = Fraction(trade.native, trade.units)
            if trade.token == trade.token_out:
                lots.append((units, price))
                continue
            while units and lots:
                lot_units, lot_price = lots.popleft()
                sold_units = min(lot_units, units)
                lots.extendleft(
                    [(lot_units - sold_units, lot_price)] * (lot_units > sold_units)
                )
                units = units - sold_units
                matched = matched + sold_units
                cost = cost + sold_units * lot_price
                proceeds = proceeds + sold_units * price
            unmatched += units
        amounts = matched, unmatched, sum(lot_units for lot_units, _ in lots)
        values = (
            cost,
            proceeds - cost,
            sum(lot_units * lot_price for lot_units, lot_price in lots),
        )
        yield *key, len(trades), *map(str, amounts), *map(float, values)
