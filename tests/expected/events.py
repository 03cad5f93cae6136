"""Decoded events and contract metadata."""

from tests import made_up
from tests.expected.world import (
    address,
    fields,
    group_by,
    has_all_topics,
    with_fields,
    format_int256,
    word,
)

LOG_METADATA_COLUMNS = (
    "chain address block_number timestamp transaction_hash transaction_index log_index"
)


def _topic_addresses(log, count):
    return [address(topic) for topic in (log.topic1, log.topic2, log.topic3)[:count]]


def erc20_transfers(world):
    for row in world.erc20:
        yield *fields(row, f"{LOG_METADATA_COLUMNS} sender recipient"), str(row.value)


def erc721_transfers(world):
    for row in world.erc721:
        yield fields(row, f"{LOG_METADATA_COLUMNS} sender recipient token_id")


def _make_erc1155_transfer(log, token_id, value, **more):
    operator, sender, recipient = _topic_addresses(log, 3)
    parties = {"operator": operator, "sender": sender, "recipient": recipient}
    return with_fields(log, **parties, token_id=str(token_id), value=value, **more)


def single_transfers(world):
    logs = world.logs_of(made_up.TRANSFER_SINGLE)
    return [
        _make_erc1155_transfer(log, word(log, 0), word(log, 1))
        for log in logs
        if has_all_topics(log)
    ]


def _decode_uint_array(data, offset):
    if offset + 32 > len(data):
        return []
    end = offset + 32 + 32 * int.from_bytes(data[offset : offset + 32])
    if end > len(data):
        return []
    return [int.from_bytes(data[at : at + 32]) for at in range(offset + 32, end, 32)]


def batch_transfers(world):
    for log in world.logs_of(made_up.TRANSFER_BATCH):
        ids, values = (
            _decode_uint_array(log.data, word(log, index)) for index in (0, 1)
        )
        if has_all_topics(log) and len(log.data) >= 64 and len(ids) == len(values):
            for index, (token_id, value) in enumerate(zip(ids, values)):
                yield _make_erc1155_transfer(log, token_id, value, batch_index=index)


def erc1155_transfers(world):
    for row in single_transfers(world):
        yield *fields(
            row, f"{LOG_METADATA_COLUMNS} operator sender recipient token_id"
        ), str(row.value)


def erc1155_batch_transfers(world):
    names = "chain address block_number log_index batch_index operator sender recipient token_id"
    for row in batch_transfers(world):
        yield *fields(row, names), str(row.value)


def amm_v2_pools(world):
    for row in world.v2_pools:
        yield *fields(row, f"{LOG_METADATA_COLUMNS} pool token0 token1"), str(
            word(row, 1)
        )


def amm_v2_swaps(world):
    for log in world.logs_of(made_up.V2_SWAP):
        yield *fields(log, LOG_METADATA_COLUMNS), *_topic_addresses(log, 2), *(
            str(word(log, i)) for i in range(4)
        )


def amm_v3_swaps(world):
    for row in world.v3_swaps:
        numbers = map(str, fields(row, "amount0 amount1 root liquidity"))
        yield *fields(row, LOG_METADATA_COLUMNS), *_topic_addresses(
            row, 2
        ), *numbers, row.tick


def stream_decode_events(world):
    def text(value):
        return (
            ""
            if value is None
            else value.hex().upper() if type(value) is bytes else str(value)
        )

    tables = (erc20_transfers, erc721_transfers, erc1155_transfers)
    for table in (*tables, amm_v2_pools, amm_v2_swaps, amm_v3_swaps):
        for chain, emitter, block, _, _, _, log_index, *values in table(world):
            yield chain, table.__name__, emitter, block, log_index, ",".join(
                map(text, values)
            )


def decode_event_fields(world):
    for log in world.table("evm_logs"):
        first, second = _topic_addresses(log, 2)
        if log.topic0 == made_up.APPROVAL and first and second and not log.topic3:
            name = "Approval"
            values = dict(owner=first, spender=second, value=str(word(log, 0)))
        elif log.topic0 == made_up.SYNC:
            name = "Sync"
            values = {f"reserve{i}": str(word(log, i) % 2**128) for i in (0, 1)}
        elif log.topic0 == made_up.POOL_CREATED:
            name = "PoolCreated"
            values = dict(token0=first, token1=second)
            values["fee"] = log.topic3 and str(int.from_bytes(log.topic3))
            values["tick_spacing"] = str((word(log, 0) + 2**31) % 2**32 - 2**31)
            values["pool"] = (word(log, 1) % 2**160).to_bytes(20)
        elif log.topic0 == made_up.V3_SWAP:
            name = "Swap"
            values = dict(amount0=format_int256(word(log, 0)))
        else:
            continue
        for field, value in values.items():
            yield log.chain, log.block_number, log.log_index, name, field, value


def erc20_meta(world):
    for key in group_by(world.erc20, "chain", "address"):
        yield *key, world.text(*key, "name"), world.text(
            *key, "symbol"
        ), world.decimals(*key)


def erc721_meta(world):
    for key in group_by(world.erc721, "chain", "address"):
        yield *key, world.text(*key, "name"), world.text(*key, "symbol")


def amm_v3_pools(world):
    for key in group_by(world.v3_swaps, "chain", "address"):
        yield *key, *world.v3_tokens(*key)


def discover_new_keys(world):
    sources = dict(
        erc20_meta=world.erc20, erc721_meta=world.erc721, amm_v3_pools=world.v3_swaps
    )
    for dimension, events in sources.items():
        for (chain, contract), rows in group_by(events, "chain", "address").items():
            if not any(map(world.is_history, rows)):
                yield chain, dimension, contract, min(row.block_number for row in rows)


def wrapped_native_events(world):
    for row in world.erc20:
        if row.topic0 != made_up.TRANSFER:
            is_deposit = row.topic0 == made_up.DEPOSIT
            yield *fields(row, LOG_METADATA_COLUMNS), is_deposit, address(
                row.topic1
            ), str(row.value)
