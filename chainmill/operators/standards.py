"""Event definitions and decoders for the token standards and V2/V3 AMM pools."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from chainmill.columns import ADDRESS, I32, I256, U128, U256
from chainmill.functions import abi
from chainmill.functions.abi import ZERO_ADDRESS, word
from chainmill.functions.literals import build_per_chain_filter, sql_literal
from chainmill.operators.events import (
    POSITION_COLUMNS,
    Decoder,
    Event,
    Field,
    select_events,
)

# The topic0 of each event: the Keccak-256 hash of its signature.
TRANSFER_TOPIC = "ddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
APPROVAL_TOPIC = "8c5be1e5ebec7d5bd14f71427d1e84f3dd0314c0f7b2291e5b200ac8c7c3b925"
DEPOSIT_TOPIC = "e1fffcc4923d04b559f4d29a8bfc6cda04eb5b0d3c460751c2402c5c5cc9109c"
WITHDRAWAL_TOPIC = "7fcf532c15f0a6db0bd6d0e038bea71d30d808c7d98cb3bf7268a95bf5081b65"
TRANSFER_SINGLE_TOPIC = (
    "c3d58168c5ae7397731d063d5bbf3d657854427343f4c083240f7aacaa2d0f62"
)
TRANSFER_BATCH_TOPIC = (
    "4a39dc06d4c0dbc64b70af90fd698a233a518aa5d07e595d983b8c0526c8f7fb"
)
PAIR_CREATED_TOPIC = "0d3648bd0f6ba80134a33ba9275ac585d9d315f0ad8355cddefde31afa28d0e9"
V2_SWAP_TOPIC = "d78ad95fa46c994b6551d0da85fc275fe613ce37657fb8d5e3d130840159d822"
SYNC_TOPIC = "1c411e9a96e071241c2f21f7726b17ae89e3cab4c78be50e062b03a9fffbbad1"
POOL_CREATED_TOPIC = "783cca1c0412dd0d695e784568c96da2e9c22ff989357a2e8b1d9b2b4e6b7118"
V3_SWAP_TOPIC = "c42079f94a6350d7e6235f29174924f928cc2ac818eb64fed8004e115fbcca67"


def _indexed_address_fields(*names: str) -> tuple[Field, ...]:
    return tuple(
        Field(name, f"topic{index}", ADDRESS) for index, name in enumerate(names, 1)
    )


# ERC-20 and ERC-721 share event signatures. Only the token ID in topic3 distinguishes them.
ERC20_TRANSFER = Event(
    "Transfer",
    TRANSFER_TOPIC,
    (
        *_indexed_address_fields("from_address", "to_address"),
        Field("value", abi.last_word(), U256),
    ),
    topics=(True, True, False),
)
ERC20_APPROVAL = Event(
    "Approval",
    APPROVAL_TOPIC,
    (*_indexed_address_fields("owner", "spender"), Field("value", word(0), U256)),
    topics=(True, True, False),
)
ERC721_TRANSFER = Event(
    "Transfer",
    TRANSFER_TOPIC,
    (
        *_indexed_address_fields("from_address", "to_address"),
        Field("token_id", "topic3", U256),
    ),
    topics=(True, True, True),
)

_WRAPPING_FIELDS = (
    *_indexed_address_fields("owner"),
    Field("value", abi.last_word(), U256),
)
DEPOSIT = Event("Deposit", DEPOSIT_TOPIC, _WRAPPING_FIELDS, topics=(True,))
WITHDRAWAL = Event("Withdrawal", WITHDRAWAL_TOPIC, _WRAPPING_FIELDS, topics=(True,))

_ERC1155_ADDRESS_FIELDS = _indexed_address_fields(
    "operator", "from_address", "to_address"
)
ERC1155_TRANSFER = Event(
    "TransferSingle",
    TRANSFER_SINGLE_TOPIC,
    (
        *_ERC1155_ADDRESS_FIELDS,
        Field("token_id", word(0), U256),
        Field("value", word(1), U256),
    ),
    topics=(True, True, True),
)
ERC1155_BATCH = Event(
    "TransferBatch",
    TRANSFER_BATCH_TOPIC,
    _ERC1155_ADDRESS_FIELDS,
    topics=(True, True, True),
)

# Pool events match any emitter, so protocol forks are included. A missing topic decodes to null.
V2_PAIR_CREATED = Event(
    "PairCreated",
    PAIR_CREATED_TOPIC,
    (
        Field("pool", "rpad(data, 32, X'00')", ADDRESS),
        *_indexed_address_fields("token0", "token1"),
        Field("pool_index", word(1), U256),
    ),
    emitter_column="factory",
)
V2_SWAP = Event(
    "Swap",
    V2_SWAP_TOPIC,
    (
        *_indexed_address_fields("sender", "recipient"),
        Field("amount0_in", word(0), U256),
        Field("amount1_in", word(1), U256),
        Field("amount0_out", word(2), U256),
        Field("amount1_out", word(3), U256),
    ),
    emitter_column="pool",
)
V2_SYNC = Event(
    "Sync",
    SYNC_TOPIC,
    (Field("reserve0", word(0), U128), Field("reserve1", word(1), U128)),
    emitter_column="pool",
)
V3_POOL_CREATED = Event(
    "PoolCreated",
    POOL_CREATED_TOPIC,
    (
        *_indexed_address_fields("token0", "token1"),
        Field("fee", "topic3", U256),
        Field("tick_spacing", word(0), I32),
        Field("pool", word(1), ADDRESS),
    ),
    emitter_column="factory",
)
V3_SWAP = Event(
    "Swap",
    V3_SWAP_TOPIC,
    (
        *_indexed_address_fields("sender", "recipient"),
        Field("amount0", word(0), I256),
        Field("amount1", word(1), I256),
        Field("sqrt_price_x96", word(2), U256),
        Field("liquidity", word(3), U128),
        Field("tick", word(4), I32),
    ),
    emitter_column="pool",
)


def is_wrapped_native(column: str, wrapped_native: Mapping[str, bytes]) -> str:
    """Return a SQL predicate that checks whether an address is its chain's wrapped native token."""
    return build_per_chain_filter(
        {
            chain: f"{column} = {sql_literal(token)}"
            for chain, token in wrapped_native.items()
        }
    )


def _is_wrapping_event(wrapped_native: Mapping[str, bytes]) -> str:
    emitter_filter = is_wrapped_native("address", wrapped_native)
    return f"(({DEPOSIT.condition} OR {WITHDRAWAL.condition}) AND {emitter_filter})"


def decode_wrapping_events(
    logs: DataFrame, wrapped_native: Mapping[str, bytes]
) -> DataFrame:
    """Decode the Deposit and Withdrawal events of each chain's wrapped native token."""
    return logs.filter(_is_wrapping_event(wrapped_native)).selectExpr(
        "chain",
        "address AS contract",
        *POSITION_COLUMNS,
        f"{DEPOSIT.condition} AS is_deposit",
        *(f"{field.value} AS {field.name}" for field in _WRAPPING_FIELDS),
    )


def build_erc20_decoder(wrapped_native: Mapping[str, bytes]) -> Decoder:
    """Build the decoder for ERC-20 transfers.

    A wrapped native token emits no Transfer event on wrap or unwrap, so deposits must be treated
    as mints and withdrawals as burns for its balances to reconcile.
    """
    field_exprs = ERC20_TRANSFER.decoder.values
    topic1_address = field_exprs["from_address"]
    topic2_address = field_exprs["to_address"]
    address_exprs = {
        "from_address": f"IF({DEPOSIT.condition}, {ZERO_ADDRESS}, {topic1_address})",
        "to_address": f"""CASE WHEN {DEPOSIT.condition} THEN {topic1_address}
            WHEN {WITHDRAWAL.condition} THEN {ZERO_ADDRESS} ELSE {topic2_address} END""",
    }
    condition = f"{ERC20_TRANSFER.condition} OR {_is_wrapping_event(wrapped_native)}"
    return Decoder(condition, {**field_exprs, **address_exprs})


def erc20_transfers(logs: DataFrame, wrapped_native: Mapping[str, bytes]) -> DataFrame:
    """Decode ERC-20 transfers, including wraps and unwraps, in a single scan of the logs."""
    return build_erc20_decoder(wrapped_native)(logs)


def erc1155_batch_transfers(logs: DataFrame) -> DataFrame:
    """Explode ERC-1155 batch transfers into one row per token.

    Batches whose ID and value arrays are truncated or differ in length are dropped.
    """

    def build_element_expr(offset_col: str) -> str:
        return f"substring(data, {offset_col} + 1 + 32 * number, 32)"

    return (
        select_events(logs, ERC1155_BATCH)
        .selectExpr(
            "*",
            f"{abi.decode_size('data', '0')} AS ids_at",
            f"{abi.decode_size('data', '32')} AS values_at",
        )
        .selectExpr(
            "*",
            f"{abi.decode_size('data', 'ids_at')} AS id_count",
            f"{abi.decode_size('data', 'values_at')} AS value_count",
        )
        .selectExpr(
            "chain",
            "address AS contract",
            *POSITION_COLUMNS,
            *(f"{field.value} AS {field.name}" for field in ERC1155_BATCH.fields),
            f"""inline(CASE
                WHEN id_count > 0 AND id_count = value_count
                    AND greatest(ids_at, values_at) + 32 * (id_count + 1) <= length(data)
                THEN transform(sequence(1, id_count), number -> struct(
                    int(number - 1) AS batch_index,
                    {build_element_expr("ids_at")} AS token_id,
                    {build_element_expr("values_at")} AS value))
                END)""",
        )
    )
