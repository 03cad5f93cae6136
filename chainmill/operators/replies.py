"""Parse a node's JSON-RPC responses into extract rows.

Responses are rows of (chain, block_number, rpc_method, attempt, body). :func:`answers` parses them
in the JVM and pivots them into one row per block, with one column for each method's result.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill import datasets
from chainmill.functions import wide
from chainmill.functions.literals import (
    BlockRanges,
    build_block_range_filter,
    create_literal_df,
)
from chainmill.operators.ordered import merge_block_ranges, to_single_block_ranges


def _string_fields_ddl(*names: str) -> str:
    return ", ".join(f"`{name}` string" for name in names)


@dataclass(frozen=True)
class Method:
    """A JSON-RPC method that is called once per block, and its result schema."""

    name: str
    column: str
    result_type: str
    extra_params: tuple = ()


_TRANSACTION_FIELDS = _string_fields_ddl(
    "hash",
    "transactionIndex",
    "nonce",
    "from",
    "to",
    "value",
    "input",
    "gas",
    "gasPrice",
    "type",
    "maxPriorityFeePerGas",
    "maxFeePerGas",
)
BLOCK = Method(
    "eth_getBlockByNumber",
    "block",
    f"""struct<{_string_fields_ddl("hash", "timestamp", "miner", "gasUsed", "baseFeePerGas", "extraData")},
        transactions array<struct<{_TRANSACTION_FIELDS}>>>""",
    extra_params=(True,),
)
RECEIPTS = Method(
    "eth_getBlockReceipts",
    "receipts",
    f"""array<struct<
        {_string_fields_ddl("transactionHash", "transactionIndex", "status", "gasUsed", "contractAddress")},
        logs array<struct<{_string_fields_ddl("logIndex", "address", "data")}, topics array<string>>>>>""",
)
TRACES = Method(
    "trace_block",
    "traces",
    f"""array<struct<{_string_fields_ddl("type", "error", "transactionHash")},
        action struct<{_string_fields_ddl("from", "to", "author", "value", "callType", "init")}>,
        result struct<{_string_fields_ddl("address", "code")}>,
        traceAddress array<bigint>, transactionPosition bigint>>""",
)

_IS_ROOT_TRACE = "array_size(trace.traceAddress) = 0"

# Whether a `trace` transfers native coin, and its payer and payee. Rewards have no payer, so they
# use the zero address.
_IS_NATIVE_TRANSFER = """(trace.type IN ('create', 'reward')
    OR (trace.type = 'call' AND trace.action.callType <=> 'call'))"""
_PAYER = f"IF(trace.type = 'reward', '0x{bytes(20).hex()}', trace.action.from)"
_PAYEE = """CASE trace.type
    WHEN 'create' THEN trace.result.address
    WHEN 'reward' THEN trace.action.author
    ELSE trace.action.to END"""


def _hex_to_binary(hex_sql: str) -> str:
    return f"unhex(substring({hex_sql}, 3))"


def _hex_to_number(hex_sql: str, data_type: str = "bigint") -> str:
    return f"CAST(conv(substring({hex_sql}, 3), 16, 10) AS {data_type})"


def _hex_to_wei(hex_sql: str) -> str:
    return _hex_to_number(hex_sql, "decimal(20,0)")


def _with_value_string(df: DataFrame, hex_sql: str) -> DataFrame:
    padded_hex = f"right(concat(repeat('0', 64), substring({hex_sql}, 3)), 64)"
    with_word = df.selectExpr("*", f"unhex({padded_hex}) AS word")
    return with_word.withColumn("value_string", wide.to_decimal_string("word"))


def answers(responses: DataFrame, methods: Iterable[Method]) -> DataFrame:
    """Return the latest non-null result per block and method, ignoring malformed JSON.

    Bodies are parsed before the shuffle, so retries and duplicates are dropped on the map side and
    a block's results are combined without a join.
    """
    methods = list(methods)
    parsed = responses.filter(
        F.col("rpc_method").isin([m.name for m in methods])
    ).selectExpr(
        "chain",
        "block_number",
        "attempt",
        *(
            f"""from_json(
                IF(rpc_method = '{method.name}', body, NULL),
                'result {method.result_type}, damaged string',
                map('columnNameOfCorruptRecord', 'damaged')) AS {method.column}"""
            for method in methods
        ),
    )
    latest_result_exprs = (
        f"""max_by({column}.result, IF({column}.damaged IS NULL AND {column}.result IS NOT NULL,
            attempt, NULL)) AS {column}"""
        for column in (method.column for method in methods)
    )
    return parsed.groupBy("block_number", "chain").agg(
        *map(F.expr, latest_result_exprs)
    )


def is_answered(methods: Iterable[Method]) -> str:
    """Build a SQL predicate for blocks that have a result for every given method."""
    return " AND ".join(f"{method.column} IS NOT NULL" for method in methods)


def is_complete(methods: Collection[Method]) -> str:
    """Build a SQL predicate for blocks that can be loaded in full.

    Stricter than :func:`is_answered`, this also detects partial results from a lagging node: each
    transaction must have its receipt and root trace. Successful native transfer traces must also
    have both a payer and a payee.
    """

    def build_coverage_check(entries: str) -> str:
        expected_hashes = (
            "transform(coalesce(block.transactions.hash, array()), hash -> lower(hash))"
        )
        actual_hashes = f"transform({entries}, entry -> lower(entry.transactionHash))"
        return f"array_size(array_except({expected_hashes}, {actual_hashes})) = 0"

    conditions = [is_answered([BLOCK])]
    if RECEIPTS in methods:
        conditions.append(build_coverage_check("receipts"))
    if TRACES in methods:
        is_missing_address = (
            f"trace.error IS NULL AND ({_PAYER} IS NULL OR {_PAYEE} IS NULL)"
        )
        conditions.append(
            build_coverage_check(f"filter(traces, trace -> {_IS_ROOT_TRACE})")
        )
        conditions.append(
            f"NOT exists(traces, trace -> {_IS_NATIVE_TRANSFER} AND {is_missing_address})"
        )
    return " AND ".join(conditions)


def find_missing_blocks(
    answered: DataFrame, requested_ranges: BlockRanges
) -> DataFrame:
    """Return the ranges of requested blocks that have no row in ``answered``."""
    schema = {
        "chain": "string",
        "first_block": "bigint",
        "last_block": "bigint",
        "weight": "int",
    }
    range_rows = [
        (chain, blocks.start, blocks.stop - 1, 1)
        for chain, blocks in requested_ranges.items()
        if blocks
    ]
    requested = create_literal_df(answered.sparkSession, schema, range_rows)
    received = to_single_block_ranges(
        answered.filter(build_block_range_filter(requested_ranges)), weight=-1
    )
    return merge_block_ranges(requested.unionByName(received), ["chain"])


def block_rows(answered: DataFrame) -> DataFrame:
    """Extract block headers. The base fee is null for blocks that predate it."""
    return answered.filter("block IS NOT NULL").selectExpr(
        "chain",
        "block_number",
        f"{_hex_to_number('block.timestamp')} AS timestamp",
        f"{_hex_to_binary('block.hash')} AS block_hash",
        f"{_hex_to_binary('block.miner')} AS author",
        f"{_hex_to_number('block.gasUsed')} AS gas_used",
        f"{_hex_to_wei('block.baseFeePerGas')} AS base_fee_per_gas",
        f"{_hex_to_binary('block.extraData')} AS extra_data",
    )


def _get_successful_receipts(answered: DataFrame) -> DataFrame:
    return (
        answered.filter("block IS NOT NULL")
        .selectExpr(
            "chain",
            "block_number",
            f"{_hex_to_number('block.timestamp')} AS timestamp",
            "explode(receipts) AS receipt",
        )
        .filter(f"{_hex_to_number('receipt.status')} = 1")
        .selectExpr(
            "*", f"{_hex_to_binary('receipt.transactionHash')} AS transaction_hash"
        )
    )


def transaction_rows(answered: DataFrame) -> DataFrame:
    """Extract successful transactions, joined to their receipts by hash."""
    transactions = answered.selectExpr(
        "chain", "block_number", "explode(block.transactions) AS sent"
    ).selectExpr(
        "*",
        f"{_hex_to_binary('sent.hash')} AS transaction_hash",
        f"{_hex_to_binary('sent.input')} AS input",
    )
    receipts = _get_successful_receipts(answered)
    joined = transactions.join(receipts, ["transaction_hash", "block_number", "chain"])
    # Latin-1 maps each byte to one character, which lets a string function count zero bytes.
    non_zero_bytes = "length(replace(decode(input, 'ISO-8859-1'), chr(0)))"
    return _with_value_string(joined, "sent.value").selectExpr(
        "chain",
        "block_number",
        "timestamp",
        "transaction_hash",
        f"{_hex_to_number('sent.transactionIndex')} AS transaction_index",
        f"{_hex_to_number('sent.nonce')} AS nonce",
        f"{_hex_to_binary('sent.from')} AS from_address",
        f"{_hex_to_binary('sent.to')} AS to_address",
        f"{_hex_to_binary('receipt.contractAddress')} AS contract_address",
        "value_string",
        "input",
        f"{_hex_to_number('sent.gas')} AS gas_limit",
        f"{_hex_to_number('receipt.gasUsed')} AS gas_used",
        f"{_hex_to_wei('sent.gasPrice')} AS gas_price",
        f"{_hex_to_number('sent.type')} AS transaction_type",
        f"{_hex_to_wei('sent.maxPriorityFeePerGas')} AS max_priority_fee_per_gas",
        f"{_hex_to_wei('sent.maxFeePerGas')} AS max_fee_per_gas",
        "true AS success",
        "bigint(length(input)) AS n_input_bytes",
        f"bigint(length(input) - {non_zero_bytes}) AS n_input_zero_bytes",
        f"bigint({non_zero_bytes}) AS n_input_nonzero_bytes",
    )


def log_rows(answered: DataFrame) -> DataFrame:
    """Extract the logs of successful transactions in blocks with a known timestamp."""
    logs = _get_successful_receipts(answered).selectExpr(
        "chain",
        "block_number",
        "timestamp",
        "transaction_hash",
        f"{_hex_to_number('receipt.transactionIndex')} AS transaction_index",
        "explode(receipt.logs) AS entry",
    )
    return logs.selectExpr(
        "* EXCEPT (entry)",
        f"{_hex_to_number('entry.logIndex')} AS log_index",
        f"{_hex_to_binary('entry.address')} AS address",
        *(
            f"{_hex_to_binary(f'get(entry.topics, {index})')} AS topic{index}"
            for index in range(4)
        ),
        f"{_hex_to_binary('entry.data')} AS data",
    )


def _get_unreverted_traces(answered: DataFrame) -> DataFrame:
    """Return the traces that were not reverted by their own error or an ancestor's.

    Each row includes its ``position`` among all traces in the block, the running count of
    ``creations``, and the transaction's ``sender``.

    When sorted by trace address, a trace's descendants follow it directly, and all sort before its
    address with a large sentinel appended. A running maximum of that upper bound over the failed
    traces therefore identifies every reverted trace without a self-join.
    """
    block_window = "OVER (PARTITION BY block_number, chain ORDER BY position)"
    call_tree_window = """OVER (
        PARTITION BY block_number, chain, transaction_hash ORDER BY trace.traceAddress)"""
    revert_bound = (
        f"IF(trace.error IS NULL, NULL, array_append(trace.traceAddress, {2**62}))"
    )
    return (
        answered.selectExpr(
            "chain", "block_number", "posexplode(traces) AS (position, trace)"
        )
        .selectExpr(
            "*",
            f"{_hex_to_binary('trace.transactionHash')} AS transaction_hash",
            f"count_if(trace.type = 'create') {block_window} AS creations",
        )
        .selectExpr(
            "*",
            f"max({revert_bound}) {call_tree_window} AS undone_until",
            f"max(IF({_IS_ROOT_TRACE}, trace.action.from, NULL)) {call_tree_window} AS sender",
        )
        .filter(
            """trace.error IS NULL
            AND (transaction_hash IS NULL OR (trace.traceAddress < undone_until) IS NOT TRUE)"""
        )
    )


def native_transfer_rows(answered: DataFrame) -> DataFrame:
    """Extract native transfers from unreverted call, create and reward traces."""
    transfer_traces = _get_unreverted_traces(answered).filter(_IS_NATIVE_TRANSFER)
    return _with_value_string(transfer_traces, "trace.action.value").selectExpr(
        "chain",
        "block_number",
        "transaction_hash",
        "trace.transactionPosition AS transaction_index",
        "bigint(position) AS transfer_index",
        f"{_hex_to_binary(_PAYER)} AS from_address",
        f"{_hex_to_binary(_PAYEE)} AS to_address",
        "value_string",
    )


def contract_rows(answered: DataFrame) -> DataFrame:
    """Extract unreverted contract creations. Bytecode is identified by its SHA-256 hash."""
    creation_traces = _get_unreverted_traces(answered).filter(
        "trace.type = 'create' AND trace.result.address IS NOT NULL"
    )
    return creation_traces.selectExpr(
        "chain",
        "block_number",
        "transaction_hash",
        "creations - 1 AS create_index",
        f"{_hex_to_binary('trace.result.address')} AS contract_address",
        f"{_hex_to_binary('sender')} AS deployer",
        f"{_hex_to_binary('trace.action.from')} AS factory",
        f"coalesce({_hex_to_binary('trace.action.init')}, X'') AS init_code",
        f"coalesce({_hex_to_binary('trace.result.code')}, X'') AS code",
    ).selectExpr(
        "*",
        "unhex(sha2(init_code, 256)) AS init_code_hash",
        "bigint(length(init_code)) AS n_init_code_bytes",
        "bigint(length(code)) AS n_code_bytes",
        "unhex(sha2(code, 256)) AS code_hash",
    )


@dataclass(frozen=True)
class Extractor:
    """The RPC methods a dataset requires, and the transform from their results to extract rows."""

    methods: tuple[Method, ...]
    rows: Callable[[DataFrame], DataFrame]


EXTRACTORS = {
    datasets.BLOCKS: Extractor((BLOCK,), block_rows),
    datasets.TRANSACTIONS: Extractor((BLOCK, RECEIPTS), transaction_rows),
    datasets.LOGS: Extractor((BLOCK, RECEIPTS), log_rows),
    datasets.NATIVE_TRANSFERS: Extractor((TRACES,), native_transfer_rows),
    datasets.CONTRACTS: Extractor((TRACES,), contract_rows),
}
