"""DuckDB SQL reference implementations of the core reports, used by tests to check results.

Each query reads the input tables as views of the same name. DuckDB's BIGNUM is exact only for
addition and subtraction, so words are decoded bit by bit and modulo is computed by subtraction.
"""

from chainmill.operators import metadata, standards

_ZERO_ADDRESS = f"'{'0' * 40}'"
_TIMESTAMP = "make_timestamp(timestamp * 1000000)"
_DATE = f"{_TIMESTAMP}::DATE"
_DIGITS = "ltrim(value_string, '0')"
_AMOUNT = f"coalesce(nullif({_DIGITS}, ''), '0')"
_VALID_AMOUNT = f"""(regexp_full_match(value_string, '[0-9]+') AND length({_DIGITS}) <= 78
    AND lpad({_DIGITS}, 78, '0') < '{2**256}')"""
_POSITION_COLUMNS = f"""block_number, {_TIMESTAMP} AS timestamp, hex(transaction_hash) AS transaction_hash,
    transaction_index, log_index"""


def _hex_columns(*columns: str) -> str:
    return ", ".join(f"hex({column}) AS {column}" for column in columns)


def _address(topic: str) -> str:
    return f"hex({topic}[13:32])"


def _word(index: int) -> str:
    return f"unhex(lpad(hex(data[{32 * index + 1}:{32 * index + 32}]), 64, '0'))"


def _decode_unsigned(blob: str) -> str:
    bits = f"string_split((unhex('00') || {blob})::BIT::VARCHAR, '')::BIGNUM[]"
    return f"list_reduce({bits}, lambda number, digit: number + number + digit)"


def _decode_signed(blob: str, bits: int = 256) -> str:
    return f"({_decode_unsigned(blob)} - if({blob} >= unhex('80'), '{2**bits}', '0')::BIGNUM)"


def _wrap_to_256_bits(total: str, signed: bool = False) -> str:
    """Build SQL that reduces a sum of fewer than 2^40 words modulo 2^256 and casts it to text."""
    offset = 2**255 if signed else 0
    multiples = ", ".join(f"'{2**power}'" for power in range(296, 255, -1))
    remainder = f"""list_reduce(
        [{total} + '{2**296 + offset}'::BIGNUM] || [{multiples}]::BIGNUM[],
        lambda rest, multiple: if(rest >= multiple, rest - multiple, rest))"""
    return f"({remainder} - '{offset}'::BIGNUM)::VARCHAR"


def _took_effect(table: str) -> str:
    return f"""{table}
    JOIN (SELECT DISTINCT chain, block_number, timestamp FROM evm_blocks)
        USING (chain, block_number)
    ANTI JOIN (SELECT chain, transaction_hash FROM evm_transactions WHERE NOT success)
        USING (chain, transaction_hash)"""


RAW_BLOCKS = f"""
SELECT chain, block_number, {_TIMESTAMP} AS timestamp, {_hex_columns("block_hash", "author")}, gas_used,
    coalesce(base_fee_per_gas, 0) AS base_fee_per_gas, {_hex_columns("extra_data")}
FROM evm_blocks"""

RAW_TRANSACTIONS = f"""
SELECT chain, block_number, {_TIMESTAMP} AS timestamp, {_hex_columns("transaction_hash")},
    transaction_index, nonce, {_hex_columns("from_address", "to_address", "contract_address")},
    {_AMOUNT} AS value, {_hex_columns("input")}, gas_limit, gas_used,
    coalesce(gas_price, 0) AS gas_price, transaction_type, max_priority_fee_per_gas,
    max_fee_per_gas, success, n_input_bytes, n_input_zero_bytes, n_input_nonzero_bytes
FROM evm_transactions
WHERE success AND {_VALID_AMOUNT}"""

RAW_LOGS = f"""
SELECT chain, {_POSITION_COLUMNS}, {_hex_columns("address", "topic0", "topic1", "topic2", "topic3", "data")}
FROM evm_logs"""

RAW_NATIVE_TRANSFERS = f"""
SELECT chain, block_number, {_TIMESTAMP} AS timestamp, {_hex_columns("transaction_hash")},
    transaction_index, transfer_index, {_hex_columns("from_address", "to_address")}, {_AMOUNT} AS value
FROM {_took_effect("evm_native_transfers")}
WHERE {_VALID_AMOUNT} AND {_AMOUNT} != '0'"""

RAW_CONTRACTS = f"""
SELECT chain, block_number, {_TIMESTAMP} AS timestamp, {_hex_columns("transaction_hash")}, create_index,
    {_hex_columns("contract_address", "deployer", "factory", "init_code", "code", "init_code_hash")},
    n_init_code_bytes, n_code_bytes, {_hex_columns("code_hash")}
FROM {_took_effect("evm_contracts")}"""

ERC20_TRANSFERS = f"""
WITH moves AS (
    SELECT *, {_address("topic1")} AS from_address, {_address("topic2")} AS to_address
    FROM evm_logs
    WHERE topic0 = unhex('{standards.TRANSFER_TOPIC}') AND topic3 IS NULL
    UNION ALL
    SELECT evm_logs.*, {_ZERO_ADDRESS}, {_address("topic1")}
    FROM evm_logs JOIN chains USING (chain)
    WHERE topic0 = unhex('{standards.DEPOSIT_TOPIC}') AND address = wrapped_native
    UNION ALL
    SELECT evm_logs.*, {_address("topic1")}, {_ZERO_ADDRESS}
    FROM evm_logs JOIN chains USING (chain)
    WHERE topic0 = unhex('{standards.WITHDRAWAL_TOPIC}') AND address = wrapped_native)
SELECT chain, hex(address) AS contract, {_POSITION_COLUMNS}, from_address, to_address,
    {_decode_unsigned("data[-32:]")}::VARCHAR AS value
FROM moves
WHERE from_address IS NOT NULL AND to_address IS NOT NULL"""

_HAS_ALL_TOPICS = "topic1 IS NOT NULL AND topic2 IS NOT NULL AND topic3 IS NOT NULL"

ERC721_TRANSFERS = f"""
SELECT chain, hex(address) AS contract, {_POSITION_COLUMNS},
    {_address("topic1")} AS from_address, {_address("topic2")} AS to_address,
    {_decode_unsigned("topic3")}::VARCHAR AS token_id
FROM evm_logs
WHERE topic0 = unhex('{standards.TRANSFER_TOPIC}') AND {_HAS_ALL_TOPICS}"""

ERC1155_TRANSFERS = f"""
SELECT chain, hex(address) AS contract, {_POSITION_COLUMNS}, {_address("topic1")} AS operator,
    {_address("topic2")} AS from_address, {_address("topic3")} AS to_address,
    {_decode_unsigned(_word(0))}::VARCHAR AS token_id, {_decode_unsigned(_word(1))}::VARCHAR AS value
FROM evm_logs
WHERE topic0 = unhex('{standards.TRANSFER_SINGLE_TOPIC}') AND {_HAS_ALL_TOPICS}"""

AMM_V2_POOLS = f"""
SELECT chain, hex(address) AS factory, {_POSITION_COLUMNS}, rpad(hex(data[13:32]), 40, '0') AS pool,
    {_address("topic1")} AS token0, {_address("topic2")} AS token1,
    {_decode_unsigned(_word(1))}::VARCHAR AS pool_index
FROM evm_logs
WHERE topic0 = unhex('{standards.PAIR_CREATED_TOPIC}')"""

_SWAP_COLUMNS = f"""chain, hex(address) AS pool, {_POSITION_COLUMNS},
    {_address("topic1")} AS sender, {_address("topic2")} AS recipient"""

AMM_V2_SWAPS = f"""
SELECT {_SWAP_COLUMNS},
    {_decode_unsigned(_word(0))}::VARCHAR AS amount0_in, {_decode_unsigned(_word(1))}::VARCHAR AS amount1_in,
    {_decode_unsigned(_word(2))}::VARCHAR AS amount0_out, {_decode_unsigned(_word(3))}::VARCHAR AS amount1_out
FROM evm_logs
WHERE topic0 = unhex('{standards.V2_SWAP_TOPIC}')"""

AMM_V3_SWAPS = f"""
SELECT {_SWAP_COLUMNS},
    {_decode_signed(_word(0))}::VARCHAR AS amount0, {_decode_signed(_word(1))}::VARCHAR AS amount1,
    {_decode_unsigned(_word(2))}::VARCHAR AS sqrt_price_x96,
    {_decode_unsigned(f"{_word(3)}[17:32]")}::VARCHAR AS liquidity,
    {_decode_signed(f"{_word(4)}[29:32]", 32)}::VARCHAR::INTEGER AS tick
FROM evm_logs
WHERE topic0 = unhex('{standards.V3_SWAP_TOPIC}')"""

ERC20_BALANCES = f"""
WITH transfers AS ({ERC20_TRANSFERS}),
legs AS (
    SELECT chain, contract, to_address AS address, value::BIGNUM AS change FROM transfers
    UNION ALL
    SELECT chain, contract, from_address, -(value::BIGNUM) FROM transfers)
SELECT * FROM (
    SELECT chain, contract, address, {_wrap_to_256_bits("sum(change)", signed=True)} AS balance
    FROM legs GROUP BY chain, contract, address)
WHERE balance != '0'"""

AMM_V3_STATS = f"""
SELECT chain, pool, timestamp::DATE AS date, count(*) AS swap_count,
    {_wrap_to_256_bits("sum(ltrim(amount0, '-')::BIGNUM)")} AS volume0,
    {_wrap_to_256_bits("sum(ltrim(amount1, '-')::BIGNUM)")} AS volume1
FROM ({AMM_V3_SWAPS})
GROUP BY chain, pool, date"""

ERC721_OWNERS = f"""
SELECT chain, contract, token_id, to_address AS owner, block_number, log_index
FROM ({ERC721_TRANSFERS})
QUALIFY to_address != {_ZERO_ADDRESS} AND 1 = row_number() OVER (
    PARTITION BY chain, contract, token_id ORDER BY block_number DESC, log_index DESC)"""

ACTIVE_EOA_SUMMARY = f"""
SELECT chain, from_address AS eoa, count(*) AS number_of_transactions,
    min(timestamp) AS first_transaction_time, max(timestamp) AS last_transaction_time,
    sum(gas_used)::BIGINT AS total_gas_used,
    {_wrap_to_256_bits("sum(value::BIGNUM)")} AS total_value_transferred,
    total_value_transferred::DOUBLE / count(*) AS average_transaction_value,
    max(value::BIGNUM)::VARCHAR AS max_transaction_value,
    min(value::BIGNUM)::VARCHAR AS min_transaction_value,
    count(DISTINCT coalesce(to_address, {_ZERO_ADDRESS})) AS number_of_unique_to,
    count(contract_address) AS number_of_contracts_created
FROM ({RAW_TRANSACTIONS})
GROUP BY chain, from_address"""


def _decode_uint32(word: str) -> str:
    return f"""CASE WHEN regexp_full_match(hex({word}), '0{{56}}.{{8}}')
        THEN ('0x' || hex({word})[57:])::BIGINT END"""


_REPLIES_CTE = f"""replies AS (
    SELECT DISTINCT chain, hex(contract) AS contract, lower(hex(selector)) AS selector,
        {_decode_uint32("result[1:32]")} AS head,
        {_decode_uint32("result[head + 1:head + 32]")} AS size,
        CASE WHEN head + 32 + size <= octet_length(result)
            THEN try(decode(result[head + 33:head + 32 + size])) END AS as_string,
        CASE WHEN head <= 255 THEN head::SMALLINT END AS as_smallint,
        nullif(regexp_extract(hex(result), '^0{{24}}(.{{40}})', 1), '') AS as_address
    FROM call_results)"""


def _build_dimension_query(events_sql: str, dimension: metadata.Dimension) -> str:
    fields = (
        f"max(as_{getter.type}) FILTER (selector = '{getter.selector}') AS {getter.name}"
        for getter in dimension.getters
    )
    return f"""
    WITH {_REPLIES_CTE}
    SELECT chain, contract AS {dimension.key}, {", ".join(fields)}
    FROM (SELECT DISTINCT chain, {dimension.key} AS contract FROM ({events_sql}))
    LEFT JOIN replies USING (chain, contract)
    GROUP BY chain, contract"""


ERC20_META = _build_dimension_query(ERC20_TRANSFERS, metadata.ERC20_META)
ERC721_META = _build_dimension_query(ERC721_TRANSFERS, metadata.ERC721_META)
AMM_V3_POOLS = _build_dimension_query(AMM_V3_SWAPS, metadata.V3_POOL_TOKENS)


def _build_recipient_activity_query(days: int) -> str:
    return f"""
    WITH recent AS (
        FROM evm_transactions WHERE success
        QUALIFY timestamp >= max(timestamp) OVER (PARTITION BY chain) - {days} * 86400),
    activity AS (
        SELECT chain, hex(to_address) AS contract, count(*) AS transaction_count,
            count(DISTINCT from_address) AS unique_senders_count
        FROM recent GROUP BY ALL),
    deployments AS (
        SELECT chain, hex(contract_address) AS contract, min({_TIMESTAMP}) AS deployment_timestamp
        FROM recent GROUP BY ALL),
    tokens AS (FROM ({ERC20_META}) WHERE contract != {_ZERO_ADDRESS})
    SELECT chain, contract AS address, deployment_timestamp, transaction_count,
        unique_senders_count, tokens.contract IS NOT NULL AS is_erc20, name AS erc20_name
    FROM activity
    LEFT JOIN deployments USING (chain, contract)
    LEFT JOIN tokens USING (chain, contract)"""


RECIPIENT_ACTIVITY = _build_recipient_activity_query(30)

_NAMED_LABELS = """(
    SELECT hex(address) AS address, label, entity_id, entity_name AS entity
    FROM address_labels LEFT JOIN entities USING (entity_id))"""

HOT_CONTRACTS = f"""
SELECT chain, address, entity, label, deployment_timestamp, transaction_count,
    unique_senders_count, is_erc20, erc20_name
FROM ({_build_recipient_activity_query(7)}) LEFT JOIN {_NAMED_LABELS} USING (address)
QUALIFY 1000 >= row_number() OVER (
    PARTITION BY chain
    ORDER BY unique_senders_count DESC, transaction_count DESC,
        address NULLS LAST, label NULLS LAST, entity NULLS LAST)"""

LABELLED_ADDRESSES = f"""
WITH roles AS (
    SELECT chain, hex(from_address) AS address, true AS sends FROM evm_transactions WHERE success
    UNION ALL
    SELECT chain, hex(to_address), false FROM evm_transactions WHERE success),
activity AS (
    SELECT chain, address, count(*) FILTER (sends) AS sent_count,
        count(*) FILTER (NOT sends) AS received_count
    FROM roles WHERE address IS NOT NULL GROUP BY ALL)
SELECT * FROM activity LEFT JOIN {_NAMED_LABELS} USING (address)"""

EVENT_CATALOG = """
WITH logs AS (
    SELECT DISTINCT *, list_count([topic0, topic1, topic2, topic3])::INTEGER AS topic_count,
        octet_length(data)::INTEGER AS bytes
    FROM evm_logs),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY chain, topic0, topic_count, address) AS emitted FROM logs)
SELECT chain, hex(topic0) AS topic0, topic_count, count(*) AS log_count,
    count(DISTINCT address) AS emitter_count, min(bytes) AS min_data_bytes,
    max(bytes) AS max_data_bytes, count(*) FILTER (bytes % 32 != 0) AS ragged_logs,
    hex(first(address ORDER BY emitted DESC, address)) AS top_emitter
FROM counted GROUP BY ALL"""

DAILY_CHAIN_ACTIVITY = f"""
WITH transactions AS (
    SELECT *, {_DATE} AS date,
        min({_DATE}) FILTER (success) OVER (PARTITION BY chain, from_address) AS first_date
    FROM (SELECT DISTINCT * FROM evm_transactions))
SELECT chain, date, count(*) FILTER (success) AS transaction_count,
    count(*) FILTER (NOT success) AS failed_count,
    count(DISTINCT from_address) FILTER (success) AS active_senders,
    count(DISTINCT from_address) FILTER (date = first_date) AS new_senders,
    count(contract_address) FILTER (success) AS contracts_created,
    sum(if(success, gas_used, 0))::BIGINT AS gas_used,
    sum(if(success, gas_used, 0) * coalesce(gas_price, 0)::HUGEINT)::VARCHAR AS fees
FROM transactions GROUP BY chain, date"""
