"""Tests for event and call decoding with hand-computed results. Malformed inputs are synthetic."""

import pytest

from chainmill.columns import ADDRESS, I32, I256, U256
from chainmill.functions import abi
from chainmill.functions.display import format_for_display
from chainmill.operators import balances, standards
from chainmill.operators.events import Event, Field, decode
from chainmill.queries.inputs import Inputs
from tests import made_up as make
from tests.compare import assert_rows_equal, collect_rows
from tests.made_up import abi_encode_string, address, log, words

TOKEN, COIN = address(100), address(200)


@pytest.fixture
def inputs_with(spark, tmp_path):
    chains = [make.chain(wrapped_native=COIN), make.chain("beta")]
    return lambda *logs: Inputs(
        spark, make.add_files(tmp_path, evm_logs=list(logs), chains=chains)
    )


def test_topic_count_distinguishes_erc20_from_erc721(inputs_with):
    inputs = inputs_with(
        log(1, 0, TOKEN, [make.TRANSFER, 1, 2], words(5)),
        log(1, 1, TOKEN, [make.TRANSFER, 1, 2, 9]),
        log(1, 2, TOKEN, [make.TRANSFER], words(1, 2, 5)),
        log(1, 3, TOKEN, [make.TRANSFER, None, 2, 9]),
    )
    assert collect_rows(inputs.erc20_transfers().select("log_index")) == [(0,)]
    assert collect_rows(
        inputs.events(standards.ERC721_TRANSFER).select("log_index")
    ) == [(1,)]


def test_transfer_value_is_decoded_from_trailing_data_bytes(inputs_with):
    payloads = [b"", b"\1\0", words(5, 7)]
    inputs = inputs_with(
        *(log(1, i, TOKEN, [make.TRANSFER, 1, 2], p) for i, p in enumerate(payloads))
    )
    assert_rows_equal(
        inputs.erc20_transfers().select("value"), [(words(n),) for n in (0, 256, 7)]
    )


def test_only_configured_wrapped_native_token_mints_and_burns(inputs_with):
    inputs = inputs_with(
        log(1, 0, COIN, [make.DEPOSIT, 1], words(9)),
        log(1, 1, COIN, [make.WITHDRAWAL, 1], words(4)),
        log(1, 2, TOKEN, [make.DEPOSIT, 1], words(9)),
        log(1, 3, COIN, [make.DEPOSIT, 1], words(9), chain="beta"),
    )
    assert_rows_equal(
        inputs.erc20_transfers().select("from_address", "to_address", "value"),
        [(address(0), address(1), words(9)), (address(1), address(0), words(4))],
    )


def test_balances_keep_negatives_drop_zeros_and_wrap_on_overflow(inputs_with):
    transfers = [(0, 1, 100), (1, 2, 100), (3, 4, 2**256 - 1), (5, 5, 8)]
    inputs = inputs_with(
        *(make.token_transfer(block, *args) for block, args in enumerate(transfers))
    )
    actual = balances.erc20_balances(inputs.erc20_transfers()).select(
        "address", "balance"
    )
    expected = {0: "-100", 2: "100", 3: "1", 4: "-1"}
    assert_rows_equal(
        format_for_display(actual, balance=I256),
        [(address(n), text) for n, text in expected.items()],
    )


def test_swap_with_missing_topics_and_truncated_data_is_kept(inputs_with):
    inputs = inputs_with(
        log(1, 0, TOKEN, [make.V3_SWAP], words(-5)),
        log(
            1, 1, TOKEN, [make.V3_SWAP, 1, 2], words(1, -1, 2**96, 2**200 - 1, -887272)
        ),
    )
    swaps = format_for_display(
        inputs.events(standards.V3_SWAP), **standards.V3_SWAP.columns
    )
    assert_rows_equal(
        swaps.select("sender", "amount0", "amount1", "liquidity", "tick"),
        [(None, "-5", "0", "0", 0), (address(1), "1", "-1", str(2**128 - 1), -887272)],
    )


def test_custom_event_decodes_to_typed_columns(inputs_with):
    topic = make.digest("Staked")
    fields = (
        Field("from", "topic1", ADDRESS),
        Field("amount", abi.word(0), U256),
        Field("lock days", abi.word(1), I32),
    )
    staked = Event(
        "Staked", f"0x{topic.hex()}", fields, (True, False), emitter=TOKEN.hex()
    )
    inputs = inputs_with(
        log(1, 0, TOKEN, [topic, 7], words(12, -3)),
        log(1, 1, COIN, [topic, 7], words(12, -3)),
        log(1, 2, TOKEN, [topic, 7, 8], words(12, -3)),
    )
    decoded = decode(inputs.logs(), staked)
    assert decoded.columns == list(staked.columns)
    assert collect_rows(decoded.select("from", "amount", "lock days")) == [
        (address(7), words(12), -3)
    ]


def test_rejects_invalid_event_definitions():
    with pytest.raises(ValueError, match="unknown field type"):
        Field("amount", abi.word(0), "u512")
    with pytest.raises(ValueError, match="not 32 bytes"):
        str(Event("Short", "0x1234", ()).condition)


@pytest.mark.parametrize(
    "decoder, cases",
    [
        (
            abi.returned_text,
            [
                (abi_encode_string(b"Coin"), "Coin"),
                (abi_encode_string(b""), ""),
                (abi_encode_string(b" a\0'\\ "), " a\0'\\ "),
                (abi_encode_string("\U0001f680".encode() * 900), "\U0001f680" * 900),
                (words(33) + b"\0" + words(2) + b"ok", "ok"),
                (words(0), ""),
                (words(32, 3) + b"ab", None),
                (b"Coin".ljust(32, b"\0"), None),
                (words(2**255, 1), None),
                (words(32, 2**255), None),
                (words(2**31 - 1, 2**31 - 1), None),
                (words(32, 2**31 - 1), None),
                (abi_encode_string(b"\xc0\x80"), None),
                (abi_encode_string(b"\xed\xa0\x80"), None),
                (abi_encode_string(b"\xf4\x90\x80\x80"), None),
                (abi_encode_string(b"\xe2\x82"), None),
            ],
        ),
        (
            abi.returned_uint8,
            [(words(255, 9), 255), (words(0), 0), (words(256), None), (b"\6", None)],
        ),
        (
            abi.returned_address,
            [(words(5, 9), address(5)), (words(2**160), None), (bytes(31), None)],
        ),
    ],
    ids=["text", "uint8", "address"],
)
def test_decodes_call_results(spark, decoder, cases):
    cases = [*cases, (b"", None), (None, None)]
    results = spark.createDataFrame(
        [(return_data,) for return_data, _ in cases], "result binary"
    )
    assert collect_rows(results.selectExpr(decoder("result"))) == [
        (value,) for _, value in cases
    ]
