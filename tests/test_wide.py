"""Tests for 256-bit arithmetic, using Python integers as the reference."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chainmill.cli import reports
from chainmill.functions import wide
from tests import made_up as make
from tests.awkward import INVALID_AMOUNTS
from tests.compare import assert_rows_equal, collect_rows
from tests.expected import usage
from tests.expected.world import World, wrap_int256
from tests.made_up import words

_random = random.Random(7)
_BOUNDARY_VALUES = [2**bits for bits in range(257)] + [
    10**digits for digits in range(78)
]
NUMBERS = sorted(
    {
        sign * (boundary + offset) % 2**256
        for boundary in _BOUNDARY_VALUES
        for offset in (-1, 0, 1)
        for sign in (1, -1)
    }
    | {_random.getrandbits(_random.randint(1, 256)) for _ in range(1500)}
)


@pytest.fixture(params=["true", "false"], autouse=True)
def ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_words_convert_to_decimal_string_and_double(spark):
    df = spark.createDataFrame(
        [(words(number),) for number in NUMBERS], "word binary"
    ).select(
        wide.to_decimal_string("word"),
        wide.to_decimal_string("word", signed=True),
        wide.to_double("word"),
        wide.is_positive("word"),
    )
    assert collect_rows(df) == [
        (str(n), str(wrap_int256(n)), float(n), wrap_int256(n) > 0) for n in NUMBERS
    ]


def test_to_decimal_string_propagates_null(spark):
    df = spark.sql("SELECT binary(NULL) AS word")
    assert collect_rows(
        df.select(wide.to_decimal_string("word"), wide.to_decimal_string("word", True))
    ) == [(None, None)]


def test_parses_decimal_strings_with_leading_zeros(spark):
    amounts = [
        "0" * num_zeros + str(number) for number in NUMBERS for num_zeros in (0, 3, 90)
    ]
    df = spark.createDataFrame([(amount,) for amount in amounts], "text string")
    parsed_df = df.select(
        wide.is_valid_amount("text"), wide.from_decimal_string("text")
    )
    assert collect_rows(parsed_df) == [(True, words(int(amount))) for amount in amounts]


def test_rejects_malformed_and_out_of_range_amounts(spark):
    amounts = [*INVALID_AMOUNTS, f"00{2**256}", "1 ", "\n1", "1\0", "１"]
    df = spark.createDataFrame([(amount,) for amount in amounts], "text string")
    assert df.filter(wide.is_valid_amount("text")).collect() == []


def test_signed_sums_wrap_on_overflow(spark):
    terms = [
        (index % 37, _random.choice([1, 0, -1]), n) for index, n in enumerate(NUMBERS)
    ]
    df = spark.createDataFrame(
        [(*t[:2], words(t[2])) for t in terms], "key int, s int, w binary"
    )
    expected_totals = Counter()
    for key, sign, number in terms:
        expected_totals[key] += sign * number
    grouped = df.withColumn("limbs", wide.to_limbs("w")).groupBy("key")
    totals_df = wide.agg(grouped, total=wide.sum_limbs("limbs", "s"))
    assert_rows_equal(
        totals_df, [(key, words(total)) for key, total in expected_totals.items()]
    )


def test_limb_sums_do_not_overflow_for_trillions_of_rows(spark):
    row_count = 2 * 10**12
    df = spark.range(1).select(F.lit(words(-1)).alias("word"))
    grouped = df.withColumn("limbs", wide.to_limbs("word")).groupBy()
    assert_rows_equal(
        wide.agg(grouped, total=wide.sum_limbs("limbs", f"{row_count}L")),
        [(words(-row_count),)],
    )


def test_subtraction_borrows_across_all_limbs(spark):
    pairs = list(zip(NUMBERS, _random.sample(NUMBERS, len(NUMBERS)))) + [
        (0, 1),
        (2**255, 2**255),
    ]
    df = spark.createDataFrame(
        [(words(a), words(b)) for a, b in pairs], "a binary, b binary"
    )
    result_df = df.select(wide.subtract("a", "b"))
    assert collect_rows(result_df) == [(words(a - b),) for a, b in pairs]


def test_fees_are_exact_at_gas_and_price_limits(spark, tmp_path):
    max_gas, max_price = 2**63 - 1, 2**64 - 1
    cases = [
        (max_gas, max_price, 0),
        (max_gas, 1, max_price),
        (10**18, 0, 10**19),
        (10**9 + 1, 3, 4),
    ]
    blocks, transactions = [], []
    for number, (gas, price, base_fee) in enumerate(cases):
        time_fields = {"timestamp": make.BASE_TIMESTAMP + number * make.SECONDS_PER_DAY}
        blocks.append(make.block(number, base_fee_per_gas=base_fee, **time_fields))
        for index in range(3):
            tx_fields = {"gas_used": gas, "gas_price": price, "success": index == 0}
            transactions.append(
                make.transaction(number, index, **tx_fields, **time_fields)
            )
    input_dir = make.create_input_folder(
        tmp_path, evm_blocks=blocks, evm_transactions=transactions
    )
    for name in ("block_fees", "daily_chain_activity"):
        assert_rows_equal(
            reports()[name](spark, input_dir), getattr(usage, name)(World(input_dir))
        )
