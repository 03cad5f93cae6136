"""Exact 256-bit integer arithmetic using built-in Spark expressions.

Token amounts need up to 78 digits but Spark decimals are limited to 38, so an amount is stored as a
*word*: 32 big-endian bytes, in two's complement if signed. Spark orders binary values as unsigned
bytes, so comparisons, ``min`` and ``max`` work directly on unsigned words.

For sums, a word is split into twelve *limbs* of at most 22 bits, each stored in a long. Limbs are
summed independently with Spark's regular ``sum``, including map-side combining, and carries are
propagated once per result row. Each limb has 41 bits of headroom, enough for two trillion rows per
key. As in the EVM, results wrap modulo 2^256.

The functions take column names or SQL expressions because the formulas are written in SQL.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from chainmill.functions.literals import sql_literal

ZERO = sql_literal(bytes(32))

# Bit offset and width of the three limbs in each 64-bit quarter of a word.
_QUARTER_LIMBS = ((0, 22), (22, 21), (43, 21))
_LIMB_NAMES = tuple(f"l{index}" for index in range(12))
_MAX_U256_STRING = str(2**256 - 1)


@dataclass(frozen=True)
class _Radix:
    """A base that represents a word in ``count`` digits. ``text`` is SQL that formats one digit."""

    radix: int
    count: int
    text: str


# The sum of ten products of a base-2^32 digit and a base-10^8 digit still fits in a long.
_BINARY = _Radix(2**32, 8, "lpad(hex({}), 8, '0')")
_DECIMAL = _Radix(10**8, 10, "lpad(string({}), 8, '0')")


def _starts_with(word: str, hex_byte: str, count: int) -> str:
    return f"substring({word}, 1, {count}) = X'{hex_byte * count}'"


def _bytes_to_decimal_string(word: str, start: int | str, length: int) -> str:
    """Build SQL that converts up to eight bytes, from 1-based ``start``, to a decimal string."""
    return f"conv(hex(substring({word}, {start}, {length})), 16, 10)"


def sign(word: str) -> Column:
    """Return -1 for a negative signed word, otherwise 1."""
    return F.expr(f"IF({word} >= X'80', -1, 1)")


def is_positive(word: str) -> Column:
    """Check whether a signed word is greater than zero."""
    return F.expr(f"{word} > {ZERO} AND {word} < X'80'")


def is_valid_amount(text: str) -> Column:
    """Check whether a string contains only ASCII digits and its value fits in an unsigned word."""
    significant_digits = f"trim(LEADING '0' FROM {text})"
    return F.expr(
        f"""{text} != '' AND NOT {text} RLIKE '[^0-9]' AND (
            octet_length({text}) < 78
            OR length({significant_digits}) < 78
            OR (length({significant_digits}) = 78 AND {significant_digits} <= '{_MAX_U256_STRING}'))"""
    )


def _convert_radix(digits: str, source: _Radix, target: _Radix) -> str:
    """Build SQL that converts a little-endian digit array to a string in the target base.

    Uses long multiplication: multiply each source digit by its place value in the target base,
    sum the partial products by position, then propagate the carries.
    """
    place_values = [
        [source.radix**i // target.radix**j % target.radix for j in range(target.count)]
        for i in range(source.count)
    ]
    partial_products = f"""zip_with(
        {digits},
        from_json('{json.dumps(place_values)}', 'array<array<bigint>>'),
        (digit, place) -> transform(place, factor -> digit * factor))"""
    digit_sums = f"""aggregate(
        {partial_products},
        array_repeat(0L, {target.count}),
        (sums, product) -> zip_with(sums, product, (a, b) -> a + b))"""
    return f"""aggregate(
        {digit_sums},
        named_struct('carry', 0L, 'text', ''),
        (done, total) -> named_struct(
            'carry', (total + done.carry) DIV {target.radix},
            'text', concat({target.text.format(f"(total + done.carry) % {target.radix}")}, done.text))
        ).text"""


def from_decimal_string(text: str) -> Column:
    """Parse a decimal string that passes :func:`is_valid_amount` into a word.

    Nearly all amounts have at most 27 digits and use a fast path with at most one multiplication.
    """
    head = f"bigint(left({text}, length({text}) - 9))"
    tail = f"bigint(right({text}, 9))"
    low = f"(({head} & {2**32 - 1}) * {10**9} + {tail})"
    high = f"shiftright({head}, 32) * {10**9} + shiftright({low}, 32)"
    padded = f"concat('{'0' * 80}', {text})"
    digits = (
        f"transform(sequence(-8, -80, -8), at -> bigint(substring({padded}, at, 8)))"
    )
    return F.expr(f"""unhex(lpad(CASE
            WHEN octet_length({text}) <= 19 THEN conv({text}, 10, 16)
            WHEN octet_length({text}) <= 27
                THEN concat(hex({high}), {_BINARY.text.format(f"{low} & {2**32 - 1}")})
            ELSE {_convert_radix(digits, _DECIMAL, _BINARY)} END, 64, '0'))""")


def _decimal_string_sql(word: str, signed: bool) -> str:
    """Build SQL that formats a word as a decimal string.

    Nearly all amounts have a magnitude below 2^120, so they fit in a decimal and use a fast path.
    """
    low_120_bits = (
        f"CAST({_bytes_to_decimal_string(word, 18, 7)} AS DECIMAL(17, 0)) * {2**64}BD"
        f" + CAST({_bytes_to_decimal_string(word, 25, 8)} AS DECIMAL(20, 0))"
    )
    cases = {
        _starts_with(word, "00", 24): _bytes_to_decimal_string(word, 25, 8),
        _starts_with(word, "00", 17): f"string({low_120_bits})",
    }
    sign_prefix = "''"
    digit = f"bigint({_bytes_to_decimal_string(word, 'at', 4)})"
    if signed:
        cases[_starts_with(word, "FF", 17)] = f"string({low_120_bits} - {2**120}BD)"
        sign_prefix = f"IF({word} >= X'80', '-', '')"
        digit = f"IF({word} >= X'80', {2**32 - 1} - {digit} + int(at = 29), {digit})"
    magnitude = _convert_radix(
        f"transform(sequence(29, 1, -4), at -> {digit})", _BINARY, _DECIMAL
    )
    cases[f"{word} IS NOT NULL"] = (
        f"concat({sign_prefix}, trim(LEADING '0' FROM {magnitude}))"
    )
    branches = " ".join(
        f"WHEN {condition} THEN {expr}" for condition, expr in cases.items()
    )
    return f"CASE {branches} END"


def to_decimal_string(word: str, signed: bool = False) -> Column:
    """Format a word as an exact decimal string."""
    return F.expr(_decimal_string_sql(word, signed))


def _double_sql(word: str) -> str:
    """Build SQL that casts a word to double via a hex float literal, which can be any length."""
    return f"double(concat('0x', hex({word}), 'p0'))"


def to_double(word: str) -> Column:
    """Convert an unsigned word to the nearest double."""
    return F.expr(_double_sql(word))


def subtract(left: str, right: str) -> Column:
    """Compute ``left - right`` as a word, in chunks of up to seven bytes.

    A chunk subtracts a borrow if and only if the lower-order bytes of ``left`` are less than those
    of ``right``.
    """
    chunks = []
    for start, length in ((1, 4), (5, 7), (12, 7), (19, 7), (26, 7)):
        minuend, subtrahend = (
            f"bigint({_bytes_to_decimal_string(word, start, length)})"
            for word in (left, right)
        )
        next_start = start + length
        borrow = f"bigint(substring({left}, {next_start}) < substring({right}, {next_start}))"
        chunk = f"({minuend} - {subtrahend} - {borrow}) & {256**length - 1}L"
        chunks.append(f"lpad(hex({chunk}), {2 * length}, '0')")
    return F.expr(f"IF({right} = {ZERO}, {left}, unhex(concat({', '.join(chunks)})))")


def _build_limb_struct(values: Iterable[str]) -> Column:
    fields = ", ".join(f"{value} AS {name}" for name, value in zip(_LIMB_NAMES, values))
    return F.expr(f"struct({fields})")


def _split_into_limbs(word: str) -> list[str]:
    limbs = []
    for start in (25, 17, 9, 1):
        quarter = (
            f"IF({word} < X'{'00' * (start + 6)}01', 0L,"
            f" CAST(conv(hex(substring({word}, {start}, 8)), 16, -10) AS BIGINT))"
        )
        limbs += [
            f"shiftright({quarter}, {shift}) & {2**width - 1}L"
            for shift, width in _QUARTER_LIMBS
        ]
    return limbs


def to_limbs(word: str) -> Column:
    """Split a word into a struct of limbs for :func:`sum_limbs`, skipping leading zero bytes."""
    return _build_limb_struct(_split_into_limbs(word))


def sum_limbs(limbs: str, sign: str | None = None, over: str | None = None) -> Column:
    """Return an aggregate that sums each limb independently.

    ``sign`` is a SQL factor of 1, 0 or -1 for each row. ``over`` is a SQL window definition and
    turns the aggregate into a window function.
    """
    factor = f" * ({sign})" if sign else ""
    over_clause = f" OVER ({over})" if over else ""
    return _build_limb_struct(
        f"sum({limbs}.{name}{factor}){over_clause}" for name in _LIMB_NAMES
    )


def add_as_limbs(left: str, right: str) -> Column:
    """Add two words and return the sum as a struct of limbs."""
    return _build_limb_struct(
        f"({a}) + ({b})"
        for a, b in zip(_split_into_limbs(left), _split_into_limbs(right))
    )


def _from_limbs(limbs: str) -> Column:
    limb_names = iter(_LIMB_NAMES)
    carry = ""
    quarters = []
    for _ in range(4):
        bit_fields = []
        for shift, width in _QUARTER_LIMBS:
            total = f"({limbs}.{next(limb_names)}{carry})"
            bit_fields.append(f"shiftleft({total} & {2**width - 1}L, {shift})")
            carry = f" + shiftright({total}, {width})"
        quarters.append(f"lpad(hex({' | '.join(bit_fields)}), 16, '0')")
    return F.expr(f"unhex(concat({', '.join(reversed(quarters))}))")


def propagate_carries(df: DataFrame, *limb_sum_cols: str) -> DataFrame:
    """Convert columns of summed limbs to words by propagating their carries."""
    return df.withColumns({name: _from_limbs(name) for name in limb_sum_cols})


def prevent_filter_pushdown(df: DataFrame, word_col: str) -> DataFrame:
    """Block filter pushdown on a word column after carry propagation, leaving the rows unchanged.

    Catalyst would inline the long carry expression into each filter, making the generated method
    too large to JIT-compile. Exploding a single-element array acts as an optimisation barrier.
    """
    return df.withColumn(word_col, F.expr(f"explode(array({word_col}))"))


def agg(grouped: GroupedData, *measures: Column, **limb_sums: Column) -> DataFrame:
    """Return ``grouped.agg(*measures)`` plus one word column for each named :func:`sum_limbs`."""
    totals_df = grouped.agg(
        *measures, *(total.alias(name) for name, total in limb_sums.items())
    )
    return propagate_carries(totals_df, *limb_sums)


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``u256_text``, ``i256_text``, ``u256_double`` and ``i256_double`` for use in SQL."""
    functions = {
        "u256_text": _decimal_string_sql("word", signed=False),
        "i256_text": _decimal_string_sql("word", signed=True),
        "u256_double": _double_sql("word"),
        "i256_double": f"double({_decimal_string_sql('word', signed=True)})",
    }
    for name, body in functions.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(word BINARY) RETURN {body}"
        )
