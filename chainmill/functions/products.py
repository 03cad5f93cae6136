"""Exact sums of gas times price, which can pass the 38 digits of a decimal.

A product is kept as two decimals: that of the gas's billions, and that of the rest. Each adds up
with an ordinary ``sum``, and they are put together only in the final text.
"""

from __future__ import annotations

_BILLION = 10**9
_DECIMAL = "DECIMAL(38, 0)"


def _build_product_struct(billions: str, ones: str) -> str:
    return f"named_struct('billions', {billions}, 'ones', {ones})"


def multiply_exact(gas: str, price: str) -> str:
    """The SQL for a 64-bit count times a ``decimal(20,0)``."""
    return _build_product_struct(
        f"({gas}) DIV {_BILLION} * ({price})", f"({gas}) % {_BILLION} * ({price})"
    )


def total(pair: str) -> str:
    """The SQL aggregate that adds up products. Nulls count as 0."""
    return _build_product_struct(
        f"coalesce(sum({pair}.billions), 0)", f"coalesce(sum({pair}.ones), 0)"
    )


def scale_product(pair: str, factor: str) -> str:
    """A product times a whole number. If either is null, it is 0."""
    return _build_product_struct(
        *(f"coalesce({pair}.{half} * ({factor}), 0)" for half in ("billions", "ones"))
    )


def difference(left: str, right: str) -> str:
    return _build_product_struct(
        f"{left}.billions - {right}.billions", f"{left}.ones - {right}.ones"
    )


def to_decimal_string(pair: str) -> str:
    """The SQL for a product's exact decimal string."""
    ones = f"CAST({pair}.ones AS {_DECIMAL})"
    rest = f"bigint(pmod({ones}, {_BILLION}))"
    # Cutting off nine zeros is a division that, unlike a decimal one, loses no digits.
    carried = (
        f"CAST(regexp_replace(string({ones} - {rest}), '0{{9}}$', '') AS {_DECIMAL})"
    )
    billions = f"({pair}.billions + {carried})"
    return f"""CASE
        WHEN abs({billions}) < {_BILLION} THEN string(bigint({billions}) * {_BILLION} + {rest})
        WHEN {billions} > 0 OR {rest} = 0 THEN {billions} || lpad({rest}, 9, '0')
        ELSE ({billions} + 1) || lpad({_BILLION} - {rest}, 9, '0') END"""
