"""Logical column types for chain data and their Spark SQL equivalents.

A schema maps each column name to one of these logical types or to a plain Spark SQL type.
"""

from __future__ import annotations

from collections.abc import Mapping

ADDRESS = "address"
HASH = "hash"
U256 = "u256"
I256 = "i256"
U128 = "u128"
I32 = "i32"
WEI = "wei"

_SPARK_TYPES = {
    ADDRESS: "binary",
    HASH: "binary",
    U256: "binary",
    I256: "binary",
    U128: "binary",
    I32: "int",
    WEI: "decimal(20,0)",
}


def to_spark_type(column_type: str) -> str:
    """Return the Spark SQL type used to store a column type."""
    return _SPARK_TYPES.get(column_type, column_type)


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(
        f"`{name}` {to_spark_type(dtype)}" for name, dtype in schema.items()
    )
