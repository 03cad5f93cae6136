"""Format binary columns as readable strings for report output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from chainmill.columns import I256, U128, U256
from chainmill.functions import wide


def format_for_display(rows: DataFrame, /, **column_types: str) -> DataFrame:
    """Format binary columns as decimal if declared as wide integers, otherwise as uppercase hex."""
    formatted_cols = {}
    for field in rows.schema:
        if not isinstance(field.dataType, BinaryType):
            continue
        dtype = column_types.get(field.name)
        if dtype in (U256, U128, I256):
            formatted_cols[field.name] = wide.to_decimal_string(
                f"`{field.name}`", signed=dtype == I256
            )
        else:
            formatted_cols[field.name] = F.expr(f"hex(`{field.name}`)")
    return rows.withColumns(formatted_cols)
