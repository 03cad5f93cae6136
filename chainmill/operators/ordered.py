"""Skew-resistant cumulative sums, lead values and as-of joins over each key's history.

A plain window sends all rows for a key to one task, and a chain's busiest token or holder has
billions. These operators split each history into *segments* of consecutive blocks. A lightweight
first pass computes the state each segment needs from the others and adds it as one carryover row.
Each segment is then processed independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill.functions import wide

SEGMENT_BLOCKS = 1024

# With at most one row per key and block, segments can be longer and need fewer carryover rows.
LONG_SEGMENT_BLOCKS = 65_536


def _with_segment(
    df: DataFrame, order_col: str = "block_number", size: int = SEGMENT_BLOCKS
) -> DataFrame:
    return df.selectExpr("*", f"{order_col} DIV {size} AS segment")


def _window_spec_sql(partition_cols: Sequence[str], order_cols: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order_cols)}"


def _add_carryover_rows(df: DataFrame, carryover_rows: DataFrame) -> DataFrame:
    flagged = carryover_rows.selectExpr("*", "true AS handover")
    return df.unionByName(flagged, allowMissingColumns=True)


def _drop_carryover_rows(df: DataFrame) -> DataFrame:
    return df.filter("handover IS NULL").drop("handover", "segment")


def with_cumulative_limb_sum(
    df: DataFrame, keys: Sequence[str], limbs_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``limbs_col`` per key. Expects one row per key and block."""
    df = _with_segment(df, size=LONG_SEGMENT_BLOCKS)
    # Carry each segment's opening total in a row with a null block number, which sorts first.
    preceding_window = f"{_window_spec_sql(keys, ['segment'])} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    opening_totals = (
        df.groupBy(*keys, "segment")
        .agg(wide.sum_limbs(limbs_col).alias(limbs_col))
        .select(
            *keys,
            "segment",
            wide.sum_limbs(limbs_col, over=preceding_window).alias(limbs_col),
            F.expr(f"count(*) OVER ({preceding_window}) AS earlier_segments"),
        )
        .filter("earlier_segments > 0")
        .drop("earlier_segments")
    )
    running_window = f"{_window_spec_sql([*keys, 'segment'], ['block_number NULLS FIRST'])} ROWS UNBOUNDED PRECEDING"
    running_totals = _add_carryover_rows(df, opening_totals).withColumn(
        output_col, wide.sum_limbs(limbs_col, over=running_window)
    )
    return _drop_carryover_rows(running_totals)


def with_next_value(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``value_col`` from the next row with the same key, or null for the last row.

    ``order_cols`` must start with a counter such as ``block_number``, and ``value_col`` must be
    non-decreasing in that order.
    """
    df = _with_segment(df, order_cols[0]).selectExpr(
        "*", f"{value_col} AS {output_col}"
    )
    # Carry the next segment's first value into each segment, in a row that sorts last.
    next_segment_values = (
        df.groupBy(*keys, "segment")
        .agg(F.expr(f"min({output_col}) AS {output_col}"))
        .withColumn(
            output_col,
            F.expr(f"lead({output_col}) OVER ({_window_spec_sql(keys, ['segment'])})"),
        )
        .filter(f"{output_col} IS NOT NULL")
    )
    segment_window = _window_spec_sql(
        [*keys, "segment"], [f"{column} NULLS LAST" for column in order_cols]
    )
    next_value = F.expr(f"lead({output_col}) OVER ({segment_window})")
    return _drop_carryover_rows(
        _add_carryover_rows(df, next_segment_values).withColumn(output_col, next_value)
    )


def as_of_join(
    df: DataFrame, quotes: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Join each row to the latest quote for its key that is strictly earlier in chain order.

    Both sides must have ``block_number`` and ``log_index``. The quote is added as a struct of its
    non-key columns, or null if there is no earlier quote.
    """
    order_cols = ["block_number", "log_index"]
    fields = [
        *order_cols,
        *(column for column in quotes.columns if column not in (*keys, *order_cols)),
    ]
    df = _with_segment(df)
    quotes = _with_segment(
        quotes.selectExpr(
            *keys, *order_cols, f"struct({', '.join(fields)}) AS {output_col}"
        )
    )

    def build_previous_quote_sql(window: str) -> str:
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"last({output_col}) IGNORE NULLS OVER ({window} {frame})"

    # Each segment gets its own quotes plus the latest from any earlier segment, which sorts first.
    carryover_quotes = (
        quotes.unionByName(
            df.select(*keys, "segment").distinct(), allowMissingColumns=True
        )
        .groupBy(*keys, "segment")
        .agg(F.max(output_col).alias(output_col))
        .withColumn(
            output_col,
            F.expr(build_previous_quote_sql(_window_spec_sql(keys, ["segment"]))),
        )
        .filter(f"{output_col} IS NOT NULL")
    )
    merged = _add_carryover_rows(
        df, quotes.unionByName(carryover_quotes, allowMissingColumns=True)
    )
    segment_window = _window_spec_sql([*keys, "segment"], [*order_cols, "handover"])
    return _drop_carryover_rows(
        merged.withColumn(output_col, F.expr(build_previous_quote_sql(segment_window)))
    )


def to_single_block_ranges(df: DataFrame, weight: int) -> DataFrame:
    """Convert each row to a single-block range for :func:`merge_block_ranges`."""
    return df.selectExpr(
        "chain",
        "block_number AS first_block",
        "block_number AS last_block",
        f"{weight} AS weight",
    )


def merge_block_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge block ranges into maximal contiguous ranges from ``first_block`` to ``last_block``.

    The input holds inclusive ranges with the same two columns and a ``weight``: 1 adds a range and
    -1 subtracts it. Each block's net weight must be 0 or 1. The boundaries of adjacent ranges
    cancel out, leaving only those of the merged ranges. The cost depends on the number of ranges,
    not on their length.
    """
    boundaries = (
        ranges.selectExpr(
            *keys,
            "stack(2, first_block, weight, last_block + 1, -weight) AS (block_number, step)",
        )
        .groupBy(*keys, "block_number")
        .agg(F.expr("sum(step) AS step"))
        .filter("step != 0")
    )
    return (
        with_next_value(boundaries, keys, ["block_number"], "block_number", "next_mark")
        .filter("step > 0")
        .selectExpr(
            *keys,
            "block_number AS first_block",
            "next_mark - 1 AS last_block",
            "next_mark - block_number AS block_count",
        )
    )
