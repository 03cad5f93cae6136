"""Build SQL literals, filters and small DataFrames from configuration values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from chainmill.columns import to_ddl

BlockRanges = Mapping[str, range | Sequence[range]]
"""One or more end-exclusive block number ranges per chain."""

NO_BLOCK_LIMIT = 2**63 - 1


def sql_literal(value: str | bytes) -> str:
    """Build an injection-safe SQL literal. Catalyst constant-folds it before predicate pushdown."""
    if isinstance(value, str):
        return f"CAST({sql_literal(value.encode())} AS STRING)"
    return f"X'{value.hex()}'"


def build_per_chain_filter(conditions: Mapping[str, str]) -> str:
    """Build a SQL filter that applies each chain's condition and excludes unlisted chains."""
    clauses = (
        f"(chain = {sql_literal(chain)} AND {expr})"
        for chain, expr in conditions.items()
    )
    return f"({' OR '.join(clauses) or 'false'})"


def build_chain_filter(chains: Iterable[str]) -> str:
    """Build a SQL filter that matches the given chains."""
    return build_per_chain_filter(dict.fromkeys(chains, "true"))


def merge_block_ranges(blocks: range | Iterable[range]) -> list[range]:
    """Merge overlapping and adjacent block ranges into a sorted list, dropping empty ranges."""
    ranges = [blocks] if isinstance(blocks, range) else blocks
    merged: list[range] = []
    for span in sorted(filter(None, ranges), key=lambda span: span.start):
        if merged and span.start <= merged[-1].stop:
            merged[-1] = range(merged[-1].start, max(merged[-1].stop, span.stop))
        else:
            merged.append(span)
    return merged


def build_block_range_filter(ranges: BlockRanges) -> str:
    """Build a SQL filter for per-chain block ranges that is pushed down to the Parquet scan."""

    def build_predicate(spans: list[range]) -> str:
        clauses = (
            f"block_number >= {span.start}L AND block_number < {span.stop}L"
            for span in spans
        )
        return f"({' OR '.join(clauses)})"

    merged = {chain: merge_block_ranges(blocks) for chain, blocks in ranges.items()}
    return build_per_chain_filter(
        {chain: build_predicate(spans) for chain, spans in merged.items() if spans}
    )


def create_literal_df(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from literal rows in the JVM, without a Python worker."""
    rows_json = json.dumps([dict(zip(schema, row)) for row in rows])
    return spark.sql(
        f"SELECT inline(from_json({sql_literal(rows_json)}, 'array<struct<{to_ddl(schema)}>>'))"
    )
