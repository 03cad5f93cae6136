"""Backfill aggregate tables in chunks, so that an interruption loses little work.

Each chunk is a block range and is written as one table part. A restart resumes after the last
committed chunk. To add newer blocks, rerun the same job with a later end block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from chainmill.functions.dates import UTC_DATE
from chainmill.functions.literals import build_block_range_filter, build_chain_filter
from chainmill.storage.manifest import ConflictingWrite
from chainmill.storage.table import Table

CHUNK_BLOCKS = 1_000_000
CHUNK_ROWS = 250_000_000
CHUNKS_PER_JOB = 16

# A generous upper bound on transactions per block, used to size the buckets for row counts.
_MAX_ROWS_PER_BLOCK = 50_000

_LAST_LOAD_KEY = "last_load"

Chunk = tuple[str, range]
Chunker = Callable[[DataFrame], list[Chunk]]
"""Splits a DataFrame into non-empty (chain, block range) chunks, in block order."""


def _collect_block_bucket_stats(df: DataFrame, bucket_width: int) -> list[Row]:
    """Collect the min block, max block and row count of each non-empty block bucket per chain."""
    bucket_stats = df.groupBy(
        "chain", F.expr(f"block_number DIV {bucket_width} AS stretch")
    ).agg(
        F.expr("min(block_number) AS lowest"),
        F.expr("max(block_number) AS highest"),
        F.expr("count(*) AS size"),
    )
    return sorted(bucket_stats.drop("stretch").collect())


def chunk_by_blocks(size: int = CHUNK_BLOCKS) -> Chunker:
    """Return a chunker that splits each chain into chunks of ``size`` blocks.

    Chunks are aligned to the chain's lowest block, and empty chunks are skipped.
    """
    if size < 1:
        raise ValueError("a chunk needs at least one block")

    def split_into_chunks(df: DataFrame) -> list[Chunk]:
        # Buckets are as wide as chunks, so every non-empty chunk has a bucket's min or max block.
        bounds_by_chain: dict[str, list[int]] = {}
        for chain, min_block, max_block, _ in _collect_block_bucket_stats(df, size):
            bounds_by_chain.setdefault(chain, []).extend((min_block, max_block))
        return [
            (chain, range(start, min(start + size, bounds[-1] + 1)))
            for chain, bounds in bounds_by_chain.items()
            for start in sorted(
                {block - (block - bounds[0]) % size for block in bounds}
            )
        ]

    return split_into_chunks


def chunk_by_rows(max_rows: int = CHUNK_ROWS) -> Chunker:
    """Return a chunker that produces chunks of up to ``max_rows`` rows.

    Blocks are never split, so a block that exceeds the limit gets its own chunk.
    """

    def split_into_chunks(df: DataFrame) -> list[Chunk]:
        chunks: list[Chunk] = []
        chunk_row_count = 0
        bucket_width = max(1, max_rows // _MAX_ROWS_PER_BLOCK)
        for chain, min_block, max_block, row_count in _collect_block_bucket_stats(
            df, bucket_width
        ):
            if (
                chunks
                and chunks[-1][0] == chain
                and chunk_row_count + row_count <= max_rows
            ):
                min_block = chunks.pop()[1].start
                row_count = chunk_row_count + row_count
            chunks.append((chain, range(min_block, max_block + 1)))
            chunk_row_count = row_count
        return chunks

    return split_into_chunks


def _backfill_chunks(
    table: Table, source_df: DataFrame, chunks: Sequence[Chunk]
) -> None:
    """Aggregate and commit the chunks with a single scan of the blocks they span."""
    spans: dict[str, range] = {}
    for chain, blocks in chunks:
        spans[chain] = range(spans.get(chain, blocks).start, blocks.stop)
    df = source_df.filter(build_block_range_filter(spans))
    partial_agg = table.spec.rollup.partial
    with table.store.transaction() as txn:
        pending_ranges = table.blocks_until(
            {chain: span.stop for chain, span in spans.items()}
        )
        if any(
            span.start < pending_ranges[chain].start for chain, span in spans.items()
        ):
            raise ConflictingWrite(
                f"another job has extended {table.spec.key} meanwhile"
            )
        table.note_batch_ends(txn, {chain: span.stop for chain, span in spans.items()})
        if len(chunks) == len(spans):
            txn.append(table.spec, partial_agg(df))
        else:
            cases = (
                f"WHEN {build_block_range_filter({chain: span})} THEN {span.start}L"
                for chain, span in chunks
            )
            chunked_df = df.selectExpr("*", f"CASE {' '.join(cases)} END AS piece")
            txn.append(table.spec, partial_agg(chunked_df, "piece"), in_pieces=True)


def backfill(
    table: Table,
    source_df: DataFrame,
    end_blocks: Mapping[str, int],
    chunker: Chunker,
    chunks_per_job: int = CHUNKS_PER_JOB,
) -> None:
    """Aggregate source rows above the table's high-water mark and below each chain's end block."""
    if not (table.spec.rollup and table.spec.rollup.partial):
        raise ValueError(f"{table.spec.key} cannot be built in independent pieces")
    chunks = chunker(
        source_df.filter(build_block_range_filter(table.blocks_until(end_blocks)))
    )
    for batch in batched(chunks, chunks_per_job):
        _backfill_chunks(table, source_df, batch)


def load_by_day(table: Table, source_df: DataFrame, load: str) -> None:
    """Append a load's partial aggregates as one part per UTC day. A day may recur in later loads.

    ``load`` identifies the load, which makes a retry after an interruption idempotent.
    """
    with table.store.transaction() as txn:
        loaded_chains = [
            chain
            for chain, last_load in table.marks(_LAST_LOAD_KEY).items()
            if last_load == load
        ]
        df = source_df.filter(f"NOT {build_chain_filter(loaded_chains)}").withColumn(
            "piece", F.expr(UTC_DATE)
        )
        chains = txn.append(
            table.spec, table.spec.rollup.partial(df, "piece"), in_pieces=True
        )
        txn.mark(table.spec, _LAST_LOAD_KEY, dict.fromkeys(chains, load))
