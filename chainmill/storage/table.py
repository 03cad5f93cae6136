"""Per-chain Parquet tables, each stored as a set of atomically committed directories::

    <root>/chain=<chain>/layer=<layer>/table=<name>/part=<id>/

The chain's :mod:`manifest <chainmill.storage.manifest>` lists the live parts. A single Spark job
writes the new parts for all chains. Committed files are never modified or deleted; see
:meth:`Store.superseded` for reclaiming space.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import takewhile
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from chainmill.columns import to_ddl
from chainmill.files import Files, escape_glob
from chainmill.functions.literals import (
    BlockRanges,
    build_block_range_filter,
    create_literal_df,
    merge_block_ranges,
    sql_literal,
)
from chainmill.storage.layout import TableSpec
from chainmill.storage.manifest import (
    ConflictingWrite,
    Entry,
    Manifests,
    MicroBatch,
    Part,
    chain_folder,
)
from chainmill.storage.transaction import STREAM, Transaction

# Compacting non-aggregate tables only reduces small files, so parts this large are skipped.
FULL_PART_BYTES = 2**30

# Metadata key for the exclusive end of the block range that batch jobs have loaded into a table.
_BATCH_END_KEY = "batch_end"

# Identifies a file in a block-ordered table by its part, block bucket and file name.
_FILE_PATH_EXPR = "substring_index(_metadata.file_path, '/', -3)"


def live_rows_filter(parts: Iterable[Part]) -> str:
    """Build a SQL predicate that excludes the logically deleted files of these parts."""
    files = ", ".join(sql_literal(file) for part in parts for file in part.withdrawn)
    return f"{_FILE_PATH_EXPR} NOT IN ({files})" if files else "true"


def count_parts_to_compact(sizes: Sequence[int], max_parts: int) -> int:
    """Return how many of the newest parts to compact into one, given all part sizes, oldest first.

    If ``max_parts`` allows, an old part that is larger than all newer parts combined is skipped.
    This keeps frequent small loads from repeatedly rewriting the full history.
    """
    if len(sizes) <= max_parts:
        return 0
    skipped = 0
    while skipped < max_parts - 1 and sizes[skipped] > sum(sizes[skipped + 1 :]):
        skipped += 1
    return len(sizes) - skipped


class Store:
    """A collection of tables under one root directory. ``store[spec]`` returns a :class:`Table`.

    Each chain supports only one writer process at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = Files(spark, root)
        self.root = self.files.root
        self.manifests = Manifests(self.files)

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(self, spec)

    def transaction(self, batch: MicroBatch | None = None) -> Transaction:
        return Transaction(self, batch)

    def table_keys(self) -> list[str]:
        """Return the ``<layer>.<name>`` key of every table across all chains."""
        return sorted(
            {key for m in self.manifests.current().values() for key in m.tables}
        )

    def superseded(self) -> list[str]:
        """List directories that no table references. Delete them only while no job is running."""
        part_paths = self.files.matching(self.root, "chain=*/layer=*/table=*/part=*")
        entries = (
            entry
            for m in self.manifests.current().values()
            for entry in m.tables.values()
        )
        referenced = {
            part.name for entry in entries for part in (*entry.parts, *entry.backlog)
        }
        unreferenced = [
            path for path in part_paths if path.rpartition("/")[2] not in referenced
        ]
        return unreferenced + self.manifests.superseded()


class Table:
    """A single table in a store, spanning all chains."""

    def __init__(self, store: Store, spec: TableSpec):
        self.store = store
        self.spec = spec

    def path(self, part: Part) -> str:
        table_dir = f"layer={self.spec.layer}/table={self.spec.name}"
        return f"{chain_folder(self.store.root, part.chain)}/{table_dir}/{part.name}"

    def entries(self) -> dict[str, Entry]:
        manifests = self.store.manifests.current()
        key = self.spec.key
        return {
            chain: m.tables[key] for chain, m in manifests.items() if key in m.tables
        }

    def chains(self) -> list[str]:
        """Return the chains that have this table, even if it is empty."""
        return list(self.entries())

    def parts(self) -> dict[str, tuple[Part, ...]]:
        """Return each chain's parts, oldest first, omitting chains with no parts."""
        return {
            chain: entry.parts for chain, entry in self.entries().items() if entry.parts
        }

    def marks(self, key: str) -> dict[str, Any]:
        """Return the metadata value stored under ``key`` for each chain that has one."""
        entries = self.entries().items()
        return {
            chain: entry.marks[key] for chain, entry in entries if key in entry.marks
        }

    def backlog(self, chains: Iterable[str]) -> tuple[Part, ...]:
        """Return the source parts this table has not yet processed for the given chains."""
        entries = self.entries()
        return tuple(part for chain in chains for part in entries[chain].backlog)

    def batch_ends(self) -> dict[str, int]:
        """Return each chain's exclusive batch end block, where streaming can start."""
        return self.marks(_BATCH_END_KEY)

    def note_batch_ends(self, txn: Transaction, end_blocks: Mapping[str, int]) -> None:
        previous = self.batch_ends()
        advanced = {
            chain: end
            for chain, end in end_blocks.items()
            if end > previous.get(chain, 0)
        }
        txn.mark(self.spec, _BATCH_END_KEY, advanced)

    def next_blocks(self) -> dict[str, int]:
        """Return each chain's high-water mark: the last stored block + 1, or the batch end."""
        if not self.spec.stretch_blocks:
            return self.batch_ends()
        parts_by_chain = self.parts().items()
        return {
            chain: max(part.blocks[1] for part in parts) + 1
            for chain, parts in parts_by_chain
        }

    def blocks_until(self, end_blocks: Mapping[str, int]) -> dict[str, range]:
        """Return each given chain's batch load range, from its high-water mark to its end block."""
        if streaming_chains := sorted(self.marks(STREAM).keys() & end_blocks.keys()):
            raise ConflictingWrite(
                f"a stream has taken over {self.spec.key} of {streaming_chains}"
            )
        start_blocks = self.next_blocks()
        return {
            chain: range(start_blocks.get(chain, 0), end)
            for chain, end in end_blocks.items()
        }

    def parts_with(self, blocks: BlockRanges | None) -> list[Part]:
        """Return the parts that may contain rows in the block ranges, or all parts if ``None``."""
        parts = [part for chain_parts in self.parts().values() for part in chain_parts]
        if blocks is None:
            return parts
        return [
            p
            for p in parts
            if any(map(p.may_hold, merge_block_ranges(blocks.get(p.chain, ()))))
        ]

    def read(self, blocks: BlockRanges | None = None) -> DataFrame:
        """Read a snapshot of the stored rows, optionally filtered to the given block ranges."""
        df = self.read_parts(self.parts_with(blocks))
        return df if blocks is None else df.filter(build_block_range_filter(blocks))

    def read_parts(self, parts: Sequence[Part], with_file: bool = False) -> DataFrame:
        """Read the given parts, optionally adding a ``file`` column with each row's source file."""
        spark = self.store.spark
        columns = {
            **self.spec.columns,
            **({"month": "int"} if self.spec.by_month else {}),
        }
        if not parts:
            return create_literal_df(spark, columns, []).limit(0)
        reader = spark.read.schema(to_ddl(columns | {"part": "string"}))
        paths = [escape_glob(self.path(part)) for part in parts]
        df = reader.option("basePath", self.store.root).parquet(*paths)
        if any(part.withdrawn for part in parts):
            df = df.filter(live_rows_filter(parts))
        return df.selectExpr(*columns, *[f"{_FILE_PATH_EXPR} AS file"] * with_file)

    def current(self) -> DataFrame:
        """Return the user-facing table, with partial aggregates merged and finalized."""
        parts_by_chain = self.parts().values()
        df = self.read_parts([part for parts in parts_by_chain for part in parts])
        rollup = self.spec.rollup
        if rollup is None:
            return df
        if any(len(parts) > 1 for parts in parts_by_chain):
            df = rollup.merge(df)
        return rollup.finish(df)

    def replace(self, rows: DataFrame, chains: Iterable[str] | None = None) -> None:
        """Overwrite all rows for the given chains (all chains by default)."""
        with self.store.transaction() as txn:
            txn.replace(self.spec, rows, chains)

    def compact(self, max_parts: int = 1) -> None:
        """Compact the newest parts of chains exceeding ``max_parts``, without affecting readers."""
        with self.store.transaction() as txn:
            parts_to_compact: list[Part] = []
            for parts in self.parts().values():
                if len(parts) <= max_parts:
                    continue
                recent_sizes = (
                    self.store.files.size(self.path(part)) for part in reversed(parts)
                )
                if not self.spec.rollup:
                    recent_sizes = takewhile(
                        lambda size: size < FULL_PART_BYTES, recent_sizes
                    )
                if count := count_parts_to_compact([*recent_sizes][::-1], max_parts):
                    parts_to_compact += parts[-count:]
            if parts_to_compact:
                df = self.read_parts(parts_to_compact)
                rollup = self.spec.rollup
                txn.rewrite(
                    self.spec, parts_to_compact, rollup.merge(df) if rollup else df
                )
