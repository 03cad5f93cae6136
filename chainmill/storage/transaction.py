"""Multi-table transactions that commit atomically per chain."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from typing import TYPE_CHECKING, Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill.columns import to_ddl
from chainmill.files import escape_glob
from chainmill.functions.literals import BlockRanges
from chainmill.storage.layout import TableSpec, write_clustered
from chainmill.storage.manifest import (
    ConflictingWrite,
    Edit,
    Manifest,
    MicroBatch,
    Part,
    folder_value,
)

if TYPE_CHECKING:
    from chainmill.storage.table import Store

# Metadata key identifying the stream that writes to a table.
STREAM = "stream"


class Transaction:
    """Stages writes and commits them all if the ``with`` block exits without an error.

    Uses optimistic concurrency control: the commit fails if one of its tables has changed since it
    was opened, so open it before reading the progress that the writes depend on. A ``batch`` that
    is already committed for a chain is skipped, which makes replays idempotent. Threads may share
    a transaction as long as they write to different tables.
    """

    def __init__(self, store: Store, batch: MicroBatch | None = None):
        self.store = store
        self._batch = batch
        self._before = store.manifests.current()
        self._edits: dict[str, dict[str, Edit]] = {}
        self._staged: dict[Part, tuple[TableSpec, str]] = {}
        self._folders: list[str] = []
        self._row_counts: dict[Part, int] = {}

    def __enter__(self) -> Transaction:
        return self

    def __exit__(self, exc_type, *_) -> None:
        try:
            for chain in [] if exc_type else sorted(self._edits):
                self._publish(chain, self._edits[chain])
        finally:
            for staging_dir in self._folders:
                self.store.files.discard(staging_dir)

    def _edit(self, spec: TableSpec, chain: str) -> Edit:
        return self._edits.setdefault(chain, {}).setdefault(spec.key, Edit())

    def create(
        self, spec: TableSpec, chains: Iterable[str], source: TableSpec | None = None
    ) -> None:
        """Create the table for each chain if it is missing, downstream of ``source`` if given."""
        for chain in chains:
            entry = self._before.get(chain, Manifest()).entry(spec.key)
            if source and entry.parts and not entry.source:
                raise ConflictingWrite(
                    f"{spec.key} of {chain} was not built from {source.key}"
                )
            self._edit(spec, chain).source = source and source.key

    def mark(self, spec: TableSpec, key: str, values: Mapping[str, Any]) -> None:
        """Set a table metadata value for each chain. Values must round-trip through JSON."""
        for chain, value in values.items():
            self._edit(spec, chain).marks[key] = value

    def consume(self, spec: TableSpec, backlog: Iterable[Part]) -> None:
        """Remove processed source parts from a table's backlog."""
        for part in backlog:
            self._edit(spec, part.chain).consumed.append(part)

    def append(
        self, spec: TableSpec, rows: DataFrame, in_pieces: bool = False
    ) -> set[str]:
        """Append one part per chain, or per chain and ``piece``, and return the chains written."""
        parts = self._stage(rows, [spec], spec.shuffle_increments, in_pieces)
        for part in parts:
            self._edit(spec, part.chain).added.append(part)
        return {part.chain for part in parts}

    def distribute(self, specs: Sequence[TableSpec], rows: DataFrame) -> None:
        """Append each row to the table whose key matches its ``destination``, in a single pass."""
        routed_df = rows.filter(F.col("destination").isin([spec.key for spec in specs]))
        for part in self._stage(routed_df, specs, specs[0].shuffle_increments):
            self._edit(self._staged[part][0], part.chain).added.append(part)

    def clear(self, spec: TableSpec, chains: Iterable[str] | None = None) -> None:
        """Remove all previously committed rows for the given chains (all chains by default)."""
        parts = self.store[spec].parts()
        for chain in parts if chains is None else chains:
            self._edit(spec, chain).removed += parts.get(chain, ())

    def replace(
        self, spec: TableSpec, rows: DataFrame, chains: Iterable[str] | None = None
    ) -> None:
        """Remove the existing rows with :meth:`clear` and write ``rows`` in their place."""
        self.clear(spec, chains)
        self.rewrite(spec, [], rows)

    def rewrite(self, spec: TableSpec, parts: Iterable[Part], rows: DataFrame) -> None:
        """Replace the given parts with ``rows``. Downstream tables do not treat them as new."""
        for part in parts:
            self._edit(spec, part.chain).removed.append(part)
        for part in self._stage(rows, [spec], shuffle=True):
            self._edit(spec, part.chain).rewritten.append(part)

    def withdraw(
        self, spec: TableSpec, keys_df: DataFrame, blocks: BlockRanges
    ) -> None:
        """Delete rows matching ``keys_df`` from the given block ranges of a block-ordered table.

        Uses copy-on-write: only files that contain matching rows are rewritten.
        """
        table = self.store[spec]
        if not (parts := table.parts_with(blocks)):
            return
        stored_df = table.read_parts(parts, with_file=True)
        files_df = (
            stored_df.join(keys_df, keys_df.columns, "left_semi")
            .select("file")
            .distinct()
        )
        if not (files := [file for (file,) in files_df.collect()]):
            return
        for part in parts:
            if part_files := tuple(
                file for file in files if file.startswith(f"{part.name}/")
            ):
                edit = self._edit(spec, part.chain)
                edit.removed.append(part)
                edit.rewritten.append(
                    replace(part, withdrawn=part.withdrawn + part_files)
                )
        affected_df = stored_df.filter(F.col("file").isin(files))
        self.rewrite(spec, [], affected_df.join(keys_df, keys_df.columns, "left_anti"))

    def _staged_for(self, spec: TableSpec) -> dict[Part, str]:
        staged = self._staged.copy().items()
        return {part: path for part, (part_spec, path) in staged if part_spec is spec}

    def new_rows(self, spec: TableSpec) -> DataFrame:
        """Read a table's staged rows, assuming a single write. Valid until the transaction ends."""
        if not (paths := list(self._staged_for(spec).values())):
            return self.store[spec].read_parts([])
        reader = self.store.spark.read.schema(to_ddl(spec.columns))
        return reader.parquet(escape_glob(paths[0].rpartition("/chain=")[0])).select(
            *spec.columns
        )

    def row_counts(self, spec: TableSpec) -> Counter[str]:
        """Return the number of rows written per chain. Only tracked for block-ordered tables."""
        counts: Counter[str] = Counter()
        for part in self._staged_for(spec):
            counts[part.chain] += self._row_counts[part]
        return counts

    def _stage(
        self,
        rows: DataFrame,
        specs: Sequence[TableSpec],
        shuffle: bool,
        in_pieces: bool = False,
    ) -> list[Part]:
        fs = self.store.files
        specs_by_key = {spec.key: spec for spec in specs}
        staging_dir = fs.new_folder(f"_staging/{specs[0].name}")
        self._folders.append(staging_dir)
        partition_cols = ["destination", "chain", *["piece"] * in_pieces]
        if len(specs) == 1:
            destination_dir = f"{staging_dir}/destination={specs[0].key}"
            write_clustered(rows, specs, destination_dir, partition_cols[1:], shuffle)
        else:
            write_clustered(rows, specs, staging_dir, partition_cols, shuffle)

        paths = fs.matching(
            staging_dir, "/".join(f"{name}=*" for name in partition_cols)
        )
        stats = self._measure(staging_dir) if paths and specs[0].stretch_blocks else {}
        parts = []
        for path in paths:
            key, chain, *_ = map(
                folder_value, path.removeprefix(f"{staging_dir}/").split("/")
            )
            row_count, *block_bounds = stats.get((key, chain), [0])
            parts.append(
                part := Part(chain, f"part={uuid.uuid4().hex}", tuple(block_bounds))
            )
            self._row_counts[part] = row_count
            self._staged[part] = specs_by_key[key], path
        return parts

    def _measure(self, staging_dir: str) -> dict[tuple[str, str], list[int]]:
        """Compute the row count and min/max block number for each staged table and chain."""
        reader = self.store.spark.read.schema(
            "destination string, chain string, block_number long"
        )
        stats_df = (
            reader.parquet(escape_glob(staging_dir))
            .groupBy("destination", "chain")
            .agg(F.count("*"), F.min("block_number"), F.max("block_number"))
        )
        return {(key, chain): stats for key, chain, *stats in stats_df.collect()}

    def _check(self, chain: str, current: Manifest, edits: Mapping[str, Edit]) -> None:
        for key, edit in edits.items():
            entry = current.entry(key)
            base_entry = self._before.get(chain, Manifest()).entry(key)
            if edit.changes_parts and entry.version != base_entry.version:
                raise ConflictingWrite(f"another job has just changed {key} of {chain}")
            if edit.added and entry.source and not (edit.consumed or edit.source):
                raise ConflictingWrite(
                    f"{key} of {chain} takes its rows from {entry.source}"
                )
            if not set(edit.consumed) <= set(entry.backlog):
                raise ConflictingWrite(
                    f"another job has just brought {key} of {chain} up to date"
                )
            if (
                self._batch
                and entry.marks.get(STREAM, self._batch.stream) != self._batch.stream
            ):
                raise ConflictingWrite(f"{key} of {chain} is written by another stream")

    def _publish(self, chain: str, edits: Mapping[str, Edit]) -> None:
        def apply_edits(current: Manifest) -> Manifest:
            if self._batch and current.has(self._batch):
                return current
            self._check(chain, current, edits)
            for edit in edits.values() if self._batch else ():
                edit.marks[STREAM] = self._batch.stream
            for part, (spec, path) in self._staged.items():
                if part.chain == chain:
                    self.store.files.rename(path, self.store[spec].path(part))
            return current.edited(edits, self._batch)

        self.store.manifests.update(chain, apply_edits)
