"""Deduplicate passages across a corpus, doubling the window length at each level.

A window of words can repeat only if all of its shorter sub-windows do. The search therefore starts
with short windows and passes only runs of repeated windows to the next level, which doubles the
length, until it reaches the target length or no candidates remain. Most text is pruned at the first
level, which shuffles four bytes per window. A hash collision there only adds a false candidate,
because the final level verifies matches with 128-bit hashes.

Each level partitions the passages into blocks of bounded size. A block queries each of its distinct
windows once, in one packed request per hash range, and receives one bit per window. Even a window
shared by a third of all documents therefore costs only one entry per block. When there are so many
blocks that a request would hold only a few windows, relays merge the requests and forward each
window once. This affects only the routing, not the results.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmill.llm import arrays
from chainmill.llm.jobs import bind, map_groups, save, compute_num_splits, text_or_empty
from chainmill.llm.sparse_join import sparse_join

BLOCK_BYTES = 4 * 2**20
BLOCKS_PER_TASK = 64
# Maximum number of hash ranges a block queries directly. Keeps over 100 windows per request.
DIRECT_RANGES = 4096

_POSITION_COLUMNS = ("id", "version", "start")
_REQUEST_SCHEMA = "block int, range int, entries binary"
_RESPONSE_SCHEMA = "block int, range int, count long, bits binary"
_SPAN_SCHEMA = "id long, version long, start long, end long"


def _flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def _restore_order(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    restored = np.empty_like(values)
    restored[order] = values
    return restored


def _compute_bit_layout(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets and bit positions for byte-aligned groups of bits."""
    byte_offsets = arrays.counts_to_offsets((counts + 7) // 8)
    return byte_offsets, arrays.ranks(counts) + np.repeat(8 * byte_offsets[:-1], counts)


class _Block:
    """One block's passages in corpus order, with their sliding windows of ``length`` words."""

    def __init__(self, passages: pa.Table, length: int):
        ordered = passages.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
        self.passages = ordered.filter(
            _flag_run_starts(*(ordered[name].to_numpy() for name in _POSITION_COLUMNS))
        )
        self.words = arrays.WordBatch(self.passages["text"])
        self.length = length
        window_counts = np.maximum(self.words.counts - length + 1, 0)
        self.first_words = arrays.ranks(window_counts) + np.repeat(
            self.words.bounds[:-1], window_counts
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        return arrays.hash_windows(self.words.hashes(seed), self.length)[
            self.first_words
        ]

    def _passages_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.bounds, word_indices, "right") - 1

    def stretches(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last word index of each run of consecutive selected windows."""
        starts = self.first_words[mask]
        is_run_start = _flag_run_starts(
            starts - np.arange(len(starts)), self._passages_of(starts)
        )
        return starts[is_run_start], starts[np.roll(is_run_start, -1)] + self.length - 1

    def places(self, word_indices: np.ndarray) -> dict[str, np.ndarray]:
        """Return each word's document key and its position within that document."""
        passage_indices = self._passages_of(word_indices)
        positions = {
            name: self.passages[name].to_numpy()[passage_indices]
            for name in _POSITION_COLUMNS
        }
        return positions | {
            "start": positions["start"]
            + word_indices
            - self.words.bounds[passage_indices]
        }

    def texts(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        byte_ranges = zip(self.words.starts[first], self.words.ends[last])
        slices = [self.words.content[start:end].tobytes() for start, end in byte_ranges]
        return pa.array(slices, pa.binary()).view(pa.string())


@dataclass(frozen=True)
class _FilterLevel:
    """A pruning level that keeps spans of at least ``wanted`` words whose windows all repeat.

    Within a hash range, windows are compared by their hashes truncated to the ``brief`` dtype.
    """

    length: int
    wanted: int
    brief: np.dtype = np.dtype(np.uint32)

    entry = np.dtype(np.uint64)
    schema = "id long, version long, start long, text string"

    def questions(self, block: _Block) -> np.ndarray:
        hashes = np.sort(block.hashes())
        return hashes[_flag_run_starts(hashes)]

    def keys(self, entries: np.ndarray) -> np.ndarray:
        return entries

    def firsts(self, entries: np.ndarray) -> np.ndarray:
        """Return the index of the first entry for each distinct window, in key order."""
        return np.unique(entries, return_index=True)[1]

    def answers(self, entries: np.ndarray) -> np.ndarray:
        """Flag the windows queried by more than one block."""
        order = np.argsort(entries)
        is_first = _flag_run_starts(entries[order])
        return _restore_order(~(is_first & np.roll(is_first, -1)), order)

    def conclusion(self, block: _Block, seen_elsewhere: np.ndarray) -> pa.Table:
        hashes = block.hashes()
        order = np.argsort(hashes)
        is_first = _flag_run_starts(hashes[order])
        is_repeated = (
            ~(is_first & np.roll(is_first, -1))
            | seen_elsewhere[np.cumsum(is_first) - 1]
        )
        first, last = block.stretches(_restore_order(is_repeated, order))
        is_long_enough = last - first + 1 >= self.wanted
        first = first[is_long_enough]
        last = last[is_long_enough]
        return pa.table(block.places(first) | {"text": block.texts(first, last)})


@dataclass(frozen=True)
class _FinalLevel:
    """The final level, which emits the spans covered by windows that have an earlier occurrence."""

    length: int

    entry = brief = np.dtype(
        [("high", np.uint64), ("low", np.uint64), ("id", np.int64)]
    )
    schema = _SPAN_SCHEMA

    def _sorted(self, block: _Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        high, low = block.hashes(1), block.hashes(2)
        order = np.lexsort([low, high])
        return order, high[order], low[order]

    def questions(self, block: _Block) -> np.ndarray:
        order, high, low = self._sorted(block)
        is_first = _flag_run_starts(high, low)
        ids = block.places(block.first_words[order[is_first]])["id"]
        return np.rec.fromarrays([high[is_first], low[is_first], ids], self.entry)

    def keys(self, entries: np.ndarray) -> np.ndarray:
        return entries["high"]

    def firsts(self, entries: np.ndarray) -> np.ndarray:
        """Return the index of the lowest-id entry for each distinct window, in key order."""
        order = np.lexsort([entries["id"], entries["low"], entries["high"]])
        return order[_flag_run_starts(entries["high"][order], entries["low"][order])]

    def answers(self, entries: np.ndarray) -> np.ndarray:
        """Flag the windows that occur in another block, in a document with a smaller id."""
        is_duplicate = np.ones(len(entries), bool)
        is_duplicate[self.firsts(entries)] = False
        return is_duplicate

    def conclusion(self, block: _Block, seen_earlier: np.ndarray) -> pa.Table:
        order, high, low = self._sorted(block)
        is_first = _flag_run_starts(high, low)
        is_duplicate = ~is_first | seen_earlier[np.cumsum(is_first) - 1]
        first, last = block.stretches(_restore_order(is_duplicate, order))
        positions = block.places(first)
        return pa.table(positions | {"end": positions["start"] + last - first + 1})


_Level = _FilterLevel | _FinalLevel


def _pack_requests(
    sender: pa.Scalar, range_ids: np.ndarray, entries: np.ndarray
) -> pa.Table:
    """Pack entries into one request per hash range. The entries must be sorted by range."""
    range_starts = np.flatnonzero(_flag_run_starts(range_ids))
    return pa.table(
        {
            "block": pa.repeat(sender, len(range_starts)),
            "range": range_ids[range_starts].astype(np.int32),
            "entries": arrays.to_binary_array(
                entries, np.append(range_starts, len(entries))
            ),
        }
    )


def _unpack_requests(
    requests: pa.Table, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated entries of all requests and the entry count of each request."""
    payload, offsets = arrays.get_bytes_and_offsets(requests["entries"])
    return payload.view(kind), np.diff(offsets) // kind.itemsize


def _pack_responses(
    requests: pa.Table, counts: np.ndarray, flags: np.ndarray
) -> pa.Table:
    """Build a bit-packed response to each request, with one flag per entry."""
    byte_offsets, bit_positions = _compute_bit_layout(counts)
    padded = np.zeros(8 * byte_offsets[-1], bool)
    padded[bit_positions] = flags
    return (
        requests.drop_columns("entries")
        .append_column("count", pa.array(counts))
        .append_column(
            "bits", arrays.to_binary_array(np.packbits(padded), byte_offsets)
        )
    )


def _unpack_responses(responses: pa.Table) -> np.ndarray:
    """Unpack the flags from the responses to one sender, in request order."""
    responses = responses.sort_by("range")
    _, bit_positions = _compute_bit_layout(responses["count"].to_numpy())
    return np.unpackbits(arrays.get_bytes_and_offsets(responses["bits"])[0])[
        bit_positions
    ].view(bool)


def _process_requests(requests: DataFrame, level: _Level, n_tasks: int) -> DataFrame:
    """Shuffle requests by hash range, evaluate them, and shuffle responses back to the senders."""

    def build_responses(range_requests: pa.Table) -> pa.Table:
        entries, counts = _unpack_requests(range_requests, level.brief)
        return _pack_responses(range_requests, counts, level.answers(entries))

    partitioned = requests.repartitionById(n_tasks, "range")
    return map_groups(
        partitioned, ["range"], build_responses, _RESPONSE_SCHEMA
    ).repartitionById(n_tasks, "block")


def _query_directly(
    dealt: DataFrame, level: _Level, n_blocks: int, n_tasks: int
) -> DataFrame:
    def build_requests(rows: pa.Table) -> pa.Table:
        entries = level.questions(_Block(rows, level.length))
        range_ids = arrays.hash_to_bucket(level.keys(entries), n_blocks)
        return _pack_requests(rows["block"][0], range_ids, entries.astype(level.brief))

    return _process_requests(
        map_groups(dealt, ["block"], build_requests, _REQUEST_SCHEMA), level, n_tasks
    )


def _query_via_relays(
    dealt: DataFrame, level: _Level, n_blocks: int, n_tasks: int
) -> DataFrame:
    """Query n hash ranges in two hops, each with a fan-out of sqrt(n).

    A relay serves sqrt(n) blocks and sqrt(n) ranges, so it holds about as much data as one block.
    It resolves duplicates among its own blocks and forwards each distinct window once.
    """
    fan_out = math.isqrt(n_blocks - 1) + 1

    def build_requests(rows: pa.Table) -> pa.Table:
        entries = level.questions(_Block(rows, level.length))
        first_relay = rows["block"][0].as_py() // fan_out * fan_out
        relay_ids = first_relay + arrays.hash_to_bucket(level.keys(entries), fan_out)
        return _pack_requests(rows["block"][0], relay_ids, entries)

    def forward_requests(requests: pa.Table) -> pa.Table:
        entries, _ = _unpack_requests(requests, level.entry)
        distinct_entries = entries[level.firsts(entries)]
        range_ids = arrays.hash_to_bucket(level.keys(distinct_entries), fan_out**2)
        return _pack_requests(
            requests["range"][0], range_ids, distinct_entries.astype(level.brief)
        )

    def merge_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        entries, counts = _unpack_requests(requests, level.entry)
        flags = level.answers(entries)
        flags[level.firsts(entries)] |= _unpack_responses(responses)
        return _pack_responses(requests, counts, flags)

    relay_requests = map_groups(
        dealt, ["block"], build_requests, _REQUEST_SCHEMA
    ).repartitionById(n_tasks, "range")
    responses = _process_requests(
        map_groups(relay_requests, ["range"], forward_requests, _REQUEST_SCHEMA),
        level,
        n_tasks,
    )
    cogrouped = relay_requests.groupBy("range").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(merge_responses, _RESPONSE_SCHEMA).repartitionById(
        n_tasks, "block"
    )


def _run_level(passages: DataFrame, level: _Level, total_bytes: int) -> DataFrame:
    # Assign ids to tasks round-robin. Hash partitioning would give some several times their share.
    n_tasks = compute_num_splits(
        passages.sparkSession, total_bytes, BLOCKS_PER_TASK * BLOCK_BYTES
    )
    n_blocks = n_tasks * math.ceil(total_bytes / (n_tasks * BLOCK_BYTES))

    def apply_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return level.conclusion(
            _Block(rows, level.length), _unpack_responses(responses)
        )

    # Colocate each document's passages in one block, so ties between blocks can be broken by id.
    block_id = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")
    partitioned = passages.withColumn("block", block_id).repartitionById(
        n_tasks, "block"
    )
    query_fn = _query_directly if n_blocks <= DIRECT_RANGES else _query_via_relays
    cogrouped = partitioned.groupBy("block").cogroup(
        query_fn(partitioned, level, n_blocks, n_tasks).groupBy("block")
    )
    return cogrouped.applyInArrow(apply_responses, level.schema)


def _build_levels(window: int, min_window: int) -> list[_Level]:
    levels: list[_Level] = [_FinalLevel(window)]
    while (
        levels[0].length > 1
        and (half_length := -(-levels[0].length // 2)) >= min_window
    ):
        levels.insert(0, _FilterLevel(half_length, window))
    return levels


def _document_key_columns(id_col: str, text_col: str) -> list[Column]:
    return [
        F.col(id_col).cast("long").alias("id"),
        F.xxhash64(text_or_empty(text_col)).alias("version"),
    ]


def _run_levels(
    docs: DataFrame, levels: Iterable[_Level], id_col: str, text_col: str
) -> Iterator[tuple[_Level, DataFrame]]:
    """Yield (level, result) until no candidates remain. Each result invalidates the previous one."""
    rows = docs.select(
        *_document_key_columns(id_col, text_col),
        F.expr("0L AS start"),
        text_or_empty(text_col).alias("text"),
    ).filter("id IS NOT NULL")
    # Duplicate rows would all land in one block and skew it. Checking for them reads only the ids.
    if not rows.groupBy("id").count().filter("count > 1").isEmpty():
        rows = rows.distinct()
    previous = None
    for level in levels:
        total_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0]
        if not total_bytes:
            return
        result = save(_run_level(rows, level, total_bytes))
        if previous:
            previous.discard()
        previous, rows = result, result.rows
        yield level, rows


def compute_repeat_lengths(
    docs: DataFrame,
    min_window: int = 5,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Estimate the length of the longest repeated passage for each id, as ``repeat_words``.

    The window doubles from ``min_window`` until no candidates remain, so the true length is at
    least the reported value and less than twice that. Use it to distinguish boilerplate from copied
    articles and to choose the window for :func:`deduplicate_passages`. First occurrences and
    repeats within a document both count. Windows are compared by 64-bit hashes.

    Documents with null text or no repeated passage get 0. Duplicate rows count as one document,
    rows with a null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    if min_window < 1:
        raise ValueError("a window needs at least one word")
    lengths = (min_window * 2**step for step in itertools.count())
    levels = (_FilterLevel(length, length, _FilterLevel.entry) for length in lengths)
    repeat_lengths = docs.select(
        F.col(id_col).cast("long").alias("id"), F.expr("0L AS length")
    ).dropna()
    for level, candidates in _run_levels(docs, levels, id_col, text_col):
        ids = save(candidates.select("id").distinct()).rows
        repeat_lengths = repeat_lengths.unionByName(
            ids.withColumn("length", F.lit(level.length))
        )
    return repeat_lengths.groupBy(F.col("id").alias(id_col)).agg(
        F.max("length").alias("repeat_words")
    )


def find_repeated_spans(
    docs: DataFrame,
    window: int = 20,
    *,
    min_window: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the word spans ``[start, end)`` covered by windows that have an earlier occurrence.

    A document is keyed by ``id`` and ``version``, a hash of its text. Spans within a document may
    overlap but are never nested. ``min_window`` is the minimum window length of a pruning level and
    affects only performance. See :func:`deduplicate_passages` for how occurrences are ordered.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    for level, result in _run_levels(
        docs, _build_levels(window, min_window), id_col, text_col
    ):
        if isinstance(level, _FinalLevel):
            return result
    return docs.sparkSession.createDataFrame([], _SPAN_SCHEMA)


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the sorted spans from the text, keeping each remaining word's trailing whitespace."""

    def join_remaining_words(words: Column) -> Column:
        gaps = F.zip_with(
            F.concat(F.array(F.lit(0)), spans["end"]),
            F.concat(spans["start"], F.array(F.size(words))),
            lambda start, end: F.slice(
                words, start + 1, F.greatest(end - start, F.lit(0))
            ),
        )
        return F.array_join(F.flatten(gaps), "")

    return bind(F.regexp_extract_all(text, F.lit(r"\S+\s*"), 0), join_remaining_words)


def _add_deduplicated_text(
    docs: DataFrame, window: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each input ``row`` with its ``n_words``, ``n_removed`` and deduplicated ``text``."""
    span_sql = "struct(int(start) AS start, int(end) AS end)"
    spans = (
        find_repeated_spans(docs, window, id_col=id_col, text_col=text_col)
        .groupBy("id", "version")
        .agg(F.expr(f"sort_array(collect_list({span_sql})) AS spans"))
    )
    rows = docs.select(
        *_document_key_columns(id_col, text_col),
        F.col(text_col).cast("string").alias("original"),
        F.struct("*").withField(text_col, F.lit(None).cast("string")).alias("row"),
    )
    removed_counts_sql = (
        "transform(spans, (s, i) -> s.end - greatest(s.start, get(spans, i - 1).end))"
    )
    deduplicated_text = _remove_spans(F.col("original"), F.col("spans"))
    return sparse_join(rows, spans, ["id", "version"], "left").select(
        "row",
        F.expr(r"bigint(coalesce(regexp_count(original, '\\S+'), 0)) AS n_words"),
        F.expr(
            f"coalesce(aggregate({removed_counts_sql}, 0L, (sum, n) -> sum + n), 0) AS n_removed"
        ),
        F.when(F.isnotnull("spans"), deduplicated_text)
        .otherwise(F.col("original"))
        .alias("text"),
    )


def deduplicate_passages(
    docs: DataFrame, window: int = 20, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the id, ``n_words``, ``n_removed`` and deduplicated text of each input row.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it falls in a
    window of ``window`` words that has an earlier occurrence, either in a document with a smaller
    id or earlier in the same document. Windows are matched against the original input, so the first
    occurrence of a passage is kept. Remaining words keep their trailing whitespace, and a text with
    nothing to remove is returned unchanged.

    Null text has no words and stays null. Rows with a null id cannot be ordered, so they pass
    through unchanged and do not affect other rows. Duplicate rows count as one document and all get
    the same result. Different texts with the same id are ordered by their hash.
    """
    return _add_deduplicated_text(
        docs.select(id_col, text_col), window, id_col, text_col
    ).select(
        F.col("row")[id_col].alias(id_col),
        "n_words",
        "n_removed",
        F.col("text").alias(text_col),
    )


def remove_repeats(
    docs: DataFrame, window: int = 20, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deduplicate the text as in :func:`deduplicate_passages`, preserving all input columns.

    Documents that have all of their words removed are dropped.
    """
    return (
        _add_deduplicated_text(docs, window, id_col, text_col)
        .filter("n_removed = 0 OR n_removed < n_words")
        .select(F.col("row").withField(text_col, F.col("text")).alias("row"))
        .select("row.*")
    )
