"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each partition packs its documents in a streaming pass with a limited number of open sequences. This
bounds memory, avoids a shuffle and preserves any upstream mixing of the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill.llm import arrays
from chainmill.llm.jobs import Batches, map_batches, text_or_empty
from chainmill.llm.vocabulary import Vocabulary

# Pieces within this much text are packed longest first, which reduces unused space.
LOOKAHEAD_BYTES = 8 * 2**20

_BITS_PER_PARTITION = 33
_PIECES_SCHEMA = "id long, piece int, start long, length long, sequence_id long, offset long, token_ids binary"


class OpenBins:
    """Up to ``limit`` open bins of size ``capacity``. Bitmask bit f marks a bin with f free slots."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._by_free_space: dict[int, list[int]] = {}
        self._free_spaces = 0
        self._opened = 0
        self.count = 0

    def _take_fullest(self, min_free: int) -> tuple[int, int]:
        """Pop the fullest bin with at least ``min_free`` space and return its id and free space."""
        fit_mask = self._free_spaces >> min_free
        free_space = min_free + (fit_mask & -fit_mask).bit_length() - 1
        bins = self._by_free_space[free_space]
        if len(bins) == 1:
            self._free_spaces ^= 1 << free_space
        self.count -= 1
        return bins.pop(), free_space

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fit bin, or a new one, and return the bin id and offset.

        A bin is closed when full. If the open bin limit is exceeded, the fullest bin is closed.
        """
        if self._free_spaces >> length:
            bin_id, free_space = self._take_fullest(length)
        else:
            bin_id, free_space = self._opened, self._capacity
            self._opened += 1
        if remaining := free_space - length:
            self._by_free_space.setdefault(remaining, []).append(bin_id)
            self._free_spaces |= 1 << remaining
            self.count += 1
            if self.count > self._limit:
                self._take_fullest(1)
        return bin_id, self._capacity - free_space


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    end_id: int,
    capacity: int = 2048,
    open_bins: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per document piece.

    ``end_id`` is appended to each document's tokens. Only documents longer than ``capacity`` are
    split, into full-length pieces and a remainder. Each row has the document id, the ``piece``
    index, its token ``start`` and ``length`` in the document, and its ``offset`` in ``sequence_id``.
    Pieces in a sequence are contiguous. ``token_ids`` holds little-endian unsigned 32-bit integers.

    A null or empty text yields only ``end_id``. Every row is packed, including duplicates and rows
    with a null id. Pieces of equal length are placed in input order. A partition's sequences depend
    only on its rows and their order, so task retries are deterministic if the input was read from
    files or sorted. Other columns are ignored, and an empty input returns no rows.
    """
    if min(capacity, open_bins) < 1:
        raise ValueError("capacity and open_bins must be positive")

    def pack_partition(batches: Batches) -> Batches:
        bins = OpenBins(capacity, open_bins)
        for chunk in arrays.iter_text_chunks(batches, LOOKAHEAD_BYTES):
            base_sequence_id = chunk["partition"][0].as_py() << _BITS_PER_PARTITION
            token_ids, offsets = vocabulary.encode(chunk["text"])
            token_ids = np.insert(token_ids, offsets[1:], end_id).astype(
                "<u4", copy=False
            )
            doc_lengths = np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // capacity)
            doc_idx = arrays.counts_to_group_ids(n_pieces)
            piece_idx = arrays.ranks(n_pieces)
            piece_lengths = np.minimum(
                doc_lengths[doc_idx] - piece_idx * capacity, capacity
            )
            order = np.argsort(-piece_lengths, kind="stable")
            placements = np.empty((len(piece_lengths), 2), np.int64)
            placements[order] = [
                bins.place(length) for length in piece_lengths[order].tolist()
            ]
            yield pa.record_batch(
                {
                    "id": chunk["id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": piece_lengths,
                    "sequence_id": base_sequence_id + placements[:, 0],
                    "offset": placements[:, 1],
                    "token_ids": arrays.to_binary_array(
                        token_ids, arrays.counts_to_offsets(piece_lengths)
                    ),
                }
            )

    texts = docs.select(
        F.col(id_col).cast("long").alias("id"),
        text_or_empty(text_col).alias("text"),
        F.spark_partition_id().alias("partition"),
    )
    return map_batches(texts, pack_partition, _PIECES_SCHEMA).withColumnRenamed(
        "id", id_col
    )


def assemble_sequences(pieces: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
    """Aggregate pieces into one row per sequence with ``token_ids``, ``doc_ids`` and ``offsets``."""
    piece = F.struct("offset", F.col(id_col).alias("id"), "token_ids")
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            F.sort_array(F.collect_list(piece)).alias("pieces"),
        )
        .selectExpr(
            "sequence_id",
            "length",
            "pieces.id AS doc_ids",
            "pieces.offset AS offsets",
            "aggregate(pieces.token_ids, X'', (joined, ids) -> concat(joined, ids)) AS token_ids",
        )
    )
