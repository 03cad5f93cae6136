"""NumPy helpers for the work inside one task: ragged arrays, hashes and words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for the arrays derived from a chunk to stay within some tens of megabytes.
CHUNK_BYTES = 2**20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into evenly spread 64-bit hashes, one to one."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MIX_A
    mixed ^= mixed >> 27
    mixed *= _MIX_B
    mixed ^= mixed >> 31
    return mixed


def hash_to_bucket(hashes: np.ndarray, count: int) -> np.ndarray:
    """Map hashes to 0 .. count - 1 by their upper half, keeping their order."""
    return (((hashes >> 32) * np.uint64(count)) >> 32).view(np.int64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """For consecutive groups of these sizes, each element's group."""
    return np.repeat(np.arange(len(counts)), counts)


def ranks(counts: np.ndarray) -> np.ndarray:
    """For consecutive groups of these sizes, each element's place in its group."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One list for each stretch between two bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each stretch of rows between two bounds."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    offsets = pa.array(bounds * row_bytes, pa.int32()).buffers()[1]
    content = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, content])


def get_bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binaries one after another, and the bounds between them."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, content = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with at most ``limit`` bytes of ``text``, or one longer text."""
    for batch in batches:
        bounds = counts_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            end = max(
                start + 1, np.searchsorted(bounds, bounds[start] + limit, "right") - 1
            )
            yield batch.slice(start, end - start)
            start = end


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` values from each position on, with zeros beyond the end.

    Two neighbouring windows make one of twice the length, so it takes log(length) passes.
    """

    def joined(
        left: np.ndarray, width: int, right: np.ndarray, more: int
    ) -> np.ndarray:
        both = left * np.uint64(pow(int(GOLDEN_GAMMA), more, 2**64))
        both[:-width] += right[width:]
        return both

    combined, width = hashes, 1
    for digit in f"{length:b}"[1:]:
        combined, width = joined(combined, width, combined, width), 2 * width
        if digit == "1":
            combined, width = joined(combined, width, hashes, 1), width + 1
    return mix64(combined)


class WordBatch:
    """The words of some texts: the runs of bytes between ASCII white space.

    ``starts`` and ``ends`` are offsets into ``content``, and text i has the ``counts[i]`` words
    from number ``bounds[i]`` on.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.content, self.text_bounds = get_bytes_and_offsets(texts)
        solid = np.zeros(len(self.content) + 2, bool)
        solid[1:-1] = (self.content != 0x20) & (
            (self.content < 0x09) | (self.content > 0x0D)
        )
        before, after = solid[:-1], solid[1:]
        cut = before != after
        cut[self.text_bounds] = True
        self.starts = np.flatnonzero(cut & after)
        self.ends = np.flatnonzero(cut & before)
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of all the bytes of each word, taken eight at a time."""
        padded = np.concatenate([self.content, np.zeros(8, np.uint8)])
        eight_from = np.ndarray(len(self.content) + 1, "<u8", padded, strides=(1,))
        key = mix64(np.array([seed]))

        def piece(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return eight_from[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]

        lengths = self.ends - self.starts
        total = mix64(piece(self.starts, self.ends) ^ key)
        long_words = np.flatnonzero(lengths > 8)
        further = (lengths[long_words] - 1) // 8
        word = np.repeat(long_words, further)
        step = ranks(further) + 1
        pieces = piece(self.starts[word] + 8 * step, self.ends[word])
        np.add.at(total, word, mix64(pieces ^ mix64(step.view(np.uint64) + key)))
        return mix64(total + lengths.view(np.uint64))
