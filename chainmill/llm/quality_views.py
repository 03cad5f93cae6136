"""Feature extraction for the quality classifier's two views, each a uint8 vector per document.

The content view captures what a text says, but not its source or length. The page view captures a
document's source, size and layout, but none of its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chainmill.llm import arrays

WORD_FEATURES = 128
PAIR_FEATURES = 256
PHRASE_LENGTHS = (2, 4)
CONTENT_WIDTH = WORD_FEATURES + PAIR_FEATURES + len(PHRASE_LENGTHS) + 1

TAG_FEATURES = 64
BINS_PER_METRIC = 16
# Binning range for each layout metric. Values outside the range are clipped.
_METRIC_RANGES = {
    "log2 of bytes": (3, 19),
    "log2 of bytes per line": (2, 14),
    "bytes per word": (2, 14),
    "spread of word lengths": (0, 8),
    "share of one-byte words": (0, 0.8),
    "compressed share of size": (0, 1.1),
}
PAGE_WIDTH = TAG_FEATURES + BINS_PER_METRIC * len(_METRIC_RANGES)

_PAIR_TO_FEATURE = arrays.hash_to_bucket(
    arrays.mix64(np.arange(2**16)), PAIR_FEATURES
).astype(np.uint8)


def _quantize_to_uint8(fractions: np.ndarray) -> np.ndarray:
    return np.rint(255 * fractions).astype(np.uint8)


def _compute_sqrt_frequencies(
    feature_ids: np.ndarray, counts: np.ndarray, width: int
) -> np.ndarray:
    """Return the square roots of each document's relative feature frequencies (unit L2 norm)."""
    flat_indices = np.repeat(width * np.arange(len(counts)), counts) + feature_ids
    feature_counts = np.bincount(flat_indices, minlength=width * len(counts)).reshape(
        -1, width
    )
    return np.sqrt(feature_counts / np.maximum(counts, 1)[:, None])


def _compute_repetition_ratios(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return per-text fractions of words that repeat the previous one or start a duplicate n-gram."""
    doc_indices = arrays.counts_to_group_ids(counts).view(np.uint64)

    def compute_adjacent_duplicate_ratio(keys: np.ndarray) -> np.ndarray:
        repeat_doc_indices = doc_indices[1:][keys[1:] == keys[:-1]].view(np.int64)
        return np.bincount(repeat_doc_indices, minlength=len(counts)) / np.maximum(
            counts, 1
        )

    def build_ngram_keys(n: int) -> np.ndarray:
        return doc_indices << 40 | arrays.hash_windows(hashes, n) >> 24

    key_arrays = [
        build_ngram_keys(1),
        *(np.sort(build_ngram_keys(n)) for n in PHRASE_LENGTHS),
    ]
    return np.stack(
        [compute_adjacent_duplicate_ratio(keys) for keys in key_arrays], axis=1
    )


def extract_content_features(words: arrays.WordBatch) -> np.ndarray:
    """Extract each text's hashed word and byte-bigram frequencies and its repetition ratios."""
    sizes = np.diff(words.text_bounds)
    next_bytes = np.roll(words.content, -1)
    next_bytes[words.text_bounds[1:][sizes > 0] - 1] = ord(" ")
    bigram_ids = _PAIR_TO_FEATURE[words.content.astype(np.uint16) << 8 | next_bytes]
    hashes = words.hashes()
    word_freqs = _compute_sqrt_frequencies(
        arrays.hash_to_bucket(hashes, WORD_FEATURES), words.counts, WORD_FEATURES
    )
    bigram_freqs = _compute_sqrt_frequencies(bigram_ids, sizes, PAIR_FEATURES)
    return _quantize_to_uint8(
        np.hstack(
            [word_freqs, bigram_freqs, _compute_repetition_ratios(hashes, words.counts)]
        )
    )


def _compute_layout_metrics(words: arrays.WordBatch) -> dict[str, np.ndarray]:
    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.diff(arrays.counts_to_offsets(values)[words.bounds]) / np.maximum(
            words.counts, 1
        )

    offsets = words.text_bounds
    lengths = words.ends - words.starts
    sizes = np.maximum(np.diff(offsets), 1)
    n_lines = (
        np.diff(np.searchsorted(np.flatnonzero(words.content == ord("\n")), offsets))
        + 1
    )
    mean_length = average_over_words(lengths)
    codec = pa.Codec("lz4_raw")
    compressed_sizes = [
        len(codec.compress(words.content[start:end]))
        for start, end in zip(offsets, offsets[1:])
    ]
    return {
        "log2 of bytes": np.log2(sizes),
        "log2 of bytes per line": np.log2(sizes / n_lines),
        "bytes per word": mean_length,
        "spread of word lengths": np.sqrt(
            np.abs(average_over_words(lengths**2) - mean_length**2)
        ),
        "share of one-byte words": average_over_words(lengths == 1),
        "compressed share of size": compressed_sizes / sizes,
    }


def extract_page_features(words: arrays.WordBatch, tags: pa.Array) -> np.ndarray:
    """Multi-hot encode each document's hashed ``tags`` and thermometer-encode its layout metrics."""
    tag_features = np.zeros((len(tags), TAG_FEATURES))
    doc_indices = arrays.counts_to_group_ids(pc.list_value_length(tags).to_numpy())
    tag_features[doc_indices, tags.flatten().to_numpy() % TAG_FEATURES] = 1
    layout_features = []
    for name, values in _compute_layout_metrics(words).items():
        low, high = _METRIC_RANGES[name]
        scaled_values = BINS_PER_METRIC * (values - low) / (high - low)
        layout_features.append(
            np.clip(scaled_values[:, None] - np.arange(BINS_PER_METRIC), 0, 1)
        )
    return _quantize_to_uint8(np.hstack([tag_features, *layout_features]))
