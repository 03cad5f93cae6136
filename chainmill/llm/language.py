"""Language identification with a bit-sliced Bloom filter of character n-grams.

All languages use the same hash functions, and each slot of the filter holds one bit per language,
so a few probes test an n-gram's membership in every language at once. A text is assigned the
language that matches the most of its n-grams, corrected for each language's false positive rate.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainmill.llm import arrays
from chainmill.llm.jobs import Batches, map_batches, save, text_or_empty

UNDETERMINED = "und"
MAX_LANGUAGES = 256

NGRAM_LENGTHS = (2, 4)
# Each probe uses separate bits of an n-gram's hash. A language takes one bit per slot, or 256 KiB.
NUM_PROBES = 3
SLOT_BITS = 21
NUM_SLOTS = 2**SLOT_BITS

_CHUNK_BYTES = 2**18
_CHUNK_CHARACTERS = 2 * _CHUNK_BYTES
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@functools.cache
def _build_lowercase_table() -> np.ndarray:
    """Map each Unicode letter or mark to its lowercase code point, and everything else to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    lowered = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
        for c in characters
    )
    return np.fromiter(lowered, np.uint64, sys.maxunicode + 1)


def _iter_ngram_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes in chunks, along with each chunk's n-gram count per text.

    An n-gram lies within one word and may include the leading or trailing word boundary.
    """
    max_length = max(NGRAM_LENGTHS)
    padded = pc.binary_join_element_wise(" ", texts.cast(pa.string()), " ", "")
    content = (
        arrays.get_bytes_and_offsets(padded)[0].tobytes().decode() + " " * max_length
    )
    code_points = np.frombuffer(content.encode("utf-32-le"), "<u4")
    offsets = arrays.counts_to_offsets(pc.utf8_length(padded).to_numpy())
    for chunk_start in range(0, offsets[-1], _CHUNK_CHARACTERS):
        n_chars = min(_CHUNK_CHARACTERS, offsets[-1] - chunk_start)
        codes = _build_lowercase_table()[
            code_points[chunk_start : chunk_start + n_chars + max_length]
        ]
        in_word = codes != 0
        hashes = codes[:n_chars] + 1
        is_valid = in_word[:n_chars] | in_word[1 : n_chars + 1]
        for i in range(1, max_length):
            hashes *= arrays.GOLDEN_GAMMA
            hashes += codes[i : i + n_chars]
            if i + 1 in NGRAM_LENGTHS:
                starts = np.flatnonzero(is_valid)
                yield arrays.mix64(hashes[starts]), np.diff(
                    np.searchsorted(starts, offsets - chunk_start)
                )
            is_valid &= in_word[i : i + n_chars]


@dataclass(frozen=True)
class LanguageFilter:
    """Bloom filter for ``languages`` (most frequent first), packed eight to a byte in each slot."""

    languages: tuple[str, ...]
    slices: np.ndarray = field(repr=False)
    false_positive_rates: np.ndarray = field(repr=False)

    @classmethod
    def of(cls, languages: list[str], slices: np.ndarray) -> LanguageFilter:
        bit_counts = [
            np.bincount(masks, minlength=256) @ _BITS_OF_BYTE for masks in slices
        ]
        fp_rates = (np.ravel(bit_counts)[: len(languages)] / NUM_SLOTS) ** NUM_PROBES
        return cls(tuple(languages), slices, fp_rates)

    def known_shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that match each language."""
        hits = np.zeros((len(texts), len(self.slices), 8))
        totals = np.zeros((len(texts), 1))
        for hashes, counts in _iter_ngram_hashes(texts):
            probe_slots = [
                ((hashes >> SLOT_BITS * probe) & (NUM_SLOTS - 1)).view(np.int64)
                for probe in range(NUM_PROBES)
            ]
            bin_offsets = np.repeat(256 * np.arange(len(texts)), counts)
            for slice_index, masks in enumerate(self.slices):
                matches = functools.reduce(
                    np.bitwise_and, [masks[slots] for slots in probe_slots]
                )
                histogram = np.bincount(
                    bin_offsets + matches, minlength=256 * len(texts)
                )
                hits[:, slice_index] += (
                    histogram.reshape(-1, 256).astype(float) @ _BITS_OF_BYTE
                )
            totals[:, 0] += counts
        hit_rates = hits.reshape(len(texts), -1)[:, : len(self.languages)] / np.maximum(
            totals, 1
        )
        fp_rates = self.false_positive_rates
        return np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)


def _count_ngrams(batches: Batches) -> Batches:
    for batch in batches:
        for language in pc.unique(batch["language"]):
            texts = batch.filter(pc.equal(batch["language"], language))
            partial_counts = [
                np.unique(hashes, return_counts=True)
                for chunk in arrays.iter_text_chunks([texts], _CHUNK_BYTES)
                for hashes, _ in _iter_ngram_hashes(chunk["text"])
            ]
            hashes, counts = map(np.concatenate, zip(*partial_counts))
            ngrams, indices = np.unique(hashes, return_inverse=True)
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(ngrams)),
                    "gram": ngrams.view(np.int64),
                    "count": np.bincount(indices, counts).astype(np.int64),
                }
            )


def _build_language_filter(languages: list[str], ngrams: DataFrame) -> LanguageFilter:
    """Build the filter by setting each ``gram``'s bits for the language at index ``number``."""
    slot_exprs = [
        f"shiftrightunsigned(gram, {SLOT_BITS * n}) & {NUM_SLOTS - 1}"
        for n in range(NUM_PROBES)
    ]
    # Pack eight slots per row, so the data collected to the driver is bounded by the filter size.
    cells = (
        ngrams.selectExpr("number", f"explode(array({', '.join(slot_exprs)})) AS slot")
        .groupBy(F.expr(f"(number DIV 8 * {NUM_SLOTS} + slot) DIV 8 AS cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 8 * 8 + number % 8))) AS bits"))
        .toArrow()
    )
    slices = np.zeros((-(-len(languages) // 8), NUM_SLOTS), np.uint8)
    slices.reshape(-1).view("<i8")[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return LanguageFilter.of(languages, slices)


def train_language_filter(
    docs: DataFrame,
    *,
    min_rate: float = 2e-6,
    min_relative_rate: float = 0.3,
    text_col: str = "text",
    language_col: str = "lang",
) -> LanguageFilter:
    """Train the filter on the n-gram counts of all documents with a language label.

    An n-gram is added for a language if its relative frequency there is at least ``min_rate``
    (allowing at most 1 / ``min_rate`` n-grams) and at least ``min_relative_rate`` times that in any
    other language. Both thresholds are relative, so noise from quotations and incorrect labels is
    excluded regardless of corpus size.

    Rows with a null language are ignored, duplicate rows are all counted, and a language whose
    texts have no letters is skipped. More than ``MAX_LANGUAGES`` languages raise ``ValueError``.
    """
    labelled = docs.select(
        F.col(language_col).cast("string").alias("language"),
        text_or_empty(text_col).alias("text"),
    ).filter("language IS NOT NULL")
    counts = save(
        map_batches(labelled, _count_ngrams, "language string, gram long, count long")
        .groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
    )
    totals_df = counts.rows.groupBy("language").agg(F.sum("count").alias("total"))
    totals = dict(
        totals_df.orderBy(F.desc("total"), "language").take(MAX_LANGUAGES + 1)
    )
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"{language_col} has more than {MAX_LANGUAGES} values")

    labels = F.lit(list(totals)).cast("array<string>")
    language_total = F.lit(list(totals.values())).cast("array<long>")[F.col("number")]
    selected_ngrams = (
        counts.rows.withColumn(
            "number", F.array_position(labels, F.col("language")).cast("int") - 1
        )
        .withColumn("rate", F.col("count") / language_total)
        .filter(F.col("rate") >= min_rate)
        .withColumn("top_rate", F.max("rate").over(Window.partitionBy("gram")))
        .filter(F.col("rate") >= min_relative_rate * F.col("top_rate"))
    )
    model = _build_language_filter(list(totals), selected_ngrams)
    counts.discard()
    return model


def identify_languages(
    docs: DataFrame,
    model: LanguageFilter,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Predict each row's language, returning its id, ``lang_pred`` and a ``score`` from 0 to 1.

    The score is the fraction of the text's n-grams that match the language. Ties resolve to the
    language with more training text. The result is ``und`` with score 0 if the text is null or has
    no letters, or the model has no languages. Ids are passed through and may be null or duplicated.
    Long texts are not truncated, extra columns are ignored, and empty input returns no rows.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batches(batches: Batches) -> Batches:
        labels = pa.array([*model_bc.value.languages, UNDETERMINED])
        for chunk in arrays.iter_text_chunks(batches, _CHUNK_BYTES):
            has_letter = chunk["has_letter"].to_numpy(zero_copy_only=False)[:, None]
            scores = np.zeros((len(chunk), len(labels)))
            scores[:, :-1] = np.where(
                has_letter, model_bc.value.known_shares(chunk["text"]), -1
            )
            preds = {
                "lang_pred": labels.take(scores.argmax(axis=1)),
                "score": scores.max(axis=1),
            }
            yield pa.record_batch({"id": chunk["id"], **preds})

    texts = docs.select(
        F.col(id_col).cast("long").alias("id"),
        text_or_empty(text_col).alias("text"),
        text_or_empty(text_col).rlike(r"\p{L}").alias("has_letter"),
    )
    predictions = map_batches(
        texts, predict_batches, "id long, lang_pred string, score double"
    )
    return predictions.withColumnRenamed("id", id_col)
