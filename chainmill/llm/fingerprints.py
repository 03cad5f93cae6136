"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each word k-gram gets a rolling hash, and the minimum of each window of w hashes is selected.
Two texts that share w + k - 1 consecutive words are guaranteed to share a selected hash in that
passage, while passages shorter than k never match. About 2 / (w + 1) of all hashes are selected.

Only column expressions are used, so no shuffle or executor-side Python is needed.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmill.llm.jobs import bind

_EMPTY_FINGERPRINT = "CAST(array() AS array<struct<hash: bigint, position: int>>)"

# Must be odd, so that all 64 words of the longest k-gram get distinct rotations.
_ROTATION_BITS = 13


def _rotate_left(value: Column, bits: int) -> Column:
    if not bits:
        return value
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))


@dataclass(frozen=True)
class Winnowing:
    """Hash k-grams of ``gram_words`` words, selecting at least one in every ``window`` k-grams.

    A word is a match of ``word_pattern``, which by default splits on ASCII whitespace. For scripts
    written without spaces, use a pattern that matches single characters.
    """

    gram_words: int = 5
    window: int = 6
    word_pattern: str = r"\S+"

    def __post_init__(self) -> None:
        if not (1 <= self.gram_words <= 64 and self.window >= 1):
            raise ValueError(
                "gram_words must lie in 1 .. 64, and window must be positive"
            )

    @property
    def guarantee(self) -> int:
        """The minimum length, in words, at which a shared passage is always detected."""
        return self.window + self.gram_words - 1

    def _gram_hashes(self, hashes: Column) -> Column:
        """Compute each k-gram's cyclic-polynomial rolling hash, unrolled to be stateless."""
        k = self.gram_words

        def hash_gram(start: Column) -> Column:
            terms = [
                _rotate_left(
                    hashes[start + offset], _ROTATION_BITS * (k - 1 - offset) % 64
                )
                for offset in range(k)
            ]
            return functools.reduce(Column.bitwiseXOR, terms)

        text_hash = F.aggregate(
            hashes,
            F.lit(0).cast("long"),
            lambda acc, word_hash: _rotate_left(acc, _ROTATION_BITS).bitwiseXOR(
                word_hash
            ),
        )
        starts = F.sequence(F.lit(0), F.size(hashes) - k)
        return F.when(F.size(hashes) < k, F.array(text_hash)).otherwise(
            F.transform(starts, hash_gram)
        )

    def _select(self, reversed_hashes: Column) -> Column:
        """Winnow reversed hashes, so a window's first minimum is the rightmost in the text."""
        count = F.size(reversed_hashes)

        def find_min_position(offset: Column) -> Column:
            window = F.slice(reversed_hashes, offset + 1, self.window)
            return offset + F.array_position(window, F.array_min(window)).cast("int")

        def build_entry(pos: Column) -> Column:
            return F.struct(
                reversed_hashes[pos - 1].alias("hash"), (count - pos).alias("position")
            )

        offsets = F.sequence(F.greatest(count - self.window, F.lit(0)), F.lit(0))
        return F.transform(
            F.array_distinct(F.transform(offsets, find_min_position)), build_entry
        )

    def marks(self, text: Column) -> Column:
        """Return a text's fingerprint: ordered (hash, position) pairs with 0-based word positions.

        Ties within a window resolve to the rightmost hash. A text shorter than a k-gram gets one
        hash of all its words, and one with fewer k-grams than a window is treated as one window.
        A text that is null or has no words gets an empty fingerprint.
        """
        words = F.regexp_extract_all(
            F.coalesce(text, F.lit("")), F.lit(self.word_pattern), 0
        )
        return bind(
            F.transform(words, lambda word: F.xxhash64(word)),
            lambda hashes: F.when(
                F.size(hashes) == 0, F.expr(_EMPTY_FINGERPRINT)
            ).otherwise(bind(F.reverse(self._gram_hashes(hashes)), self._select)),
        )


def fingerprint_documents(
    docs: DataFrame,
    winnowing: Winnowing = Winnowing(),
    *,
    text_col: str = "text",
    output_col: str = "marks",
) -> DataFrame:
    """Add or replace ``output_col`` with each row's fingerprint (see :meth:`Winnowing.marks`).

    Rows are processed independently, so duplicate rows and identical texts get the same
    fingerprint. Runtime is linear in text length, and empty input returns no rows.
    """
    return docs.withColumn(output_col, winnowing.marks(F.col(text_col).cast("string")))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    left_hashes = left["hash"]
    right_hashes = right["hash"]
    intersection_size = F.size(F.array_intersect(left_hashes, right_hashes))
    union_size = F.size(F.array_union(left_hashes, right_hashes))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def _sorted_array_contains(values: Column, target: Column) -> Column:
    """Check whether a sorted array contains ``target``, using binary search."""
    steps = F.lit([2**power for power in reversed(range(31))])
    index = F.aggregate(
        steps,
        F.lit(0),
        lambda low, step: F.when(
            F.get(values, low + step) <= target, low + step
        ).otherwise(low),
    )
    return F.get(values, index).eqNullSafe(target)


def find_matching_positions(fingerprint: Column, other: Column) -> Column:
    """Return the ordered start positions of the fingerprint's k-grams that are also in ``other``.

    Runs in O(n log n) for n fingerprint entries, regardless of how much the texts overlap.
    """
    return bind(
        F.sort_array(other["hash"]),
        lambda other_hashes: F.filter(
            fingerprint, lambda x: _sorted_array_contains(other_hashes, x["hash"])
        ),
    )["position"]


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as ``position:hash`` pairs in brackets, with hashes in hex."""
    pairs = F.transform(
        fingerprint, lambda x: F.concat_ws(":", x["position"], F.hex(x["hash"]))
    )
    return F.concat(F.lit("["), F.array_join(pairs, " "), F.lit("]"))
