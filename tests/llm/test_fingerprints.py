"""Test winnowing against a reference implementation and verify its match guarantee."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from chainmill.llm import fingerprints
from chainmill.llm.fingerprints import Winnowing, fingerprint_documents
from tests.llm import invented, plainly


def rolling_hashes(text, ngram_size):
    """Compute rolling n-gram hashes: rotate, XOR in the new word and XOR out the oldest."""

    def rotate_left(value, bits):
        return (value << bits % 64 | value >> 64 - bits % 64) % 2**64

    word_hashes = [
        xxhash.xxh64_intdigest(word, seed=42) for word in plainly.words(text)
    ]
    state, hashes = 0, []
    for position, word_hash in enumerate(word_hashes):
        state = rotate_left(state, 13) ^ word_hash
        if position >= ngram_size:
            state ^= rotate_left(word_hashes[position - ngram_size], 13 * ngram_size)
        if position >= min(ngram_size, len(word_hashes)) - 1:
            hashes.append(state - 2**64 * (state >> 63))
    return hashes


@pytest.mark.parametrize("winnowing", [Winnowing(), Winnowing(1, 4), Winnowing(3, 1)])
def test_fingerprints_are_rightmost_minima_of_rolling_hashes(table, winnowing):
    texts_with_ties = [
        " ".join(random.Random(n).choices("ab", k=n)) for n in range(1, 40)
    ]
    texts = [*invented.EDGE_TEXTS, *texts_with_ties, invented.text(1, 100_000)]
    rows = fingerprint_documents(
        table((None, text) for text in texts * 2), winnowing
    ).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        hashes = rolling_hashes(row.text, winnowing.gram_words)
        assert list(map(tuple, row.marks)) == plainly.winnow(hashes, winnowing.window)


def test_locates_long_shared_passages_and_ignores_short_ones(table):
    winnowing = Winnowing()

    def make_overlapping_pair(seed, length):
        passage = invented.text(seed, length)
        left_text = f"{invented.text(-seed - 1000, 30)} {passage} {invented.text(seed + 2000, 9)}"
        return length, left_text, f"{invented.text(seed + 3000, seed % 7)} {passage}"

    lengths = (winnowing.guarantee, winnowing.gram_words - 1)
    pairs = table(
        [make_overlapping_pair(seed, n) for seed in range(60) for n in lengths],
        "n int, a string, b string",
    )
    matches = fingerprints.find_matching_positions(
        winnowing.marks(pairs.a), winnowing.marks(pairs.b)
    )
    for length, positions in pairs.select("n", matches).collect():
        assert bool(positions) == (length == winnowing.guarantee)
        assert all(
            30 <= start <= 30 + length - winnowing.gram_words for start in positions
        )


def test_long_text_fully_matches_itself_and_never_matches_null(table):
    docs = fingerprints.fingerprint_documents(table([(1, invented.text(1, 100_000))]))
    null_fingerprints = fingerprints.Winnowing().marks(F.lit(None).cast("string"))
    matches = (
        fingerprints.find_matching_positions(docs.marks, other)
        for other in (docs.marks, null_fingerprints)
    )
    positions, self_matches, null_matches = docs.select(
        "marks.position", *matches
    ).first()
    assert self_matches == positions and null_matches == []


def test_jaccard_similarity_approximates_text_overlap(table):
    first, second, third = (invented.text(seed, 3000) for seed in range(3))
    cases = [
        (first, first, 1.0),
        (first, second, 0.0),
        (f"{first} {second}", f"{first} {third}", 1 / 3),
        (None, " ", 1.0),
        (None, first, 0.0),
    ]
    pairs = table(cases, "a string, b string, wanted double")
    fingerprint = Winnowing().marks
    similarity = fingerprints.jaccard_similarity(
        fingerprint(pairs.a), fingerprint(pairs.b)
    )
    for actual, expected in pairs.select(similarity, "wanted").collect():
        assert actual == pytest.approx(expected, abs=0.02)


def test_texts_without_spaces_are_compared_by_characters(table):
    first, second = (
        "".join(invented.generate_words(seed, 300, "漢字文語言")) for seed in (1, 2)
    )
    pairs = table([(first, first + second)], "a string, b string")
    fingerprint = Winnowing(gram_words=9, window=8, word_pattern=".").marks
    [similarity] = pairs.select(
        fingerprints.jaccard_similarity(fingerprint(pairs.a), fingerprint(pairs.b))
    ).first()
    assert similarity == pytest.approx(0.5, abs=0.05)


def test_avoids_python_udfs_and_shuffles_and_replaces_existing_column(spark, capsys):
    docs = spark.range(3).select(
        F.col("id").cast("string").alias("text"), F.lit(7).alias("marks")
    )
    result_df = fingerprint_documents(docs)
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    assert result_df.columns == ["text", "marks"] and len(result_df.first().marks) == 1
    assert fingerprint_documents(docs.limit(0)).collect() == []
