"""Tests for language identification, evaluated on held-out texts in synthetic languages."""

import random

import numpy as np
import pyarrow as pa
import pytest

from chainmill.llm import language
from chainmill.llm.language import identify_languages, train_language_filter
from tests.compare import assert_rows_equal
from tests.llm import invented

LABELLED_SCHEMA = "doc_id long, text string, lang string"

ALPHABETS = {
    f"l{n}": "".join(random.Random(n).sample("abcdefghijklmnop", 5)) for n in range(10)
}
ALPHABETS |= {"greek": "αβγδε", "han": "漢字文語言"}


def generate_language_text(lang: str, seed: int, length: int) -> str:
    return " ".join(invented.generate_words(seed, length, ALPHABETS[lang]))


@pytest.fixture(scope="module")
def model(spark):
    """Train on more languages than a one-byte bitmask holds, each with one mislabelled text."""
    langs = list(ALPHABETS)
    rows = [
        (n, generate_language_text(lang, n, 200), lang)
        for lang in langs
        for n in range(20)
    ]
    rows += [
        (0, generate_language_text(langs[n - 1], 0, 200), lang)
        for n, lang in enumerate(langs)
    ]
    rows += [(None, None, "l0"), (1, "123", "digits"), (2, "unlabelled words", None)]
    return train_language_filter(spark.createDataFrame(rows, LABELLED_SCHEMA))


def test_identifies_language_of_held_out_texts(table, model):
    assert sorted(model.languages) == sorted(ALPHABETS)
    langs = list(ALPHABETS) * 5
    docs = table(
        (n, generate_language_text(lang, 100 + n, 15).upper())
        for n, lang in enumerate(langs)
    )
    predictions = identify_languages(docs, model)
    assert_rows_equal(predictions.select("doc_id", "lang_pred"), enumerate(langs))
    assert all(0.9 < row.score <= 1 for row in predictions.collect())


def test_scores_full_text_and_returns_undetermined_without_letters(table, model):
    mostly_greek = f"{generate_language_text('l1', 1, 30_000)} {generate_language_text('greek', 2, 50_000)}"
    rows = [
        (1, mostly_greek),
        (2, None),
        (2, None),
        (None, ""),
        (3, "12 + ½ \U0001f680"),
        (4, "ж"),
    ]
    predictions = identify_languages(table(rows), model).selectExpr(
        "doc_id", "lang_pred", "score > 0.5"
    )
    undetermined = [(doc_id, "und", False) for doc_id in (2, 2, None, 3)]
    assert_rows_equal(
        predictions, [(1, "greek", True), *undetermined, (4, model.languages[0], False)]
    )
    assert identify_languages(table([]), model).collect() == []


def test_corrects_for_false_positives_in_saturated_bloom_filter():
    saturated_bits = (
        np.random.default_rng(1).random((1, language.NUM_SLOTS)) < 0.85
    ).astype(np.uint8)
    model = language.LanguageFilter.of(["noise"], saturated_bits)
    assert model.false_positive_rates[0] == pytest.approx(0.85**3, rel=0.01)
    assert model.known_shares(pa.array([invented.text(1, 5000)]))[0, 0] < 0.1


def test_empty_training_set_predicts_undetermined(table):
    model = train_language_filter(table([], LABELLED_SCHEMA))
    assert_rows_equal(
        identify_languages(table([(1, "some words")]), model), [(1, "und", 0.0)]
    )
