"""Tests for the co-trained quality classifier, evaluated on held-out labels."""

import pytest

from chainmill.llm import quality
from chainmill.llm.quality import (
    CoTrainingConfig,
    co_train,
    filter_by_quality,
    score_quality,
)
from chainmill.llm.queries import read_table
from tests.compare import assert_rows_equal
from tests.llm import invented

LABEL_SCHEMA = "doc_id long, quality int"


def accuracy(scores, labels, column: str = "score") -> float:
    accuracy_expr = f"avg(int(({column} >= 0.5) = (quality = 1)))"
    labelled = scores.join(labels.select("doc_id", "quality"), "doc_id")
    return labelled.selectExpr(accuracy_expr).first()[0]


def test_generalizes_to_held_out_documents_with_few_labels(spark, large_sample_dir):
    docs, labels = (
        read_table(spark, large_sample_dir, name) for name in ("documents", "labels")
    )
    model = co_train(
        docs, labels.filter("doc_id % 2 = 0"), CoTrainingConfig(max_labelled=300)
    )
    assert len(model.exchanged) == 3 and all(
        0 < count <= 1000 for count in model.exchanged
    )
    scores = score_quality(docs, model).cache()
    held_out = labels.filter("doc_id % 2 = 1")
    assert accuracy(scores, held_out) >= 0.99
    assert all(
        accuracy(scores, held_out, f"{view}_score") >= 0.95
        for view in quality.VIEW_WIDTHS
    )
    predicted, actual = (
        scores.join(held_out, "doc_id").groupBy().avg("score", "quality").first()
    )
    assert predicted == pytest.approx(actual, abs=0.02)


def test_co_training_learns_spam_pattern_missing_from_labels(table):
    """Labelled spam is uppercase. The same source also has unlabelled spam that resembles prose."""

    def make_document(doc_id: int) -> tuple:
        kind = doc_id % 3
        letters = ["abcdefghijklmnop", "ABCDEFGHIJKLMNOP", "abcdefghijklmxyz"][kind]
        text = " ".join(invented.generate_words(doc_id, 150, letters))
        return doc_id, text, "en", "spam" if kind else "news", len(text)

    docs = table(map(make_document, range(1500)), invented.DOCUMENT_SCHEMA)
    labels = table(
        [(n, int(n % 3 == 0)) for n in range(600) if n % 3 < 2], LABEL_SCHEMA
    )
    held_out_spam = table([(n, 0) for n in range(2, 1500, 3)], LABEL_SCHEMA)

    def content_view_recall(rounds: int) -> float:
        model = co_train(docs, labels, CoTrainingConfig(rounds=rounds))
        return accuracy(score_quality(docs, model), held_out_spam, "content_score")

    assert content_view_recall(rounds=0) < 0.2 and content_view_recall(rounds=3) > 0.95


def test_handles_edge_case_documents_and_labels(table):
    good = [(n, invented.text(n, 60), None, None, None) for n in range(40)]
    spam = [(n, "$$$ !!! " * n, "en", "a", 1) for n in range(40, 60)]
    blank = [(n, text, "en", "a", 0) for n, text in [(70, None), (71, ""), (72, " \n")]]
    good_edge_cases = [good[0], (None, invented.text(1, 60), "en", "a", 0)]
    good_edge_cases.append((80, invented.text(80, 200_000), None, None, None))
    docs = table(good + spam + blank + good_edge_cases, invented.DOCUMENT_SCHEMA)
    noisy_labels = [(1, 0), (2, None), (3, 7), (None, 0), (999, 0), (70, 1), (4, 1)]
    model = co_train(
        docs, table([(n, int(n < 40)) for n in range(60)] + noisy_labels, LABEL_SCHEMA)
    )
    filtered = filter_by_quality(docs, model)
    assert filtered.dtypes == docs.dtypes
    assert_rows_equal(
        filtered.select("doc_id"), [row[:1] for row in good + good_edge_cases]
    )


def test_model_without_labels_accepts_non_empty_documents(table):
    docs = table(
        [(1, "words", "en", "a", 5), (2, None, "en", "a", 0)], invented.DOCUMENT_SCHEMA
    )
    model = co_train(docs, table([], LABEL_SCHEMA), metadata_cols=())
    assert_rows_equal(
        score_quality(docs, model), [(1, 0.5, 0.5, 0.5), (2, 0.0, 0.0, 0.0)]
    )
    empty_df = table([], invented.DOCUMENT_SCHEMA)
    assert (
        filter_by_quality(
            empty_df, co_train(empty_df, table([(1, 1)], LABEL_SCHEMA))
        ).collect()
        == []
    )
