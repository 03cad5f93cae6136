"""Tests for the corpus queries, run on the sample tables."""

import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers

from chainmill.llm import duckdb_sql, queries
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module")
def documents(sample_dir) -> dict[int, dict]:
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="module")
def token_ids(documents, vocabulary) -> dict[int, list[int]]:
    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary.content)
    texts = [row["text"] for row in documents.values()]
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    return {doc_id: encoding.ids for doc_id, encoding in zip(documents, encodings)}


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicate_documents, duckdb_sql.NEAR_DUPLICATE_DOCUMENTS),
        (queries.near_duplicate_embeddings, duckdb_sql.NEAR_DUPLICATE_EMBEDDINGS),
        (queries.repeated_passages, duckdb_sql.REPEATED_PASSAGES),
    ],
    ids=["documents", "embeddings", "passages"],
)
def test_query_matches_duckdb_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        actual = query(spark, sample_dir)
        expected = connection.sql(statement)
        assert actual.columns == expected.columns
        assert_rows_equal(actual, expected.fetchall())


def test_token_counts(spark, sample_dir, documents, token_ids):
    expected = [
        (doc_id, len(documents[doc_id]["text"].encode()), len(ids), len(ids) > 2048)
        for doc_id, ids in token_ids.items()
    ]
    assert_rows_equal(queries.token_counts(spark, sample_dir), expected)


def test_packed_pieces(spark, sample_dir, token_ids):
    expected = [
        (doc_id, start // 2048, start, len(piece), zlib.crc32(piece))
        for doc_id, ids in token_ids.items()
        for start in range(0, len(ids) + 1, 2048)
        for piece in [np.array([*ids, 0][start : start + 2048], "<u4")]
    ]
    pieces = queries.packed_pieces(spark, sample_dir).toArrow()
    assert_rows_equal(pieces.drop_columns(["sequence_id", "offset"]), expected)
    assert (
        len(pieces["sequence_id"].unique())
        <= 1.005 * sum(row[3] for row in expected) / 2048
    )


def test_language_accuracy_on_held_out_documents(spark, sample_dir, documents):
    rows = queries.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in documents
    }
    is_correct = [
        row.lang_pred == documents[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert np.mean(is_correct) >= 0.99


def test_quality_scores_cover_every_document(spark, sample_dir, documents):
    kept_by_id = {
        row.doc_id: row.kept
        for row in queries.quality_scores(spark, sample_dir).collect()
    }
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    assert kept_by_id.keys() == documents.keys()
    assert (
        np.mean([kept_by_id[row["doc_id"]] == row["quality"] for row in labels]) >= 0.99
    )


def test_mixed_sources_preserves_documents(spark, sample_dir, documents):
    rows = queries.mixed_sources(spark, sample_dir).drop("copy", "position").collect()
    assert all(row.asDict() == documents[row.doc_id] for row in rows)
    assert len(rows) == pytest.approx(len(documents), rel=0.1)
