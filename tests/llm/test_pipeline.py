"""Test the pipeline stage by stage on a corpus containing one test case per stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import invented, plainly

CLEAN_DOC_IDS = range(100)
JUNK_DOC_IDS = range(100, 130)
EXACT_COPY, NEAR_COPY, QUOTING, LONG, NULL, EMPTY = range(200, 206)


@pytest.fixture
def write_folder(table, tmp_path):
    def write_inputs(texts: dict, labels: list) -> str:
        rows = [
            (n, text, None, "hot" if n % 3 else None, None) for n, text in texts.items()
        ]
        table(rows, invented.DOCUMENT_SCHEMA).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        table(labels, "doc_id long, quality int").write.parquet(
            str(tmp_path / "labels.parquet")
        )
        return str(tmp_path)

    return write_inputs


def test_each_stage_processes_full_output_of_previous_stage(spark, write_folder):
    texts = {n: invented.text(n, 120) for n in CLEAN_DOC_IDS} | {
        n: "BUY!! $$$ " * n for n in JUNK_DOC_IDS
    }
    texts |= {
        EXACT_COPY: texts[1],
        NEAR_COPY: invented.edited(invented.generate_words(2, 120), 60),
        QUOTING: f"{invented.text(QUOTING, 70)} {invented.text(3, 55)}",
        LONG: invented.text(LONG, 20_000),
        NULL: None,
        EMPTY: "",
    }
    folder = write_folder(
        texts, [(n, int(n in CLEAN_DOC_IDS)) for n in range(0, 130, 2)]
    )
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == spark.read.parquet(f"{folder}/documents.parquet").dtypes
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        results.append(docs.collect())
    filtered, deduplicated, span_deduplicated, mixed, packed = results

    assert sorted(row.doc_id for row in filtered) == [
        *CLEAN_DOC_IDS,
        EXACT_COPY,
        NEAR_COPY,
        QUOTING,
        LONG,
    ]
    assert sorted(row.doc_id for row in deduplicated) == [*CLEAN_DOC_IDS, QUOTING, LONG]
    expected = {n: plainly.words(texts[n]) for n in [*CLEAN_DOC_IDS, LONG]}
    expected[QUOTING] = invented.generate_words(QUOTING, 70)
    assert {
        row.doc_id: plainly.words(row.text) for row in span_deduplicated
    } == expected
    assert all(row.n_chars == len(row.text) for row in span_deduplicated)
    copy_counts = Counter(row.doc_id for row in mixed)
    assert set(mixed) <= set(span_deduplicated) and max(copy_counts.values()) > 1
    assert Counter(row.doc_id for row in packed if row.piece == 0) == copy_counts
    end_to_end = corpus_pipeline.run(spark, folder).collect()
    assert Counter(row[:5] for row in end_to_end) == Counter(row[:5] for row in packed)


def test_empty_input_produces_empty_output(spark, write_folder):
    assert corpus_pipeline.run(spark, write_folder({}, [])).collect() == []
