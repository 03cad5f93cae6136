"""Tests for passage deduplication against a brute-force reference that tracks every window seen."""

import random
from unittest.mock import Mock

import pytest

from chainmill.llm import repeats
from tests.compare import assert_rows_equal
from tests.llm import invented, plainly


@pytest.mark.parametrize(
    "window, relayed", [(20, False), (13, False), (1, False), (20, True)]
)
def test_deduplicate_passages_matches_brute_force(table, monkeypatch, window, relayed):
    if relayed:
        monkeypatch.setattr(repeats, "DIRECT_RANGES", 1)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 30_000)
    rng = random.Random(1)
    shared_words = invented.generate_words(2, 300)

    def make_overlapping_text(seed: int) -> str:
        starts = rng.sample(range(280), 3)
        excerpts = (
            shared_words[i : i + rng.choice([window - 1, window, 55])] for i in starts
        )
        return f" {invented.text(seed, rng.randint(0, 3))}\n".join(
            map(" ".join, excerpts)
        )

    texts = [
        *invented.EDGE_TEXTS * 2,
        *map(make_overlapping_text, range(10, 160)),
        *(" ".join(rng.choices("ab", k=900)) for _ in range(6)),
        " ".join(shared_words).upper(),
        f"{invented.text(3, 50_000)} {invented.text(3, 70)}",
        *[invented.text(4, 40)] * 100,
    ]
    texts_by_id = dict(zip(rng.sample(range(-(10**15), 10**15), len(texts)), texts))
    actual = repeats.deduplicate_passages(table(texts_by_id.items()), window).collect()
    assert sorted(
        (*row[:3], plainly.words(row.text)) for row in actual
    ) == plainly.remove_repeated_spans(texts_by_id, window)


@pytest.mark.parametrize("shared, lengths", [(19, [5]), (20, [5, 10, 20])])
def test_window_length_doubles_until_no_candidates_remain(
    table, monkeypatch, shared, lengths
):
    run_level_spy = Mock(wraps=repeats._run_level)
    monkeypatch.setattr(repeats, "_run_level", run_level_spy)
    docs = table(
        (n, f"{invented.text(n, 100)} {invented.text(9, shared)}") for n in (1, 2)
    )
    spans = repeats.find_repeated_spans(docs).select("id", "start", "end")
    assert_rows_equal(spans, [(2, 100, 120)] * (shared == 20))
    assert [call.args[1].length for call in run_level_spy.call_args_list] == lengths


def test_remove_repeats_preserves_schema_whitespace_and_null_or_duplicate_ids(table):
    passage = invented.text(1, 25)
    unchanged = [
        (1, f" {passage}\n"),
        (1, f" {passage}\n"),
        (None, passage),
        (4, None),
        (5, ""),
    ]
    docs = table(
        [*unchanged, (2, f"a\tb\n{passage}  c\n"), (2, "another text"), (3, passage)]
    )
    actual = repeats.remove_repeats(docs)
    assert actual.dtypes == docs.dtypes
    expected = [*unchanged, (2, "a\tb\nc\n"), (2, "another text")]
    assert_rows_equal(
        actual.select("doc_id", "text", "spans"), [(*row, "x") for row in expected]
    )
    assert repeats.remove_repeats(table([])).collect() == []


def test_run_level_shuffles_passages_once(table, configure, capsys):
    configure({"spark.sql.adaptive.enabled": "false"})
    passages = table([(1, 0, 0, "a b c")], repeats._FilterLevel.schema)
    repeats._run_level(passages, repeats._FilterLevel(5, 20), total_bytes=5).explain()
    plan = capsys.readouterr().out
    assert (plan.count("- Exchange"), plan.count("- ReusedExchange")) == (3, 1)


def test_unbounded_doubling_bounds_longest_repeat_per_document(table):
    shared_lengths = {1: 4, 2: 5, 3: 19, 4: 20, 5: 170}
    rows = [
        (
            10 * n + side,
            f"{invented.text(10 * n + side, 30)} {invented.text(n, length)}",
        )
        for n, length in shared_lengths.items()
        for side in (0, 1)
    ]
    no_overlap_row = (3, invented.text(99, 50))
    rows += [
        (1, "la " * 41),
        (2, None),
        no_overlap_row,
        no_overlap_row,
        (None, no_overlap_row[1]),
    ]
    lower_bounds = {1: 0, 2: 5, 3: 10, 4: 20, 5: 160}
    expected = [
        (10 * n + side, length) for n, length in lower_bounds.items() for side in (0, 1)
    ]
    assert_rows_equal(
        repeats.compute_repeat_lengths(table(rows)),
        [*expected, (1, 40), (2, 0), (3, 0)],
    )
    assert repeats.compute_repeat_lengths(table([])).collect() == []


def test_identical_rows_are_deduplicated_before_first_level(table, monkeypatch):
    run_level_spy = Mock(wraps=repeats._run_level)
    monkeypatch.setattr(repeats, "_run_level", run_level_spy)
    docs = table([*[(1, invented.text(1, 30))] * 500, (2, invented.text(2, 30))])
    assert repeats.find_repeated_spans(docs).collect() == []
    assert run_level_spy.call_args_list[0].args[0].count() == 2
