"""Tests for encoding, token count caching and packing, using tokenizer libraries as a reference."""

import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from chainmill.llm import packing
from chainmill.llm import vocabulary as vocabulary_module
from chainmill.llm.token_counts import TokenCountCache, count_tokens
from chainmill.llm.vocabulary import Vocabulary
from tests.compare import assert_rows_equal
from tests.llm import invented, plainly

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]


def make_reference_encoder(vocabulary: Vocabulary):
    if vocabulary.library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.content)
        return lambda text: processor.encode(text or "")
    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary.content)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    return make_reference_encoder(vocabulary)


def encode_texts(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(texts))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


EDGE_FRAGMENTS = [" ", "\n", "'s", "<|endoftext|>", "İ", "ΑΣ", "\x85"]
TEXT_FRAGMENTS = st.text(max_size=4) | st.sampled_from(EDGE_FRAGMENTS)


@settings(max_examples=300)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=4)
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, plain_ids, texts):
    assert encode_texts(vocabulary, texts) == list(map(plain_ids, texts))


def test_word_cache_eviction_preserves_token_ids(vocabulary, plain_ids, monkeypatch):
    monkeypatch.setattr(vocabulary_module, "WORD_MEMORY_BYTES", 5000)
    for seed in (1, 2, 1, 3, 2):
        text = invented.text(seed, 700)
        assert encode_texts(vocabulary, [text]) == [plain_ids(text)]


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="neither"):
        Vocabulary.load("ranks.tiktoken")


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_counts_tokens_for_edge_case_long_and_duplicate_rows(
    spark, table, tmp_path, file
):
    vocabulary = Vocabulary.load(file)
    rows = [*enumerate(invented.EDGE_TEXTS), (3, "one"), (3, "other"), (None, "no id")]
    rows.append((99, invented.text(1, 30_000)))
    encode = make_reference_encoder(vocabulary)
    assert vocabulary.ignores_spacing == (file == TOKENIZER_FILES[0])
    assert_rows_equal(
        count_tokens(table(rows), TokenCountCache(spark, str(tmp_path), vocabulary)),
        [
            (doc_id, len((text or "").encode()), len(encode(text)))
            for doc_id, text in rows
        ],
    )


def test_only_distinct_cache_misses_are_encoded(spark, table, tmp_path, vocabulary):
    cache = TokenCountCache(spark, str(tmp_path), vocabulary)
    assert count_tokens(table([]), cache).collect() == []
    count_tokens(table(enumerate(["a b", " a\n b", "a b", "c"])), cache)
    assert cache.entries().count() == 2
    docs = table(enumerate(["c", "a  b", "d e f"]))
    count_tokens(docs, cache)
    assert cache.entries().count() == 3

    cache.add(docs)
    cache.add = Mock()
    assert_rows_equal(count_tokens(docs, cache), [(0, 1, 1), (1, 4, 2), (2, 5, 3)])
    cache.add.assert_not_called()
    assert (
        TokenCountCache(spark, str(tmp_path), Vocabulary.load(TOKENIZER_FILES[1]))
        .entries()
        .count()
        == 0
    )


def test_duplicate_rows_are_encoded_once(spark, table, tmp_path, vocabulary):
    cache = TokenCountCache(spark, str(tmp_path), vocabulary)
    docs = table([(1, "a b"), (None, "c")] * 50 + [(2, "d e f")])
    assert_rows_equal(
        count_tokens(docs, cache), [(1, 3, 2), (None, 1, 1)] * 50 + [(2, 5, 3)]
    )
    assert cache.entries().count() == 3


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_open_bins_use_best_fit_and_close_fullest_bin(lengths, limit):
    bins = packing.OpenBins(20, limit)
    bin_usage = Counter()
    offsets = []
    for length in lengths:
        bin_id, offset = bins.place(length)
        assert offset == bin_usage[bin_id] <= 20 - length and bins.count <= limit
        bin_usage[bin_id] += length
        offsets.append(offset)
    assert offsets == plainly.best_fit_offsets(lengths, 20, limit)


def test_document_pieces_round_trip_through_packed_sequences(
    table, vocabulary, plain_ids
):
    boundary_texts = ["a " * count for count in (62, 63, 64, 127)]
    rows = [*enumerate([*invented.EDGE_TEXTS, *boundary_texts, invented.text(1, 5000)])]
    rows += [(3, "one"), (None, "no id")]
    pieces = packing.pack_documents(
        table(rows), vocabulary, end_id=0, capacity=64, open_bins=3
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(pieces).collect()
    }
    assert all(
        len(row.token_ids) == 4 * row.length <= 256 for row in sequences.values()
    )

    def unpack_piece(piece):
        ids = np.frombuffer(sequences[piece.sequence_id].token_ids, "<u4")
        return (
            piece.doc_id,
            piece.piece,
            piece.start,
            tuple(ids[piece.offset :][: piece.length]),
        )

    assert Counter(map(unpack_piece, pieces.collect())) == Counter(
        (doc_id, start // 64, start, tuple(ids[start : start + 64]))
        for doc_id, text in rows
        for ids in [[*plain_ids(text), 0]]
        for start in range(0, len(ids), 64)
    )


def test_packing_is_dense_and_deterministic(table, vocabulary):
    rng = random.Random(2)
    sizes = [int(rng.lognormvariate(4, 1)) for _ in range(3000)]
    docs = table((doc_id, "a " * size) for doc_id, size in enumerate(sizes))
    pieces = packing.pack_documents(docs, vocabulary, end_id=0, capacity=256).drop(
        "token_ids"
    )
    actual = pieces.collect()
    assert (
        len({row.sequence_id for row in actual})
        <= 1.005 * (sum(sizes) + len(sizes)) / 256 + 2
    )
    assert pieces.coalesce(1).collect() == actual
    assert packing.pack_documents(table([]), vocabulary, end_id=0).collect() == []
