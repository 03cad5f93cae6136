"""Pretrained tokenizers, made fast enough for a corpus and safe to hand to tasks."""

from __future__ import annotations

import functools
import hashlib
import importlib.metadata
import itertools
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from chainmill.llm import arrays

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# What one worker process may spend on remembering the ids of words.
WORD_MEMORY_BYTES = 48 * 2**20

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_WORDS_PER_CALL = 256
_PROBE_WORDS = (
    "Word",
    "42",
    "?!",
    "it's",
    "'s",
    "\N{COMBINING ACUTE ACCENT}e",
    "ΟΔΟΣ",
    "漢字",
)
_PROBE_GAPS = (" ", "  ", "\t", "\n", "\x0b", "\x0c", "\r\n")


@dataclass(frozen=True)
class Vocabulary:
    """The content of a tokenizer file. It travels with the tasks, so executors need no file."""

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str | Path, folder: str | Path | None = None) -> Vocabulary:
        """Read a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file.

        A relative name is looked up in ``folder``, or else in the one that TOKENIZER_DIR names.
        """
        path = Path(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name)
        if path.suffix not in _LIBRARIES:
            raise ValueError(f"{path} is neither a .json nor a .model file")
        return cls(_LIBRARIES[path.suffix], path.read_bytes())

    @property
    def version(self) -> str:
        """A digest that changes with the file and with the release of the library that reads it."""
        release = f"{self.library} {importlib.metadata.version(self.library)}\n"
        return hashlib.sha256(release.encode() + self.content).hexdigest()[:32]

    @property
    def ignores_spacing(self) -> bool:
        """Whether ASCII white space only separates words, each of which is encoded by itself."""
        return isinstance(_get_encoder(self), _CachedWordEncoder)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of non-null texts one after another, and the bounds between the texts.

        Nothing is added, truncated or padded. Special strings in a text get the library's default.
        """
        return _get_encoder(self)(texts)


class _TextEncoder:
    """Encodes each text as a whole."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self._encode = encode

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.array(self._encode(text), np.uint32) for text in texts.to_pylist()]
        return np.concatenate(ids), arrays.counts_to_offsets(
            np.array([len(each) for each in ids])
        )


class _CachedWordEncoder:
    """Encodes each distinct word once and remembers it, which is several times faster."""

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        self._tokenizer = tokenizer
        self._id_type = np.min_scalar_type(max(tokenizer.get_vocab().values()))
        self._words = pa.array([], pa.string())
        self._ids = self._encode_new(self._words)

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """One list of ids per word. A call takes many words, and offsets tell them apart."""
        starts = arrays.counts_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        ids = [np.empty(0, self._id_type)]
        offsets = [np.empty(0, np.int64)]
        for first in range(0, len(words), _WORDS_PER_CALL):
            line = " ".join(
                words[first : first + _WORDS_PER_CALL].to_numpy(zero_copy_only=False)
            )
            encoding = self._tokenizer.encode(line, add_special_tokens=False)
            ids.append(np.array(encoding.ids, self._id_type))
            offsets.append(
                np.array([at for at, _ in encoding.offsets], np.int64) + starts[first]
            )
        owners = np.searchsorted(starts, np.concatenate(offsets), "right") - 1
        bounds = arrays.counts_to_offsets(np.bincount(owners, minlength=len(words)))
        return arrays.to_list_array(np.concatenate(ids), bounds)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """One list of ids for each of these distinct words."""
        asked_as = pc.index_in(self._words, words)
        places = np.full(len(words), -1)
        places[asked_as.drop_null().to_numpy()] = pc.indices_nonzero(
            asked_as.is_valid()
        ).to_numpy()
        unknown = np.flatnonzero(places < 0)
        places[unknown] = len(self._words) + np.arange(len(unknown))
        new_words = words.take(unknown)
        self._ids = pa.concat_arrays([self._ids, self._encode_new(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        found = self._ids.take(places)
        if self._words.nbytes + self._ids.nbytes > WORD_MEMORY_BYTES:
            # Common words turn up first, so the older half is the one worth keeping.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return found

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        split = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = split.flatten().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        bounds = ids.offsets.to_numpy()[split.offsets.to_numpy()].astype(np.int64)
        return ids.flatten().to_numpy().astype(np.uint32), bounds


def _encodes_words_independently(tokenizer: tokenizers.Tokenizer) -> bool:
    """Try every kind of gap between every two kinds of word."""

    def ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    return all(token.split() == [token] for token in added) and all(
        ids(gap.join(["", left, right, ""])) == ids(left) + ids(right)
        for left, right, gap in itertools.product(
            _PROBE_WORDS, _PROBE_WORDS, _PROBE_GAPS
        )
    )


@functools.lru_cache(maxsize=2)
def _get_encoder(vocabulary: Vocabulary) -> _TextEncoder | _CachedWordEncoder:
    if vocabulary.library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.content)
        return _TextEncoder(processor.encode)
    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _encodes_words_independently(tokenizer):
        return _CachedWordEncoder(tokenizer)
    return _TextEncoder(
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    )
