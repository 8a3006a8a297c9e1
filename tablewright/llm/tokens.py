"""Token ids of whole texts, computed once per distinct word.

The vocabulary files this module serves split texts at blanks before anything else, so the
ids of a text are the ids of its words in order. Each task therefore keeps the ids of the
words it has met; encoding a text is then a lookup over arrays.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

from tablewright.llm.words import hash_spans, owners, return_memory, text_bytes, word_spans

VOCABULARY = "word_bpe_49k.json"
KEPT_WORDS = 1_000_000
KEPT_PARTS = 100_000
NO_WORD = np.uint64(0)

# Byte-level vocabularies write visible Latin-1 bytes as themselves and the others as U+0100 onwards.
_HIDDEN = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b)]
BYTE_CHARACTERS = {b: 0x100 + i for i, b in enumerate(_HIDDEN)}


def default_vocabulary() -> str:
    """Path of the word vocabulary in the folder the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordEncoder:
    """Encodes texts with a tokenizer that drops blanks and never joins words across them."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._merge = self._tokenizer.model.tokenize
        split = json.loads(self._tokenizer.to_str())["pre_tokenizer"]["pretokenizers"][0]
        self._split = regex.compile(split["pattern"]["Regex"]).findall
        self._forget()

    def __len__(self) -> int:
        return self._tokenizer.get_vocab_size()

    def _forget(self) -> None:
        self._hashes, self._places = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # ordered by hash
        self._parts: dict[str, bytes] = {}
        self._starts, self._counts, self._ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint16)

    def _ids_of(self, word: str, plain: str) -> bytes:
        """The word's ids as packed integers; ``plain`` is it in the form the vocabulary is written in."""
        if "<|" in word or "\u03a3" in word:  # special tokens and the one context-dependent lower case
            return array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        return b"".join([self._parts.get(part) or self._merged(part) for part in self._split(plain)])

    def _merged(self, part: str) -> bytes:
        text = part if part.isascii() and part.isprintable() else part.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        ids = self._parts[part] = array("I", [t.id for t in self._merge(text)]).tobytes()
        return ids

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        if len(self._parts) > KEPT_PARTS:
            self._parts = {}
        plain = unicodedata.normalize("NFC", "\n".join(words)).lower().split("\n")
        found = list(map(self._ids_of, words, plain))
        counts = np.fromiter(map(len, found), np.int64, len(found)) // 4
        places = np.arange(len(self._starts), len(self._starts) + len(found))
        self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(counts) - counts])
        self._counts = np.concatenate([self._counts, counts])
        ids = np.frombuffer(b"".join(found), np.uint32)
        self._ids = np.concatenate([self._ids, ids.astype(np.uint16) if len(self) <= 1 << 16 else ids])
        at = np.searchsorted(self._hashes, hashes)
        self._hashes, self._places = np.insert(self._hashes, at, hashes), np.insert(self._places, at, places)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the number of ids of each text (null reads as empty)."""
        data, offsets = text_bytes(texts)
        starts, ends = word_spans(data, offsets)
        _, words_of = owners(starts, offsets)
        distinct, first, place = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        if len(self._hashes) > KEPT_WORDS:
            self._forget()
        at = np.searchsorted(self._hashes, distinct)
        new = np.flatnonzero(np.append(self._hashes, NO_WORD)[at] != distinct)
        if len(new):
            begins, stops = starts[first[new]].tolist(), ends[first[new]].tolist()
            self._learn(distinct[new], [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(begins, stops)])
        known = self._places[np.searchsorted(self._hashes, distinct)][place]
        counts = self._counts[known]
        before = np.cumsum(counts) - counts
        ids = self._ids[np.repeat(self._starts[known] - before, counts) + np.arange(int(counts.sum()))].astype(np.uint32)
        edges = np.concatenate([[0], np.cumsum(words_of)])
        totals = np.concatenate([[0], np.cumsum(counts)])[edges]
        return ids, np.diff(totals)


@lru_cache(maxsize=1)
def _loaded(path: str) -> WordEncoder:
    return WordEncoder(path)


@contextmanager
def encoder(path: str) -> Iterator[WordEncoder]:
    """The encoder for a vocabulary file. Its words are forgotten afterwards, as a Python worker lives on after its task."""
    found = _loaded(path)
    try:
        yield found
    finally:
        found._forget()
        return_memory()


def with_end_marks(ids: np.ndarray, counts: np.ndarray, mark: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Add ``mark`` after the ids of each text."""
    return np.insert(ids, np.cumsum(counts), mark), counts + 1
