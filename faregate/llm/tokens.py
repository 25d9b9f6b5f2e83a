"""Exact token ids at corpus speed."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from faregate.llm.words import Words, split_before_spaces, split_words


class WordEncoder:
    """Ids of a tokenizer that drops white space and ignores case, such as a BPE with word ends.

    Such a tokenizer handles each word on its own, so every distinct word is tokenized
    once and remembered (``remember`` words at most, with 16 ids each on average; then the
    memory starts afresh). The ids equal those of the tokenizer over whole texts.
    """

    def __init__(self, path: str, remember: int = 1_000_000):
        # Spark runs a task per core; threads of the tokenizer's own would only compete with them.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        self.remember = remember
        self._forget()

    def split(self, texts: pa.Array) -> Words:
        return split_words(texts, before_stops=True)

    def _forget(self) -> None:
        self.index: dict[int, int] = {}
        self.begin = np.zeros(1 << 16, np.int64)
        self.ids = np.empty(1 << 18, np.uint32)

    def _tokenize(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word has, and the ids of all in a row."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(map(len, found), np.int64, len(found)), np.fromiter(chain.from_iterable(found), np.uint32)

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        sizes, ids = self._tokenize(words)
        known = len(self.index)
        ends = self.begin[known] + np.cumsum(sizes)
        while known + len(words) >= len(self.begin):
            self.begin = np.concatenate([self.begin, np.zeros_like(self.begin)])
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.ids[self.begin[known] : ends[-1]] = ids
        self.begin[known + 1 : known + 1 + len(words)] = ends
        self.index.update(zip(hashes, range(known, known + len(words))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin (and the last end)."""
        words = self.split(texts)
        if not len(words.hash):
            return np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        code, distinct = pd.factorize(words.hash)
        keys = distinct.tolist()
        at = np.fromiter((self.index.get(k, -1) for k in keys), np.int64, len(keys))
        if (at < 0).any():
            known = len(self.index)
            if known + (at < 0).sum() > self.remember or self.begin[known] > 16 * self.remember:
                self._forget()
                at[:] = -1
            new = np.flatnonzero(at < 0)
            sample = np.empty(len(keys), np.int64)
            sample[code] = np.arange(len(code))
            raw = words.data.tobytes()
            spans = zip(words.start[sample[new]].tolist(), words.end[sample[new]].tolist())
            known = len(self.index)
            self._learn([keys[i] for i in new.tolist()], [raw[a:b].decode() for a, b in spans])
            at[new] = np.arange(known, known + len(new))
        at = at[code]
        size = self.begin[at + 1] - self.begin[at]
        ends = np.cumsum(size)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.begin[at] - (ends - size), size)]
        return ids, np.concatenate([[0], ends])[words.first]


class ByteLevelEncoder(WordEncoder):
    """Ids of a byte-level BPE, which keeps case and white space and joins a space to the
    word after it. Special tokens in a text must begin with ``<``."""

    def __init__(self, path: str, remember: int = 1_000_000):
        super().__init__(path, remember)
        # Byte-level vocabularies write a space as the character 0120.
        self.opens = np.zeros(self.vocabulary_size, bool)
        self.opens[[i for token, i in self.tokenizer.get_vocab().items() if token[0] == "\u0120"]] = True

    def split(self, texts: pa.Array) -> Words:
        return split_before_spaces(texts)

    def _tokenize(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Words that hold one space, in front, are tokenized many at a time: each begins at
        # the next id with a space. That saves most of the cost of a call per word.
        plain = np.array([w[0] == " " and w.count(" ") == 1 and "<" not in w for w in words], bool)
        single, several = np.flatnonzero(~plain), np.flatnonzero(plain)
        lines = ["".join([words[i] for i in several[k : k + 500].tolist()]) for k in range(0, len(several), 500)]
        _, ids = super()._tokenize(lines)
        first = np.flatnonzero(self.opens[ids])
        sizes = np.empty(len(words), np.int64)
        sizes[several] = np.diff(np.append(first, len(ids)))
        sizes[single], others = super()._tokenize([words[i] for i in single.tolist()])
        out = np.empty(len(ids) + len(others), np.uint32)
        of_plain = np.repeat(plain, sizes)
        out[of_plain], out[~of_plain] = ids, others
        return sizes, out


_kept: dict[tuple[type | object, str], object] = {}


def kept(make, path: str):
    """``make(path)``, made once per worker process."""
    if (make, path) not in _kept:
        _kept[make, path] = make(path)
    return _kept[make, path]
