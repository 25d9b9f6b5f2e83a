"""Words of many texts at once, as 64-bit hashes, without an object per word.

Words are runs of bytes other than the ASCII white space 20 and 09-0D, with A-Z read as
a-z. Arrow keeps a column of texts in one buffer; word limits and hashes come from a few
vectorised passes over it. A word's hash is a polynomial in random 64-bit values of its
bytes: equal words have equal hashes on every machine, and two different words share one
with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SEGMENT = 1 << 20
_random = np.random.default_rng(20)
_BYTE = _random.integers(1, 1 << 63, 256, np.uint64)
_POWER = int(_random.integers(1, 1 << 62)) * 4 + 1
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ALNUM = np.zeros(256, bool)
_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".,!?;:"]] = True
_TERM = _ALNUM | (np.arange(256) >= 128)
_TERM_BYTE = np.where(_TERM, _BYTE[_LOWER], np.uint64(0))
_WORD_BYTE = np.where(_WHITE, np.uint64(0), _BYTE[_LOWER])
# First bytes of characters that are surely no white space, without "<", which begins special tokens.
_OPENS = np.zeros(256, bool)
_OPENS[[*range(0x21, 0x3C), *range(0x3D, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2^64."""
    global _powers
    if len(_powers[0]) < n:
        n = max(n, _SEGMENT + 1024)
        inverse = pow(_POWER, -1, 1 << 64)
        tables = []
        for base in (_POWER, inverse):
            t = np.full(n, base, np.uint64)
            t[0] = 1
            tables.append(np.multiply.accumulate(t))
        _powers = (tables[0], tables[1])
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a column of texts: ``hash``, byte limits in ``data``, and words per text."""

    data: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    per_text: np.ndarray

    @property
    def first(self) -> np.ndarray:
        """Index of each text's first word, with the number of all words at the end."""
        return np.concatenate([[0], np.cumsum(self.per_text)])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins (and the last ends)."""
    texts = texts.fill_null("") if texts.null_count else texts
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Hash of each ascending byte range. ``value`` gives each byte's, 0 for those between ranges."""
    out = np.empty(len(start), np.uint64)
    done = 0
    while done < len(start):
        origin = start[done]
        stop = max(done + 1, np.searchsorted(start, origin + _SEGMENT))
        part = data[origin : end[stop - 1]]
        power, inverse = _power_tables(len(part))
        begin = start[done:stop] - origin
        out[done:stop] = np.add.reduceat(value[part] * power[: len(part)], begin) * inverse[begin]
        done = stop
    return mix(out)


def split_before_spaces(texts: pa.Array) -> Words:
    """Each text cut before every space that a character other than white space follows.

    Nothing is left out, and upper and lower case differ. Byte-level tokenizers join such a
    space to what follows it, so they give a piece the same ids alone as within its text.
    """
    data, at = text_bytes(texts)
    n = len(data)
    begins = np.zeros(n + 1, bool)
    begins[at] = True
    begins[1 : n - 1] |= (data[1:-1] == 32) & _OPENS[data[2:]] & ~begins[2:n]
    start = np.flatnonzero(begins[:n])
    end = np.append(start[1:], n)[: len(start)]
    return Words(data, _hashes(data, start, end, _BYTE), start, end, np.diff(np.searchsorted(start, at)))


def split_words(texts: pa.Array, before_stops: bool = False) -> Words:
    """The words of each text. With ``before_stops``, a word also ends between a letter or
    digit and one of ``. , ! ? ; :``, so that "word" and "word," have a word in common."""
    data, at = text_bytes(texts)
    n = len(data)
    begins = np.zeros(n + 1, bool)
    begins[at] = True
    white = _WHITE[data]
    begins[1:n] |= white[:-1]
    if before_stops:
        begins[1:n] |= _STOP[data[1:]] & _ALNUM[data[:-1]]
    start = np.flatnonzero(begins[:n] & ~white)
    # A word ends at white space or where the next one begins.
    ends = begins
    ends[:n] |= white
    limits = np.flatnonzero(ends)
    end = limits[np.searchsorted(limits, start, side="right")] if len(start) else start
    return Words(data, _hashes(data, start, end, _WORD_BYTE), start, end, np.diff(np.searchsorted(start, at)))


def split_terms(texts: pa.Array) -> Words:
    """Maximal runs of ASCII letters, digits and characters beyond ASCII, with A-Z read as a-z."""
    data, at = text_bytes(texts)
    inside = _TERM[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    # Where one text ends inside a run, the next text begins a run of its own.
    joint = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    starts[joint] |= inside[joint]
    ends[joint - 1] |= inside[joint - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, _hashes(data, start, end, _TERM_BYTE), start, end, np.diff(np.searchsorted(start, at)))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches in row ranges of about ``max_bytes`` of text, or one row if that is longer."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        _, at = text_bytes(column)
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(at, at[begin] + max_bytes, side="right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def prefix_hashes(words: Words, n: int, where: np.ndarray) -> np.ndarray:
    """Hashes of the first ``n`` bytes of the words selected by ``where``, each at least that long."""
    start = words.start[where]
    power, _ = _power_tables(n)
    out = np.zeros(len(start), np.uint64)
    for i in range(n):
        out += _BYTE[_LOWER[words.data[start + i]]] * power[i]
    return mix(out)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``size`` words of each text, as hashes sorted within the text, and
    how many each text has. A shorter text has its whole sequence of words as its only run."""
    h, n, first = words.hash, words.per_text, words.first[:-1]
    owner = np.repeat(np.arange(len(n)), n)
    runs, owners = [], []
    for k in range(1, size + 1):
        # Runs of k words: everywhere for k = size, else only from the start of a k-word text.
        if k == size:
            at = np.flatnonzero(owner[: len(h) - k + 1] == owner[k - 1 :]) if len(h) >= k else np.empty(0, np.int64)
        else:
            at = first[n == k]
        run = h[at] + np.uint64(k)
        for i in range(1, k):
            run = mix(run) + h[at + i]
        runs.append(mix(run))
        owners.append(owner[at])
    run, owner = np.concatenate(runs), np.concatenate(owners)
    order = np.lexsort((run, owner))
    run, owner = run[order], owner[order]
    new = np.ones(len(run), bool)
    new[1:] = (run[1:] != run[:-1]) | (owner[1:] != owner[:-1])
    return run[new], np.bincount(owner[new], minlength=len(n))
