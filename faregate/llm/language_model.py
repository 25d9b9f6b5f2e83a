"""An interpolated modified Kneser-Ney bigram model counted in Spark and read by memory map.

Counting sends sorted, compressed runs of (key, count) instead of a row per n-gram. The
model is a folder of sorted arrays: the vocabulary as word hashes, whose positions are
the word numbers, and the bigrams as pairs of word numbers. Workers map the files into
memory and look up many n-grams at a time; only the pages they touch are read.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.llm.store import new_folder, open_store, stored
from faregate.llm.words import slices, split_words

END = np.uint64(0x9E3779B97F4A7C15)
RUN = "part int, keys binary, counts binary"
_RUN_TYPES = [pa.int32(), pa.binary(), pa.binary()]
_HELD = 3_000_000


def _planes(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), 8).T).tobytes(), 1)


def _from_planes(raw: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(raw), np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def add_up(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts (of 1 each by default)."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    if counts is None:
        return keys[first], np.diff(np.append(first, len(keys))).astype(np.uint64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def runs_by_part(keys: np.ndarray, counts: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
    """Sorted keys as one compressed run per part; ``part`` never decreases along them."""
    limits = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
    rows = [
        (int(part[a]), _planes(np.diff(keys[a:b], prepend=np.uint64(0))), _planes(counts[a:b]))
        for a, b in zip(limits, np.append(limits[1:], len(keys)))
    ]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, _RUN_TYPES)], ["part", "keys", "counts"])


def merged(runs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All runs of one part added up."""
    keys = [np.cumsum(_from_planes(r), dtype=np.uint64) for r in runs.column("keys").to_pylist()]
    return add_up(np.concatenate(keys), np.concatenate([_from_planes(r) for r in runs.column("counts").to_pylist()]))


def count_keys(docs: DataFrame, keys_of: Callable[[pa.Array], np.ndarray], part_of: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Runs of the keys that ``keys_of`` finds in the texts, added up within each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in slices(batches):
            held.append(keys_of(batch.column(0)))
            if sum(map(len, held)) > _HELD:
                keys, counts = add_up(np.concatenate(held))
                yield runs_by_part(keys, counts, part_of(keys))
                held = []
        if held:
            keys, counts = add_up(np.concatenate(held))
            yield runs_by_part(keys, counts, part_of(keys))

    return docs.select("text").mapInArrow(count, RUN)


def _save(folder: str, **arrays: np.ndarray) -> str:
    """Writes arrays to files under a new name, which is returned."""
    store, path = open_store(folder)
    name = uuid.uuid4().hex
    for kind, values in arrays.items():
        with store.open_output_stream(f"{path}/{name}.{kind}") as out:
            out.write(np.ascontiguousarray(values))
    return name


def _map(folder: str, name: str, kind: str, dtype: type) -> np.ndarray:
    """One array of the model, mapped into memory; from a remote store by way of a local copy."""
    store, path = open_store(folder)
    source = f"{path}/{name}.{kind}"
    if not isinstance(store, fs.LocalFileSystem):
        local = os.path.join(tempfile.mkdtemp(prefix="model-"), kind)
        fs.copy_files(source, local, source_filesystem=store, destination_filesystem=fs.LocalFileSystem())
        source = local
    return np.memmap(source, dtype, "r") if os.path.getsize(source) else np.empty(0, dtype)


@dataclass
class Arrays:
    """One long array in files, each holding the positions from its entry in ``starts``."""

    folder: str
    names: list[str]
    starts: np.ndarray
    kind: str
    dtype: type
    _parts: dict[int, np.ndarray] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_parts": {}}

    def part(self, i: int) -> np.ndarray:
        if i not in self._parts:
            self._parts[i] = _map(self.folder, self.names[i], self.kind, self.dtype)
        return self._parts[i]

    def take(self, at: np.ndarray) -> np.ndarray:
        """Values at ascending positions."""
        cut = np.searchsorted(at, self.starts)
        return np.concatenate([np.empty(0, self.dtype)] + [self.part(i)[at[a:b] - self.starts[i]] for i, (a, b) in enumerate(zip(cut, cut[1:])) if b > a])

    def find(self, keys: np.ndarray, part: np.ndarray) -> np.ndarray:
        """Positions of ascending keys, -1 where missing; ``part`` tells where each must lie."""
        out = np.full(len(keys), -1, np.int64)
        cut = np.searchsorted(part, np.arange(len(self.names) + 1))
        for i, (a, b) in enumerate(zip(cut, cut[1:])):
            values = self.part(i) if b > a else ()
            if len(values):
                at = np.minimum(np.searchsorted(values, keys[a:b]), len(values) - 1)
                out[a:b] = np.where(values[at] == keys[a:b], at + self.starts[i], -1)
        return out


def discounts(n: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and more, from how many keys occur 1 to 4 times."""
    n = np.maximum(np.asarray(n, float), 1)
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0, *(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.05, k - 0.05) for k in (1, 2, 3))])


@dataclass
class LanguageModel:
    """A counted model; ``score`` gives log10 probabilities of whole texts."""

    parts: int
    tokens: int
    size: int
    words: Arrays
    word_counts: Arrays
    pairs: Arrays | None = None
    pair_counts: Arrays | None = None
    contexts: Arrays | None = None
    followed: Arrays | None = None
    pair_discounts: np.ndarray | None = None
    word_discounts: np.ndarray | None = None
    pair_types: int = 0
    base_mass: float = 1.0

    def hash_part(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) * np.uint64(self.parts) >> np.uint64(32)).astype(np.int64)

    def word_part(self, numbers: np.ndarray) -> np.ndarray:
        return numbers.astype(np.int64) * self.parts // (self.size + 2)

    def numbers(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of each text and its end, -1 if unknown, and where each text begins."""
        hashes, first = with_ends(texts)
        distinct, back = np.unique(hashes, return_inverse=True)
        return self.words.find(distinct, self.hash_part(distinct))[back], first

    def pair_keys(self, numbers: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Each word with the one before it; the number after the last word stands for a text's
        begin, the next for any unknown word."""
        before = np.empty_like(numbers)
        before[1:] = numbers[:-1]
        before[first[:-1]] = self.size
        before, word = (np.where(x < 0, self.size + 1, x).astype(np.uint64) for x in (before, numbers))
        return before << np.uint64(32) | word

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """Log probability of the second word of each key after the first; keys ascend."""
        before, word = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        order = np.argsort(word, kind="stable")
        n = np.zeros(len(keys))
        known = order[word[order] < self.size]
        n[known] = self.followed.take(word[known])
        kinds = max(self.pair_types, 1)
        lower = (n - self.word_discounts[np.minimum(n, 3).astype(int)]) / kinds + self.base_mass / (self.size + 1)
        at = self.pairs.find(keys, self.word_part(before))
        count = np.zeros(len(keys))
        count[at >= 0] = self.pair_counts.take(at[at >= 0])
        seen = before <= self.size
        total, once, twice, more = (np.zeros(len(keys)) for _ in range(4))
        stats = self.contexts.take(before[seen])
        for values, name in ((total, "total"), (once, "once"), (twice, "twice"), (more, "more")):
            values[seen] = stats[name]
        d = self.pair_discounts
        share = np.maximum(total, 1)
        left = np.where(total > 0, (d[1] * once + d[2] * twice + d[3] * more) / share, 1.0)
        return np.log10((count - d[np.minimum(count, 3).astype(int)]) / share + left * lower)

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        """Per text: tokens with its end, known ones, add-one unigram score, and the model's score."""
        numbers, first = self.numbers(texts)
        keys, back = np.unique(self.pair_keys(numbers, first), return_inverse=True)
        distinct, where = np.unique(numbers, return_inverse=True)
        counts = np.zeros(len(distinct))
        counts[distinct >= 0] = self.word_counts.take(distinct[distinct >= 0])
        base = np.log10((counts + 1) / (self.tokens + self.size + 1))
        return [np.diff(first), *(np.add.reduceat(x, first[:-1]) for x in ((numbers >= 0).astype(np.int64), base[where], self.log10(keys)[back]))]


def with_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of each text followed by ``END``, and where each text begins."""
    words = split_words(texts)
    first = words.first
    return np.insert(words.hash, first[1:], END), first + np.arange(len(first))


CONTEXT = np.dtype([("total", "<u8"), ("once", "<u4"), ("twice", "<u4"), ("more", "<u4"), ("_", "<u4")])


def fit_language_model(docs: DataFrame, part_bytes: int = 32 << 20) -> LanguageModel:
    """Counts all texts of ``docs``; a null text is an empty one, which holds its end only."""
    spark = docs.sparkSession
    folder = new_folder(spark, "language-model")
    parts = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes
    model = LanguageModel(parts, 0, 0, None, None)

    def save_words(runs: pa.Table) -> pa.Table:
        keys, counts = merged(runs)
        name = _save(folder, words=keys, counts=counts)
        return pa.table({"part": runs.column("part")[:1], "name": [name], "n": [len(keys)], "total": [int(counts.sum())]})

    counted = count_keys(docs, lambda texts: with_ends(texts)[0], model.hash_part)
    # One row per part, here and below.
    files = stored(counted.groupBy("part").applyInArrow(save_words, "part int, name string, n long, total long"), "words").collect()
    names, starts = _listed(files, parts, folder, "words", "counts")
    model.words, model.word_counts = Arrays(folder, names, starts, "words", np.uint64), Arrays(folder, names, starts, "counts", np.uint64)
    model.size, model.tokens = int(starts[-1]), sum(f["total"] for f in files)
    if model.size + 2 > 1 << 32:
        raise ValueError(f"{model.size} distinct words; a pair of word numbers holds 32 bits each")

    # Parts of the pairs hold equal ranges of first words, and their statistics in full.
    limits = -(-np.arange(parts + 1) * (model.size + 2) // parts)

    def save_pairs(runs: pa.Table) -> pa.Table:
        part = runs.column("part")[0].as_py()
        keys, counts = merged(runs)
        before = (keys >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
        contexts = np.zeros(limits[part + 1] - limits[part], CONTEXT)
        at = before[first] - limits[part]
        for name, values in (("total", counts), ("once", counts == 1), ("twice", counts == 2), ("more", counts > 2)):
            contexts[name][at] = np.add.reduceat(values.astype(np.uint64), first)
        # Counts as floats are exact up to 2^24 and never overflow; beyond, seven digits are enough.
        name = _save(folder, pairs=keys, counts=counts.astype(np.float32), contexts=contexts)
        followed, n = add_up(keys & np.uint64(0xFFFFFFFF))
        rest = runs_by_part(followed, n, model.word_part(followed))
        sizes = [int((counts == k).sum()) for k in (1, 2, 3, 4)]
        own = pa.table({"part": pa.array([part], pa.int32()), "name": [name], "n": [len(keys)], "sizes": [sizes]})
        return pa.concat_tables([own, pa.Table.from_batches([rest])], promote_options="default").select(["part", "name", "n", "sizes", "keys", "counts"])

    def save_followed(runs: pa.Table) -> pa.Table:
        part = runs.column("part")[0].as_py()
        keys, counts = merged(runs)
        values = np.zeros(limits[part + 1] - limits[part], np.uint32)
        values[keys.astype(np.int64) - limits[part]] = counts
        sizes = [int((counts == k).sum()) for k in (1, 2, 3, 4)] + [int((counts > 2).sum())]
        return pa.table({"part": pa.array([part], pa.int32()), "name": [_save(folder, followed=values)], "n": [len(values)], "sizes": [sizes]})

    counted = count_keys(docs, lambda texts: model.pair_keys(*model.numbers(texts)), lambda keys: model.word_part(keys >> np.uint64(32)))
    schema = "part int, name string, n long, sizes array<long>"
    found = stored(counted.groupBy("part").applyInArrow(save_pairs, f"{schema}, keys binary, counts binary"), "pairs")
    files = found.where("name is not null").select("part", "name", "n", "sizes").collect()
    names, starts = _listed(files, parts, folder, "pairs", "counts")
    model.pairs, model.pair_counts = Arrays(folder, names, starts, "pairs", np.uint64), Arrays(folder, names, starts, "counts", np.float32)
    model.contexts = Arrays(folder, _filled(files, limits, folder, "contexts", CONTEXT), limits, "contexts", CONTEXT)
    model.pair_types = int(starts[-1])
    model.pair_discounts = discounts(np.sum([f["sizes"] for f in files] or [[0] * 4], axis=0))
    runs = found.where("name is null").select("part", "keys", "counts")
    files = stored(runs.groupBy("part").applyInArrow(save_followed, schema), "followed").collect()
    model.followed = Arrays(folder, _filled(files, limits, folder, "followed", np.uint32), limits, "followed", np.uint32)
    n = np.sum([f["sizes"] for f in files] or [[0] * 5], axis=0)
    model.word_discounts = discounts(n[:4])
    if model.pair_types:
        model.base_mass = float(model.word_discounts[1:] @ np.array([n[0], n[1], n[4]]) / model.pair_types)
    return model


def _listed(files: list, parts: int, folder: str, *kinds: str) -> tuple[list[str], np.ndarray]:
    """File names of all parts in order, an empty one where nothing was counted, and their starts."""
    by_part = {f["part"]: f for f in files}
    empty = _save(folder, **{k: np.empty(0, np.uint64) for k in kinds}) if len(by_part) < parts else ""
    names = [by_part[p]["name"] if p in by_part else empty for p in range(parts)]
    return names, np.cumsum([0] + [by_part[p]["n"] if p in by_part else 0 for p in range(parts)])


def _filled(files: list, limits: np.ndarray, folder: str, kind: str, dtype: type) -> list[str]:
    """File names of all parts in order, with zeros where nothing was counted."""
    by_part = {f["part"]: f["name"] for f in files}
    return [by_part.get(p) or _save(folder, **{kind: np.zeros(b - a, dtype)}) for p, (a, b) in enumerate(zip(limits, limits[1:]))]


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: ``doc_id``, ``n_tokens`` (with the end), ``n_known``, ``train_tokens``,
    ``base_score`` (add-one unigram) and ``score`` (the model), both log10 probabilities."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n, known, base, own = model.score(batch.column(1))
            tokens = np.full(len(n), model.tokens)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (n, known, tokens, base, own))], names)

    names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema)
