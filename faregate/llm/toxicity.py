"""Toxicity by the votes of the nearest labelled examples under TF-IDF cosine.

Terms are words and the beginnings of longer words, as hashes. Every example is indexed over all of its
terms. Terms that mark toxic examples weigh more, or topic and style would decide which
examples are near.

The index lies in files in the shared folder, which the workers of a machine map into
memory together. Rare terms have lists of the examples that hold them. The most common
terms have a weight in every example, kept in blocks of examples with each term's largest
weight in the block. A search adds up the rare terms, and then the common ones in those
blocks only whose largest weights can still bring an example among the nearest: the
neighbours are exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregate.llm.store import mapped, stored, write_arrays
from faregate.llm.tokens import kept
from faregate.llm.words import Words, mix, prefix_hashes, slices, split_words

PREFIX = 5
COMMON = 512
BLOCK = 256
PARTS = 16
MARK_WEIGHT = 10


def document_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and the text each belongs to."""
    owner = np.repeat(np.arange(len(words.per_text)), words.per_text)
    longer = words.end - words.start > PREFIX
    terms = np.concatenate([words.hash, prefix_hashes(words, PREFIX, longer) + np.uint64(PREFIX)])
    return terms.view(np.int64), np.concatenate([owner, owner[longer]])


def _lower_bound(hits: np.ndarray, n: np.ndarray, z: float) -> np.ndarray:
    """Lower end of the Wilson interval of the share ``hits / n``."""
    p = hits / n
    return (p + z * z / (2 * n) - z * np.sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)


@dataclass
class Vocabulary:
    """All terms in ascending order with their weights."""

    terms: np.ndarray
    idf: np.ndarray

    @staticmethod
    def open(path: str) -> Vocabulary:
        return Vocabulary(mapped(f"{path}.terms", np.int64), mapped(f"{path}.idf", np.float32))

    def vectors(self, texts: pa.Array) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Number, term positions and unit vector of every text that has a known term."""
        terms, owners = document_terms(split_words(texts, before_stops=True))
        size = max(len(self.terms), 1)
        at = np.minimum(np.searchsorted(self.terms, terms), size - 1)
        hit = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)
        pair, counts = np.unique(owners[hit] * size + at[hit], return_counts=True)
        text, at = pair // size, pair % size
        weights = (1 + np.log(counts)) * self.idf[at] if len(at) else np.empty(0)
        lengths = np.sqrt(np.bincount(text, weights * weights, len(texts)))
        weights = (weights / lengths[text]).astype(np.float32)
        begin = np.flatnonzero(np.append(True, text[1:] != text[:-1])[: len(text)])
        return [(int(text[a]), at[a:b], weights[a:b]) for a, b in zip(begin.tolist(), [*begin[1:].tolist(), len(text)])]


@dataclass
class ExampleIndex:
    """Unit vectors of examples: ``postings`` of rare terms, each term's from its entry in
    ``first``, with the example's number and its weight side by side; and a matrix ``common`` for the terms at ``common_at``. ``highest`` has the matrix's
    largest weights in every block of ``BLOCK`` examples."""

    first: np.ndarray
    postings: np.ndarray
    common_at: np.ndarray
    common: np.ndarray
    highest: np.ndarray
    doc_ids: np.ndarray
    labels: np.ndarray

    KINDS = dict(first=np.int64, postings=np.int64, common_at=np.int64, common=np.float32, highest=np.float32, doc_ids=np.int64, labels=np.int64)

    @staticmethod
    def open(path: str) -> ExampleIndex:
        found = {name: mapped(f"{path}.{name}", kind) for name, kind in ExampleIndex.KINDS.items()}
        width = max(len(found["common_at"]), 1)
        return ExampleIndex(**found | {name: found[name].reshape(-1, width) for name in ("common", "highest")})

    @staticmethod
    def build(doc_ids: np.ndarray, labels: np.ndarray, size: int, common_at: np.ndarray, parts: Iterator[tuple[np.ndarray, ...]]) -> ExampleIndex:
        """An index of ``size`` terms. Each of ``parts`` has the terms, examples and weights of a
        range of terms, the ranges in ascending order."""
        n = len(doc_ids)
        common = np.zeros((-(-n // BLOCK) * BLOCK, max(len(common_at), 1)), np.float32)
        held, postings = np.zeros(size + 1, np.int64), [np.empty(0, np.int64)]
        for terms, examples, values in parts:
            order = np.lexsort((examples, terms))
            terms, examples, values = terms[order], examples[order], values[order]
            column = np.minimum(np.searchsorted(common_at, terms), max(len(common_at) - 1, 0))
            is_common = common_at[column] == terms if len(common_at) else np.zeros(len(terms), bool)
            common[examples[is_common], column[is_common]] = values[is_common]
            held += np.bincount(terms[~is_common] + 1, minlength=size + 1)
            pairs = np.stack([examples[~is_common].astype(np.int32), values[~is_common].astype(np.float32).view(np.int32)], axis=1)
            postings.append(pairs.view(np.int64).ravel())
        highest = common.reshape(-1, BLOCK, common.shape[1]).max(axis=1)
        return ExampleIndex(np.cumsum(held), np.concatenate(postings), common_at, common, highest, doc_ids, labels)

    def nearest(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Cosine and position of the ``k`` nearest examples of each query's terms and weights,
        nearest first, and of all others as near as the last of them."""
        n = len(self.doc_ids)
        cosine = np.zeros((len(queries), len(self.common)), np.float32)
        asked = np.zeros((len(queries), self.common.shape[1]), np.float32)
        for i, (terms, weights) in enumerate(queries):
            column = np.minimum(np.searchsorted(self.common_at, terms), max(len(self.common_at) - 1, 0))
            is_common = self.common_at[column] == terms if len(self.common_at) else np.zeros(len(terms), bool)
            asked[i, column[is_common]] = weights[is_common]
            begin, end = self.first[terms[~is_common]], self.first[terms[~is_common] + 1]
            if len(begin):
                pairs = np.concatenate([self.postings[a:b] for a, b in zip(begin.tolist(), end.tolist())]).view(np.int32).reshape(-1, 2)
                added = pairs[:, 1].view(np.float32) * np.repeat(weights[~is_common], end - begin)
                cosine[i] = np.bincount(pairs[:, 0], added, cosine.shape[1])
        if n > k:
            best = np.argpartition(-cosine[:, :n], k - 1, axis=1)[:, :k]
            least = [(cosine[i, at] + self.common[at] @ asked[i]).min() for i, at in enumerate(best)]
            blocks = cosine.reshape(len(queries), -1, BLOCK).max(axis=2) + asked @ self.highest.T
            near = blocks >= np.array(least)[:, None] - 1e-5
        else:
            near = np.ones((len(queries), len(self.highest)), bool)
        for block in np.flatnonzero(near.any(axis=0)).tolist():
            rows = slice(block * BLOCK, (block + 1) * BLOCK)
            of = np.flatnonzero(near[:, block])
            cosine[of, rows] += asked[of] @ self.common[rows].T
        found = []
        for i in range(len(queries)):
            close = np.round(np.where(np.repeat(near[i], BLOCK), cosine[i], 0)[:n], 5)
            last = np.partition(close, n - k)[n - k] if n > k else 0
            at = np.flatnonzero((close >= last) & (close > 0))
            at = at[np.lexsort((self.doc_ids[at], -close[at]))]
            found.append((close[at].astype(float), at))
        return found


@dataclass
class ToxicityModel:
    """Where terms and examples lie, and the share of toxic ones among all examples."""

    terms: str
    examples: str
    blank_share: float
    k: int = 15
    _seen: dict[bytes, tuple[float, list]] = field(default_factory=dict)

    def votes(self, texts: pa.Array) -> Iterator[tuple[int, float, list[dict]]]:
        """Number, score and evidence of every text with a known term.

        The score is the share of toxic votes, each weighted by closeness. One vote of
        ``blank_share`` stands for what is known of texts without any term.
        """
        index, vectors = kept(ExampleIndex.open, self.examples), kept(Vocabulary.open, self.terms).vectors(texts)
        keys = [blake2b(terms.tobytes() + weights.tobytes(), digest_size=16).digest() for _, terms, weights in vectors]
        if len(self._seen) > 20_000:
            self._seen.clear()
        new = list({key: i for i, key in enumerate(keys) if key not in self._seen}.values())
        for a in range(0, len(new), 32):
            group = new[a : a + 32]
            for i, (cosine, at) in zip(group, index.nearest([vectors[i][1:] for i in group], self.k)):
                votes = 1 / (1.05 - np.minimum(cosine, 1))
                score = (votes @ index.labels[at] + self.blank_share) / (votes.sum() + 1)
                near = zip(index.doc_ids[at[:3]].tolist(), cosine[:3].tolist(), index.labels[at[:3]].tolist())
                self._seen[keys[i]] = float(score), [{"doc_id": d, "cosine": c, "label": y} for d, c, y in near]
        for (text, _, _), key in zip(vectors, keys):
            yield text, *self._seen[key]


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = 24_000) -> ToxicityModel:
    """Indexes about ``max_examples`` of ``labels`` (doc_id, label 0 or 1), chosen by a hash of doc_id.

    Of near copies among them one counts when terms are weighed, or their ordinary words
    would look like marks of toxicity. Other labels than 0 and 1 are ignored; without toxic
    examples every document scores 0.
    """
    known = labels.where(F.col("label").isin(0, 1)).select("doc_id", "label").distinct()
    share = min(1.0, max_examples / max(known.count(), 1))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column(1))
            keys = []
            for a, b in zip(words.first, words.first[1:]):
                h = words.hash[a:b]
                runs = mix(mix(h[:-2]) + h[1:-1]) + h[2:] if len(h) > 2 else h
                keys.append(int(runs.min() >> np.uint64(1)) if len(runs) else -1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.int64())], ["doc_id", "text", "label", "copy_of"])

    # The sample is bounded by max_examples, and so is what is broadcast.
    labelled = docs.join(F.broadcast(sample), "doc_id").select(F.col("doc_id").cast("long"), "text", F.col("label").cast("int"))
    sketched = labelled.mapInArrow(sketch, "doc_id long, text string, label int, copy_of long")
    copies = Window.partitionBy("copy_of").orderBy("text", "label", "doc_id")
    counts = (F.row_number().over(copies) == 1).cast("int").alias("counts")
    examples = stored(sketched.select("doc_id", "text", "label", counts, F.monotonically_increasing_id().alias("row")), "toxicity")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=16 << 20):
            terms, owners = document_terms(split_words(batch.column(0), before_stops=True))
            order = np.lexsort((owners, terms))
            terms, owners = terms[order], owners[order]
            new = np.ones(len(terms), bool)
            new[1:] = (terms[1:] != terms[:-1]) | (owners[1:] != owners[:-1])
            terms, owners = terms[new], owners[new]
            label, counts = batch.column(1).to_numpy()[owners], batch.column(2).to_numpy()[owners]
            first = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])[: len(terms)])
            if len(first):
                sums = (np.add.reduceat(x.astype(np.int64), first) for x in (np.ones(len(terms)), counts, label * counts))
                yield pa.RecordBatch.from_arrays([pa.array(terms[first]), *map(pa.array, sums)], ["term", "n", "counted", "toxic"])

    n_examples, base = examples.agg(F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))).first()
    counted = examples.select("text", "label", "counts").mapInArrow(count, "term long, n long, counted long, toxic long")
    terms = stored(counted.groupBy("term").agg(*(F.sum(c).alias(c) for c in ("n", "counted", "toxic"))), "terms")
    common = np.sort([r["term"] for r in terms.orderBy(F.desc("n"), "term").limit(COMMON).select("term").collect()]).astype(np.int64)
    # More examples hold more terms that mark them by chance, which asks for stricter limits.
    strictness = 0.55 * np.sqrt(2 * np.log(n_examples + 1))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        for batch in batches:
            term, n, counted, toxic = (c.to_numpy() for c in batch.columns)
            surplus = (_lower_bound(toxic, np.maximum(counted, 1), strictness) - base) / max(1 - base, 1e-9)
            marks = np.where(toxic >= 3, np.maximum(surplus, 0), 0)
            yield {"terms": term, "idf": (np.log((n_examples + 1) / n) * (1 + MARK_WEIGHT * marks)).astype(np.float32)}

    path = write_arrays(terms.select("term", "n", "counted", "toxic").repartition(1).sortWithinPartitions("term"), "toxicity-terms", weigh)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = kept(Vocabulary.open, path)
        for batch in slices(batches):
            rows, ids = [], batch.column(1).to_pylist()
            for text, at, weights in vocabulary.vectors(batch.column(0)):
                cut = np.searchsorted(at * PARTS // len(vocabulary.terms), np.arange(PARTS + 1)).tolist()
                rows += [(part, ids[text], at[a:b], weights[a:b]) for part, (a, b) in enumerate(zip(cut, cut[1:])) if b > a]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.types)], kinds.names)

    kinds = pa.schema([("part", pa.int32()), ("row", pa.int64()), ("terms", pa.list_(pa.int32())), ("weights", pa.list_(pa.float32()))])
    # Narrow rows of the sample, which max_examples bounds.
    named = examples.select("row", "doc_id", F.col("label").cast("long").alias("label")).orderBy("row").toArrow()
    rows, doc_ids, found_labels = (named[c].to_numpy() for c in ("row", "doc_id", "label"))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        held, current = [], -1
        for batch in batches:
            cut = np.searchsorted(batch.column(0).to_numpy(), np.arange(PARTS + 1)).tolist()
            for part, (a, b) in enumerate(zip(cut, cut[1:])):
                if a == b:
                    continue
                if held and part != current:
                    yield tuple(map(np.concatenate, zip(*held)))
                    held = []
                its, current = batch.slice(a, b - a), part
                sizes = np.diff(its.column(2).offsets.to_numpy())
                terms, weights = (its.column(i).flatten().to_numpy() for i in (2, 3))
                held.append((terms.astype(np.int64), np.repeat(np.searchsorted(rows, its.column(1).to_numpy()), sizes), weights))
        if held:
            yield tuple(map(np.concatenate, zip(*held)))

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        vocabulary = kept(Vocabulary.open, path)
        index = ExampleIndex.build(doc_ids, found_labels, len(vocabulary.terms), np.searchsorted(vocabulary.terms, common), parts(batches))
        yield {name: getattr(index, name) for name in ExampleIndex.KINDS}

    by_part = examples.select("text", "row").mapInArrow(vectors, "part int, row long, terms array<int>, weights array<float>")
    return ToxicityModel(path, write_arrays(by_part.repartition(1).sortWithinPartitions("part"), "toxicity-index", invert), float(base))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``score`` and up to three nearest examples as ``evidence`` for every document.

    A text without any term of the index, such as a null or empty one, scores the share of
    toxic ones among all examples. Equally near examples all vote, so ids never decide a
    score. Texts count whole, repeated rows and null ids are scored like any other. Other
    columns are left out, except those to ``keep``.
    """
    near = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("label", pa.int32())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores, evidence = np.full(batch.num_rows, model.blank_share), [[] for _ in range(batch.num_rows)]
            for text, found, near_ones in model.votes(batch.column(1)):
                scores[text], evidence[text] = found, near_ones
            columns = [batch.column(0), pa.array(scores), pa.array(evidence, near), *batch.columns[2:]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "evidence", *keep])

    given = docs.select(F.col("doc_id").cast("long"), "text", *(F.col(c).alias(f"_{c}") for c in keep))
    schema = T.StructType.fromDDL("doc_id long, score double, evidence array<struct<doc_id: long, cosine: double, label: int>>")
    return given.mapInArrow(score, T.StructType([*schema, *(docs.schema[c] for c in keep)]))
