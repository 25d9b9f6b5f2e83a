"""Text quality as a calibrated probability, from statistics of the whole document.

Random Fourier features turn a ridge regression into one with a Gaussian kernel over
the statistics. Its normal equations are sums over documents, added up per partition.
Isotonic regression on documents kept out of the fit turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregate.llm.store import stored
from faregate.llm.words import mix, slices, split_words, text_bytes

STATISTICS = (
    "bytes", "words", "word_length", "upper", "digit", "stop", "symbol", "bar", "beyond_ascii",
    "lines", "short_words", "long_words", "distinct_words", "repeated_next", "distinct_triples", "commonest",
)


def _byte_class(chars) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[[ord(c) for c in chars]] = 1
    return table


_UPPER = _byte_class(map(chr, range(65, 91)))
_LETTER = _UPPER + _byte_class(map(chr, range(97, 123)))
_DIGIT = _byte_class("0123456789")
_STOP = _byte_class(".,;:!?")
_SYMBOL = _byte_class("!#$%&*+/<=>@\\^_`{|}~")
_BAR = _byte_class("|\t")
_LINE = _byte_class("\n")
_BEYOND = (np.arange(256) >= 128).astype(np.int64)


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


def document_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; shares are per byte, letter or word. Empty texts have zeros."""
    data, at = text_bytes(texts)
    words = split_words(texts)
    n, first = words.per_text, words.first
    owner = np.repeat(np.arange(len(texts)), n)
    size, count = np.maximum(np.diff(at), 1), np.maximum(n, 1)
    length = words.end - words.start
    share = {name: _per_text(table[data], at) for name, table in (
        ("upper", _UPPER), ("letter", _LETTER), ("digit", _DIGIT), ("stop", _STOP), ("symbol", _SYMBOL), ("bar", _BAR), ("lines", _LINE), ("beyond_ascii", _BEYOND))}

    def distinct(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct keys of each text, and how often its commonest occurs."""
        order = np.lexsort((keys, owners))
        keys, owners = keys[order], owners[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
        begin = np.flatnonzero(new)
        most = np.zeros(len(texts), np.int64)
        np.maximum.at(most, owners[begin], np.diff(np.append(begin, len(keys))))
        return np.bincount(owners[begin], minlength=len(texts)), most

    kinds, commonest = distinct(words.hash, owner)
    same = np.zeros(len(owner), np.int64)
    same[1:] = (words.hash[1:] == words.hash[:-1]) & (owner[1:] == owner[:-1])
    triple = mix(mix(words.hash[:-2]) + words.hash[1:-1]) + words.hash[2:] if len(owner) > 2 else words.hash[:0]
    inside = owner[2:] == owner[:-2]
    triples, _ = distinct(triple[inside], owner[2:][inside])
    columns = [
        np.log1p(np.diff(at)), np.log1p(n), _per_text(length, first) / count,
        share["upper"] / np.maximum(share["letter"], 1), share["digit"] / size, share["stop"] / count,
        share["symbol"] / count, share["bar"] / count, share["beyond_ascii"] / size, share["lines"] / count,
        _per_text(length <= 3, first) / count, _per_text(length > 14, first) / count,
        np.log1p(kinds) / np.log1p(count), _per_text(same, first) / count, triples / np.maximum(n - 2, 1), commonest / count,
    ]
    return np.stack(columns, axis=1).astype(np.float64)


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots of the non-decreasing function of ``x`` closest to ``y`` (pool adjacent violators).

    Equal inputs are pooled first, so that their order cannot matter.
    """
    pools: list[list[float]] = []
    distinct, back, times = np.unique(x, return_inverse=True, return_counts=True)
    for a, b, n in zip(distinct * times, np.bincount(back, y), times):
        pools.append([a, b, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            a, b, n = pools.pop()
            last = pools[-1]
            pools[-1] = [last[0] + a, last[1] + b, last[2] + n]
    found = np.array(pools)
    return found[:, 0] / found[:, 2], found[:, 1] / found[:, 2]


@dataclass
class QualityModel:
    """A fitted classifier; ``score`` gives the probability of label 1 for each text."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: tuple[np.ndarray, np.ndarray]

    def features(self, statistics: np.ndarray) -> np.ndarray:
        x = np.clip((statistics - self.centre) / self.scale, -8, 8)
        waves = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([np.ones((len(x), 1)), x, waves])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, texts: pa.Array) -> np.ndarray:
        return np.clip(np.interp(self.raw(document_statistics(texts)), *self.knots), 0, 1)


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 24_000, waves: int = 256, width: float = 3.0, ridge: float = 1e-3
) -> QualityModel:
    """Fits on ``labels`` (doc_id, label) joined to the texts of ``docs``.

    About ``max_examples`` labelled documents are used, chosen by a hash of doc_id; every
    fifth of them calibrates. Labels other than 0 and 1 are ignored. Without examples of
    both labels the score is their mean, or 0.5 if there are none.
    """
    known = labels.where(F.col("label").isin(0, 1)).select("doc_id", "label").distinct()
    share = min(1.0, max_examples / max(known.count(), 1))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    width_of = len(STATISTICS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = document_statistics(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array(list(rows)), batch.column(1).cast(pa.int32()), batch.column(2)], ["x", "label", "calibrates"])

    # The sample is bounded by max_examples, and so is what is broadcast.
    rows = docs.join(F.broadcast(sample), "doc_id").select("text", "label", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0).alias("calibrates"))
    examples = stored(rows.mapInArrow(measure, "x array<double>, label int, calibrates boolean"), "quality")
    moments = examples.select("label", *(F.col("x")[i].alias(f"x{i}") for i in range(width_of)))
    m = moments.agg(F.avg("label"), F.min("label"), F.max("label"), *(f(f"x{i}") for f in (F.avg, F.stddev_pop) for i in range(width_of))).first()
    if m[1] == m[2]:
        constant = 0.5 if m[0] is None else m[0]
        zero = np.zeros(width_of)
        return QualityModel(zero, zero + 1, np.zeros((width_of, 1)), np.zeros(1), np.zeros(width_of + 2), (np.zeros(1), np.array([constant])))
    rng = np.random.default_rng(5)
    model = QualityModel(
        np.array(m[3 : 3 + width_of]), np.maximum(np.array(m[3 + width_of :]), 1e-6),
        rng.normal(size=(width_of, waves)) / width, rng.uniform(0, 2 * np.pi, waves), np.empty(0), (np.zeros(1), np.zeros(1)),
    )

    def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            z = model.features(np.array(batch.column(0).to_pylist()))
            total = total + np.column_stack([z.T @ z, z.T @ batch.column(1).to_numpy()])
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    fitting = examples.where("not calibrates").select("x", "label").coalesce(8)
    parts = fitting.mapInArrow(normal_equations, "sums binary").collect()
    sums = sum(np.frombuffer(p["sums"]).reshape(-1, waves + width_of + 2) for p in parts)
    model.weights = np.linalg.solve(sums[:, :-1] + ridge * np.eye(len(sums)), sums[:, -1])
    kept_out = examples.where("calibrates").select("x", "label").toPandas()
    if len(kept_out):
        # Rounded, because equal texts can differ in the last bits of a matrix product.
        raw = np.round(model.raw(np.array(kept_out["x"].tolist())), 9)
        model.knots = isotonic(raw, kept_out["label"].to_numpy(float))
    else:
        model.knots = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    return model


def score_quality(docs: DataFrame, model: QualityModel, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``score`` and the columns to ``keep`` of every document; a null text scores
    as an empty one."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = [batch.column(0), pa.array(model.score(batch.column(1))), *batch.columns[2:]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", *keep])

    given = docs.select(F.col("doc_id").cast("long"), "text", *(F.col(c).alias(f"_{c}") for c in keep))
    schema = T.StructType.fromDDL("doc_id long, score double")
    return given.mapInArrow(score, T.StructType([*schema, *(docs.schema[c] for c in keep)]))
