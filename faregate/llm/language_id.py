"""Language of texts by multinomial naive Bayes over hashed character n-grams.

N-grams of one to four characters are taken inside words, with the word's limits as
characters of their own, and hashed into ``BUCKETS`` buckets. Training counts them per
language over all given documents, inside tasks first, so that Spark adds up at most one
row per language and bucket of each task. The matrix of log probabilities has a fixed size
per language and is broadcast. Texts are scored in batches: a batch's distinct words are
scored once, and texts add up the scores of their words.

Words without a letter, such as numbers, say nothing about the language and are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.llm.words import Words, mix, slices, split_words

UNDETERMINED = "und"
BUCKETS = 1 << 16
LONGEST = 4
SMOOTHING = 0.5


@dataclass
class DistinctWords:
    """Distinct words of a batch: ``code`` numbers them for every word of the batch, and
    ``bucket`` has the n-grams of those with a letter, each with its word in ``owner``."""

    code: np.ndarray
    has_letter: np.ndarray
    bucket: np.ndarray
    owner: np.ndarray


def word_grams(words: Words, keys: np.ndarray) -> DistinctWords:
    """N-grams of one word for every distinct value of ``keys``; equal keys mean equal words."""
    code, distinct = pd.factorize(keys)
    sample = np.empty(len(distinct), np.int64)
    sample[code] = np.arange(len(code))
    raw = words.data.tobytes()
    spans = zip(words.start[sample].tolist(), words.end[sample].tolist())
    # Words hold no line end, so it can mark where they begin and end.
    text = b"".join([b"\n", *(raw[a:b] + b"\n" for a, b in spans)]).decode().lower()
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    limit = chars == 10
    owner = np.cumsum(limit) - 1
    kinds, at = np.unique(chars, return_inverse=True)
    letter = np.array([chr(c).isalpha() for c in kinds.tolist()], bool)[at]
    has_letter = np.bincount(owner[letter], minlength=len(distinct)) > 0
    buckets, owners = [], []
    inner = np.ones(len(chars), bool)
    for n in range(1, LONGEST + 1):
        # Only the first and the last character may be a limit.
        here = np.flatnonzero(inner[: len(chars) - n + 1] & ~(limit if n == 1 else False))
        here = here[has_letter[np.minimum(owner[here], len(distinct) - 1)]] if len(distinct) else here[:0]
        gram = np.full(len(here), n, np.uint64)
        for k in range(n):
            gram = mix(gram) + chars[here + k]
        buckets.append((mix(gram) % np.uint64(BUCKETS)).astype(np.int64))
        owners.append(owner[here])
        if n > 1:
            inner[: len(chars) - n + 1] &= ~limit[n - 1 :]
    return DistinctWords(code, has_letter, np.concatenate(buckets), np.concatenate(owners))


@dataclass
class LanguageIdModel:
    """``log_likelihood`` of every bucket per language, and the languages' log shares."""

    languages: list[str]
    log_prior: np.ndarray
    log_likelihood: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability."""
        words = split_words(texts)
        found = word_grams(words, words.hash)
        owner = np.repeat(np.arange(len(texts)), words.per_text)
        known = np.bincount(owner[found.has_letter[found.code]], minlength=len(texts)) > 0
        if not self.languages:
            known[:] = False
        total = np.empty((len(self.languages), len(texts)))
        for row, prior, likelihood in zip(total, self.log_prior, self.log_likelihood):
            of_word = np.bincount(found.owner, likelihood[found.bucket], len(found.has_letter))
            row[:] = prior + np.bincount(owner, of_word[found.code], len(texts))
        names, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        if known.any():
            total = total[:, known]
            best = total.argmax(axis=0)
            names[known] = np.array(self.languages, object)[best]
            score[known] = 1 / np.exp(total - total.max(axis=0)).sum(axis=0)
        return names.tolist(), score


def fit_language_id(docs: DataFrame, max_languages: int = 200) -> LanguageIdModel:
    """Counts the n-grams of all ``docs`` (text, lang) with a lang.

    More than ``max_languages`` are an error: it bounds the model, which has ``BUCKETS``
    numbers per language. Without any, every text's language is undetermined.
    """
    known = docs.where(F.col("lang").isNotNull()).select("lang", "text")
    if known.select("lang").distinct().limit(max_languages + 1).count() > max_languages:
        raise ValueError(f"more than {max_languages} languages")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            words = split_words(batch.column(1))
            lang = batch.column(0).dictionary_encode()
            of_text = lang.indices.to_numpy().astype(np.int64)
            of_word = np.repeat(of_text, words.per_text)
            found = word_grams(words, words.hash + mix(of_word.astype(np.uint64) + np.uint64(1)))
            times = np.bincount(found.code, minlength=len(found.has_letter))
            lang_of = np.zeros(len(found.has_letter), np.int64)
            lang_of[found.code] = of_word
            at, times = lang_of[found.owner], times[found.owner]
            for i, name in enumerate(lang.dictionary.to_pylist()):
                # The last place counts documents.
                total = counts.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                total += np.bincount(found.bucket[at == i], times[at == i], BUCKETS + 1).astype(np.int64)
                total[BUCKETS] += np.count_nonzero(of_text == i)
        for name, total in counts.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(total[at])], ["lang", "bucket", "n"])

    rows = known.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = rows["lang"].combine_chunks().dictionary_encode()
    languages = sorted(names.dictionary.to_pylist())
    place = np.array([languages.index(name) for name in names.dictionary.to_pylist()], np.int64)
    counts = np.zeros((len(languages), BUCKETS + 1))
    if len(languages):
        counts[place[names.indices.to_numpy()], rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    grams = counts[:, :BUCKETS] + SMOOTHING
    likelihood = np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32)
    return LanguageIdModel(languages, np.log(counts[:, BUCKETS] / max(counts[:, BUCKETS].sum(), 1)), likelihood)


def identify_languages(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and its probability ``score`` for every document.

    A null text or one without a letter is ``und`` with score 0. Whole texts count, however
    long; repeated rows and null ids are scored like any other, equal probabilities go to
    the language first in the alphabet, and other columns of ``docs`` are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, score = shared.value.predict(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
