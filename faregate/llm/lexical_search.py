"""The best documents for each query by an exact lexical score, found with ball trees.

Documents and queries meet as sparse vectors over the terms of the queries: a document's
score is the inner product of its term impacts with the query's term weights. The impacts
saturate with a term's occurrences and fall with the document's length; rare terms weigh
more. All of it is integer arithmetic, so scores are exact and equal everywhere.

Every task arranges its documents, one Arrow batch at a time, in a tree of balls, each with
a centre and a radius, in all and for each term. No document of a ball scores more than the
centre's score and what the radii can add, so a query visits the most promising balls first
and stops as soon as no ball left can reach its list of best documents. What a list has reached in one tree
holds for the next. Spark then joins the tasks' lists.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregate.llm.store import stored
from faregate.llm.words import slices, split_terms

LEAF = 64
NO_ID = np.iinfo(np.int64).max


def _each(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of values; every group has at least one."""
    return np.add.reduceat(values, np.cumsum(sizes) - sizes) if len(sizes) else values[:0]


@dataclass
class Documents:
    """Documents in a row: terms and impacts of each, one after the other, ``sizes`` of them."""

    ids: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray
    impacts: np.ndarray

    def take(self, rows: np.ndarray) -> Documents:
        sizes = self.sizes[rows]
        begin = (np.cumsum(self.sizes) - self.sizes)[rows]
        at = np.arange(sizes.sum()) + np.repeat(begin - (np.cumsum(sizes) - sizes), sizes)
        return Documents(self.ids[rows], sizes, self.terms[at], self.impacts[at])


@dataclass
class Queries:
    """Queries as lists of ``terms``, numbered by their place in the sorted ``vocabulary``."""

    ids: list
    sizes: np.ndarray
    terms: np.ndarray
    vocabulary: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def __post_init__(self) -> None:
        self.ends = np.cumsum(self.sizes)

    def of(self, query: int) -> np.ndarray:
        return self.terms[self.ends[query] - self.sizes[query] : self.ends[query]]


@dataclass
class Ball:
    """A ball of the tree, with the most any of its documents can score for every query."""

    bounds: np.ndarray
    documents: Documents | None = None
    parts: tuple[Ball, ...] = ()


class TreeBuilder:
    """Arranges documents in balls. Each term is scaled by the root of its weight on both
    sides, which leaves inner products as they are and makes the bounds closer."""

    def __init__(self, queries: Queries):
        self.queries = queries
        self.scale = np.sqrt(queries.weights.astype(float))
        self.lengths = np.sqrt(_each(queries.weights[queries.terms].astype(float), queries.sizes))
        self.dense = np.zeros(len(queries.vocabulary))

    def _dot(self, docs: Documents, values: np.ndarray, terms: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Inner products of all documents with one sparse vector."""
        self.dense[terms] = other
        found = _each(values * self.dense[docs.terms], docs.sizes)
        self.dense[terms] = 0
        return found

    def _bounds(self, docs: Documents, values: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """The most any of the documents can score: what the centre scores and the radius adds,
        or what radii of single terms allow, whichever is less."""
        terms, at = np.unique(docs.terms, return_inverse=True)
        centre = np.bincount(at, values) / len(docs.ids)
        # Rounding errors stay far below these allowances, so no bound is too low.
        distance = squares - 2 * self._dot(docs, values, terms, centre) + centre @ centre
        radius = np.sqrt(max(distance.max(), 0) + 1e-9 * squares.max())
        highest = np.zeros(len(terms))
        np.maximum.at(highest, at, docs.impacts)
        from_centre = self._scores(terms, self.scale[terms] * centre) + self.lengths * radius
        return np.minimum(from_centre, self._scores(terms, self.queries.weights[terms] * highest)) * (1 + 1e-9) + 1

    def _scores(self, terms: np.ndarray, weighted: np.ndarray) -> np.ndarray:
        """What every query gets from terms of these weighted impacts."""
        self.dense[terms] = weighted
        found = _each(self.dense[self.queries.terms], self.queries.sizes)
        self.dense[terms] = 0
        return found

    def build(self, docs: Documents) -> Ball:
        values = docs.impacts * self.scale[docs.terms]
        squares = _each(values * values, docs.sizes)
        if len(docs.ids) <= LEAF:
            return Ball(self._bounds(docs, values, squares), docs)

        def from_row(row: int) -> np.ndarray:
            one = docs.take(np.array([row]))
            return self._dot(docs, values, one.terms, one.impacts * self.scale[one.terms])

        # Two documents far from each other attract the rest.
        a = int((squares - 2 * from_row(0)).argmax())
        to_a = from_row(a)
        b = int((squares - 2 * to_a).argmax())
        lean = 2 * (from_row(b) - to_a) - squares[b] + squares[a]
        right = lean > 0
        if min(right.sum(), (~right).sum()) < len(right) // 16 + 1:
            right = np.zeros(len(lean), bool)
            right[np.argsort(lean, kind="stable")[len(lean) // 2 :]] = True
        parts = self.build(docs.take(np.flatnonzero(~right))), self.build(docs.take(np.flatnonzero(right)))
        return Ball(np.maximum(parts[0].bounds, parts[1].bounds), parts=parts)


class BestLists:
    """The ``k`` best documents of every query so far; equal scores by ascending id."""

    def __init__(self, queries: Queries, k: int):
        self.queries, self.k = queries, k
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries.ids]
        self.weights = np.zeros(len(queries.vocabulary), np.int64)

    def search(self, root: Ball) -> None:
        """Adds what the tree holds, best balls first."""
        for query in range(len(self.queries.ids)):
            terms = self.queries.of(query)
            self.weights[terms] = self.queries.weights[terms]
            waiting, n = [(-root.bounds[query], 0, root)], 1
            while waiting:
                bound, _, ball = heapq.heappop(waiting)
                scores = self.found[query][0]
                if -bound < (scores[-1] if len(scores) == self.k else 1):
                    break
                if ball.documents:
                    self._add(query, ball.documents)
                for part in ball.parts:
                    heapq.heappush(waiting, (-part.bounds[query], n, part))
                    n += 1
            self.weights[terms] = 0

    def _add(self, query: int, docs: Documents) -> None:
        scores, ids = self.found[query]
        new = _each(self.weights[docs.terms] * docs.impacts, docs.sizes)
        good = np.flatnonzero(new >= (scores[-1] if len(scores) == self.k else 1))
        if len(good):
            scores, ids = np.concatenate([scores, new[good]]), np.concatenate([ids, docs.ids[good]])
            order = np.lexsort((ids, -scores))[: self.k]
            self.found[query] = scores[order], ids[order]


def _query_terms(items: DataFrame) -> Queries:
    """Queries from ``item_id`` and ``text``; rows with one id make one query."""
    rows = items.select("item_id", "text").toArrow().combine_chunks()
    ids = rows["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    words = split_terms(rows["text"].combine_chunks())
    vocabulary, at = np.unique(words.hash, return_inverse=True)
    owner = np.repeat(ids.indices.to_numpy().astype(np.int64), words.per_text)
    pairs = np.unique(owner * max(len(vocabulary), 1) + at)
    owner, terms = pairs // max(len(vocabulary), 1), pairs % max(len(vocabulary), 1)
    named, sizes = np.unique(owner, return_counts=True)
    names = ids.dictionary.to_pylist()
    return Queries([names[i] for i in named.tolist()], sizes, terms, vocabulary)


def _counted(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document the number of its terms, and those of the ``vocabulary`` with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_terms(batch.column(1))
            at = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
            hit = vocabulary[at] == words.hash
            owner = np.repeat(np.arange(batch.num_rows), words.per_text)
            pairs, counts = np.unique(owner[hit] * len(vocabulary) + at[hit], return_counts=True)
            ends = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * len(vocabulary)).astype(np.int32)
            lists = (pa.ListArray.from_arrays(ends, x.astype(np.int32)) for x in (pairs % len(vocabulary), counts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words.per_text), *lists], ["doc_id", "n", "terms", "counts"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


def _search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame | None:
    queries = _query_terms(items)
    if not queries.ids:
        return None
    vectors = stored(_counted(docs, queries.vocabulary), "term-vectors")
    n_docs, n_terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    df = np.zeros(len(queries.vocabulary))
    df[held["term"].to_numpy()] = held["count"].to_numpy()
    queries.weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, builder = BestLists(queries, k), TreeBuilder(queries)
        for batch in batches:
            if not batch.num_rows:
                continue
            terms, counts = batch.column(2), batch.column(3)
            sizes = np.diff(terms.offsets.to_numpy()).astype(np.int64)
            tf = counts.flatten().to_numpy().astype(np.int64)
            length = 50 + 50 * batch.column(1).to_numpy() * n_docs // n_terms
            impacts = 1_000_000_000 * tf // (1000 * tf + 20 * np.repeat(length, sizes))
            ids = batch.column(0).fill_null(NO_ID).to_numpy()
            best.search(builder.build(Documents(ids, sizes, terms.flatten().to_numpy().astype(np.int64), impacts)))
        for query, (scores, ids) in enumerate(best.found):
            at = pa.array(np.full(len(ids), query, np.int32))
            yield pa.RecordBatch.from_arrays([at, pa.array(ids, mask=ids == NO_ID), pa.array(scores)], ["query", "doc_id", "score"])

    found = vectors.where(F.size("terms") > 0).mapInArrow(search, "query int, doc_id long, score long")
    names = docs.sparkSession.createDataFrame(list(enumerate(queries.ids)), f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
    first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50, block_bytes: int = 4 << 20) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every item, ranked from 1.

    ``docs`` has doc_id and text, ``items`` item_id and text. Items are searched in blocks of
    about ``block_bytes`` of text, which bounds what reaches the driver and every task; the
    documents are counted once for each block.

    Null and empty texts have no terms: such documents are never found, and such items find
    nothing. Repeated documents are ranked one by one, rows with the same item_id make one
    item, null ids come last among equal scores, and other columns are left out.
    """
    size = items.agg(F.coalesce(F.sum(F.octet_length("text") + F.lit(16)), F.lit(0))).first()[0]
    blocks = max(1, -(-size // block_bytes))
    of_block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [_search_block(docs, items.where(of_block == i) if blocks > 1 else items, k) for i in range(blocks)]
    found = [f for f in found if f is not None]
    if not found:
        empty = f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long"
        return docs.sparkSession.createDataFrame([], empty)
    return reduce(DataFrame.unionByName, found)
