"""Near-duplicate documents by a chosen-path set similarity join.

A document is its set of word shingles. Every tree branches the documents by selected
minwise tokens: two sets with Jaccard similarity s choose the same token with chance s.
Nodes that are still large branch again on further tokens. Within a node, documents are
compared by short signatures; pairs that may be similar are confirmed on their full sets.
Each large node branches in several independent ways, and independent trees repeat the
whole, as many as it takes to reach a target recall for pairs at the threshold.

Documents with equal sets count as one from the start. Small nodes are compared
exhaustively. In larger ones a document is compared with the node's centres, which are
documents that resemble no earlier centre: a group of a million copies costs about one
comparison per copy instead of all pairs. Where the links found so far leave documents
that resemble each other in several components, those that share one of their rarest
shingles across components are compared once more, so that no link between components is
lost. Pages of one template that are no duplicates share frequent shingles only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.llm.components import connected_components
from faregate.llm.store import stored
from faregate.llm.words import mix, shingles, slices, split_words

SIGNATURE = 64
EXHAUSTIVE = 8
LEVELS = 3
SLOT_BITS = 20
_random = np.random.default_rng(4)
_SALT = _random.integers(1, 1 << 63, SIGNATURE, np.uint64)
_FACTOR = _random.integers(1, 1 << 62, SIGNATURE, np.uint64) * np.uint64(2) + np.uint64(1)


def minwise(runs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ``SIGNATURE`` minwise tokens of each non-empty set, one row per set."""
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    out = np.empty((len(sizes), SIGNATURE), np.uint64)
    for i in range(SIGNATURE):
        out[:, i] = np.minimum.reduceat((runs ^ _SALT[i]) * _FACTOR[i], first)
    return mix(out)


def sketches(docs: DataFrame, size: int, trees: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (equal for equal sets, null for empty ones),
    ``tokens`` (one per tree) and ``signature`` (a byte per minwise token)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs, n = shingles(split_words(batch.column(1)), size)
            full = n > 0
            tokens = np.zeros((len(n), SIGNATURE), np.uint64)
            set_id = np.zeros(len(n), np.int64)
            if full.any():
                tokens[full] = minwise(runs, n[full])
                first = np.concatenate([[0], np.cumsum(n[full])[:-1]])
                set_id[full] = mix(np.add.reduceat(mix(runs), first)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(n.astype(np.int64)), pa.array(set_id, mask=~full),
                    pa.array(list(tokens[:, :trees].view(np.int64))),
                    pa.array([r.tobytes() for r in (tokens >> np.uint64(56)).astype(np.uint8)], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_id", "tokens", "signature"],
            )

    schema = "doc_id long, n_shingles long, set_id long, tokens array<long>, signature binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, schema)


def ways_and_trees(similarity: float, recall: float) -> tuple[int, int]:
    """In how many ways a large node branches, and how many trees find a pair of that
    ``similarity`` with a chance of ``recall``, also where both branch ``LEVELS`` times."""
    # Two tokens have to agree at each level; so many ways make up for it on average.
    ways = math.ceil(similarity**-2)
    meet = 1.0
    for _ in range(LEVELS):
        meet = 1 - (1 - similarity**2 * meet) ** ways
    trees = 1
    while (1 - similarity * meet) ** trees > 1 - recall:
        trees += 1
    if trees > SIGNATURE:
        raise ValueError(f"a recall of {recall} at a similarity of {similarity} takes {trees} trees; {SIGNATURE} are possible")
    return ways, trees


def branch(sets: DataFrame, node_rows: int, ways: int) -> DataFrame:
    """(node, doc_id, signature): each tree's nodes, branched again while above ``node_rows``.

    A node that kept half of its parent's documents is not branched again: they resemble
    each other so much that a few centres cover them.
    """
    rows = sets.select("doc_id", "signature", F.posexplode("tokens").alias("tree", "token")).select(
        F.xxhash64("tree", "token").alias("node"), "doc_id", "signature", F.lit(None).cast("long").alias("parent")
    )
    done = None
    for level in range(LEVELS):
        sizes = rows.groupBy("node").agg(F.count("*").alias("size"), F.first("parent").alias("parent"))
        splits = F.col("parent").isNull() | (F.col("size") * 2 < F.col("parent"))
        large = stored(sizes.where((F.col("size") > node_rows) & splits).select("node", "size"), "nodes")
        if large.isEmpty():
            break
        small = rows.join(large, "node", "left_anti")
        done = small if done is None else done.unionByName(small)
        # The tokens to branch on are selected by the node itself, others for each way.
        picks = [F.expr(f"substring(signature, cast(pmod(xxhash64(node, {level}, way, {i}), {SIGNATURE}) as int) + 1, 1)") for i in range(2)]
        every_way = rows.drop("parent").join(large, "node").withColumn("way", F.explode(F.sequence(F.lit(1), F.lit(ways))))
        rows = stored(every_way.select(F.xxhash64("node", "way", *picks).alias("node"), "doc_id", "signature", F.col("size").alias("parent")), "nodes")
    return (rows if done is None else done.unionByName(rows)).drop("parent")


def resemblance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity from the share of equal signature bytes."""
    return ((a == b).mean(axis=-1) - 1 / 256) / (1 - 1 / 256)


class Centres:
    """Documents of one node that resemble no earlier centre, and which of them are tied."""

    def __init__(self) -> None:
        self.ids: list[int] = []
        self.signatures: list[np.ndarray] = []
        self.group: list[int] = []

    def add(self, doc_id: int, signature: np.ndarray) -> None:
        self.ids.append(doc_id)
        self.signatures.append(signature.copy())
        self.group.append(len(self.group))

    def tie(self, a: int, b: int) -> bool:
        """Joins the groups of two centres; False if they were one already."""
        a, b = self.group[a], self.group[b]
        if a != b:
            self.group = [a if g == b else g for g in self.group]
        return a != b


def node_candidates(nodes: DataFrame, at_least: float) -> DataFrame:
    """Pairs (a, b) of documents that share a node and may be similar: all such pairs of
    a node of up to ``EXHAUSTIVE`` documents, those with a centre in a larger one."""

    def compare(ids: np.ndarray, signatures: np.ndarray, node: Centres) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs every row with the centre it resembles most; rows that resemble none become centres."""
        best, nearest, fits = np.zeros(len(ids)), np.zeros(len(ids), np.int64), np.full(len(ids), -1)
        k = 0
        while True:
            if k == len(node.ids):
                if (fits >= 0).all():
                    break
                i = int(np.argmin(fits))
                node.add(ids[i], signatures[i])
            likeness = resemblance(signatures, node.signatures[k])
            near = likeness >= at_least
            # One row ties two centres that it resembles; more would add nothing.
            for other in np.unique(fits[near & (fits >= 0)]).tolist():
                if node.tie(other, k):
                    row = np.flatnonzero(near & (fits == other))[:1]
                    yield np.repeat(ids[row], 2), np.array([node.ids[other], node.ids[k]])
            fits[near & (fits < 0)] = k
            better = likeness > best
            best[better], nearest[better] = likeness[better], k
            k += 1
        yield ids, np.array(node.ids)[nearest]

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, centres = None, Centres()
        for batch in batches:
            if not batch.num_rows:
                continue
            node, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            signatures = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, SIGNATURE)
            limits = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
            sizes = np.diff(np.append(limits, len(node)))
            found: list[tuple[np.ndarray, np.ndarray]] = []
            # Nodes of two rows, the most frequent by far, are compared all at once.
            two = limits[(sizes == 2) & (limits > 0) & (limits + 2 < len(node))]
            near = two[resemblance(signatures[two], signatures[two + 1]) >= at_least]
            found.append((ids[near], ids[near + 1]))
            for a, n in zip(limits.tolist(), sizes.tolist()):
                edge = a == 0 or a + n == len(node)
                if not edge and n <= 2:
                    continue
                if not edge and n <= EXHAUSTIVE:
                    x, y = np.triu_indices(n, 1)
                    near = resemblance(signatures[a + x], signatures[a + y]) >= at_least
                    found.append((ids[a + x[near]], ids[a + y[near]]))
                    continue
                if node[a] != last:
                    last, centres = node[a], Centres()
                found += compare(ids[a : a + n], signatures[a : a + n], centres)
            a, b = np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])
            pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)])[:, a != b], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    # Every tree meets the documents of a group in another order, and so picks other centres.
    ordered = nodes.repartition("node").sortWithinPartitions("node", F.xxhash64("node", "doc_id"))
    return ordered.mapInArrow(candidates, "a long, b long").distinct()


def confirm(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have 100 * intersection >= percent * union."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, "text_a"), "text_b"):
            (x, nx), (y, ny) = (shingles(split_words(batch.column(i)), size) for i in (2, 3))
            # Sets hold no repeats, so a run that occurs twice in a pair is in both sets.
            owner = np.concatenate([np.repeat(np.arange(len(nx)), nx), np.repeat(np.arange(len(ny)), ny)])
            runs = np.concatenate([x, y])
            order = np.lexsort((runs, owner))
            runs, owner = runs[order], owner[order]
            shared = np.bincount(owner[1:][(runs[1:] == runs[:-1]) & (owner[1:] == owner[:-1])], minlength=len(nx))
            keep = pa.array(100 * shared >= percent * (nx + ny - shared))
            yield batch.select(["a", "b"]).filter(keep)

    a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b")
    return stored(both.mapInArrow(check, "a long, b long"), "links")


def texts_of(docs: DataFrame, ids: DataFrame, bits: int = 1 << 24) -> DataFrame:
    """The texts of the documents in ``ids`` (doc_id), stored.

    A bitmap of hashed ids, of a fixed size, keeps most other texts out of the join; the
    join itself decides.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(bits))
    marks = np.zeros(bits // 8, np.uint8)
    words = ids.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")
    )
    found = words.toArrow()
    marks.view(np.int64)[found["word"].to_numpy()] = found["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(marks.tobytes())

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(shared.value, np.int64)
        for batch in batches:
            at = batch.column(2).to_numpy()
            keep = (bitmap[at >> 6] >> (at & 63)) & 1 == 1
            yield batch.select(["doc_id", "text"]).filter(pa.array(keep))

    rows = docs.select(F.col("doc_id").cast("long"), "text").withColumn("slot", slot)
    return stored(rows.mapInArrow(marked, "doc_id long, text string").join(ids, "doc_id"), "texts")


def frequency_ranks(texts: DataFrame, size: int) -> np.ndarray:
    """How frequent the runs of each slot are in ``texts``, as a power of two.

    A run's slot is its hash's first ``SLOT_BITS`` bits, so the table has a fixed size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in slices(batches):
            runs, _ = shingles(split_words(batch.column(0)), size)
            times += np.bincount((runs >> np.uint64(64 - SLOT_BITS)).astype(np.int64), minlength=len(times))
        slot = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(times[slot])], ["slot", "n"])

    counted = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.log2(F.sum("n")).cast("tinyint").alias("rank"))
    found = counted.select(F.col("slot").cast("int"), "rank").toArrow()
    ranks = np.zeros(1 << SLOT_BITS, np.uint8)
    ranks[found["slot"].to_numpy()] = found["rank"].to_numpy()
    return ranks


def rarest_runs(docs: DataFrame, ranks: np.ndarray, size: int, percent: int) -> DataFrame:
    """(doc_id, component, run, first): each text's rarest runs, by ``ranks`` and then by hash.

    Of two texts ``percent`` alike, the one with fewer runs has a ``first`` run among the
    runs listed for the other. (Any order that all texts share has this property.)
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs, n = shingles(split_words(batch.column(2)), size)
            owner = np.repeat(np.arange(len(n)), n)
            order = np.lexsort((runs, shared.value[(runs >> np.uint64(64 - SLOT_BITS)).astype(np.int64)], owner))
            place = np.arange(len(runs)) - np.repeat(np.cumsum(n) - n, n)
            # Texts this alike share at least these parts of the larger and of the smaller set.
            listed = place <= (n + -percent * n // 100)[owner]
            first = place <= (n + -2 * percent * n // (100 + percent))[owner]
            of = pa.array(owner[listed])
            columns = [batch.column(0).take(of), batch.column(1).take(of), pa.array(runs[order][listed].view(np.int64)), pa.array(first[listed])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "component", "run", "first"])

    return docs.select("doc_id", "component", "text").mapInArrow(rarest, "doc_id long, component long, run long, first boolean")


def unsettled(pairs: DataFrame, components: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(id, component, around, asks): documents that may have a link to another component.

    ``pairs`` that may be similar tie documents into neighbourhoods. Where one holds
    several components, documents that share a rare run across components stay, and
    ``around`` joins the components that do. One document of every such pair ``asks``: of
    each run, either those that have it as a ``first`` one or those outside the run's
    largest component, whichever are fewer.
    """
    near = connected_components(pairs).withColumnRenamed("component", "around")
    rows = stored(near.join(components, "id", "left").select("id", "around", F.coalesce("component", "id").alias("component")), "neighbourhoods")
    several = rows.groupBy("around").agg(F.min("component").alias("a"), F.max("component").alias("b"), F.count("*").alias("n")).where("a < b and n > 2")
    asked = rows.join(several, "around", "left_semi").select(F.col("id").alias("doc_id"), "component").join(texts, "doc_id")
    rare = stored(rarest_runs(asked, frequency_ranks(texts, size), size, percent), "rare-runs")
    parts = rare.groupBy("run", "component").agg(F.count("*").alias("n"), F.count_if("first").alias("n_first"))
    across = parts.groupBy("run").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), F.sum("n_first").alias("n_first"),
        F.max_by("component", F.struct("n", "component")).alias("main"), (F.sum("n") - F.max("n")).alias("outside"),
    ).where("n_first > 0 and least < most")
    asks = F.when(F.col("n_first") < F.col("outside"), F.col("first")).otherwise(F.col("component") != F.col("main"))
    met = rare.join(across, "run").groupBy("doc_id", "component", "least").agg(F.max(asks).alias("asks"))
    met = stored(met, "met")
    around = connected_components(met.select(F.col("component").alias("a"), F.col("least").alias("b")))
    around = around.select(F.col("id").alias("component"), F.col("component").alias("around"))
    return met.groupBy(F.col("doc_id").alias("id"), "component").agg(F.max("asks").alias("asks")).join(around, "component")


class Block:
    """Texts that others are compared with, indexed by their runs once all are added."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.keys: np.ndarray | None = None

    def add(self, ids: np.ndarray, component: np.ndarray, n: np.ndarray, runs: np.ndarray) -> None:
        self.parts.append((ids, component, n, runs))

    def links(self, ids: np.ndarray, component: np.ndarray, n: np.ndarray, runs: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
        """Each text with one text ``percent`` alike of every other component."""
        if self.keys is None:
            if not self.parts:
                return
            self.ids, self.component, self.n, keys = (np.concatenate(x) for x in zip(*self.parts))
            order = np.argsort(keys, kind="stable")
            self.keys, self.owners = keys[order], np.repeat(np.arange(len(self.n)), self.n)[order]
            self.parts = []
        for i, mine in enumerate(np.split(runs, np.cumsum(n)[:-1])):
            a, b = np.searchsorted(self.keys, mine), np.searchsorted(self.keys, mine, side="right")
            at = np.repeat(a - np.concatenate([[0], np.cumsum(b - a)[:-1]]), b - a) + np.arange((b - a).sum())
            shared = np.bincount(self.owners[at], minlength=len(self.n))
            linked = np.flatnonzero((100 * shared >= percent * (self.n + n[i] - shared)) & (self.component != component[i]))
            for j in np.unique(self.component[linked], return_index=True)[1]:
                yield ids[i], self.ids[linked[j]]


def bridges(rows: DataFrame, texts: DataFrame, size: int, percent: int, block: int) -> DataFrame:
    """Links (a, b) between the components of unsettled documents.

    Those that ask meet all others around them, which are cut into blocks of about
    ``block``. One link per document, block and other component is enough. A task holds one
    block at a time, and those that ask pass by it in batches, however many there are.
    """
    open_ = rows.groupBy("around").agg(F.count("*").alias("all"))
    blocks = F.ceil(F.col("all") / block)
    placed = rows.join(open_, "around").withColumn("home", F.pmod(F.xxhash64("id"), blocks))
    at_home = F.array(F.struct(F.col("home").alias("block"), F.lit(False).alias("asking")))
    asking = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda b: F.struct(b.alias("block"), F.lit(True).alias("asking")))
    spread = placed.select(
        "around", "component", F.col("id").alias("doc_id"), F.explode(F.when(F.col("asks"), F.concat(at_home, asking)).otherwise(at_home)).alias("at")
    ).select("around", "at.*", "component", "doc_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, home = None, Block()
        for batch in slices(batches):
            around, number, asks, component, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(5))
            runs, n = shingles(split_words(batch.column(5)), size)
            first = np.concatenate([[0], np.cumsum(n)])
            changes = (around[1:] != around[:-1]) | (number[1:] != number[:-1]) | (asks[1:] != asks[:-1])
            limits = [0, *(np.flatnonzero(changes) + 1).tolist(), len(ids)]
            links = []
            for a, b in zip(limits, limits[1:]):
                if (around[a], number[a]) != last:
                    last, home = (around[a], number[a]), Block()
                part = ids[a:b], component[a:b], n[a:b], runs[first[a] : first[b]]
                if asks[a]:
                    links += home.links(*part, percent)
                else:
                    home.add(*part)
            x, y = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()), pa.array(y, pa.int64())], ["a", "b"])

    # Of each block, those at home come first.
    met = spread.join(texts, "doc_id").select("around", "block", "asking", "component", "doc_id", "text")
    ordered = met.repartition("around", "block").sortWithinPartitions("around", "block", "asking")
    return stored(ordered.mapInArrow(compare, "a long, b long"), "bridges")


def near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 80, recall: float = 0.9999, node_rows: int = 2000, block: int = 1000
) -> DataFrame:
    """Groups of documents linked by similarity, one row per document of ``docs`` (doc_id, text).

    Columns: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id reachable over
    links) and ``kept`` (the document with that id). A text without words is linked with
    nothing. Of repeated rows of one doc_id, all get the same component. ``recall`` is the
    chance to find a pair just at the threshold of ``percent``.
    """
    s = percent / 100
    ways, trees = ways_and_trees(s, recall)
    sketched = stored(sketches(docs, size, trees), "sketches")
    full = sketched.where("set_id is not null and doc_id is not null")
    first = stored(full.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "sets")
    sets = full.join(first, ["set_id", "doc_id"]).select("doc_id", "tokens", "signature")
    # Four standard deviations of the estimate below the threshold.
    margin = 4 * (s * (1 - s) / SIGNATURE) ** 0.5
    pairs = stored(node_candidates(branch(sets, node_rows, ways), s - margin), "pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = texts_of(docs, ids)
    links = confirm(pairs, texts, size, percent)
    open_ = stored(unsettled(pairs, connected_components(links), texts, size, percent), "unsettled")
    more = bridges(open_, texts, size, percent, block)
    components = connected_components(links.unionByName(more))
    component = first.join(components, first["doc_id"] == components["id"], "left").select(
        "set_id", F.coalesce("component", "doc_id").alias("component_id")
    )
    # Documents without a set get a key of their own each, so that they spread over all tasks.
    key = F.coalesce("set_id", F.xxhash64("doc_id"))
    found = sketched.withColumn("key", key).join(component.withColumnRenamed("set_id", "key"), "key", "left")
    component_id = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component_id.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
