"""Benchmark passages in documents, found by SimHash in SQL functions alone.

A passage can only resemble a benchmark item where it shares runs of words with it. The
places shared with an item bound windows of about its size in a document. Every window
and every item has a SimHash of its runs. The fingerprints are cut into blocks: two that differ in at most ``RADIUS``
bits differ in at most ``NEAR`` bits of some block, so an index of all keys that near finds
every such pair. Pairs within the radius are verified by their exact weighted similarity.
About one passage in a thousand with a similarity just above 0.8 lies beyond the radius
and is missed; more similar ones are missed less often.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregate.llm.expressions import let, runs, words
from faregate.llm.store import stored

BLOCKS = 4
BLOCK_BITS = 16
NEAR = 4
RADIUS = BLOCKS * (NEAR + 1) - 1
BROADCAST_RUNS = 1_000_000
_LANES = 0x0001000100010001


def simhash(found: Column) -> Column:
    """Each bit is set if most runs have it in their hash. Exact for up to 32,767 runs."""

    def total(bit: int) -> Column:
        """Four counts at once, for the bits 16 apart from ``bit`` on."""
        return F.aggregate(found, F.lit(0).cast("long"), lambda n, h: n + F.shiftright(h, bit).bitwiseAND(_LANES))

    def majority(totals: Column) -> Column:
        bits = [
            F.when(F.shiftright(F.get(totals, k), 16 * lane).bitwiseAND(0xFFFF) * 2 > F.size(found), F.lit(1 << (16 * lane + k)))
            for lane in range(4) for k in range(16) if 16 * lane + k < 63
        ]
        return reduce(lambda a, b: a.bitwiseOR(b), [F.coalesce(b, F.lit(0).cast("long")) for b in bits])

    return let(F.array(*(total(k) for k in range(16))), majority)


def _block(print_: Column, k: int) -> Column:
    return F.shiftright(print_, BLOCK_BITS * k).bitwiseAND((1 << BLOCK_BITS) - 1)


def weighted_similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two lists of runs, each run weighing its occurrences."""
    times = lambda found, run: F.size(F.filter(found, lambda x: x == run))
    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, h: n + F.least(times(a, h), times(b, h)))
    return let(shared, lambda s: s / (F.size(a) + F.size(b) - s))


def _windows(places: Column, n_runs: Column, least: Column, most: Column) -> Column:
    """Stretches of ``least`` to ``most`` runs that begin and end where stretches of ``places`` do.

    A longer stretch repeats runs of the item, which may lie anywhere in it: windows of the
    item's size, a ninth of it apart, cover the stretch. One of them shares at least eight
    ninths of its runs with any copy.
    """
    begins = F.filter(places, lambda p, i: (i == 0) | (F.get(places, i - 1) != p - 1))
    ends = F.filter(places, lambda p, i: F.coalesce(F.get(places, i + 1) != p + 1, F.lit(True)))

    def from_begin(begin: Column, ends: Column) -> Column:
        fitting = F.filter(ends, lambda e: (e >= begin + (least - 1)) & (e < begin + most))
        return F.transform(fitting, lambda e: F.struct(begin.alias("start"), (e - begin + 1).alias("n")))

    def inside(begin: Column, end: Column) -> Column:
        last = end - n_runs + 1
        apart = F.greatest(F.lit(1), F.floor(n_runs / 9).cast("int"))
        starts = F.when(end - begin >= most, F.array_union(F.sequence(begin, F.greatest(begin, last), apart), F.array(last)))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda s: F.struct(s.alias("start"), n_runs.alias("n")))

    def both(begins: Column, ends: Column) -> Column:
        ending = F.transform(begins, lambda b: from_begin(b, ends))
        return F.flatten(F.concat(ending, F.zip_with(begins, ends, inside)))

    return let(F.struct(begins.alias("begins"), ends.alias("ends")), lambda s: both(s["begins"], s["ends"]))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that repeat an item of ``benchmark`` (item_id, text).

    One row per document and item: ``start_word`` and ``n_words`` of the most similar window,
    its ``similarity`` and the ``distance`` of the fingerprints. Clean documents have no row.
    Items of fewer than ``size`` words are too short to tell and never match; null texts are
    empty ones. Words are compared without case and punctuation.
    """
    items = benchmark.select(F.col("item_id").cast("long"), words(F.col("text")).alias("w")).where(F.size("w") >= size)
    items = stored(items.select("item_id", runs(F.col("w"), size).alias("item_runs")).withColumn("item_print", simhash(F.col("item_runs"))), "items")
    n_runs = F.size("item_runs")
    least, most = F.greatest(F.lit(1), (n_runs * similarity).cast("int")), (n_runs / similarity).cast("int")
    by_item = items.select("item_id", n_runs.alias("n_runs"), least.alias("least"), most.alias("most"), F.explode(F.array_distinct("item_runs")).alias("run"))
    known = stored(by_item, "item-runs")
    if known.count() <= BROADCAST_RUNS:
        known = F.broadcast(known)

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = texts.select("doc_id", F.posexplode(let(words(F.col("text")), lambda w: runs(w, size))).alias("at", "run"))
    places = found.join(known, "run").groupBy("doc_id", "item_id", "n_runs", "least", "most").agg(F.array_sort(F.collect_set("at")).alias("places"))
    of_item = places.select("doc_id", F.explode(let(F.col("places"), lambda p: _windows(p, F.col("n_runs"), F.col("least"), F.col("most")))).alias("window"))
    windows = of_item.groupBy("doc_id").agg(F.collect_set("window").alias("windows"))

    with_runs = texts.join(windows, "doc_id").select("doc_id", "windows", let(words(F.col("text")), lambda w: runs(w, size)).alias("runs"))
    cut = F.transform("windows", lambda v: F.struct(v["start"].alias("start"), F.slice(F.col("runs"), v["start"] + 1, v["n"]).alias("runs")))
    prints = stored(
        with_runs.select("doc_id", F.explode(cut).alias("v")).select("doc_id", "v.*").withColumn("print", simhash(F.col("runs"))), "windows"
    )

    near = F.filter(F.sequence(F.lit(0).cast("long"), F.lit((1 << BLOCK_BITS) - 1).cast("long")), lambda m: F.bit_count(m) <= NEAR)

    def keys(k: int) -> Column:
        block = _block(F.col("item_print"), k)
        return F.transform(near, lambda m: F.struct(F.lit(k).alias("k"), block.bitwiseXOR(m).alias("key")))

    every_key = F.explode(F.concat(*(keys(k) for k in range(BLOCKS))))
    index = items.select("item_id", "item_print", every_key.alias("b")).select("item_id", "item_print", "b.*")
    asked = F.explode(F.array(*(F.struct(F.lit(k).alias("k"), _block(F.col("print"), k).alias("key")) for k in range(BLOCKS))))
    differs = F.col("print").bitwiseXOR(F.col("item_print"))
    # A pair that agrees in several blocks counts in the first of them only.
    earlier = reduce(lambda a, b: a | b, [(F.col("k") > k) & (F.bit_count(_block(differs, k)) <= NEAR) for k in range(BLOCKS - 1)])
    pairs = (
        prints.select("doc_id", "start", "print", "runs", asked.alias("b")).select("doc_id", "start", "print", "runs", "b.*")
        .join(index, ["k", "key"]).where(~earlier & (F.bit_count(differs) <= RADIUS))
    )
    verified = (
        pairs.join(items.select("item_id", "item_runs"), "item_id")
        .withColumn("similarity", weighted_similarity(F.col("runs"), F.col("item_runs")))
        .where(F.col("similarity") >= similarity)
    )
    best = F.struct("similarity", (-F.col("start")).alias("first"), (F.size("runs") + size - 1).alias("n_words"), F.bit_count(differs).alias("distance"))
    return verified.groupBy("doc_id", "item_id").agg(F.max(best).alias("best")).select(
        "doc_id", "item_id", (-F.col("best.first")).alias("start_word"), "best.n_words", "best.similarity", "best.distance"
    )
