"""Document fingerprints by one-permutation MinHash, in SQL functions alone.

Every shingle of a document is hashed once. The upper bits of a hash choose one of
``BINS`` bins and each bin keeps its smallest hash. An empty bin takes the value of a
full one, which it finds by a random order of its own (optimal densification), so that
similar documents fill their empty bins alike. Only the low byte of each bin is stored;
the likeness of two fingerprints allows for bytes that agree by chance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregate.llm.expressions import let, runs, words

BINS = 256
_SHIFT = 55
_REST = (1 << _SHIFT) - 1
PROBES = 12


def _densify(bins: Column) -> Column:
    """Fills null bins from full ones; all null if there is none."""

    def fill(full: Column) -> Column:
        def chosen(value: Column, i: Column) -> Column:
            probes = [F.get(bins, F.pmod(F.xxhash64(i, F.lit(t)), F.lit(BINS)).cast("int")) for t in range(PROBES)]
            # After that many misses, the full bin that comes first in the order of this bin.
            first = F.array_min(
                F.transform(full, lambda e: F.xxhash64(i, F.shiftright(e, 8)).bitwiseAND(~255).bitwiseOR(e.bitwiseAND(255)))
            )
            return F.coalesce(value, *probes, first.bitwiseAND(255))

        return F.transform(bins, chosen)

    full = F.filter(F.transform(bins, lambda v, j: j.cast("long") * 256 + v), lambda e: e.isNotNull())
    return let(full, fill)


def fingerprint(text: Column, size: int = 5) -> Column:
    """``BINS`` bytes as an array; empty for a text without words."""
    # One largest possible hash per bin makes every bin appear in the sorted hashes.
    ends = F.array(*(F.lit((b << _SHIFT) | _REST) for b in range(BINS)))

    def bins(hashes: Column) -> Column:
        def smallest(x: Column, i: Column) -> Column:
            return (i == 0) | (F.shiftright(x, _SHIFT) != F.shiftright(F.get(hashes, i - 1), _SHIFT))

        return F.transform(
            F.filter(hashes, smallest), lambda x: F.when(x.bitwiseAND(_REST) != _REST, x.bitwiseAND(255))
        )

    def of_runs(found: Column) -> Column:
        filled = let(let(F.sort_array(F.concat(found, ends)), bins), _densify)
        return F.when(F.size(found) > 0, filled).otherwise(F.array().cast("array<bigint>"))

    return let(let(words(text), lambda w: runs(w, size)), of_runs).cast("array<smallint>")


def as_text(prints: Column) -> Column:
    """A fingerprint as lower-case hexadecimal digits."""
    return F.lower(F.array_join(F.transform(prints, lambda v: F.lpad(F.hex(v), 2, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two documents; 1 for two without words, 0 for one."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda equal: equal)) / F.lit(BINS)
    corrected = F.greatest((same - 1 / 256) / (1 - 1 / 256), F.lit(0.0))
    return F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double")).otherwise(corrected)


def _ranges(docs: DataFrame, rows: int) -> Column:
    """A number that never falls as ``doc_id`` grows, shared by about ``rows`` documents.

    Quantiles cut the ids into up to 500 stretches, and each stretch is cut evenly.
    """
    n = docs.count()
    cuts = max(1, min(500, n // rows))
    steps = [i / cuts for i in range(cuts + 1)]
    bounds = docs.agg(F.percentile_approx("doc_id", steps, 10_000)).first()[0] or [0, 0]
    parts = max(1, n // (cuts * rows))
    edges = F.array(*(F.lit(b) for b in bounds))
    inner = F.array(*(F.lit(b) for b in bounds[1:-1])).cast("array<bigint>")
    # One array, not a sum of comparisons: hundreds of nested terms are too deep for a plan.
    below = F.size(F.filter(inner, lambda b: F.col("doc_id") >= b)).cast("long")
    stretch = F.when(F.col("doc_id").isNotNull(), below)

    def place(s: Column) -> Column:
        low, high = F.get(edges, s.cast("int")), F.get(edges, s.cast("int") + 1)
        share = (F.col("doc_id") - low).cast("double") / F.greatest(high - low, F.lit(1)).cast("double")
        return s * parts + F.least(F.greatest(F.floor(share * parts), F.lit(0)), F.lit(parts - 1))

    return F.coalesce(let(stretch, place), F.lit(-1))


def with_next(docs: DataFrame, text: str, derived: dict[str, Callable[[Column], Column]], rows: int = 2000) -> DataFrame:
    """Adds the next document's text by ``doc_id``, as ``next_<text>``, and what is derived from it.

    ``derived`` names functions of a text; each gives a column of its name and one with the
    prefix ``next_``, computed once per document. The first document follows the last.
    Documents are ordered within ranges of ids; only the last of a range looks for its next
    one in another range.
    """
    place = _ranges(docs, rows)
    order = Window.partitionBy("range").orderBy("doc_id", text)
    names = [text, *derived]
    ahead = {f"next_{n}": F.lead(n).over(order) for n in names}
    ranged = (
        docs.withColumn("range", place)
        .withColumns({n: make(F.col(text)) for n, make in derived.items()})
        .withColumns(ahead | {"last": F.lead("range").over(order).isNull()})
    )
    # One row per range: a small table.
    ids = docs.select(place.alias("range")).distinct()
    everywhere = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = ids.select(
        "range", F.coalesce(F.lead("range").over(Window.orderBy("range")), F.first("range").over(everywhere)).alias("after")
    )
    by = F.struct("doc_id", text)
    ends = docs.groupBy(place.alias("range")).agg(
        F.max_by(F.struct(*docs.columns), by).alias("last"), F.min_by(text, by).alias(f"next_{text}")
    )
    first = ends.select(F.col("range").alias("after"), f"next_{text}")
    last = ends.select("range", "last.*").join(following, "range").join(first, "after")
    last = last.withColumns({n: make(F.col(text)) for n, make in derived.items()})
    last = last.withColumns({f"next_{n}": make(F.col(f"next_{text}")) for n, make in derived.items()})
    columns = [*docs.columns, *derived, *ahead]
    return ranged.where("not last").select(*columns).unionByName(last.select(*columns))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of its edited text, and their likeness.

    The edited text has the last half of the characters (rounded down) replaced by as many
    from the start of the next document, or by all of them if there are fewer. A null text
    is an empty one.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(texts, "text", {"print": fingerprint})
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring(F.col("next_text"), F.lit(1), half))
    made = rows.select("doc_id", n.cast("long").alias("n_chars"), "print", "next_print", edited.alias("edited"))
    made = made.withColumn("edited_print", fingerprint(F.col("edited")))
    return made.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"), as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
