"""Previous and next rows within a key, without gathering a whole key in one task.

A plain ``lag``/``lead`` over ``Window.partitionBy(key)`` sends every row of a key to
one task; one card or device may hold a large share of all taps. Here each key is cut
into buckets (for taps, the tap date) that are monotone in the sort order. Neighbours
are found inside each (key, bucket) window. Only the first and last row of a bucket can
lack a neighbour there, and in key order the edge rows run first(b1), last(b1),
first(b2), last(b2), ...; so a second window over the edge rows alone (at most two per
bucket) supplies the missing neighbours from the adjacent buckets. The result equals
the unbucketed window exactly, with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _beside(step: int, fields: list[str], window) -> Column:
    """The row ``step`` rows on, as a struct of ``fields``; NULL if there is none.

    Each field is looked up by itself, so that no row is shuffled or sorted with a copy of it.
    """
    there = F.lead(F.lit(True), step).over(window)
    return F.when(there, F.struct(*(F.lead(c, step).over(window).alias(c) for c in fields)))


def with_neighbours(
    df: DataFrame,
    keys: list[str],
    bucket: str,
    order: list[str],
    carry: list[str],
    fields: list[str] | None = None,
) -> DataFrame:
    """Adds struct columns ``prev`` and ``next``: the neighbouring row within ``keys``
    under ``order`` (ascending, NULLs first), holding the ``order`` and ``carry`` fields,
    or only ``fields`` if given.

    Rows equal in ``keys`` and ``order`` are copies, of which one is kept: the sort that finds
    the neighbours also brings copies together, so they need no shuffle of their own before.
    ``bucket`` is a column that never decreases along ``order`` (e.g. the date of the leading
    timestamp).
    """
    fields = fields or list(dict.fromkeys(order + carry))
    inner = Window.partitionBy(*keys, bucket).orderBy(*order)
    # Copies share a rank, which is the number of the first of them.
    df = df.withColumn("_first", F.row_number().over(inner) == F.rank().over(inner)).where("_first").drop("_first")
    rows = df.withColumns({"next": _beside(1, fields, inner), "prev": _beside(-1, fields, inner)})
    at_edge = F.col("next").isNull() | F.col("prev").isNull()
    # A bucket's first row has no ``prev`` and its last one does, so ``order`` isn't needed again.
    edges = rows.where(at_edge).withColumn("_last", F.col("prev").isNotNull())
    across = Window.partitionBy(*keys).orderBy(bucket, "_last")
    edges = edges.withColumns(
        {"_next": _beside(1, fields, across), "_prev": _beside(-1, fields, across)}
    ).withColumns({"next": F.coalesce("next", "_next"), "prev": F.coalesce("prev", "_prev")})
    return rows.where(~at_edge).unionByName(edges.drop("_last", "_next", "_prev"))
