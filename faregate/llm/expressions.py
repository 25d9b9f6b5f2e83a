"""Word and shingle expressions of SQL functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = (1 << 63) - 1


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words(text: Column) -> Column:
    """Lower-case words of letters and digits; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def runs(found: Column, size: int) -> Column:
    """Non-negative hashes of every run of ``size`` words, in order; fewer words make one run."""
    # Single elements are read in constant time; a slice would copy the whole array each time.
    every = F.transform(
        F.sequence(F.lit(0), F.size(found) - size),
        lambda i: F.xxhash64(*(F.get(found, i + k) for k in range(size))).bitwiseAND(POSITIVE),
    )
    whole = F.array(F.xxhash64(found).bitwiseAND(POSITIVE))
    none = F.array().cast("array<bigint>")
    return F.when(F.size(found) >= size, every).when(F.size(found) > 0, whole).otherwise(none)
