"""Repair of quarantined taps whose time or amounts are only written in another way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregate.functions.schema import TAP_COLUMNS
from faregate.functions.taps import tap_time
from faregate.operators.audit import with_reasons

# Year, month and day joined by - or /, a space or T, the time, and perhaps a fraction.
LOOSE_TIME = r"^(\d{4})([-/])(\d{1,2})\2(\d{1,2})[ T](\d{2}:\d{2}:\d{2})(?:\.\d+)?\z"
# Digits between any white space, perhaps with a fraction of zeros.
LOOSE_AMOUNT = r"(?U)^\s*([0-9]+)(?:\.0+)?\s*\z"


def repaired_time(text: str) -> Column:
    """The time as ``yyyy-MM-dd HH:mm:ss`` where it is a real one; the text as it is otherwise."""
    part = lambda i: F.regexp_extract(text, LOOSE_TIME, i)
    found = F.concat(part(1), F.lit("-"), F.lpad(part(3), 2, "0"), F.lit("-"), F.lpad(part(4), 2, "0"), F.lit(" "), part(5))
    return F.when(tap_time(found).isNotNull(), found).otherwise(F.col(text))


def repaired_amount(text: str) -> Column:
    """The amount's digits alone where nothing else matters; the text as it is otherwise."""
    found = F.regexp_extract(text, LOOSE_AMOUNT, 1)
    return F.when(found != "", found).otherwise(F.col(text))


def repair_taps(quarantined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(taps fit for the clean table, taps beyond repair) from quarantined taps.

    The first have their columns after the repair and ``repaired``, the names of those that
    changed. The others stay as they were.
    """
    # In alphabetical order, and so are the names in ``repaired``.
    new = {"deal_date": repaired_time("deal_date"), "deal_money": repaired_amount("deal_money"), "deal_value": repaired_amount("deal_value")}
    changed = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(value), F.lit(c)) for c, value in new.items())))
    before = F.struct(*quarantined.columns)
    tried = with_reasons(quarantined.select(before.alias("_before"), changed.alias("repaired"), *(new.get(c, F.col(c)).alias(c) for c in TAP_COLUMNS)))
    return tried.where(F.size("reasons") == 0).select(*TAP_COLUMNS, "repaired"), tried.where(F.size("reasons") > 0).select("_before.*")


def taps_to_add(repaired: DataFrame, clean: DataFrame) -> DataFrame:
    """Repaired taps that the clean taps lack, equal ones once.

    Only clean taps that share a repaired tap's hash are compared in full. While the hashes are
    few, Spark sends them to the clean taps, which then stay where they are.
    """
    alike = F.xxhash64(*TAP_COLUMNS).alias("_hash")
    perhaps = clean.select("*", alike).join(repaired.select(alike), "_hash", "left_semi")
    return repaired.subtract(perhaps.select(*repaired.columns))
