"""Clean, metro, entry and exit tap layers.

Each layer is a pure ``DataFrame -> DataFrame`` function over tap rows that carry the
settlement ``day``. The day is a column, never a loop variable, so one plan serves a
single day or a backfill of many, and a multi-day run equals the union of daily runs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.functions.schema import TAP_COLUMNS
from faregate.functions.taps import (
    BUS,
    METRO_ENTRY,
    METRO_EXIT,
    SERVICE_CLOSES,
    SERVICE_OPENS,
    tap_time,
    within_service_hours,
)


def select_days(df: DataFrame, days: Iterable | None = None) -> DataFrame:
    """Keep rows of the given settlement days (all rows when ``days`` is None).

    The predicate is on the bare ``day`` column, so it prunes day partitions and is
    pushed into the Parquet scan. A ``None`` among the days selects rows with no day.
    """
    if days is None:
        return df
    days = list(days)
    named = [d for d in days if d is not None]
    cond = F.col("day").isin([F.lit(d) for d in named]) if named else F.lit(False)
    if len(named) < len(days):
        cond = cond | F.col("day").isNull()
    return df.where(cond)


def clean_taps(raw: DataFrame, days: Iterable | None = None) -> DataFrame:
    """Raw taps with exact repeats kept once: equal in every column, NULLs equal.

    The taps are spread first: where ``distinct`` began in the tasks that read them, each would
    hold nearly all taps of its piece of a file, which unpacks to many times its size.
    """
    return select_days(raw.select(*TAP_COLUMNS), days).repartition(*TAP_COLUMNS).distinct()


def clean_taps_in_order(raw: DataFrame) -> DataFrame:
    """``clean_taps`` in order of settlement day and tap time's text, from a single shuffle."""
    spread = raw.select(*TAP_COLUMNS).repartitionByRange("day", "deal_date", "card_no")
    return spread.distinct().sortWithinPartitions("day", "deal_date")


def clean_taps_by_card(raw: DataFrame) -> DataFrame:
    """``clean_taps`` with all taps of a card and day in one task, each task's in order of time.

    Tables of taps and per-card histories can be written from it without another shuffle.
    """
    spread = raw.select(*TAP_COLUMNS).repartitionByRange("day", "card_no")
    return spread.distinct().sortWithinPartitions("day", "deal_date")


def with_tap_time(df: DataFrame) -> DataFrame:
    return df.withColumn("tap_time", tap_time("deal_date"))


def exclude_bus(taps: DataFrame) -> DataFrame:
    """Drop bus taps and taps of unknown (NULL) type; other unknown types stay."""
    return taps.where(F.col("deal_type").isNotNull() & (F.col("deal_type") != BUS))


def filter_service_hours(taps: DataFrame, opens: str = SERVICE_OPENS, closes: str = SERVICE_CLOSES) -> DataFrame:
    """Keep taps made strictly between ``opens`` and ``closes`` on their settlement day."""
    return taps.where(within_service_hours(tap_time("deal_date"), "day", opens, closes))


def metro_taps(
    clean: DataFrame,
    days: Iterable | None = None,
    keep_bus: bool = False,
    opens: str = SERVICE_OPENS,
    closes: str = SERVICE_CLOSES,
) -> DataFrame:
    """Clean taps made strictly inside service hours on their own settlement day.

    By default bus taps and taps with a NULL type are dropped and unknown types kept.
    ``keep_bus=True`` skips the type test and keeps every type, bus and NULL included.
    The type test is on the bare column and reaches the scan as a pushed filter;
    Catalyst moves all of it below the deduplication.
    """
    taps = select_days(clean, days)
    if not keep_bus:
        taps = exclude_bus(taps)
    return filter_service_hours(taps, opens, closes)


def entry_taps(metro: DataFrame, days: Iterable | None = None) -> DataFrame:
    """Metro taps of type metro entry, all columns unchanged; NULL stations stay."""
    return select_days(metro, days).where(F.col("deal_type") == METRO_ENTRY)


def exit_taps(metro: DataFrame, days: Iterable | None = None) -> DataFrame:
    """Metro taps of type metro exit, all columns unchanged; NULL stations stay."""
    return select_days(metro, days).where(F.col("deal_type") == METRO_EXIT)


def metro_layers(raw: DataFrame, days: Iterable | None = None) -> DataFrame:
    """Shortcut: raw taps to metro taps (deduplicate, then filter)."""
    return metro_taps(clean_taps(raw, days))


# Reference SQL (DuckDB) over the stored table ``fare_taps``; the building blocks below
# are shared by the reference SQL of the reports.
TAP_TIME_SQL = (
    r"CASE WHEN regexp_full_match(deal_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') "
    r"THEN try_strptime(deal_date, '%Y-%m-%d %H:%M:%S') END"
)
AMOUNT_SQL = (
    r"TRY_CAST(NULLIF(regexp_extract({c}, '^\s*([+-]?(\d+(\.\d*)?|\.\d+))\s*$', 1), '') AS DOUBLE)"
)
TAP_COLUMNS_SQL = ", ".join(TAP_COLUMNS)
CLEAN_TAPS_CTE = "clean AS (SELECT DISTINCT * FROM fare_taps)"
TIMED_CLEAN_CTE = f"timed AS (SELECT *, {TAP_TIME_SQL} AS tap_time FROM clean)"
SERVICE_HOURS_SQL = (
    "tap_time > CAST(day AS TIMESTAMP) + INTERVAL '6 hours 14 minutes' "
    "AND tap_time < CAST(day AS TIMESTAMP) + INTERVAL '23 hours 59 minutes'"
)
METRO_CTE = (
    f"{CLEAN_TAPS_CTE}, {TIMED_CLEAN_CTE}, "
    f"metro AS (SELECT * FROM timed WHERE deal_type IS NOT NULL AND deal_type <> '{BUS}' AND {SERVICE_HOURS_SQL})"
)

CLEAN_TAPS_SQL = "SELECT DISTINCT * FROM fare_taps"
METRO_TAPS_SQL = f"WITH {METRO_CTE} SELECT {TAP_COLUMNS_SQL} FROM metro"
METRO_TAPS_WITH_BUS_SQL = (
    f"WITH {CLEAN_TAPS_CTE}, {TIMED_CLEAN_CTE} SELECT {TAP_COLUMNS_SQL} FROM timed WHERE {SERVICE_HOURS_SQL}"
)
ENTRY_TAPS_SQL = f"WITH {METRO_CTE} SELECT {TAP_COLUMNS_SQL} FROM metro WHERE deal_type = '{METRO_ENTRY}'"
EXIT_TAPS_SQL = f"WITH {METRO_CTE} SELECT {TAP_COLUMNS_SQL} FROM metro WHERE deal_type = '{METRO_EXIT}'"
