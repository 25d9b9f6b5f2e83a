"""Row-count audits and validation of raw taps.

Audits are computed in as few passes as possible: the raw table is grouped once on all
twelve columns, giving each distinct tap with its number of copies, and every layer
count is derived from that one aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregate.functions.schema import TAP_COLUMNS
from faregate.functions.taps import (
    BUS,
    KNOWN_TYPES,
    METRO_ENTRY,
    METRO_EXIT,
    is_digits,
    tap_time,
    within_service_hours,
)
from faregate.operators.cleaning import (
    CLEAN_TAPS_CTE,
    METRO_CTE,
    SERVICE_HOURS_SQL,
    TAP_COLUMNS_SQL,
    TAP_TIME_SQL,
    TIMED_CLEAN_CTE,
    clean_taps,
    metro_taps,
    select_days,
)


def copies(raw: DataFrame, days: Iterable | None = None) -> DataFrame:
    """Distinct taps with ``n_copies``, the number of raw rows equal to each."""
    return select_days(raw.select(*TAP_COLUMNS), days).groupBy(*TAP_COLUMNS).agg(F.count("*").alias("n_copies"))


def dedup_audit(raw: DataFrame, days: Iterable | None = None) -> DataFrame:
    """One row: raw rows, distinct rows and rows removed by deduplication."""
    return (
        copies(raw, days)
        .agg(F.sum("n_copies").alias("n_raw"), F.count("*").alias("n_clean"))
        .select(
            F.coalesce("n_raw", F.lit(0)).cast("bigint").alias("n_raw"),
            F.col("n_clean").cast("bigint"),
            (F.coalesce("n_raw", F.lit(0)) - F.col("n_clean")).cast("bigint").alias("n_removed"),
        )
    )


def _layer_flags(clean: DataFrame) -> DataFrame:
    metro = (
        F.col("deal_type").isNotNull()
        & (F.col("deal_type") != BUS)
        & F.coalesce(within_service_hours(tap_time("deal_date"), "day"), F.lit(False))
    )
    return clean.select(
        "day",
        "card_no",
        *([F.col("n_copies")] if "n_copies" in clean.columns else []),
        F.coalesce(F.col("deal_type") == BUS, F.lit(False)).alias("is_bus"),
        metro.alias("is_metro"),
        (metro & (F.col("deal_type") == METRO_ENTRY)).alias("is_entry"),
        (metro & (F.col("deal_type") == METRO_EXIT)).alias("is_exit"),
    )


def layer_reconciliation_by_day(raw: DataFrame) -> DataFrame:
    """Per day: raw, clean, bus, metro, entry, exit and wide (card-day) row counts.

    One aggregation over all columns (deduplication with copy counts), one on
    (day, card_no) and one per day; no layer is materialised.
    """
    flags = _layer_flags(copies(raw))
    per_card = flags.groupBy("day", "card_no").agg(
        F.sum("n_copies").alias("n_raw"),
        F.count("*").alias("n_clean"),
        F.count_if("is_bus").alias("n_bus"),
        F.count_if("is_metro").alias("n_metro"),
        F.count_if("is_entry").alias("n_entry"),
        F.count_if("is_exit").alias("n_exit"),
    )
    return per_card.groupBy("day").agg(
        *(F.sum(c).cast("bigint").alias(c) for c in ["n_raw", "n_clean", "n_bus", "n_metro", "n_entry", "n_exit"]),
        F.count_if(F.col("n_metro") > 0).cast("bigint").alias("n_wide"),
    )


def layer_counts(raw: DataFrame) -> DataFrame:
    """Rows of the metro, entry, exit and per-card wide layers over all days.

    Built on the metro taps alone, so the type and service-hour tests run below the
    deduplication and bus taps never reach the shuffle; one row per (day, card) then
    gives all four counts.
    """
    metro = metro_taps(clean_taps(raw))
    per_card = metro.groupBy("day", "card_no").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("deal_type") == METRO_ENTRY).alias("n_entry"),
        F.count_if(F.col("deal_type") == METRO_EXIT).alias("n_exit"),
    )
    totals = per_card.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_metro"),
        F.coalesce(F.sum("n_entry"), F.lit(0)).cast("bigint").alias("n_entry"),
        F.coalesce(F.sum("n_exit"), F.lit(0)).cast("bigint").alias("n_exit"),
        F.count("*").alias("n_wide"),
    )
    return totals.select(
        F.inline(
            F.array(
                *(
                    F.struct(F.lit(name).alias("table_name"), F.col(c).alias("n_rows"))
                    for name, c in [
                        ("metro_taps", "n_metro"),
                        ("entry_taps", "n_entry"),
                        ("exit_taps", "n_exit"),
                        ("card_day_wide", "n_wide"),
                    ]
                )
            )
        )
    )


def distinct_tap_types(raw: DataFrame, days: Iterable | None = None) -> DataFrame:
    """One row: the distinct non-NULL tap types sorted by code point. ``collect_set``
    is bounded by the number of types and merges partially on every map task."""
    return select_days(raw, days).agg(F.sort_array(F.collect_set("deal_type")).alias("deal_types"))


# Validation rules, in the alphabetical order used for reason lists.
BLOCKING_RULES = ["bad_amount", "bad_time", "bad_type", "no_card", "overcharge"]
ALL_RULES = BLOCKING_RULES + ["no_station"]


def digits_greater(a: Column, b: Column) -> Column:
    """For digit strings, ``a > b`` as integers of any length (no overflow)."""
    na = F.regexp_replace(a, "^0+(?=.)", "")
    nb = F.regexp_replace(b, "^0+(?=.)", "")
    return (F.length(na) > F.length(nb)) | ((F.length(na) == F.length(nb)) & (na > nb))


def rule_checks() -> dict[str, Column]:
    """Each rule as a boolean column that is true when a tap breaks it (never NULL)."""
    value_ok, money_ok = is_digits("deal_value"), is_digits("deal_money")
    return {
        "bad_amount": ~(value_ok & money_ok),
        "bad_time": tap_time("deal_date").isNull(),
        "bad_type": ~F.coalesce(F.col("deal_type").isin(*KNOWN_TYPES), F.lit(False)),
        "no_card": F.coalesce(F.col("card_no").rlike(r"^\s*$"), F.lit(True)),
        "overcharge": value_ok & money_ok & digits_greater(F.col("deal_money"), F.col("deal_value")),
        "no_station": F.coalesce(F.col("deal_type").isin(METRO_ENTRY, METRO_EXIT), F.lit(False))
        & F.col("station").isNull(),
    }


def validate_raw_taps(raw: DataFrame) -> DataFrame:
    """Per (day, rule): raw rows (repeats included) breaking the rule; zero counts omitted."""
    checks = rule_checks()
    per_day = raw.groupBy("day").agg(*(F.count_if(checks[r]).alias(r) for r in ALL_RULES))
    long = per_day.select(
        "day",
        F.inline(F.array(*(F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("n_rows")) for r in ALL_RULES))),
    )
    return long.where(F.col("n_rows") > 0)


def with_reasons(clean: DataFrame) -> DataFrame:
    """Adds ``reasons``: the sorted names of the blocking rules a tap breaks."""
    checks = rule_checks()
    reasons = F.filter(F.array(*(F.when(checks[r], F.lit(r)) for r in BLOCKING_RULES)), lambda x: x.isNotNull())
    return clean.withColumn("reasons", reasons)


def with_usable(clean: DataFrame) -> DataFrame:
    """Adds ``usable``: whether a tap breaks no blocking rule."""
    checks = rule_checks()
    return clean.withColumn("usable", ~reduce(or_, (checks[r] for r in BLOCKING_RULES)))


def quarantine_split(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable clean taps, quarantined taps with reasons). A missing station alone never
    quarantines a tap.

    Taps that are kept for both parts can bring the column of ``with_usable``: the rules are
    then tried once, and again only on quarantined taps, to name the broken ones.
    """
    tried = clean if "usable" in clean.columns else with_usable(clean)
    return tried.where("usable").drop("usable"), with_reasons(tried.where("not usable").drop("usable"))


def late_settlement_report(clean: DataFrame) -> DataFrame:
    """Per settlement day: taps made that day, the day before, earlier, or later, and the
    largest lag in days from tap date to settlement day."""
    lag = F.datediff(F.col("day"), F.to_date(tap_time("deal_date")))
    return clean.groupBy("day").agg(
        F.count("*").alias("n_taps"),
        F.count_if(lag.isNull()).alias("n_bad_time"),
        F.count_if(lag == 0).alias("n_same_day"),
        F.count_if(lag == 1).alias("n_prev_day"),
        F.count_if(lag > 1).alias("n_older"),
        F.count_if(lag < 0).alias("n_after"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def tap_type_daily_profile(clean: DataFrame) -> DataFrame:
    """Per (day, deal_type): taps, distinct cards and malformed tap times."""
    return clean.groupBy("day", "deal_type").agg(
        F.count("*").alias("n_taps"),
        F.count_distinct("card_no").alias("n_cards"),
        F.count_if(tap_time("deal_date").isNull()).alias("n_bad_time"),
    )


# Reference SQL (DuckDB) over the stored table ``fare_taps``.
DEDUP_AUDIT_SQL = (
    "SELECT n_raw, n_clean, n_raw - n_clean AS n_removed FROM (SELECT (SELECT count(*) FROM fare_taps) AS n_raw, "
    "(SELECT count(*) FROM (SELECT DISTINCT * FROM fare_taps)) AS n_clean)"
)
_METRO_FLAG_SQL = f"(deal_type IS NOT NULL AND deal_type <> '{BUS}' AND coalesce({SERVICE_HOURS_SQL}, false))"
LAYER_RECONCILIATION_BY_DAY_SQL = (
    f"WITH {CLEAN_TAPS_CTE}, {TIMED_CLEAN_CTE}, "
    "raw AS (SELECT day, count(*) AS n_raw FROM fare_taps GROUP BY day), "
    f"f AS (SELECT day, card_no, coalesce(deal_type = '{BUS}', false) AS is_bus, {_METRO_FLAG_SQL} AS is_metro, "
    "deal_type FROM timed) "
    "SELECT f.day, any_value(raw.n_raw) AS n_raw, count(*) AS n_clean, count(*) FILTER (WHERE is_bus) AS n_bus, "
    f"count(*) FILTER (WHERE is_metro) AS n_metro, count(*) FILTER (WHERE is_metro AND deal_type = '{METRO_ENTRY}') AS n_entry, "
    f"count(*) FILTER (WHERE is_metro AND deal_type = '{METRO_EXIT}') AS n_exit, "
    "count(DISTINCT CASE WHEN is_metro THEN coalesce(card_no, chr(0) || 'null') END) AS n_wide "
    "FROM f JOIN raw ON f.day = raw.day GROUP BY f.day"
)
LAYER_COUNTS_SQL = (
    f"WITH {METRO_CTE} SELECT 'metro_taps' AS table_name, count(*) AS n_rows FROM metro "
    f"UNION ALL SELECT 'entry_taps', count(*) FROM metro WHERE deal_type = '{METRO_ENTRY}' "
    f"UNION ALL SELECT 'exit_taps', count(*) FROM metro WHERE deal_type = '{METRO_EXIT}' "
    "UNION ALL SELECT 'card_day_wide', count(*) FROM (SELECT DISTINCT day, card_no FROM metro)"
)
DISTINCT_TAP_TYPES_SQL = (
    "SELECT coalesce(list(deal_type ORDER BY deal_type), []) AS deal_types "
    "FROM (SELECT DISTINCT deal_type FROM fare_taps WHERE deal_type IS NOT NULL)"
)
_DIGITS = "coalesce(regexp_full_match({c}, '[0-9]+'), false)"
_STRIP0 = "regexp_replace({c}, '^0+', '')"
_RULES_SQL = {
    "bad_amount": f"NOT ({_DIGITS.format(c='deal_value')} AND {_DIGITS.format(c='deal_money')})",
    "bad_time": f"({TAP_TIME_SQL}) IS NULL",
    "bad_type": f"NOT coalesce(deal_type IN ('{METRO_ENTRY}', '{METRO_EXIT}', '{BUS}'), false)",
    "no_card": r"coalesce(regexp_full_match(card_no, '\s*'), true)",
    "overcharge": (
        f"({_DIGITS.format(c='deal_value')} AND {_DIGITS.format(c='deal_money')} AND "
        f"(length({_STRIP0.format(c='deal_money')}) > length({_STRIP0.format(c='deal_value')}) OR "
        f"(length({_STRIP0.format(c='deal_money')}) = length({_STRIP0.format(c='deal_value')}) AND "
        f"{_STRIP0.format(c='deal_money')} > {_STRIP0.format(c='deal_value')})))"
    ),
    "no_station": f"(coalesce(deal_type IN ('{METRO_ENTRY}', '{METRO_EXIT}'), false) AND station IS NULL)",
}
VALIDATE_RAW_TAPS_SQL = " UNION ALL ".join(
    f"SELECT day, '{r}' AS rule, count(*) AS n_rows FROM fare_taps WHERE {cond} GROUP BY day"
    for r, cond in _RULES_SQL.items()
)
QUARANTINE_BAD_TAPS_SQL = (
    f"WITH {CLEAN_TAPS_CTE}, r AS (SELECT *, list_filter([{', '.join(f'CASE WHEN {_RULES_SQL[r]} THEN {chr(39)}{r}{chr(39)} END' for r in BLOCKING_RULES)}], lambda x: x IS NOT NULL) AS reasons FROM clean) "
    f"SELECT {TAP_COLUMNS_SQL}, reasons FROM r WHERE len(reasons) > 0"
)
LATE_SETTLEMENT_REPORT_SQL = (
    f"WITH {CLEAN_TAPS_CTE}, {TIMED_CLEAN_CTE}, l AS (SELECT day, date_diff('day', CAST(tap_time AS DATE), day) AS lag "
    "FROM timed) SELECT day, count(*) AS n_taps, count(*) FILTER (WHERE lag IS NULL) AS n_bad_time, count(*) FILTER (WHERE lag = 0) AS n_same_day, "
    "count(*) FILTER (WHERE lag = 1) AS n_prev_day, count(*) FILTER (WHERE lag > 1) AS n_older, count(*) FILTER (WHERE lag < 0) AS n_after, "
    "CAST(max(lag) AS INTEGER) AS max_lag_days FROM l GROUP BY day"
)
TAP_TYPE_DAILY_PROFILE_SQL = (
    f"WITH {CLEAN_TAPS_CTE}, {TIMED_CLEAN_CTE} SELECT day, deal_type, count(*) AS n_taps, "
    "count(DISTINCT card_no) AS n_cards, count(*) FILTER (WHERE tap_time IS NULL) AS n_bad_time FROM timed GROUP BY day, deal_type"
)
