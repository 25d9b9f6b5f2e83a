"""Report layers: per-card daily history, station rankings, spend rankings and top-k.

Collected arrays hold a group's non-NULL values in a fixed order: by ``deal_date``, then
``equ_no``, then the remaining tap columns in table order, NULLs first. Rows of a group
are gathered once as structs, sorted, and each array is projected from that one list,
so all arrays of a row share one ordering and NULLs are dropped per field.

Leaderboards that need only counts or sums never build arrays. Where only the top k
rows need arrays, their keys are found first on counts and the arrays are collected for
those keys alone.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregate.functions.schema import CARD_SPEND_SCHEMA, RANKING_ARRAY_FIELDS, TAP_FIELDS, WIDE_ARRAY_FIELDS
from faregate.functions.taps import METRO_ENTRY, METRO_EXIT, amount
from faregate.operators.cleaning import AMOUNT_SQL, METRO_CTE, entry_taps, exit_taps, select_days

# Sort order of collected rows: tap time text, device, then the other columns in table order.
ARRAY_ORDER = ["deal_date", "equ_no"] + [c for c in TAP_FIELDS if c not in ("deal_date", "equ_no")]


def _order_fields(keys: Iterable[str], fields: Iterable[str]) -> list[str]:
    """Sort fields of the collected structs, cut after the last output field.

    Fields after the last collected one cannot change any output array, so they are
    not carried through the shuffle.
    """
    keys, fields = set(keys), list(fields)
    order = [c for c in ARRAY_ORDER if c not in keys]
    last = max(order.index(f) for f in fields)
    return order[: last + 1]


def collect_ordered(keys: list[str], fields: list[str], extra: list[Column] | None = None):
    """Aggregate expressions for ``groupBy(keys)``: count plus one sorted row list."""
    order = _order_fields(keys, fields)
    rows = F.sort_array(F.collect_list(F.struct(*order))).alias("_rows")
    return [rows, F.count(F.lit(1)).alias("count")] + (extra or [])


def project_arrays(fields: list[str]) -> list[Column]:
    """One array per field from the sorted row list, NULL values removed."""
    return [F.array_compact(F.transform("_rows", _getter(f))).alias(f"{f}_arr") for f in fields]


def _getter(field: str):
    return lambda r: r[field]


def card_day_wide(metro: DataFrame, days: Iterable | None = None) -> DataFrame:
    """One row per (day, card_no) of metro taps: eight ordered arrays and the tap count.

    A NULL card_no forms its own group. Arrays of one row may differ in length because
    each drops its own NULLs; they must not be zipped.
    """
    keys = ["day", "card_no"]
    g = select_days(metro, days).groupBy(*keys).agg(*collect_ordered(keys, WIDE_ARRAY_FIELDS))
    return g.select("card_no", *project_arrays(WIDE_ARRAY_FIELDS), "count", "day")


def station_ranking(taps: DataFrame, days: Iterable | None = None) -> DataFrame:
    """One row per (day, station) over entry or exit taps: ordered arrays of tap times,
    cards, lines and devices, and the tap count. NULL station is a group of its own;
    names are taken exactly as given."""
    keys = ["day", "station"]
    g = select_days(taps, days).groupBy(*keys).agg(*collect_ordered(keys, RANKING_ARRAY_FIELDS))
    return g.select("station", *project_arrays(RANKING_ARRAY_FIELDS), "count", "day")


def station_entry_ranking(metro: DataFrame, days: Iterable | None = None) -> DataFrame:
    return station_ranking(entry_taps(metro), days)


def station_exit_ranking(metro: DataFrame, days: Iterable | None = None) -> DataFrame:
    return station_ranking(exit_taps(metro), days)


def station_counts(taps: DataFrame, days: Iterable | None = None) -> DataFrame:
    """Count-only ranking: (day, station, count). Partial aggregation makes a hot
    station cost one row per map task in the shuffle."""
    return select_days(taps, days).groupBy("day", "station").agg(F.count(F.lit(1)).alias("count"))


def _null_card_sum(c: Column) -> Column:
    """A NULL card cannot be matched to totals, so its sums are NULL."""
    return F.when(F.col("card_no").isNotNull(), c)


def card_spend_ranking(metro: DataFrame, days: Iterable | None = None, scope: str = "day") -> DataFrame:
    """Per (day, card_no): the wide row without deal_type_arr, its amount arrays
    replaced by totals of the amounts (text read as decimal numbers).

    ``scope="day"`` sums that day's taps. ``scope="all_days"`` gives every card-day row
    the card's totals over all days of ``metro``, whatever ``days`` selects; on one-day
    data both agree. A day's totals come from the same aggregation as the arrays. Those of
    all days are summed on narrow rows and joined by (day, card_no), as the arrays are
    already partitioned, so a card's arrays of several days never meet in one task.
    """
    keys = ["day", "card_no"]
    fields = ["deal_date", "company_name", "station", "conn_mark", "equ_no"]
    sums = [
        F.sum(amount("deal_value")).alias("deal_value_sum"),
        F.sum(amount("deal_money")).alias("deal_money_sum"),
    ]
    if scope == "day":
        g = select_days(metro, days).groupBy(*keys).agg(*collect_ordered(keys, fields, sums))
    elif scope == "all_days":
        # A card key that is never NULL: a join on card_no itself would filter NULL cards out of
        # one side's scan, and the taps would be read and deduplicated twice.
        keyed = metro.withColumn("_card", F.coalesce(F.concat(F.lit("="), "card_no"), F.lit("")))
        totals = keyed.groupBy("day", "_card").agg(*sums)
        per_card = Window.partitionBy("_card")
        totals = totals.select("day", "_card", *(F.sum(c).over(per_card).alias(c) for c in ("deal_value_sum", "deal_money_sum")))
        arrays = select_days(keyed, days).groupBy("day", "_card").agg(*collect_ordered(keys, fields))
        g = arrays.join(totals, ["day", "_card"]).withColumn("card_no", F.when(F.col("_card") != "", F.expr("substring(_card, 2)")))
    else:
        raise ValueError(f"unknown scope {scope!r}; use 'day' or 'all_days'")
    arrays = dict(zip(fields, project_arrays(fields)))
    return g.select(
        "card_no",
        arrays["deal_date"],
        _null_card_sum(F.col("deal_value_sum")).alias("deal_value_sum"),
        arrays["company_name"],
        arrays["station"],
        arrays["conn_mark"],
        _null_card_sum(F.col("deal_money_sum")).alias("deal_money_sum"),
        arrays["equ_no"],
        "count",
        "day",
    )


def sum_amounts(arr: Column) -> Column:
    """Sum of the amounts in an array of amount texts, as ``SUM`` would give it: non-numeric
    values are skipped, and an array without a numeric value sums to NULL (not 0). The
    fold starts at NULL and steps with ``coalesce(acc + x, acc, x)``."""
    return F.aggregate(
        F.transform(arr, lambda v: amount(v)),
        F.lit(None).cast("double"),
        lambda acc, x: F.coalesce(acc + x, acc, x),
    )


def card_spend_from_wide(wide: DataFrame) -> DataFrame:
    """``card_spend_ranking`` of each day, from the stored per-card daily histories."""
    totals = {f"{name}_sum": _null_card_sum(sum_amounts(F.col(f"{name}_arr"))) for name in ("deal_value", "deal_money")}
    return wide.withColumns(totals).select(*CARD_SPEND_SCHEMA.fieldNames())


def card_totals_from_wide(wide: DataFrame) -> DataFrame:
    """Per non-NULL card over all wide rows: (card_no, deal_value_sum, deal_money_sum),
    the totals of the amounts in its fare and charge arrays. Each row's arrays are summed
    in place, so only one small row per card-day reaches the shuffle."""
    return (
        wide.where(F.col("card_no").isNotNull())
        .groupBy("card_no")
        .agg(
            F.sum(sum_amounts(F.col("deal_value_arr"))).alias("deal_value_sum"),
            F.sum(sum_amounts(F.col("deal_money_arr"))).alias("deal_money_sum"),
        )
    )


def join_card_totals(wide: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach per-card totals to wide rows by card (left join; a NULL card matches none).
    Spark chooses the join algorithm; adaptive execution broadcasts a small side."""
    return wide.join(totals, "card_no", "left")


def order_by_metric(df: DataFrame, metric: str, key: str) -> DataFrame:
    """Rows ordered per day by ``metric`` descending, NULLs last, ties by ``key``."""
    return df.orderBy("day", F.desc_nulls_last(metric), F.asc_nulls_last(key))


def card_day_spend(metro: DataFrame, days: Iterable | None = None) -> DataFrame:
    """Count-only spend rows: (day, card_no, deal_value_sum, deal_money_sum, count)."""
    g = select_days(metro, days).groupBy("day", "card_no").agg(
        F.sum(amount("deal_value")).alias("deal_value_sum"),
        F.sum(amount("deal_money")).alias("deal_money_sum"),
        F.count(F.lit(1)).alias("count"),
    )
    return g.select(
        "day",
        "card_no",
        _null_card_sum(F.col("deal_value_sum")).alias("deal_value_sum"),
        _null_card_sum(F.col("deal_money_sum")).alias("deal_money_sum"),
        "count",
    )


def card_period_totals(metro: DataFrame) -> DataFrame:
    """Per non-NULL card: distinct days, taps and amount totals over the whole input."""
    return (
        metro.where(F.col("card_no").isNotNull())
        .groupBy("card_no")
        .agg(
            F.count_distinct("day").alias("n_days"),
            F.count(F.lit(1)).alias("count"),
            F.sum(amount("deal_value")).alias("deal_value_sum"),
            F.sum(amount("deal_money")).alias("deal_money_sum"),
        )
    )


def top_per_day(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """First ``n`` rows of each day under ``order`` with ``position`` 1..n.

    ``row_number() <= n`` is planned as a window group limit, which keeps only the
    top n of each day in every map task before the shuffle.
    """
    w = Window.partitionBy("day").orderBy(*order)
    return df.withColumn("position", F.row_number().over(w).cast("bigint")).where(F.col("position") <= n)


def top_stations(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stations with the most taps per day; ties by station, NULL last."""
    ranked = top_per_day(counts, n, [F.desc("count"), F.asc_nulls_last("station")])
    return ranked.select("day", "position", "station", "count")


def top_spenders(spend: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` cards with the highest list-fare total per day (not amount charged)."""
    ranked = top_per_day(spend, n, [F.desc_nulls_last("deal_value_sum"), F.asc_nulls_last("card_no")])
    return ranked.select("day", "position", "card_no", "deal_value_sum", "deal_money_sum", "count")


def most_active_cards(metro: DataFrame, n: int = 100, days: Iterable | None = None) -> DataFrame:
    """The ``n`` cards with the most metro taps per day, with their daily histories.

    Keys are ranked on counts alone; arrays are then built only for the chosen
    (day, card_no) pairs, found by a null-safe semi join whose right side is at most
    ``n`` rows per day.
    """
    metro = select_days(metro, days)
    counts = metro.groupBy("day", "card_no").agg(F.count(F.lit(1)).alias("count"))
    top = top_per_day(counts, n, [F.desc("count"), F.asc_nulls_last("card_no")]).select(
        F.col("day").alias("_day"), F.col("card_no").alias("_card"), "position"
    )
    chosen = metro.join(
        top.select("_day", "_card"),
        (metro["day"] == top["_day"]) & metro["card_no"].eqNullSafe(top["_card"]),
        "left_semi",
    )
    wide = card_day_wide(chosen)
    return wide.join(
        top, (wide["day"] == top["_day"]) & wide["card_no"].eqNullSafe(top["_card"]), "inner"
    ).drop("_day", "_card")


def dense_rank_stations(counts: DataFrame) -> DataFrame:
    """Per day, 1 plus the number of distinct larger counts: ties share a rank."""
    w = Window.partitionBy("day").orderBy(F.desc("count"))
    return counts.select("day", "station", "count", F.dense_rank().over(w).cast("bigint").alias("rank"))


def preview(df: DataFrame, n: int = 100) -> DataFrame:
    """Any ``n`` rows, for inspection."""
    return df.limit(n)


# Reference SQL (DuckDB) over the stored table ``fare_taps``.
def _list_sql(field: str, order: list[str]) -> str:
    by = ", ".join(f"{c} NULLS FIRST" for c in order)
    return f"coalesce(list({field} ORDER BY {by}) FILTER (WHERE {field} IS NOT NULL), [])"


def _arrays_sql(keys: list[str], fields: list[str]) -> str:
    order = _order_fields(keys, fields)
    return ", ".join(f"{_list_sql(f, order)} AS {f}_arr" for f in fields)


CARD_DAY_WIDE_SQL = (
    f"WITH {METRO_CTE} SELECT card_no, {_arrays_sql(['day', 'card_no'], WIDE_ARRAY_FIELDS)}, "
    "count(*) AS count, day FROM metro GROUP BY day, card_no"
)
STATION_ENTRY_RANKING_SQL = (
    f"WITH {METRO_CTE} SELECT station, {_arrays_sql(['day', 'station'], RANKING_ARRAY_FIELDS)}, "
    f"count(*) AS count, day FROM metro WHERE deal_type = '{METRO_ENTRY}' GROUP BY day, station"
)
STATION_EXIT_RANKING_SQL = STATION_ENTRY_RANKING_SQL.replace(f"'{METRO_ENTRY}'", f"'{METRO_EXIT}'")

_SPEND_FIELDS = ["deal_date", "company_name", "station", "conn_mark", "equ_no"]
_SPEND_ORDER = _order_fields(["day", "card_no"], _SPEND_FIELDS)


def _spend_select(value_sum: str, money_sum: str) -> str:
    a = {f: f"{_list_sql(f, _SPEND_ORDER)} AS {f}_arr" for f in _SPEND_FIELDS}
    return (
        f"card_no, {a['deal_date']}, CASE WHEN card_no IS NOT NULL THEN {value_sum} END AS deal_value_sum, "
        f"{a['company_name']}, {a['station']}, {a['conn_mark']}, "
        f"CASE WHEN card_no IS NOT NULL THEN {money_sum} END AS deal_money_sum, {a['equ_no']}, count(*) AS count, day"
    )


CARD_SPEND_RANKING_SQL = (
    f"WITH {METRO_CTE} SELECT "
    + _spend_select(
        f"sum({AMOUNT_SQL.format(c='deal_value')})", f"sum({AMOUNT_SQL.format(c='deal_money')})"
    )
    + " FROM metro GROUP BY day, card_no"
)
CARD_SPEND_RANKING_ALL_DAYS_SQL = (
    f"WITH {METRO_CTE}, totals AS (SELECT card_no, sum({AMOUNT_SQL.format(c='deal_value')}) AS v, "
    f"sum({AMOUNT_SQL.format(c='deal_money')}) AS m FROM metro GROUP BY card_no), "
    f"d AS ({CARD_SPEND_RANKING_SQL.removeprefix('WITH ' + METRO_CTE + ' ')}) "
    "SELECT d.card_no, d.deal_date_arr, CASE WHEN d.card_no IS NOT NULL THEN t.v END AS deal_value_sum, "
    "d.company_name_arr, d.station_arr, d.conn_mark_arr, "
    "CASE WHEN d.card_no IS NOT NULL THEN t.m END AS deal_money_sum, d.equ_no_arr, d.count, d.day "
    "FROM d LEFT JOIN totals t ON d.card_no = t.card_no"
)
CARD_PERIOD_TOTALS_SQL = (
    f"WITH {METRO_CTE} SELECT card_no, count(DISTINCT day) AS n_days, count(*) AS count, "
    f"sum({AMOUNT_SQL.format(c='deal_value')}) AS deal_value_sum, "
    f"sum({AMOUNT_SQL.format(c='deal_money')}) AS deal_money_sum FROM metro WHERE card_no IS NOT NULL GROUP BY card_no"
)
def _station_counts_sql(kind: str) -> str:
    return (
        f"WITH {METRO_CTE}, c AS (SELECT day, station, count(*) AS count FROM metro "
        f"WHERE deal_type = '{kind}' GROUP BY day, station) "
    )

TOP_ENTRY_STATIONS_SQL = (
    _station_counts_sql(METRO_ENTRY)
    + "SELECT day, position, station, count FROM (SELECT *, row_number() OVER (PARTITION BY day "
    "ORDER BY count DESC, station ASC NULLS LAST) AS position FROM c) WHERE position <= 10"
)
TOP_EXIT_STATIONS_SQL = TOP_ENTRY_STATIONS_SQL.replace(f"'{METRO_ENTRY}'", f"'{METRO_EXIT}'")
STATION_DENSE_RANK_SQL = (
    _station_counts_sql(METRO_ENTRY)
    + "SELECT day, station, count, dense_rank() OVER (PARTITION BY day ORDER BY count DESC) AS rank FROM c"
)
TOP_SPENDERS_SQL = (
    f"WITH {METRO_CTE}, s AS (SELECT day, card_no, "
    f"CASE WHEN card_no IS NOT NULL THEN sum({AMOUNT_SQL.format(c='deal_value')}) END AS deal_value_sum, "
    f"CASE WHEN card_no IS NOT NULL THEN sum({AMOUNT_SQL.format(c='deal_money')}) END AS deal_money_sum, "
    "count(*) AS count FROM metro GROUP BY day, card_no) "
    "SELECT day, position, card_no, deal_value_sum, deal_money_sum, count FROM (SELECT *, row_number() OVER "
    "(PARTITION BY day ORDER BY deal_value_sum DESC NULLS LAST, card_no ASC NULLS LAST) AS position FROM s) "
    "WHERE position <= 10"
)
MOST_ACTIVE_CARDS_SQL = (
    "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY count DESC, card_no ASC NULLS LAST) "
    f"AS position FROM ({CARD_DAY_WIDE_SQL})) WHERE position <= 100"
)
