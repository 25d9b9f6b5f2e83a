"""Daily revenue, ridership and card-registration summaries.

Joins with card registrations happen after taps are reduced to one row per card and
day, so the join never carries raw taps and a very active card costs one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.functions.taps import BUS, METRO_ENTRY, METRO_EXIT, amount
from faregate.operators.cleaning import AMOUNT_SQL, CLEAN_TAPS_CTE, METRO_CTE


def daily_revenue_summary(clean: DataFrame) -> DataFrame:
    """Per (day, mode) over charged taps (metro exits and bus taps, any tap time): taps,
    transfers, fare, charge and discount totals."""
    mode = F.when(F.col("deal_type") == METRO_EXIT, "metro").when(F.col("deal_type") == BUS, "bus")
    fare, paid = amount("deal_value"), amount("deal_money")
    return (
        clean.where(F.col("deal_type").isin(METRO_EXIT, BUS))
        .withColumn("mode", mode)
        .groupBy("day", "mode")
        .agg(
            F.count("*").alias("n_taps"),
            F.count_if(F.col("conn_mark") == "1").alias("n_transfer"),
            F.sum(fare).alias("fare_sum"),
            F.sum(paid).alias("paid_sum"),
            F.sum(fare - paid).alias("discount_sum"),
        )
    )


def line_daily_ridership(metro: DataFrame) -> DataFrame:
    """Per (day, line) over metro entries and exits: entries, exits, distinct riders,
    transfers on exit and the exits' list fare."""
    is_exit = F.col("deal_type") == METRO_EXIT
    return (
        metro.where(F.col("deal_type").isin(METRO_ENTRY, METRO_EXIT))
        .groupBy("day", "company_name")
        .agg(
            F.count_if(F.col("deal_type") == METRO_ENTRY).alias("n_entries"),
            F.count_if(is_exit).alias("n_exits"),
            F.count_distinct("card_no").alias("n_cards"),
            F.count_if(is_exit & (F.col("conn_mark") == "1")).alias("n_transfer"),
            F.sum(F.when(is_exit, amount("deal_value"))).alias("fare_sum"),
        )
    )


def bus_route_ridership(clean: DataFrame) -> DataFrame:
    """Per (day, bus company, route) over bus taps: taps, riders, fare and charge."""
    return (
        clean.where(F.col("deal_type") == BUS)
        .groupBy("day", "company_name", "station")
        .agg(
            F.count("*").alias("n_taps"),
            F.count_distinct("card_no").alias("n_cards"),
            F.sum(amount("deal_value")).alias("fare_sum"),
            F.sum(amount("deal_money")).alias("paid_sum"),
        )
    )


def multi_mode_cards(clean: DataFrame) -> DataFrame:
    """Per day: cards that rode only metro, only bus, or both."""
    per_card = (
        clean.where(F.col("card_no").isNotNull())
        .groupBy("day", "card_no")
        .agg(
            F.bool_or(F.col("deal_type").isin(METRO_ENTRY, METRO_EXIT)).alias("metro"),
            F.bool_or(F.col("deal_type") == BUS).alias("bus"),
        )
        .where(F.col("metro") | F.col("bus"))
    )
    return per_card.groupBy("day").agg(
        F.count_if(F.col("metro") & ~F.col("bus")).alias("n_metro_only"),
        F.count_if(F.col("bus") & ~F.col("metro")).alias("n_bus_only"),
        F.count_if(F.col("metro") & F.col("bus")).alias("n_both"),
    )


ACCOUNT_COLUMNS = ["account_id", "card_no", "card_kind", "issued_on", "registered_at", "status"]


def current_card_accounts(accounts: DataFrame) -> DataFrame:
    """Each card's current registration: latest ``registered_at``, larger ``account_id``
    on a tie. ``max`` over a struct led by the ordering keys is an ordinary partial
    aggregate, so a card registered many times never gathers in one task."""
    latest = F.max(F.struct("registered_at", "account_id", "card_kind", "issued_on", "status")).alias("r")
    return accounts.groupBy("card_no").agg(latest).select(
        "r.account_id", "card_no", "r.card_kind", "r.issued_on", "r.registered_at", "r.status"
    )


def upsert_card_accounts(current: DataFrame, registrations: DataFrame) -> DataFrame:
    """Merge new registrations into a current-state table: each card keeps whichever
    registration is latest among its current row and its new ones. Picking the latest
    is associative, so merging in batches equals computing from all registrations."""
    return current_card_accounts(current.select(*ACCOUNT_COLUMNS).unionByName(registrations.select(*ACCOUNT_COLUMNS)))


def spend_by_card_kind(clean: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per (day, card kind) over charged taps with a card: riders, taps, fare and charge.

    Taps are first reduced to (day, card_no) totals; only then are they joined to the
    current registrations, one row per card.
    """
    per_card = (
        clean.where(F.col("deal_type").isin(METRO_EXIT, BUS) & F.col("card_no").isNotNull())
        .groupBy("day", "card_no")
        .agg(
            F.count("*").alias("n_taps"),
            F.sum(amount("deal_value")).alias("fare_sum"),
            F.sum(amount("deal_money")).alias("paid_sum"),
        )
    )
    kinds = current_card_accounts(accounts).select("card_no", "card_kind")
    return (
        per_card.join(kinds, "card_no", "left")
        .groupBy("day", "card_kind")
        .agg(
            F.count("*").alias("n_cards"),
            F.sum("n_taps").cast("bigint").alias("n_taps"),
            F.sum("fare_sum").alias("fare_sum"),
            F.sum("paid_sum").alias("paid_sum"),
        )
    )


# Reference SQL (DuckDB) over the stored tables.
_FARE = AMOUNT_SQL.format(c="deal_value")
_PAID = AMOUNT_SQL.format(c="deal_money")
DAILY_REVENUE_SUMMARY_SQL = (
    f"WITH {CLEAN_TAPS_CTE} SELECT day, CASE WHEN deal_type = '{METRO_EXIT}' THEN 'metro' ELSE 'bus' END AS mode, "
    "count(*) AS n_taps, count(*) FILTER (WHERE conn_mark = '1') AS n_transfer, "
    f"sum({_FARE}) AS fare_sum, sum({_PAID}) AS paid_sum, sum({_FARE} - {_PAID}) AS discount_sum "
    f"FROM clean WHERE deal_type IN ('{METRO_EXIT}', '{BUS}') GROUP BY ALL"
)
LINE_DAILY_RIDERSHIP_SQL = (
    f"WITH {METRO_CTE} SELECT day, company_name, count(*) FILTER (WHERE deal_type = '{METRO_ENTRY}') AS n_entries, "
    f"count(*) FILTER (WHERE deal_type = '{METRO_EXIT}') AS n_exits, count(DISTINCT card_no) AS n_cards, "
    f"count(*) FILTER (WHERE deal_type = '{METRO_EXIT}' AND conn_mark = '1') AS n_transfer, "
    f"sum(CASE WHEN deal_type = '{METRO_EXIT}' THEN {_FARE} END) AS fare_sum "
    f"FROM metro WHERE deal_type IN ('{METRO_ENTRY}', '{METRO_EXIT}') GROUP BY day, company_name"
)
BUS_ROUTE_RIDERSHIP_SQL = (
    f"WITH {CLEAN_TAPS_CTE} SELECT day, company_name, station, count(*) AS n_taps, count(DISTINCT card_no) AS n_cards, "
    f"sum({_FARE}) AS fare_sum, sum({_PAID}) AS paid_sum FROM clean WHERE deal_type = '{BUS}' "
    "GROUP BY day, company_name, station"
)
MULTI_MODE_CARDS_SQL = (
    f"WITH {CLEAN_TAPS_CTE}, c AS (SELECT day, card_no, bool_or(deal_type IN ('{METRO_ENTRY}', '{METRO_EXIT}')) AS m, "
    f"bool_or(deal_type = '{BUS}') AS b FROM clean WHERE card_no IS NOT NULL GROUP BY day, card_no) "
    "SELECT day, count(*) FILTER (WHERE m AND NOT b) AS n_metro_only, count(*) FILTER (WHERE b AND NOT m) AS n_bus_only, "
    "count(*) FILTER (WHERE m AND b) AS n_both FROM c WHERE m OR b GROUP BY day"
)
CURRENT_CARD_ACCOUNTS_SQL = (
    "SELECT account_id, card_no, card_kind, issued_on, registered_at, status FROM (SELECT *, row_number() OVER "
    "(PARTITION BY card_no ORDER BY registered_at DESC, account_id DESC) AS rn FROM card_accounts) WHERE rn = 1"
)
SPEND_BY_CARD_KIND_SQL = (
    f"WITH {CLEAN_TAPS_CTE}, cur AS ({CURRENT_CARD_ACCOUNTS_SQL}) SELECT day, cur.card_kind, "
    f"count(DISTINCT clean.card_no) AS n_cards, count(*) AS n_taps, sum({_FARE}) AS fare_sum, sum({_PAID}) AS paid_sum "
    "FROM clean LEFT JOIN cur ON clean.card_no = cur.card_no "
    f"WHERE deal_type IN ('{METRO_EXIT}', '{BUS}') AND clean.card_no IS NOT NULL GROUP BY day, cur.card_kind"
)


def station_transfer_share(metro: DataFrame) -> DataFrame:
    """Per (day, station) over metro exits: exits, exits flagged as transfers
    (conn_mark exactly '1') and their share, to locate interchange load."""
    return (
        metro.where(F.col("deal_type") == METRO_EXIT)
        .groupBy("day", "station")
        .agg(F.count("*").alias("n_exits"), F.count_if(F.col("conn_mark") == "1").alias("n_transfer"))
        .withColumn("transfer_share", F.col("n_transfer") / F.col("n_exits"))
    )


STATION_TRANSFER_SHARE_SQL = (
    f"WITH {METRO_CTE} SELECT day, station, count(*) AS n_exits, count(*) FILTER (WHERE conn_mark = '1') AS n_transfer, "
    f"count(*) FILTER (WHERE conn_mark = '1') / count(*) AS transfer_share FROM metro WHERE deal_type = '{METRO_EXIT}' "
    "GROUP BY day, station"
)
