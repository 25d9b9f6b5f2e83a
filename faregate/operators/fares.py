"""Fare audits: amounts charged against what a card's registered kind should pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregate.functions.schema import TAP_COLUMNS
from faregate.functions.taps import BUS, METRO_EXIT, amount, tap_time
from faregate.operators.cleaning import AMOUNT_SQL, CLEAN_TAPS_CTE, TAP_COLUMNS_SQL, TAP_TIME_SQL

# Share of the list fare that each kind of card pays.
KIND_RATES = {"adult": 0.95, "student": 0.5, "senior": 0.0, "staff": 0.0}
BUS_RATE = 0.9
TRANSFER_REBATE = 40


def registration_periods(accounts: DataFrame) -> DataFrame:
    """(card_no, card_kind, valid_from, valid_to): each registration until the card's next;
    ``valid_to`` is NULL for the last. Of two at one time, the larger account_id counts."""
    later = F.lead("registered_at").over(Window.partitionBy("card_no").orderBy("registered_at", "account_id"))
    periods = accounts.select("card_no", "card_kind", F.col("registered_at").alias("valid_from"), later.alias("valid_to"))
    return periods.where("valid_to is null or valid_to > valid_from")


def discount_mismatch_taps(
    clean: DataFrame,
    accounts: DataFrame,
    rates: dict[str, float] = KIND_RATES,
    bus_rate: float = BUS_RATE,
    rebate: float = TRANSFER_REBATE,
    tolerance: float = 1,
) -> DataFrame:
    """Metro exits and bus taps charged otherwise than the card's kind at that time should be.

    Expected is the list fare times the kind's rate, times ``bus_rate`` on buses, less
    ``rebate`` after a transfer, at least 0. Taps without numeric amounts, without a
    registration at the time, or of a kind without a rate are left out.
    """
    kinds = F.create_map(*(F.lit(x) for pair in rates.items() for x in pair))
    periods = registration_periods(accounts).withColumn("rate", kinds[F.col("card_kind")]).where("rate is not null")
    charged = clean.where(F.col("deal_type").isin(METRO_EXIT, BUS)).withColumn(
        "at", F.coalesce(tap_time("deal_date"), F.col("close_date"))
    )
    # Periods of a card do not overlap, so a tap meets one at most.
    held = charged.join(periods, "card_no").where("at >= valid_from and (valid_to is null or at < valid_to)")
    fare = amount("deal_value") * F.col("rate") * F.when(F.col("deal_type") == BUS, bus_rate).otherwise(1.0)
    less = F.when(F.col("conn_mark") == "1", float(rebate)).otherwise(0.0)
    # Rounded, so that a difference of exactly the tolerance stays one.
    expected = F.when(fare.isNotNull(), F.greatest(F.round(fare - less, 6), F.lit(0.0)))
    return held.select(*TAP_COLUMNS, "card_kind", expected.alias("expected_money")).where(
        F.round(F.abs(amount("deal_money") - F.col("expected_money")), 6) > tolerance
    )


# Reference SQL (DuckDB) over the stored tables ``fare_taps`` and ``card_accounts``.
_RATE_SQL = "CASE r.k " + " ".join(f"WHEN '{k}' THEN {v}" for k, v in KIND_RATES.items()) + " END"
DISCOUNT_MISMATCH_TAPS_SQL = (
    f"WITH {CLEAN_TAPS_CTE}, t AS (SELECT *, row_number() OVER () AS id, coalesce({TAP_TIME_SQL}, close_date) AS at, "
    f"{AMOUNT_SQL.format(c='deal_value')} AS fare, {AMOUNT_SQL.format(c='deal_money')} AS money FROM clean "
    f"WHERE deal_type IN ('{METRO_EXIT}', '{BUS}')), "
    "r AS (SELECT t.id, arg_max(struct_pack(k := a.card_kind), struct_pack(x := a.registered_at, y := a.account_id)).k AS k "
    "FROM t JOIN card_accounts a ON a.card_no = t.card_no AND a.registered_at <= t.at GROUP BY t.id), "
    f"e AS (SELECT t.*, r.k AS card_kind, greatest(round(fare * {_RATE_SQL} * CASE WHEN deal_type = '{BUS}' THEN {BUS_RATE} "
    f"ELSE 1 END - CASE WHEN conn_mark = '1' THEN {TRANSFER_REBATE} ELSE 0 END, 6), 0) AS expected_money, "
    f"({_RATE_SQL}) IS NOT NULL AND fare IS NOT NULL AS ok FROM t JOIN r ON r.id = t.id) "
    f"SELECT {TAP_COLUMNS_SQL}, card_kind, expected_money FROM e WHERE ok AND round(abs(money - expected_money), 6) > 1"
)
