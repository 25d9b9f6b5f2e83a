"""Every tap behind the station rankings, numbered in time order.

A ranking keeps a station's whole day in one row of arrays; a large station outgrows that.
Here each tap is a row with its position. A station's taps are numbered minute by minute,
and each minute begins where the counts of the minutes before it end, so no task ever
holds a station's whole day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregate.functions.taps import METRO_ENTRY, METRO_EXIT
from faregate.operators.cleaning import METRO_CTE


def station_tap_details(metro: DataFrame) -> DataFrame:
    """Metro entries and exits with their ``position``, from 1 without gaps, among the taps of
    their day, direction and station. They are ordered by time, device, card and line, NULLs
    first; a NULL station is a station of its own."""
    taps = metro.where(F.col("deal_type").isin(METRO_ENTRY, METRO_EXIT)).select(
        "day",
        F.when(F.col("deal_type") == METRO_ENTRY, "entry").otherwise("exit").alias("direction"),
        "station",
        "deal_date",
        "card_no",
        "company_name",
        "equ_no",
        # Never NULL, so that joins on it are plain ones. Metro taps have well-formed times.
        F.coalesce(F.concat(F.lit("="), F.col("station")), F.lit("")).alias("_station"),
        F.substring("deal_date", 1, 16).alias("_minute"),
    )
    group = ["day", "direction", "_station"]
    earlier = Window.partitionBy(*group).orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = taps.groupBy(*group, "_minute").agg(F.count("*").alias("n"))
    starts = minutes.select(*group, "_minute", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*group, "_minute").orderBy("deal_date", "equ_no", "card_no", "company_name")
    numbered = taps.withColumn("_place", F.row_number().over(within)).join(starts, [*group, "_minute"])
    position = (F.col("_before") + F.col("_place")).alias("position")
    return numbered.select("day", "direction", "station", position, "deal_date", "card_no", "company_name", "equ_no")


# Reference SQL (DuckDB) over the stored table ``fare_taps``.
STATION_TAP_DETAILS_SQL = (
    f"WITH {METRO_CTE}, d AS (SELECT *, CASE WHEN deal_type = '{METRO_ENTRY}' THEN 'entry' ELSE 'exit' END AS direction "
    f"FROM metro WHERE deal_type IN ('{METRO_ENTRY}', '{METRO_EXIT}')) SELECT day, direction, station, row_number() OVER "
    "(PARTITION BY day, direction, station ORDER BY deal_date NULLS FIRST, equ_no NULLS FIRST, card_no NULLS FIRST, "
    "company_name NULLS FIRST) AS position, deal_date, card_no, company_name, equ_no FROM d"
)
