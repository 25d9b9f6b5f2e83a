"""Delays: how much longer journeys took than usual between their stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.operators.journeys import JOURNEYS_CTE
from faregate.operators.stations import TAP_SEGMENTS_SQL, resolve_device


def with_resolved_ends(journeys: DataFrame, registry: DataFrame) -> DataFrame:
    """Adds ``origin`` and ``destination``: the registered station of the entry's and the exit's
    device at that time, and the tap's own station where none is known."""
    for end, name in (("entry", "origin"), ("exit", "destination")):
        located = resolve_device(journeys.withColumn("equ_no", F.col(f"{end}_equ_no")), registry, f"{end}_time")
        station = F.coalesce("registry_station", f"{end}_station")
        journeys = located.withColumn(name, station).drop("equ_no", "registry_station", "registry_company", "gate_kind")
    return journeys


def line_delay_by_hour(journeys: DataFrame, registry: DataFrame) -> DataFrame:
    """Per day, hour and line of entry: journeys, and the mean of their duration divided by the
    usual one. The usual duration between two stations is the median of all journeys there,
    the lower one of two; journeys for which it is 0 are left out.

    The median counts journeys per duration, which a journey's longest duration bounds, and
    leaves one row per pair of stations to join.
    """
    ends = with_resolved_ends(journeys, registry).select(
        F.to_date("entry_time").alias("journey_day"),
        F.hour("entry_time").alias("hour"),
        "entry_company",
        "duration_s",
        # Never NULL, so that the join on it is a plain one.
        *(F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")).alias(c) for c in ("origin", "destination")),
    )
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_s)").alias("usual")
    usual = ends.groupBy("origin", "destination").agg(median).where("usual > 0")
    return ends.join(usual, ["origin", "destination"]).groupBy("journey_day", "hour", "entry_company").agg(
        F.count("*").alias("n_journeys"), F.avg(F.col("duration_s") / F.col("usual")).alias("delay_ratio")
    )


def _located_sql(end: str) -> str:
    return (
        f"(SELECT seg.station FROM seg WHERE seg.equ_no = j.{end}_equ_no AND seg.seg_from <= j.{end}_time "
        f"AND (seg.seg_to IS NULL OR seg.seg_to > j.{end}_time))"
    )


# Reference SQL (DuckDB) over the stored tables ``fare_taps`` and ``device_registry``.
LINE_DELAY_BY_HOUR_SQL = (
    f"WITH {JOURNEYS_CTE}, {TAP_SEGMENTS_SQL}, e AS (SELECT *, coalesce({_located_sql('entry')}, entry_station) AS origin, "
    f"coalesce({_located_sql('exit')}, exit_station) AS destination FROM journeys j), r AS (SELECT *, row_number() OVER "
    "(PARTITION BY origin, destination ORDER BY duration_s) AS i, count(*) OVER (PARTITION BY origin, destination) AS n FROM e), "
    "u AS (SELECT *, max(CASE WHEN i = (n + 1) // 2 THEN duration_s END) OVER (PARTITION BY origin, destination) AS usual FROM r) "
    "SELECT CAST(entry_time AS DATE) AS journey_day, CAST(hour(entry_time) AS INTEGER) AS hour, entry_company, "
    "count(*) AS n_journeys, avg(duration_s / usual) AS delay_ratio FROM u WHERE usual > 0 GROUP BY ALL"
)
