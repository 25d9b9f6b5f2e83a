"""Station and device reports: hourly flows, peaks, name variants, device registry
resolution and silent devices.

Device registry lookups are as-of joins: a tap takes the registry version of its device
valid at the tap time. Registry versions are first turned into non-overlapping validity
segments per device (the latest ``valid_from`` wins where versions overlap), so each tap
matches at most one segment through an equi-join on the device plus a range test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregate.functions.taps import METRO_ENTRY, METRO_EXIT, station_norm, tap_time
from faregate.operators.cleaning import CLEAN_TAPS_CTE, METRO_CTE, TIMED_CLEAN_CTE, TAP_COLUMNS_SQL


# Registry segments (one row per device version, about 100 bytes) are broadcast to the
# tap side up to this many rows, a few tens of megabytes; larger registries are joined
# by a shuffle on the device number, where adaptive execution splits a hot device.
REGISTRY_BROADCAST_ROWS = 200_000


def hourly_station_flow(metro: DataFrame) -> DataFrame:
    """Per (day, station, hour, direction): metro entries or exits in that hour."""
    direction = F.when(F.col("deal_type") == METRO_ENTRY, "entry").otherwise("exit")
    return (
        metro.where(F.col("deal_type").isin(METRO_ENTRY, METRO_EXIT))
        .groupBy("day", "station", F.hour(tap_time("deal_date")).alias("hour"), direction.alias("direction"))
        .agg(F.count("*").alias("n_taps"))
    )


def peak_hour_per_station(metro: DataFrame) -> DataFrame:
    """Per (day, station): the hour with the most entries (earliest on a tie), its
    entries and the day's entries. Hours are counted first, so each station-day
    reduces to at most 24 rows before the peak is picked."""
    hourly = (
        metro.where(F.col("deal_type") == METRO_ENTRY)
        .groupBy("day", "station", F.hour(tap_time("deal_date")).alias("hour"))
        .agg(F.count("*").alias("n"))
    )
    return hourly.groupBy("day", "station").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("hour"))).alias("peak"),
        F.sum("n").cast("bigint").alias("n_entries"),
    ).select("day", "station", F.col("peak.hour").alias("peak_hour"), (-F.col("peak.neg_n")).alias("n_peak"), "n_entries")


def station_name_variants(clean: DataFrame) -> DataFrame:
    """Normal forms of station names spelt in several ways, with the spellings and taps.

    Taps are counted per raw name first; the normalisation runs on distinct names only.
    """
    per_name = clean.where(F.col("station").isNotNull()).groupBy("station").agg(F.count("*").alias("n"))
    return (
        per_name.withColumn("station_norm", station_norm("station"))
        .groupBy("station_norm")
        .agg(F.sort_array(F.collect_list("station")).alias("variants"), F.sum("n").cast("bigint").alias("n_taps"))
        .where(F.size("variants") >= 2)
    )


def station_entry_ranking_normalized(metro: DataFrame) -> DataFrame:
    """Per (day, normalised station): entries and the number of raw spellings merged."""
    per_name = (
        metro.where(F.col("deal_type") == METRO_ENTRY).groupBy("day", "station").agg(F.count("*").alias("n"))
    )
    return (
        per_name.withColumn("station_norm", station_norm("station"))
        .groupBy("day", "station_norm")
        .agg(F.sum("n").cast("bigint").alias("count"), F.count("station").alias("n_variants"))
    )


def registry_segments(registry: DataFrame) -> DataFrame:
    """Non-overlapping validity segments per device: (equ_no, seg_from, seg_to, station,
    company_name, gate_kind); ``seg_to`` NULL means open-ended.

    Every version boundary cuts the device's timeline; each elementary segment takes the
    covering version with the latest ``valid_from``. The registry is small (one row per
    device version), and this runs on it alone.
    """
    v = registry.select("equ_no", "valid_from", "valid_to", "station", "company_name", "gate_kind")
    bounds = (
        v.select("equ_no", F.col("valid_from").alias("t"))
        .unionByName(v.where(F.col("valid_to").isNotNull()).select("equ_no", F.col("valid_to").alias("t")))
        .distinct()
    )
    w = Window.partitionBy("equ_no").orderBy("t")
    segs = bounds.select("equ_no", F.col("t").alias("seg_from"), F.lead("t").over(w).alias("seg_to"))
    covered = segs.join(v, "equ_no").where(
        (F.col("valid_from") <= F.col("seg_from"))
        & (F.col("valid_to").isNull() | (F.col("seg_to").isNotNull() & (F.col("valid_to") >= F.col("seg_to"))))
    )
    best = covered.groupBy("equ_no", "seg_from", "seg_to").agg(
        F.max(F.struct("valid_from", "station", "company_name", "gate_kind")).alias("v")
    )
    return best.select("equ_no", "seg_from", "seg_to", "v.station", "v.company_name", "v.gate_kind")


def _sized(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast hint only behind a row-count check."""
    return F.broadcast(df) if df.count() <= max_rows else df


def resolve_device(taps: DataFrame, registry: DataFrame, time_col: str = "tap_time") -> DataFrame:
    """Adds registry_station, registry_company and gate_kind of each tap's device version
    at ``time_col``; NULL when none is valid. Every tap is kept exactly once."""
    segs = registry_segments(registry).select(
        F.col("equ_no").alias("_r_equ"),
        "seg_from",
        "seg_to",
        F.col("station").alias("registry_station"),
        F.col("company_name").alias("registry_company"),
        "gate_kind",
    )
    segs = _sized(segs, REGISTRY_BROADCAST_ROWS)
    cond = (
        (F.col("equ_no") == F.col("_r_equ"))
        & (F.col("seg_from") <= F.col(time_col))
        & (F.col("seg_to").isNull() | (F.col("seg_to") > F.col(time_col)))
    )
    return taps.join(segs, cond, "left").drop("_r_equ", "seg_from", "seg_to")


def resolve_tap_station(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """Each clean tap with the registered station, line and gate kind of its device."""
    timed = clean.withColumn("tap_time", tap_time("deal_date"))
    return resolve_device(timed, registry).drop("tap_time")


def station_entry_counts_resolved(metro: DataFrame, registry: DataFrame) -> DataFrame:
    """Per (day, resolved station): entries, naming each by its device's registered
    station where known and by its own name otherwise."""
    entries = metro.where(F.col("deal_type") == METRO_ENTRY).withColumn("tap_time", tap_time("deal_date"))
    resolved = resolve_device(entries, registry)
    return resolved.groupBy("day", F.coalesce("registry_station", "station").alias("station_resolved")).agg(
        F.count("*").alias("count")
    )


def device_silent_days(clean: DataFrame, registry: DataFrame, days: DataFrame) -> DataFrame:
    """(day, equ_no, station, gate_kind) for devices registered at noon of a checked day
    that recorded no clean tap that day. ``days`` holds the days to check (column ``day``).

    Each registry version is expanded to the checked days its validity covers, joined to
    the checked days on the day, and anti-joined with the distinct (day, device) pairs
    of the taps. Only the first and last checked day reach the driver, as bounds.
    """
    bounds = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return clean.sparkSession.createDataFrame([], "day date, equ_no string, station string, gate_kind string")
    lo, hi = F.lit(bounds["lo"]), F.lit(bounds["hi"])
    noon = F.make_dt_interval(F.lit(0), F.lit(12))
    start = F.greatest(F.to_date(F.col("valid_from") - noon), lo)
    stop = F.least(F.coalesce(F.to_date(F.col("valid_to") - noon), hi), hi)
    at_noon = F.col("day").cast("timestamp_ntz") + noon
    registered = (
        registry.where(start <= stop)
        .select("equ_no", "valid_from", "valid_to", "station", "gate_kind", F.explode(F.sequence(start, stop)).alias("day"))
        .where((F.col("valid_from") <= at_noon) & (F.col("valid_to").isNull() | (F.col("valid_to") > at_noon)))
        .join(days.select("day").distinct(), "day")
        .groupBy("day", "equ_no")
        .agg(F.max(F.struct("valid_from", "station", "gate_kind")).alias("v"))
        .select("day", "equ_no", "v.station", "v.gate_kind")
    )
    seen = clean.select("day", "equ_no").where(F.col("equ_no").isNotNull()).distinct()
    return registered.join(seen, ["day", "equ_no"], "left_anti")


def device_peak_minute(clean: DataFrame) -> DataFrame:
    """Per (day, device) over taps with a tap time: taps, the busiest minute (earliest on
    a tie) and its taps. Counting per minute first bounds each device-day to 1,440 rows."""
    # Subtracting the seconds keeps the time free of any zone, which date_trunc would not.
    minute = F.col("tap_time") - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), F.col("tap_time")))
    per_minute = (
        clean.withColumn("tap_time", tap_time("deal_date"))
        .where(F.col("tap_time").isNotNull())
        .groupBy("day", "equ_no", minute.alias("minute"))
        .agg(F.count("*").alias("n"))
    )
    return per_minute.groupBy("day", "equ_no").agg(
        F.sum("n").cast("bigint").alias("n_taps"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("minute"))).alias("peak"),
    ).select("day", "equ_no", "n_taps", F.col("peak.minute").alias("peak_minute"), (-F.col("peak.neg_n")).alias("peak_taps"))


def approx_distinct_cards_per_station(metro: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (day, station) of entries: exact taps and a HyperLogLog++ estimate of distinct
    cards (mergeable sketches, so a hot station never gathers its cards in one place)."""
    return (
        metro.where(F.col("deal_type") == METRO_ENTRY)
        .groupBy("day", "station")
        .agg(F.count("*").alias("n_taps"), F.approx_count_distinct("card_no", rsd).alias("n_cards_est"))
    )


def approx_top_stations(metro: DataFrame, share: float = 0.01) -> DataFrame:
    """Per day, stations holding at least ``share`` of the day's entries.

    Station-day counts are small enough to count exactly with partial aggregation, which
    is cheaper than a sketch and meets any error allowance; ``count_est`` is that count.
    """
    counts = metro.where(F.col("deal_type") == METRO_ENTRY).groupBy("day", "station").agg(F.count("*").alias("c"))
    total = F.sum("c").over(Window.partitionBy("day"))
    return (
        counts.withColumn("n_day", total)
        .where(F.col("c") >= F.lit(share) * F.col("n_day"))
        .select("day", "station", F.col("c").alias("count_est"))
    )


# Reference SQL (DuckDB) over the stored tables.
HOURLY_STATION_FLOW_SQL = (
    f"WITH {METRO_CTE} SELECT day, station, CAST(hour(tap_time) AS INTEGER) AS hour, "
    f"CASE WHEN deal_type = '{METRO_ENTRY}' THEN 'entry' ELSE 'exit' END AS direction, count(*) AS n_taps "
    f"FROM metro WHERE deal_type IN ('{METRO_ENTRY}', '{METRO_EXIT}') GROUP BY ALL"
)
PEAK_HOUR_PER_STATION_SQL = (
    f"WITH {METRO_CTE}, h AS (SELECT day, station, CAST(hour(tap_time) AS INTEGER) AS hour, count(*) AS n FROM metro "
    f"WHERE deal_type = '{METRO_ENTRY}' GROUP BY ALL) SELECT day, station, arg_min(hour, (-n, hour)) AS peak_hour, "
    "max(n) AS n_peak, sum(n)::BIGINT AS n_entries FROM h GROUP BY day, station"
)
TAP_SEGMENTS_SQL = (
    "b AS (SELECT DISTINCT equ_no, t FROM (SELECT equ_no, valid_from AS t FROM device_registry UNION ALL "
    "SELECT equ_no, valid_to FROM device_registry WHERE valid_to IS NOT NULL)), "
    "s AS (SELECT equ_no, t AS seg_from, lead(t) OVER (PARTITION BY equ_no ORDER BY t) AS seg_to FROM b), "
    "seg AS (SELECT s.equ_no, seg_from, seg_to, arg_max(r.station, r.valid_from) AS station, "
    "arg_max(r.company_name, r.valid_from) AS company_name, arg_max(r.gate_kind, r.valid_from) AS gate_kind "
    "FROM s JOIN device_registry r ON s.equ_no = r.equ_no AND r.valid_from <= s.seg_from AND "
    "(r.valid_to IS NULL OR (s.seg_to IS NOT NULL AND r.valid_to >= s.seg_to)) GROUP BY ALL)"
)
RESOLVE_TAP_STATION_SQL = (
    f"WITH {CLEAN_TAPS_CTE}, {TIMED_CLEAN_CTE}, {TAP_SEGMENTS_SQL} SELECT {', '.join('t.' + c for c in TAP_COLUMNS_SQL.split(', '))}, "
    "seg.station AS registry_station, seg.company_name AS registry_company, seg.gate_kind FROM timed t LEFT JOIN seg "
    "ON t.equ_no = seg.equ_no AND seg.seg_from <= t.tap_time AND (seg.seg_to IS NULL OR seg.seg_to > t.tap_time)"
)
STATION_ENTRY_COUNTS_RESOLVED_SQL = (
    f"WITH {METRO_CTE}, {TAP_SEGMENTS_SQL} SELECT m.day, coalesce(seg.station, m.station) AS station_resolved, "
    "count(*) AS count FROM metro m LEFT JOIN seg ON m.equ_no = seg.equ_no AND seg.seg_from <= m.tap_time AND "
    f"(seg.seg_to IS NULL OR seg.seg_to > m.tap_time) WHERE m.deal_type = '{METRO_ENTRY}' GROUP BY ALL"
)
DEVICE_PEAK_MINUTE_SQL = (
    f"WITH {CLEAN_TAPS_CTE}, {TIMED_CLEAN_CTE}, m AS (SELECT day, equ_no, date_trunc('minute', tap_time) AS minute, "
    "count(*) AS n FROM timed WHERE tap_time IS NOT NULL GROUP BY ALL) SELECT day, equ_no, sum(n)::BIGINT AS n_taps, "
    "arg_min(minute, (-n, minute)) AS peak_minute, max(n) AS peak_taps FROM m GROUP BY day, equ_no"
)
DEVICE_SILENT_DAYS_SQL = (
    f"WITH {CLEAN_TAPS_CTE}, d AS (SELECT DISTINCT day FROM fare_taps), reg AS (SELECT d.day, r.equ_no, "
    "arg_max(r.station, r.valid_from) AS station, arg_max(r.gate_kind, r.valid_from) AS gate_kind FROM d "
    "JOIN device_registry r ON r.valid_from <= d.day + INTERVAL 12 HOUR AND (r.valid_to IS NULL OR "
    "r.valid_to > d.day + INTERVAL 12 HOUR) GROUP BY ALL) SELECT * FROM reg WHERE NOT EXISTS "
    "(SELECT 1 FROM clean c WHERE c.day = reg.day AND c.equ_no = reg.equ_no)"
)
APPROX_TOP_STATIONS_SQL = (
    f"WITH {METRO_CTE}, c AS (SELECT day, station, count(*) AS c FROM metro WHERE deal_type = '{METRO_ENTRY}' "
    "GROUP BY ALL) SELECT day, station, c AS count_est FROM (SELECT *, sum(c) OVER (PARTITION BY day) AS n FROM c) "
    "WHERE c >= 0.01 * n"
)
