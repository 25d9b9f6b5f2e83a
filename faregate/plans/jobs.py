"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

Every job reads the stored tables (``fare_taps``, ``tap_pages``, ``fetch_runs``,
``device_registry``, ``card_accounts``) and returns a DataFrame. Jobs that build a
warehouse layer also write it, partitioned by day, under a fresh folder in the
cluster's shared checkpoint folder, and return the rows read back from the table.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.functions.schema import TAP_COLUMNS, TAP_SCHEMA
from faregate.operators import audit, cards, cleaning, delays, details, fares, graph, journeys, learn, misuse, repairs, reports, review, stations, summaries
from faregate.plans import warehouse
from faregate.plans.storage import VersionedTable, new_work_dir, read_days, write_days
from faregate.sources import pages
from faregate.streaming import taps as taps_stream
from faregate.sources.tables import fare_taps, read_table


def _metro(spark: SparkSession, tables_dir: str, days: Iterable | None = None) -> DataFrame:
    return cleaning.metro_taps(cleaning.clean_taps(fare_taps(spark, tables_dir), days))


def _write_and_read(spark: SparkSession, df: DataFrame, name: str, days, order_by=None, schema=None) -> DataFrame:
    path = os.path.join(new_work_dir(spark, "layers"), name)
    write_days(df, path, days, order_by=order_by)
    return read_days(spark, path, schema=schema if schema is not None else df.schema).select(*df.columns)


def _kept(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back, for jobs that go through it several times."""
    path = os.path.join(new_work_dir(spark, "kept"), name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# --- layers -------------------------------------------------------------------------------


def dedup_raw_to_clean(spark: SparkSession, tables_dir: str, days: Iterable | None = None) -> DataFrame:
    """Clean tap table: raw taps with exact repeats removed, written per settlement day,
    with the rows before and after recorded beside it (observed during the write)."""
    raw = cleaning.select_days(fare_taps(spark, tables_dir), days)
    root = new_work_dir(spark, "clean")
    path = os.path.join(root, "clean_taps")
    warehouse.write_clean_with_audit(raw, path, os.path.join(root, "dedup_audit"), None if days is None else list(days))
    return read_days(spark, path, schema=TAP_SCHEMA).select(*TAP_COLUMNS)


def build_metro_taps(spark: SparkSession, tables_dir: str, days: Iterable | None = None) -> DataFrame:
    """Metro detail table: clean non-bus taps inside service hours, in tap-time order per day."""
    return _write_and_read(spark, _metro(spark, tables_dir, days), "metro_taps", days, ["deal_date"], TAP_SCHEMA)


def metro_taps_with_bus(spark: SparkSession, tables_dir: str, days: Iterable | None = None) -> DataFrame:
    """Service-hours taps of every type: the metro table without its bus filter."""
    return cleaning.metro_taps(cleaning.clean_taps(fare_taps(spark, tables_dir), days), keep_bus=True)


def build_entry_taps(spark: SparkSession, tables_dir: str, days: Iterable | None = None) -> DataFrame:
    """Metro entry table, written per day in tap-time order."""
    df = cleaning.entry_taps(_metro(spark, tables_dir, days))
    return _write_and_read(spark, df, "entry_taps", days, ["deal_date"], TAP_SCHEMA)


def build_exit_taps(spark: SparkSession, tables_dir: str, days: Iterable | None = None) -> DataFrame:
    """Metro exit table, written per day in tap-time order."""
    df = cleaning.exit_taps(_metro(spark, tables_dir, days))
    return _write_and_read(spark, df, "exit_taps", days, ["deal_date"], TAP_SCHEMA)


def build_card_day_wide(spark: SparkSession, tables_dir: str, days: Iterable | None = None) -> DataFrame:
    """Per-card daily history with ordered arrays, written per day."""
    return _write_and_read(spark, reports.card_day_wide(_metro(spark, tables_dir, days)), "card_day_wide", days)


# --- reports ------------------------------------------------------------------------------


def station_entry_ranking(spark: SparkSession, tables_dir: str, days: Iterable | None = None) -> DataFrame:
    """Per day and station: entry taps with ordered arrays of times, cards, lines, devices."""
    df = reports.station_entry_ranking(_metro(spark, tables_dir, days))
    return _write_and_read(spark, df, "station_entry_ranking", days)


def station_exit_ranking(spark: SparkSession, tables_dir: str, days: Iterable | None = None) -> DataFrame:
    """Per day and station: exit taps with ordered arrays of times, cards, lines, devices."""
    df = reports.station_exit_ranking(_metro(spark, tables_dir, days))
    return _write_and_read(spark, df, "station_exit_ranking", days)


def card_spend_ranking(spark: SparkSession, tables_dir: str, days: Iterable | None = None) -> DataFrame:
    """Per card and day: that day's fare and charge totals with the day's tap details."""
    df = reports.card_spend_ranking(_metro(spark, tables_dir, days), scope="day")
    return _write_and_read(spark, df, "card_spend_ranking", days)


def card_spend_ranking_all_days(spark: SparkSession, tables_dir: str, days: Iterable | None = None) -> DataFrame:
    """Spend rows whose totals cover the card's taps on every loaded day."""
    return reports.card_spend_ranking(_metro(spark, tables_dir), days, scope="all_days")


def card_period_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card: days ridden, metro taps and fare and charge totals over the whole period."""
    return reports.card_period_totals(_metro(spark, tables_dir))


def top_entry_stations(spark: SparkSession, tables_dir: str, n: int = 10, days: Iterable | None = None) -> DataFrame:
    """Per day, the n stations with the most metro entries (count-only; no arrays built)."""
    return reports.top_stations(reports.station_counts(cleaning.entry_taps(_metro(spark, tables_dir, days))), n)


def top_exit_stations(spark: SparkSession, tables_dir: str, n: int = 10, days: Iterable | None = None) -> DataFrame:
    """Per day, the n stations with the most metro exits (count-only; no arrays built)."""
    return reports.top_stations(reports.station_counts(cleaning.exit_taps(_metro(spark, tables_dir, days))), n)


def top_spenders(spark: SparkSession, tables_dir: str, n: int = 10, days: Iterable | None = None) -> DataFrame:
    """Per day, the n cards with the highest metro list-fare total."""
    return reports.top_spenders(reports.card_day_spend(_metro(spark, tables_dir, days)), n)


def most_active_cards(spark: SparkSession, tables_dir: str, n: int = 100, days: Iterable | None = None) -> DataFrame:
    """Per day, the n cards with the most metro taps, with their daily histories."""
    return reports.most_active_cards(_metro(spark, tables_dir, days), n)


def station_dense_rank(spark: SparkSession, tables_dir: str, days: Iterable | None = None) -> DataFrame:
    """Per day, stations ranked by metro entries with ties sharing a rank."""
    return reports.dense_rank_stations(reports.station_counts(cleaning.entry_taps(_metro(spark, tables_dir, days))))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 100, days: Iterable | None = None) -> DataFrame:
    """Any n clean taps, for inspection."""
    raw = cleaning.select_days(fare_taps(spark, tables_dir), days).select(*TAP_COLUMNS)
    # Few rows repeat, so a few more than n nearly always hold n different ones.
    size = 2 * n
    while True:
        some = raw.limit(size).checkpoint()
        found = cleaning.clean_taps(some)
        if found.count() >= n or some.count() < size:
            return reports.preview(found, n)
        size *= 4


# --- audits -------------------------------------------------------------------------------


def dedup_audit(spark: SparkSession, tables_dir: str, days: Iterable | None = None) -> DataFrame:
    """Raw and clean row counts and the rows deduplication removes."""
    return audit.dedup_audit(fare_taps(spark, tables_dir), days)


def layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the metro, entry, exit and per-card wide layers over all days."""
    return audit.layer_counts(fare_taps(spark, tables_dir))


def layer_reconciliation_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, row counts of the raw, clean, bus, metro, entry, exit and wide layers."""
    return audit.layer_reconciliation_by_day(fare_taps(spark, tables_dir))


def distinct_tap_types(spark: SparkSession, tables_dir: str, days: Iterable | None = None) -> DataFrame:
    """The distinct tap types present, sorted."""
    return audit.distinct_tap_types(fare_taps(spark, tables_dir), days)


def validate_raw_taps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and rule, raw rows breaking the rule."""
    return audit.validate_raw_taps(fare_taps(spark, tables_dir))


def write_quarantine(spark: SparkSession, tables_dir: str, days: Iterable | None = None) -> str:
    """Writes clean taps to ``clean_taps`` and ``quarantine``, each per day, under a fresh
    folder, which is returned."""
    # Deduplicated and tried once for both tables, in tasks that hold few days each.
    clean = cleaning.clean_taps_in_order(cleaning.select_days(fare_taps(spark, tables_dir), days))
    clean = audit.with_usable(clean).persist(StorageLevel.MEMORY_AND_DISK)
    root = new_work_dir(spark, "quarantine")
    try:
        for name, taps in zip(("clean_taps", "quarantine"), audit.quarantine_split(clean)):
            write_days(taps, os.path.join(root, name), days, ["deal_date"], gathered=True)
    finally:
        clean.unpersist()
    return root


QUARANTINE_SCHEMA = TAP_SCHEMA.simpleString()[7:-1].replace(":", " ") + ", reasons array<string>"


def quarantine_bad_taps(spark: SparkSession, tables_dir: str, days: Iterable | None = None) -> DataFrame:
    """Writes usable clean taps and quarantined taps (with reasons) per day, records
    per-rule counts, and returns the quarantine table."""
    root = write_quarantine(spark, tables_dir, days)
    quarantined = read_days(spark, os.path.join(root, "quarantine"), schema=QUARANTINE_SCHEMA).select(*TAP_COLUMNS, "reasons")
    counts = quarantined.select(F.explode("reasons").alias("rule")).groupBy("rule").count()
    counts.write.mode("overwrite").parquet(os.path.join(root, "rule_counts"))
    return quarantined


def repair_quarantined_taps(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Moves quarantined taps that are only misformatted to the clean table beside them, and
    returns them as repaired.

    ``root`` holds the tables of ``write_quarantine`` (fresh ones when not given). Taps beyond
    repair stay. The clean table takes only taps it lacks, and before the quarantine lets go
    of them, so running again, also after a stop, adds nothing twice and loses nothing.
    """
    root = root or write_quarantine(spark, tables_dir)
    clean, quarantine = os.path.join(root, "clean_taps"), os.path.join(root, "quarantine")
    held = read_days(spark, quarantine, schema=QUARANTINE_SCHEMA).select(*TAP_COLUMNS, "reasons")
    fit, unfit = repairs.repair_taps(held)
    result = os.path.join(new_work_dir(spark, "repaired"), "taps")
    fit.write.parquet(result)
    repaired = spark.read.schema(fit.schema).parquet(result)
    days = [r["day"] for r in repaired.select("day").distinct().collect()]
    if days:
        new = repairs.taps_to_add(repaired.select(*TAP_COLUMNS), read_days(spark, clean, TAP_SCHEMA, days).select(*TAP_COLUMNS))
        new.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(clean)
        # The quarantine is read and replaced, so what stays is kept apart first.
        write_days(cleaning.select_days(unfit, days).checkpoint(), quarantine, days)
    return repaired


def late_settlement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per settlement day, taps by how long before settlement they were made."""
    return audit.late_settlement_report(cleaning.clean_taps(fare_taps(spark, tables_dir)))


def tap_type_daily_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and tap type: taps, distinct cards and malformed tap times."""
    return audit.tap_type_daily_profile(cleaning.clean_taps(fare_taps(spark, tables_dir)))


# --- revenue and ridership ----------------------------------------------------------------


def daily_revenue_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and mode: fare, charge, discount and transfers of charged taps."""
    return summaries.daily_revenue_summary(cleaning.clean_taps(fare_taps(spark, tables_dir)))


def line_daily_ridership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and metro line: entries, exits, riders, transfers and fare."""
    return summaries.line_daily_ridership(_metro(spark, tables_dir))


def bus_route_ridership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, bus company and route: taps, riders, fare and charge."""
    return summaries.bus_route_ridership(cleaning.clean_taps(fare_taps(spark, tables_dir)))


def multi_mode_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, cards riding only metro, only bus, or both."""
    return summaries.multi_mode_cards(cleaning.clean_taps(fare_taps(spark, tables_dir)))


def current_card_accounts(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert card registrations into the current-state table at ``table_path`` (a fresh
    one in the shared folder when not given) and return it.

    The merge of the table and the registrations is written beside the table, which then
    changes over to it: a stop at any time leaves the old or the new table, whole.
    """
    registrations = read_table(spark, tables_dir, "card_accounts")
    table = VersionedTable(spark, table_path or os.path.join(new_work_dir(spark, "accounts"), "current_card_accounts"))
    existing = table.read()
    if existing is None:
        return table.replace(summaries.current_card_accounts(registrations))
    return table.replace(summaries.upsert_card_accounts(existing, registrations))


def spend_by_card_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and card kind: riders, charged taps, fare and charge."""
    clean = cleaning.clean_taps(fare_taps(spark, tables_dir))
    return summaries.spend_by_card_kind(clean, read_table(spark, tables_dir, "card_accounts"))


# --- journeys -----------------------------------------------------------------------------


def _journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.pair_card_journeys(fare_taps(spark, tables_dir))


def pair_card_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journeys: each entry paired with the exit that immediately follows it."""
    return _journeys(spark, tables_dir)


def unmatched_taps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries with no exit and exits with no entry."""
    return journeys.unmatched_taps(fare_taps(spark, tables_dir))


def od_matrix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, journeys between each origin and destination."""
    return journeys.od_matrix_daily(_journeys(spark, tables_dir))


def od_fare_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usual fare between each origin and destination."""
    return journeys.od_fare_table(_journeys(spark, tables_dir))


def trip_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact journey duration statistics per origin and destination."""
    return journeys.trip_duration_stats(_journeys(spark, tables_dir))


def approx_trip_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate duration percentiles per origin and destination."""
    return journeys.approx_trip_duration_quantiles(_journeys(spark, tables_dir))


def frequent_commuters(spark: SparkSession, tables_dir: str, min_days: int = 5) -> DataFrame:
    """Cards riding one station pair on many days."""
    return journeys.frequent_commuters(_journeys(spark, tables_dir), min_days)


# --- stations and devices -----------------------------------------------------------------


def hourly_station_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, station and hour: metro entries and exits."""
    return stations.hourly_station_flow(_metro(spark, tables_dir))


def peak_hour_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and station: the busiest entry hour."""
    return stations.peak_hour_per_station(_metro(spark, tables_dir))


def station_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station names that appear in several spellings."""
    return stations.station_name_variants(cleaning.clean_taps(fare_taps(spark, tables_dir)))


def station_entry_ranking_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, entries per station after merging spelling variants."""
    return stations.station_entry_ranking_normalized(_metro(spark, tables_dir))


def resolve_tap_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean taps with their device's registered station, line and gate kind."""
    clean = cleaning.clean_taps(fare_taps(spark, tables_dir))
    return stations.resolve_tap_station(clean, read_table(spark, tables_dir, "device_registry"))


def station_entry_counts_resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, entries per station with names taken from the device registry."""
    return stations.station_entry_counts_resolved(
        _metro(spark, tables_dir), read_table(spark, tables_dir, "device_registry")
    )


def device_silent_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered devices with no tap on a day."""
    raw = fare_taps(spark, tables_dir)
    clean = cleaning.clean_taps(raw)
    return stations.device_silent_days(
        clean, read_table(spark, tables_dir, "device_registry"), raw.select("day").distinct()
    )


def device_peak_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and device: taps and the busiest minute."""
    return stations.device_peak_minute(cleaning.clean_taps(fare_taps(spark, tables_dir)))


def approx_distinct_cards_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and station: entries and approximate distinct cards."""
    return stations.approx_distinct_cards_per_station(_metro(spark, tables_dir))


def approx_top_stations(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Per day, the stations holding at least ``share`` of entries."""
    return stations.approx_top_stations(_metro(spark, tables_dir), share)


# --- cards --------------------------------------------------------------------------------


def card_tap_history(
    spark: SparkSession, tables_dir: str, card: str = "AAAAAAAAA", days: Iterable | None = None
) -> DataFrame:
    """One card's clean taps in time order with positions."""
    return cards.card_tap_history(cleaning.clean_taps(fare_taps(spark, tables_dir), days), card)


def order_by_tap_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metro taps numbered chronologically, settlement day first."""
    return cards.order_by_tap_time(_metro(spark, tables_dir))


def card_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards grouped by first metro day, with their return rides per later day."""
    return cards.card_retention_cohorts(_metro(spark, tables_dir))


def card_rolling_7day_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card and active day, metro activity over the trailing seven days."""
    return cards.card_rolling_7day_activity(_metro(spark, tables_dir))


def new_cards_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, first-time and returning metro cards."""
    return cards.new_cards_per_day(_metro(spark, tables_dir))


def home_station_inference(spark: SparkSession, tables_dir: str, min_entries: int = 3) -> DataFrame:
    """Each regular rider's most frequent morning entry station."""
    return cards.home_station_inference(_metro(spark, tables_dir), min_entries)


def near_duplicate_taps(spark: SparkSession, tables_dir: str, max_gap_s: int = 10) -> DataFrame:
    """Taps repeating the card's previous tap on the same device within seconds."""
    return cards.near_duplicate_taps(fare_taps(spark, tables_dir), max_gap_s)


def stratified_tap_sample(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """About ``fraction`` of clean taps, drawn independently within each day and type."""
    return cards.stratified_sample(cleaning.clean_taps(fare_taps(spark, tables_dir)), fraction, seed)


# --- ingest and warehouse -----------------------------------------------------------------


def ingest_pages_to_raw(spark: SparkSession, tables_dir: str, raw_path: str | None = None) -> DataFrame:
    """Parse landed responses into raw taps, quarantine bad responses, and replace the
    delivered days of the raw table; returns the delivered days' rows read back."""
    root = new_work_dir(spark, "ingest")
    raw_path = raw_path or os.path.join(root, "raw_taps")
    taps, bad = pages.ingest_pages(read_table(spark, tables_dir, "tap_pages"))
    bad.write.mode("overwrite").parquet(os.path.join(root, "bad_responses"))
    delivered = write_days(taps, raw_path)
    return read_days(spark, raw_path, schema=TAP_SCHEMA, days=delivered).select(*TAP_COLUMNS)


def page_completeness_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per download run: responses landed against pages requested; missing, repeated and
    bad responses."""
    return pages.page_completeness(read_table(spark, tables_dir, "tap_pages"), read_table(spark, tables_dir, "fetch_runs"))


def seeded_warehouse(spark: SparkSession, tables_dir: str) -> warehouse.Warehouse:
    """A fresh warehouse whose raw table holds the stored raw taps."""
    wh = warehouse.Warehouse(spark, new_work_dir(spark, "warehouse"))
    wh.create()
    wh.load_raw(fare_taps(spark, tables_dir))
    return wh


def merge_pages_into_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace each settlement day the landed pages deliver in the raw table, keeping
    other days; returns the whole raw table."""
    wh = seeded_warehouse(spark, tables_dir)
    taps, bad = pages.ingest_pages(read_table(spark, tables_dir, "tap_pages"))
    bad.write.mode("overwrite").parquet(os.path.join(wh.root, "bad_responses"))
    wh.load_raw(taps)
    return wh.read("raw_taps")


def refresh_warehouse(
    spark: SparkSession, tables_dir: str, days: Iterable | None = None, warehouse_root: str | None = None
) -> DataFrame:
    """Refresh all nine tables from the landed pages for ``days`` (default: every day in
    the raw table after the merge). Without ``warehouse_root`` a fresh warehouse seeded
    with the stored raw taps is used. Returns each table's rows over all days."""
    root = warehouse_root or seeded_warehouse(spark, tables_dir).root
    return warehouse.refresh(
        spark,
        root,
        read_table(spark, tables_dir, "tap_pages"),
        read_table(spark, tables_dir, "fetch_runs"),
        days,
        label=f"pages:{tables_dir}",
    )


def backfill_days(
    spark: SparkSession, tables_dir: str, first_day=None, last_day=None, warehouse_root: str | None = None
) -> DataFrame:
    """Rebuild the derived tables for the days first_day..last_day (default: the raw
    table's whole span) and report per-day row counts of every derived table."""
    if warehouse_root is None:
        wh = seeded_warehouse(spark, tables_dir)
    else:
        wh = warehouse.Warehouse(spark, warehouse_root)
    if first_day is None or last_day is None:
        span = wh.read("raw_taps").agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
        first_day = first_day or span["lo"]
        last_day = last_day or span["hi"]
    return warehouse.backfill(spark, wh.root, first_day, last_day)


# --- streaming ----------------------------------------------------------------------------


# Each job keeps its tables and progress under ``root`` (a fresh shared folder when not
# given); called again with the same ``root``, it goes on with what has arrived since.


def _run_stream_dir(spark: SparkSession, purpose: str, root: str | None) -> tuple[str, str]:
    root = root or new_work_dir(spark, purpose)
    return root, os.path.join(root, "_checkpoint")


def stream_ingest_pages(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the landed responses into the raw table (exactly once per response across
    restarts) and quarantine bad ones; returns the raw table after the stream drains."""
    root, ck = _run_stream_dir(spark, "stream-ingest", root)
    src = taps_stream.table_stream(spark, tables_dir, "tap_pages", taps_stream.PAGES_SCHEMA)
    raw = os.path.join(root, "raw_taps")
    taps_stream.await_all(taps_stream.ingest_pages(src, raw, os.path.join(root, "bad_responses"), ck))
    return spark.read.schema(TAP_SCHEMA).parquet(raw).select(*TAP_COLUMNS)


def _stream_days(spark: SparkSession, tables_dir: str, root: str | None, build=None, schema: str | None = None) -> DataFrame:
    """Streams the raw taps into a clean table by day, and ``build``'s table from that; returns the last."""
    root, ck = _run_stream_dir(spark, "stream-days", root)
    clean, table = os.path.join(root, "clean_taps"), os.path.join(root, "table")
    src = taps_stream.table_stream(spark, tables_dir, "fare_taps", TAP_SCHEMA)
    taps_stream.keep_days_current(src, clean, ck, {table: build} if build else None).awaitTermination()
    return spark.read.schema(schema or TAP_SCHEMA).parquet(table if build else clean)


def stream_dedup_taps(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream raw taps into the clean table, each distinct row once."""
    return _stream_days(spark, tables_dir, root).select(*TAP_COLUMNS)


def stream_station_entry_windows(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream metro entry counts per station in 15-minute windows of tap time."""
    schema = "station string, window_start timestamp_ntz, window_end timestamp_ntz, n_entries bigint, day date"
    return _stream_days(spark, tables_dir, root, taps_stream.station_entry_windows, schema).drop("day")


def stream_card_day_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream per-card daily metro tap counts."""
    found = _stream_days(spark, tables_dir, root, taps_stream.card_day_counts, "card_no string, count bigint, day date")
    return found.select("day", "card_no", "count")


def stream_live_top_stations(spark: SparkSession, tables_dir: str, n: int = 10, root: str | None = None) -> DataFrame:
    """Stream each day's ``n`` busiest entry stations."""
    schema = "position bigint, station string, count bigint, day date"
    found = _stream_days(spark, tables_dir, root, partial(taps_stream.top_entry_stations, n=n), schema)
    return found.select("day", "position", "station", "count")


def stream_refresh_warehouse(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the landed responses into all nine warehouse tables; returns their rows by day."""
    root, ck = _run_stream_dir(spark, "stream-warehouse", root)
    wh = warehouse.Warehouse(spark, root)
    src = taps_stream.table_stream(spark, tables_dir, "tap_pages", taps_stream.PAGES_SCHEMA)
    taps_stream.keep_warehouse_current(src, wh, ck).awaitTermination()
    return wh.rows_by_day()


# --- journey graph ------------------------------------------------------------------------


def station_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station importance: PageRank over journeys between stations."""
    return graph.station_pagerank(_journeys(spark, tables_dir))


def station_communities(spark: SparkSession, tables_dir: str, min_journeys: int = 5) -> DataFrame:
    """Stations grouped into clusters linked by frequent journeys."""
    return graph.station_communities(_journeys(spark, tables_dir), min_journeys)


# --- learned and statistical jobs ---------------------------------------------------------


def card_kind_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted kind of every card that tapped; the held-out accuracy is written beside
    the predictions in the shared folder."""
    clean = cleaning.clean_taps(fare_taps(spark, tables_dir))
    predictions, report = learn.card_kind_classifier(clean, read_table(spark, tables_dir, "card_accounts"))
    root = new_work_dir(spark, "card-kinds")
    predictions.write.mode("overwrite").parquet(os.path.join(root, "predictions"))
    report.write.mode("overwrite").parquet(os.path.join(root, "held_out_report"))
    return spark.read.parquet(os.path.join(root, "predictions"))


def card_kind_held_out_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the card-kind classifier."""
    clean = cleaning.clean_taps(fare_taps(spark, tables_dir))
    return learn.card_kind_classifier(clean, read_table(spark, tables_dir, "card_accounts"))[1]


def station_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Stations clustered by hourly entry and exit profiles."""
    return learn.station_profile_clusters(_metro(spark, tables_dir), k)


def station_entry_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next day's metro entries per station."""
    return learn.station_entry_forecast(_metro(spark, tables_dir))


def device_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device-days scored for abnormal tap volume, with registry station and gate kind."""
    clean = cleaning.clean_taps(fare_taps(spark, tables_dir))
    scores = learn.device_anomaly_scores(clean)
    registry = read_table(spark, tables_dir, "device_registry")
    noon = scores.withColumn("_noon", F.col("day").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(12)))
    return stations.resolve_device(noon, registry, "_noon").drop("_noon", "registry_company").withColumnRenamed(
        "registry_station", "station"
    )


def predict_exit_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exit predictions for all entries of the last day, from earlier journeys."""
    entries = journeys.entry_outcomes(fare_taps(spark, tables_dir))
    # Every kind of usual exit is counted from the entries, so they are paired once.
    return learn.predict_exit_station(_kept(spark, entries, "entry_outcomes"))


def discount_mismatch_taps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charged taps whose amount does not fit the kind the card was registered as."""
    clean = cleaning.clean_taps(fare_taps(spark, tables_dir))
    return fares.discount_mismatch_taps(clean, read_table(spark, tables_dir, "card_accounts"))


def riders_in_system(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Riders inside the metro at every quarter hour, by the line they entered on."""
    return journeys.riders_in_system(_journeys(spark, tables_dir))


def bus_metro_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, changes between metro stations and bus routes and the time between the taps."""
    return journeys.bus_metro_transfers(fare_taps(spark, tables_dir))


def station_entry_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute error of the forecast rule predicting the last day from earlier days."""
    return learn.forecast_backtest(_metro(spark, tables_dir))


def station_transfer_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and station, the share of metro exits that are transfers."""
    return summaries.station_transfer_share(_metro(spark, tables_dir))


def od_flow_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, entry hour, origin and destination: journeys and mean duration."""
    return journeys.od_flow_by_hour(_journeys(spark, tables_dir))


def repeated_unmatched_entries(spark: SparkSession, tables_dir: str, min_days: int = 2) -> DataFrame:
    """Cards leaving entries without an exit on several days."""
    return journeys.repeated_unmatched_entries(
        journeys.unmatched_taps(fare_taps(spark, tables_dir)), min_days
    )


def station_tap_details(spark: SparkSession, tables_dir: str, days: Iterable | None = None) -> DataFrame:
    """Every metro tap with its position among its station's taps of the day, written per day."""
    return _write_and_read(spark, details.station_tap_details(_metro(spark, tables_dir, days)), "station_tap_details", days)


def misused_cards(spark: SparkSession, tables_dir: str, min_gap_s: int = misuse.MIN_GAP_S) -> DataFrame:
    """Cards that tap although blocked, or at two stations within ``min_gap_s``."""
    clean = cleaning.clean_taps(fare_taps(spark, tables_dir)).where(F.col("card_no").isNotNull())
    # All taps are counted and the metro taps compared: both start from one deduplication.
    clean = _kept(spark, clean.select("card_no", "deal_type", "deal_date", "station", "equ_no"), "card_taps")
    accounts, registry = (read_table(spark, tables_dir, name) for name in ("card_accounts", "device_registry"))
    return misuse.misused_cards(clean, accounts, registry, min_gap_s)


def review_redelivered_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day the landed pages deliver, how its taps differ from the stored ones."""
    delivered, _ = pages.ingest_pages(read_table(spark, tables_dir, "tap_pages"))
    return review.review_redelivered_days(fare_taps(spark, tables_dir), delivered, page_completeness_audit(spark, tables_dir))


def line_delay_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, hour and line, how journey times compare with the usual ones."""
    return delays.line_delay_by_hour(_journeys(spark, tables_dir), read_table(spark, tables_dir, "device_registry"))
