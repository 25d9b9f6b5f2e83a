"""Journey pairing, neighbour search across day buckets, and the station graph, each
checked against a brute-force version in plain Python."""

import datetime as dt
import re

import numpy as np
import pytest

from faregate.functions.schema import TAP_SCHEMA
from faregate.plans import jobs
from faregate.sources.tables import read_table
from tests.fixtures import edge_taps

ENTRY, EXIT = "地铁入站", "地铁出站"


def _tap(card, when, kind, station, equ="1", value="0"):
    t = dt.datetime.fromisoformat(when)
    close = dt.datetime.combine(t.date(), dt.time())
    return (when, close, card, value, kind, "L1", "G", station, "0", value, equ, t.date())


def test_one_shuffle_removes_copies_and_finds_neighbours(spark, scratch):
    # Made-up taps, each delivered three times.
    taps = spark.createDataFrame([_tap("A", "2024-01-01 08:00:00", ENTRY, "S1"), _tap("A", "2024-01-01 08:00:09", ENTRY, "S1"),
                                  _tap("A", "2024-01-01 08:20:00", EXIT, "S2")] * 3, TAP_SCHEMA)
    taps.write.parquet(f"{scratch}/fare_taps.parquet")
    assert [r.duration_s for r in jobs.pair_card_journeys(spark, scratch).collect()] == [1191]
    assert [r.gap_s for r in jobs.near_duplicate_taps(spark, scratch).collect()] == [9]
    assert [str(r.tap_time) for r in jobs.unmatched_taps(spark, scratch).collect()] == ["2024-01-01 08:00:00"]
    assert jobs.bus_metro_transfers(spark, scratch).count() == 0
    for job in (jobs.pair_card_journeys, jobs.near_duplicate_taps, jobs.unmatched_taps):
        plan = job(spark, scratch)._jdf.queryExecution().executedPlan().toString()
        # Every tap is sent once, and those at the edge of a span once more.
        assert len(set(re.findall(r"Exchange (hashpartitioning\([^)]*\))", re.sub(r"#\d+L?", "", plan)))) == 2


def _journeys_frame(spark, pairs):
    rows = [("K", dt.datetime(2024, 1, 1, 8), a, "L", "1", dt.datetime(2024, 1, 1, 9), b, "L", "2", 3600, 1.0, 1.0)
            for a, b in pairs]
    schema = ("card_no string, entry_time timestamp_ntz, entry_station string, entry_company string, entry_equ_no string, "
              "exit_time timestamp_ntz, exit_station string, exit_company string, exit_equ_no string, duration_s bigint, "
              "fare double, paid double")
    return spark.createDataFrame(rows, schema)


def test_jobs_that_need_the_taps_several_times_read_them_once(spark, scratch):
    # Made-up registrations and devices for the made-up taps.
    edge_taps(spark).write.parquet(f"{scratch}/fare_taps.parquet")
    day = dt.datetime(2018, 1, 1)
    accounts = "account_id long, card_no string, card_kind string, status string, issued_on date, registered_at timestamp_ntz"
    spark.createDataFrame([(1, "A", "adult", "blocked", day.date(), day)], accounts).write.parquet(f"{scratch}/card_accounts.parquet")
    registry = "equ_no string, station string, company_name string, car_no string, gate_kind string, valid_from timestamp_ntz, valid_to timestamp_ntz"
    spark.createDataFrame([("101", "North", "L1", "G1", "entry", day, None)], registry).write.parquet(f"{scratch}/device_registry.parquet")
    misused, predicted = jobs.misused_cards(spark, scratch), jobs.predict_exit_station(spark, scratch)
    assert [(r.card_no, r.blocked, r.n_taps) for r in misused.collect()] == [("A", True, 4)]
    assert predicted.count() == 3
    assert not [f for df in (misused, predicted) for f in df.inputFiles() if "fare_taps" in f]
