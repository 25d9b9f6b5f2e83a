"""Card misuse, repairs of quarantined taps, tap details and delays. All taps are made up for the tests."""

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from faregate.functions.schema import TAP_COLUMNS, TAP_SCHEMA
from faregate.operators import cleaning, delays, details, misuse, repairs, reports
from faregate.plans import jobs
from faregate.sources.tables import read_table
from tests.fixtures import ENTRY, EXIT

DAY = dt.date(2025, 6, 3)
REGISTRY = "equ_no string, company_name string, station string, car_no string, gate_kind string, valid_from timestamp_ntz, valid_to timestamp_ntz"


def tap(when, card="A", kind=ENTRY, station="S", equ="9", value="0", money="0"):
    return (when, dt.datetime.combine(DAY, dt.time()), card, value, kind, "L1", "G", station, "0", money, equ, DAY)


@pytest.mark.parametrize("gap", [0, 1, 60, 120])
def test_clashes_equal_all_pairs(spark, gap):
    """One card taps all day, at few stations; device 1 stands at Z whatever its taps say."""
    rng = random.Random(gap)
    start = dt.datetime(2025, 6, 3, 6)
    rows = set()
    for card, n in (("HOT", 900), ("B", 30), ("C", 5)):
        for _ in range(n):
            when = start + dt.timedelta(seconds=rng.randrange(60_000 if card == "HOT" else 2_000))
            rows.add(tap(str(when), card, rng.choice([ENTRY, EXIT]), rng.choice(["X", "X", "X", "Y", "Z", None]), rng.choice(["1", "2"])))
    rows |= {tap("bad time", "B", station="Q"), tap(str(start), "B", "巴士", "Q")}
    registry = spark.createDataFrame([("1", "L1", "Z", "G", "entry", dt.datetime(2020, 1, 1), None)], REGISTRY)
    expected = Counter()
    at = [(r[2], dt.datetime.fromisoformat(r[0]), "Z" if r[10] == "1" else r[7]) for r in rows if r[0] != "bad time" and r[4] != "巴士"]
    for card, when, station in at:
        near = (abs((w - when).total_seconds()) for c, w, s in at if c == card and None not in (s, station) and s != station)
        expected[card] += any(d < gap or d == 0 for d in near)
    found = misuse.clashing_taps(spark.createDataFrame(list(rows), TAP_SCHEMA), registry, gap)
    assert {r["card_no"]: r["count"] for r in found.groupBy("card_no").count().collect()} == {c: n for c, n in expected.items() if n}


def test_clashes_across_blocks_of_time_need_one_shuffle(spark):
    """Taps just before and after a block's edge clash; a gap's length apart or without a card, they don't."""
    gap = misuse.MIN_GAP_S
    edge = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=910_000 * misuse.BLOCK_GAPS * gap)
    at = lambda s: str(edge + dt.timedelta(seconds=s))
    rows = [tap(at(s), card, station=station) for card in ("A", None) for s, station in ((-1, "X"), (0, "Y"))]
    rows += [tap(at(-60), "B", station="X"), tap(at(gap - 60), "B", station="Y")]
    rows += [tap(at(-gap + 1), "C", station="X"), tap(at(-1), "C", station="X"), tap(at(0), "C", station="Y"), tap(at(0), "C", station=None)]
    found = misuse.clashing_taps(spark.createDataFrame(rows, TAP_SCHEMA), spark.createDataFrame([], REGISTRY))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(card_no") == 1
    assert Counter(r.card_no for r in found.collect()) == {"A": 2, "C": 3}


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025/6/3 08:00:00", "2025-06-03 08:00:00"),
        ("2025-6-13T08:00:00.250", "2025-06-13 08:00:00"),
        ("2025-06-03 08:00:00", "2025-06-03 08:00:00"),
        ("2025/6-3 08:00:00", None),
        ("2025-06-31 08:00:00", None),
        ("2025-06-03 8:00:00", None),
        ("2025-06-03 08:00:00.", None),
        ("2025-06-03  08:00:00", None),
        ("2025-06-03 08:00:00\n", None),
        ("", None),
        (None, None),
    ],
)
def test_repaired_times(spark, text, expected):
    found = spark.createDataFrame([(text,)], "t string").select(repairs.repaired_time("t")).first()[0]
    assert found == (expected or text)


@pytest.mark.parametrize(
    "text, expected",
    [("700.0", "700"), (" 700", "700"), ("\u3000700.00\t", "700"), ("0700", "0700"), ("700.", None), ("7 00", None), ("-5", None), ("7.50", None), ("٣", None), ("", None), (None, None)],
)
def test_repaired_amounts(spark, text, expected):
    found = spark.createDataFrame([(text,)], "t string").select(repairs.repaired_amount("t")).first()[0]
    assert found == (expected or text)


def test_repaired_taps_move_once(spark, scratch):
    good = tap("2025-06-03 08:00:00", "A", EXIT, value="700", money="700")
    rows = [
        good,
        tap("2025/6/3 08:00:00", "A", EXIT, value="700", money="700"),
        tap("2025-06-03T08:00:00", "A", EXIT, value=" 700", money="700.0"),
        tap("2025-6-3 09:00:00", "B"),
        tap("2025/6/3 09:00:00", None),
        tap("2025-06-03 10:00:00", "C", EXIT, value="5.0", money="9"),
    ]
    tables = os.path.join(scratch, "tables")
    spark.createDataFrame(rows, TAP_SCHEMA).write.parquet(f"{tables}/fare_taps.parquet")
    root = jobs.write_quarantine(spark, tables)
    clean = lambda: sorted(r[0] + r[2] for r in spark.read.schema(TAP_SCHEMA).parquet(f"{root}/clean_taps").select(*TAP_COLUMNS).collect())
    held = lambda: sorted(r[0] for r in spark.read.schema(TAP_SCHEMA).parquet(f"{root}/quarantine").collect())
    assert clean() == ["2025-06-03 08:00:00A"] and len(held()) == 5
    found = jobs.repair_quarantined_taps(spark, tables, root).collect()
    assert sorted((r.card_no, r.repaired) for r in found) == [("A", ["deal_date"]), ("A", ["deal_date", "deal_money", "deal_value"]), ("B", ["deal_date"])]
    for _ in range(2):
        assert clean() == ["2025-06-03 08:00:00A", "2025-06-03 09:00:00B"]
        assert held() == ["2025-06-03 10:00:00", "2025/6/3 09:00:00"]
        assert jobs.repair_quarantined_taps(spark, tables, root).count() == 0


def test_few_repaired_taps_are_compared_without_moving_the_clean_table(spark, scratch):
    """NULLs are equal, repeats are added once, and a tap that differs in one column is another tap."""
    stored = [tap("2025-06-03 08:00:00", "A"), tap("2025-06-03 08:00:00", None, station=None)]
    fixed = [*stored, tap("2025-06-03 08:00:00", "A", equ=None), tap("2025-06-03 09:00:00", None), tap("2025-06-03 09:00:00", None)]
    for name, rows in (("clean", stored * 2), ("fixed", fixed)):
        spark.createDataFrame(rows, TAP_SCHEMA).write.parquet(f"{scratch}/{name}")
    found = repairs.taps_to_add(*(spark.read.parquet(f"{scratch}/{name}") for name in ("fixed", "clean")))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted({*fixed} - {*stored}, key=repr)
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin [_hash" in plan and "LeftSemi" in plan


def test_details_end_where_the_ranking_counts(spark, odd):
    metro = cleaning.metro_taps(cleaning.clean_taps(read_table(spark, odd, "fare_taps")))
    last = details.station_tap_details(metro).groupBy("day", "direction", "station").agg(F.max("position"), F.count("*"), F.count_distinct("position"))
    counts = [
        (r.day, direction, r.station, r["count"], r["count"], r["count"])
        for direction, taps in (("entry", cleaning.entry_taps(metro)), ("exit", cleaning.exit_taps(metro)))
        for r in reports.station_counts(taps).collect()
    ]
    assert sorted(map(tuple, last.collect()), key=repr) == sorted(counts, key=repr)


def test_doubling_all_durations_changes_no_delay(spark, odd):
    journeys = jobs.pair_card_journeys(spark, odd)
    registry = read_table(spark, odd, "device_registry")
    once, twice = (
        {tuple(r)[:4]: pytest.approx(r.delay_ratio) for r in delays.line_delay_by_hour(journeys.withColumn("duration_s", F.col("duration_s") * k), registry).collect()}
        for k in (1, 2)
    )
    assert len(once) > 10 and once == {key: ratio.expected for key, ratio in twice.items()}


def test_usual_duration_is_the_lower_median(spark):
    start = dt.datetime(2025, 6, 3, 8)
    rows = [(start, start, "L1", "9", "9", "X", "Y", s) for s in (100, 200, 400, 900)]
    schema = "entry_time timestamp_ntz, exit_time timestamp_ntz, entry_company string, entry_equ_no string, exit_equ_no string, entry_station string, exit_station string, duration_s long"
    found = delays.line_delay_by_hour(spark.createDataFrame(rows, schema), spark.createDataFrame([], REGISTRY)).first()
    assert tuple(found) == (DAY, 8, "L1", 4, 2.0)
