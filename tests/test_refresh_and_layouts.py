"""Refreshing with new input, days without rows, table layouts and exact text rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faregate.functions.taps import tap_time
from faregate.plans import jobs
from faregate.plans.storage import VersionedTable
from faregate.sources.tables import read_table


def test_card_accounts_survive_a_stop_during_the_upsert(spark, small, scratch, monkeypatch):
    path = f"{scratch}/accounts"
    before = sorted(jobs.current_card_accounts(spark, small, path).collect())
    broken = F.raise_error(F.lit("stopped for the test")).cast("string")
    monkeypatch.setattr(jobs.summaries, "upsert_card_accounts", lambda current, new: current.withColumn("card_no", broken))
    with pytest.raises(Exception, match="stopped for the test"):
        jobs.current_card_accounts(spark, small, path)
    assert sorted(VersionedTable(spark, path).read().collect()) == before


def test_a_day_without_rows_is_accepted(spark, small):
    days = [dt.date(2025, 6, 3), dt.date(2020, 1, 1)]
    found = jobs.dedup_raw_to_clean(spark, small, days=days)
    assert [r["day"] for r in found.select("day").distinct().collect()] == days[:1]
    assert jobs.dedup_raw_to_clean(spark, small, days=days[1:]).count() == 0


def test_streams_read_a_table_of_several_files(spark, small, scratch):
    read_table(spark, small, "fare_taps").repartition(3).write.parquet(f"{scratch}/fare_taps.parquet")
    one, several = (jobs.stream_dedup_taps(spark, d) for d in (small, scratch))
    assert one.count() > 0
    assert one.exceptAll(several).count() == several.exceptAll(one).count() == 0


def test_tap_time_with_a_line_end_is_malformed(spark):
    rows = spark.createDataFrame([("2025-06-03 08:00:00",), ("2025-06-03 08:00:00\n",)], "deal_date string")
    assert [r[0] is None for r in rows.select(tap_time()).collect()] == [False, True]
