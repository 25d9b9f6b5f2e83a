"""Day-partitioned writes, the warehouse refresh and its restart."""

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from faregate.functions.schema import TAP_SCHEMA
from faregate.operators import cleaning, reports
from faregate.plans import jobs
from faregate.plans.storage import read_days, write_days
from faregate.sources.tables import read_table
from tests.fixtures import edge_taps

D1, D2 = dt.date(2018, 9, 1), dt.date(2018, 9, 2)


def _count_by_day(df):
    return {r.day: r["count"] for r in df.groupBy("day").count().collect()}


def test_write_days_replaces_only_named_days(spark, scratch):
    path = os.path.join(scratch, "t")
    taps = edge_taps(spark)
    write_days(taps, path)
    assert _count_by_day(read_days(spark, path, TAP_SCHEMA)) == {D1: 15, D2: 1}
    write_days(taps.where(F.col("day") == D1).limit(3), path)
    assert _count_by_day(read_days(spark, path, TAP_SCHEMA)) == {D1: 3, D2: 1}


def test_named_day_without_rows_is_emptied(spark, scratch):
    path = os.path.join(scratch, "t")
    taps = edge_taps(spark)
    write_days(taps, path)
    write_days(taps.where(F.col("day") == D1), path, days=[D1, D2])
    assert _count_by_day(read_days(spark, path, TAP_SCHEMA)) == {D1: 15}


def test_rewrite_is_idempotent(spark, scratch):
    path = os.path.join(scratch, "t")
    taps = edge_taps(spark)
    write_days(taps, path, order_by=["deal_date"])
    first = sorted(map(tuple, read_days(spark, path, TAP_SCHEMA).collect()), key=repr)
    write_days(taps, path, order_by=["deal_date"])
    assert sorted(map(tuple, read_days(spark, path, TAP_SCHEMA).collect()), key=repr) == first


def test_clean_layer_is_idempotent(spark, odd):
    clean = cleaning.clean_taps(read_table(spark, odd, "fare_taps"))
    assert cleaning.clean_taps(clean).count() == clean.count()


def test_taps_are_deduplicated_only_after_they_are_spread(spark):
    plan = cleaning.clean_taps(edge_taps(spark))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "HashAggregate" not in plan[plan.index("Exchange"):]


def test_card_histories_need_no_shuffle_after_the_taps_are_deduplicated(spark):
    taps = cleaning.clean_taps_by_card(edge_taps(spark)).persist()
    wide = reports.card_day_wide(cleaning.metro_taps(taps))
    assert wide.count() > 0
    plan = wide._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("InMemoryRelation")]
    taps.unpersist()


def test_quarantine_and_clean_taps_come_from_one_deduplication(spark, small, monkeypatch):
    split, given = jobs.audit.quarantine_split, []
    monkeypatch.setattr(jobs.audit, "quarantine_split", lambda clean: given.append(clean.is_cached) or split(clean))
    root = jobs.write_quarantine(spark, small)
    found = sum(spark.read.parquet(os.path.join(root, name)).count() for name in ("clean_taps", "quarantine"))
    assert given == [True] and found == cleaning.clean_taps(read_table(spark, small, "fare_taps")).count()


def test_usable_taps_are_tried_against_the_rules_once(spark, scratch, monkeypatch):
    edge_taps(spark).write.parquet(f"{scratch}/fare_taps.parquet")
    tried, checks = spark.sparkContext.accumulator(0), jobs.audit.rule_checks

    def no_card(card):
        tried.add(1)
        return not (card or "").strip()

    monkeypatch.setattr(jobs.audit, "rule_checks", lambda: checks() | {"no_card": F.udf(no_card, "boolean")("card_no")})
    root = jobs.write_quarantine(spark, scratch)
    usable, quarantined = (spark.read.parquet(os.path.join(root, name)).count() for name in ("clean_taps", "quarantine"))
    assert usable > 0 and quarantined > 0
    assert tried.value == usable + 2 * quarantined


def test_card_account_upserts_equal_one_pass(spark, odd, scratch):
    from faregate.operators import summaries
    from faregate.plans import jobs

    accounts = read_table(spark, odd, "card_accounts")
    at_once = sorted(map(tuple, summaries.current_card_accounts(accounts).collect()), key=repr)
    early = accounts.where(F.col("registered_at") < F.lit("2025-03-01"))
    late = accounts.where(~(F.col("registered_at") < F.lit("2025-03-01")))
    current = summaries.current_card_accounts(early)
    merged = summaries.upsert_card_accounts(current, late)
    assert sorted(map(tuple, merged.collect()), key=repr) == at_once

    path = os.path.join(scratch, "current")
    first = sorted(map(tuple, jobs.current_card_accounts(spark, odd, path).collect()), key=repr)
    again = sorted(map(tuple, jobs.current_card_accounts(spark, odd, path).collect()), key=repr)
    assert first == again == at_once
