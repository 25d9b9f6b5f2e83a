"""Rebuilding single layers in place, odd API responses, and learned jobs against plain guesses."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from faregate.operators import learn
from faregate.plans import jobs
from faregate.plans.storage import write_days
from faregate.sources.tables import fare_taps


def _bag(df):
    return sorted(map(repr, df.collect()))


def test_days_get_few_files_however_many_tasks_write(spark, small, scratch):
    taps = fare_taps(spark, small).repartition(40)
    write_days(taps, scratch)
    assert max(len(glob.glob(os.path.join(d, "*.parquet"))) for d in glob.glob(os.path.join(scratch, "day=*"))) <= 2


def test_forecast_beats_the_weekly_mean(spark, data_root):
    metro = jobs._metro(spark, os.path.join(data_root, "sf0.01"))
    daily = learn.station_day_entries(metro).checkpoint()
    last = daily.agg(F.max("day")).first()[0]
    rule = learn.station_entry_forecast(metro, target_day=last)
    actual = daily.where(F.col("day") == F.lit(last)).select(F.col("station").alias("at"), "n")
    both = rule.join(actual, F.col("station").eqNullSafe(F.col("at")), "full").fillna(0)
    errors = both.agg(*(F.avg(F.abs(F.col(c) - F.col("n"))) for c in ("forecast", "mean_7d", "same_weekday_mean"))).first()
    assert errors[0] < errors[1]
