"""Streaming jobs: stopped and restarted part way, their results equal the batch jobs."""

import os

import pytest
from pyspark.sql import functions as F

from faregate.functions.schema import TAP_COLUMNS, TAP_SCHEMA
from faregate.operators import cleaning
from faregate.plans import jobs
from faregate.sources.tables import read_table
from faregate.streaming import taps as taps_stream


def _land_in_parts(spark, odd, folder, n_parts=4):
    """Split the stored taps into files that arrive one by one, repeats spread apart."""
    taps = read_table(spark, odd, "fare_taps").withColumn("_part", F.abs(F.hash(*TAP_COLUMNS, F.rand(5))) % n_parts)
    paths = []
    for i in range(n_parts):
        p = os.path.join(folder, f"part{i}")
        taps.where(F.col("_part") == i).drop("_part").write.parquet(p)
        paths.append(p)
    return paths


def _arrive(spark, src_path, landing, i):
    spark.read.parquet(src_path).write.parquet(os.path.join(landing, f"batch{i}"))


def _run_in_two_goes(spark, odd, scratch, start):
    staged = _land_in_parts(spark, odd, os.path.join(scratch, "staged"))
    landing = os.path.join(scratch, "landing")
    for i, p in enumerate(staged[:2]):
        _arrive(spark, p, landing, i)
    stream = lambda: taps_stream.file_stream(spark, os.path.join(landing, "*"), TAP_SCHEMA, max_files_per_trigger=1)
    start(stream()).awaitTermination()
    for i, p in enumerate(staged[2:], start=2):
        _arrive(spark, p, landing, i)
    start(stream()).awaitTermination()


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stream_days_restart_equals_batch(spark, odd, scratch):
    clean, ck = os.path.join(scratch, "clean"), os.path.join(scratch, "ck")
    builds = {"days": taps_stream.card_day_counts, "top": taps_stream.top_entry_stations, "windows": taps_stream.station_entry_windows}
    tables = {os.path.join(scratch, name): build for name, build in builds.items()}
    _run_in_two_goes(spark, odd, scratch, lambda s: taps_stream.keep_days_current(s, clean, ck, tables))
    expected = cleaning.clean_taps(read_table(spark, odd, "fare_taps"))
    assert _bag(spark.read.schema(TAP_SCHEMA).parquet(clean).select(*TAP_COLUMNS)) == _bag(expected)
    for path, build in tables.items():
        batch = build(expected)
        assert _bag(spark.read.schema(batch.schema).parquet(path).select(*batch.columns)) == _bag(batch)


def test_a_repeated_batch_changes_nothing(spark, odd, scratch):
    taps = read_table(spark, odd, "fare_taps")
    first, second = taps.where("crc32(card_no) % 2 = 0"), taps
    taps_stream.add_taps(first, scratch, 0)
    for _ in range(2):
        taps_stream.add_taps(second, scratch, 1)
        stored = spark.read.schema(TAP_SCHEMA).parquet(scratch).select(*TAP_COLUMNS)
        assert _bag(stored) == _bag(cleaning.clean_taps(taps))


def test_stream_job_goes_on_in_its_folder(spark, odd, scratch):
    root = os.path.join(scratch, "stream")
    expected = _bag(cleaning.clean_taps(read_table(spark, odd, "fare_taps")))
    assert _bag(jobs.stream_dedup_taps(spark, odd, root=root)) == expected
    assert _bag(jobs.stream_dedup_taps(spark, odd, root=root)) == expected
