"""Structured Streaming jobs over arriving tap files and landed API responses.

Sources are file streams (Parquet files appearing in a folder); every query keeps its
progress in a checkpoint folder, so a restarted query resumes where it stopped.

What a stream has seen lies in tables by settlement day, not in streaming state. A batch
reads and rewrites only the days it touches, however long the stream has run, and a repeat
is found however late it arrives. Each batch's taps have a partition of their own within
their day, so that a batch repeated after a stop replaces what its first attempt left.

* ``ingest_pages``: landed responses to raw taps and quarantined bad responses.
* ``keep_days_current``: distinct taps, and tables counted from them by day.
* ``keep_warehouse_current``: all warehouse tables from landed responses.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from faregate.functions.schema import TAP_COLUMNS, TAP_SCHEMA
from faregate.functions.taps import METRO_ENTRY, tap_time
from faregate.operators import cleaning, reports
from faregate.plans.storage import day_folder, write_days
from faregate.plans.warehouse import Warehouse, rebuild_days
from faregate.sources import pages

PAGES_SCHEMA = "fetch_id bigint, run_id bigint, request_page bigint, fetched_at timestamp_ntz, body string"
BATCHED_TAPS = T.StructType([*TAP_SCHEMA.fields, T.StructField("batch", T.LongType())])


def file_stream(
    spark: SparkSession, folder: str, schema, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files arriving in ``folder`` (matching ``pattern``) as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    """A stored table as a stream, whether it is one file or a folder of part files."""
    # A braced name is a pattern, which may match either; a plain path must be a folder.
    return spark.readStream.schema(schema).parquet(f"{tables_dir}/{{{name}.parquet}}")


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def ingest_pages(
    responses: DataFrame,
    raw_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> list[StreamingQuery]:
    """Start two queries over the same response stream: taps appended to the raw table
    partitioned by day, and bad responses appended to the quarantine with fetch_id."""
    parsed = pages.parse_responses(responses)
    taps = pages.taps_from_responses(parsed)
    bad = pages.bad_responses(parsed)
    q_taps = _trigger(
        taps.writeStream.format("parquet")
        .partitionBy("day")
        .option("path", raw_path)
        .option("checkpointLocation", os.path.join(checkpoint, "taps")),
        available_now,
        interval,
    ).start()
    q_bad = _trigger(
        bad.writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", os.path.join(checkpoint, "bad")),
        available_now,
        interval,
    ).start()
    return [q_taps, q_bad]


def stored_taps(spark: SparkSession, path: str, days: Iterable) -> DataFrame:
    """Taps of some days from a table that ``add_taps`` fills, with their ``batch``. Only the
    folders of these days are listed."""
    wanted = ",".join(day_folder(d) for d in days)
    try:
        return spark.read.schema(BATCHED_TAPS).option("basePath", path).parquet(f"{path}/{{{wanted}}}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], BATCHED_TAPS)


def add_taps(taps: DataFrame, path: str, batch_id: int, distinct: bool = True) -> list:
    """Adds a batch to the table at ``path`` and returns the days it touches.

    With ``distinct``, rows that equal one already stored or another of the batch are left out.
    """
    spark = taps.sparkSession
    days = [r["day"] for r in taps.select("day").distinct().collect()]
    if not days:
        return days
    rows = taps.select(*TAP_COLUMNS)
    if distinct:
        rows = rows.subtract(stored_taps(spark, path, days).where(F.col("batch") != batch_id).select(*TAP_COLUMNS))
    (
        rows.withColumn("batch", F.lit(batch_id))
        .hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "batch")
        .parquet(path)
    )
    return days


def keep_days_current(
    taps: DataFrame,
    clean_path: str,
    checkpoint: str,
    tables: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start a query that adds each distinct tap once to the clean table at ``clean_path``.

    ``tables`` maps further table paths to functions of clean taps. After each batch, the
    days it touched are worked out anew from their clean taps and replaced in every table;
    the functions must keep ``day`` and use no taps of other days.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        days = add_taps(batch, clean_path, batch_id)
        for path, build in (tables or {}).items():
            if days:
                write_days(build(stored_taps(batch.sparkSession, clean_path, days).select(*TAP_COLUMNS)), path, days)

    return _trigger(taps.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint), available_now, interval).start()


def keep_warehouse_current(
    responses: DataFrame, wh: Warehouse, checkpoint: str, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Start a query that keeps all nine warehouse tables current while responses arrive.

    Every batch adds its taps to the raw table, repeats included, and rebuilds the derived
    tables for the days it touches. Bad responses are quarantined with their fetch_id. All
    steps replace what they write, so a batch that stopped half way is simply done again.
    """
    arrived = os.path.join(wh.root, "arrived_taps")

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = pages.parse_responses(batch)
        pages.bad_responses(parsed).write.mode("overwrite").parquet(os.path.join(wh.root, "bad_responses", f"batch={batch_id}"))
        days = add_taps(pages.taps_from_responses(parsed), arrived, batch_id, distinct=False)
        if days:
            wh.replace_days("raw_taps", stored_taps(batch.sparkSession, arrived, days), days)
            rebuild_days(wh, days, None)

    wh.create()
    return _trigger(responses.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint), available_now, interval).start()


def load_landed(spark: SparkSession, root: str, landing_path: str) -> DataFrame:
    """Loads the response lines that landed under ``landing_path`` since the last call into the
    warehouse at ``root``, and returns its rows by table and day.

    The files already loaded are on record in the warehouse: only new ones are read, also
    after a stop.
    """
    lines = spark.readStream.option("recursiveFileLookup", True).text(landing_path).withColumnRenamed("value", "body")
    wh = Warehouse(spark, root)
    key = hashlib.sha256(landing_path.encode()).hexdigest()[:16]
    keep_warehouse_current(lines, wh, os.path.join(root, "_loaded", key)).awaitTermination()
    return wh.rows_by_day()


def station_entry_windows(clean: DataFrame, minutes: int = 15) -> DataFrame:
    """Metro entries per station in aligned windows of tap time. Metro taps are made on their
    settlement day, so a window's taps all have its date as their day."""
    entries = cleaning.entry_taps(cleaning.metro_taps(clean))
    w = F.window(tap_time("deal_date"), f"{minutes} minutes")
    return entries.groupBy("day", "station", w.alias("w")).agg(F.count("*").alias("n_entries")).select(
        "station",
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "n_entries",
        "day",
    )


def card_day_counts(clean: DataFrame) -> DataFrame:
    """Metro taps per day and card."""
    return cleaning.metro_taps(clean).groupBy("day", "card_no").agg(F.count("*").alias("count"))


def top_entry_stations(clean: DataFrame, n: int = 10) -> DataFrame:
    """Each day's ``n`` busiest entry stations."""
    return reports.top_stations(reports.station_counts(cleaning.entry_taps(cleaning.metro_taps(clean))), n)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


# Reference SQL (DuckDB) for the final state of the counting streams.
STATION_ENTRY_WINDOWS_SQL = (
    f"WITH {cleaning.METRO_CTE} SELECT station, time_bucket(INTERVAL 15 MINUTE, tap_time) AS window_start, "
    "time_bucket(INTERVAL 15 MINUTE, tap_time) + INTERVAL 15 MINUTE AS window_end, count(*) AS n_entries "
    f"FROM metro WHERE deal_type = '{METRO_ENTRY}' GROUP BY ALL"
)
CARD_DAY_COUNTS_SQL = f"WITH {cleaning.METRO_CTE} SELECT day, card_no, count(*) AS count FROM metro GROUP BY ALL"
