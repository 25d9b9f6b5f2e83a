"""Day-partitioned Parquet tables and the shared working folder.

Tables are Parquet datasets partitioned by ``day``. A write replaces exactly the days it
names: days present in the data through Spark's dynamic partition overwrite, and named
days that produced no rows through a static overwrite of that one partition with an
empty frame, so they end up empty instead of keeping stale rows. Other days are never
touched, which makes every write safe to rerun.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from faregate.operators.cleaning import select_days


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster names in ``spark.checkpoint.dir``.

    It must be on storage every executor sees. When the setting is absent and Spark runs
    in local mode (tests, a laptop), a fresh folder is made and registered as the
    checkpoint folder; on a cluster an absent setting is an error.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if found:
        return found
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="faregate-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def day_folder(day) -> str:
    """The name of a day's folder in a table partitioned by day."""
    return f"day={'__HIVE_DEFAULT_PARTITION__' if day is None else day}"


def write_days(
    df: DataFrame,
    path: str,
    days: Iterable | None = None,
    order_by: list[str] | None = None,
    gathered: bool = False,
) -> list:
    """Replace the given days of the table at ``path`` with ``df``'s rows.

    ``days`` names the days being refreshed; None means the days present in ``df``.
    Rows are gathered by day first, so that a day gets few files however many tasks there
    are; adaptive execution still splits a large day over several tasks. With ``gathered``,
    ``df``'s tasks hold few days each already, and its rows are written where they are.
    With ``order_by``, rows are instead range-partitioned on (day, *order_by) and sorted, so
    each day's files are written in that order without funnelling a whole day through
    one task; with both, each task's rows are sorted where they are. The days that received rows are observed during the same write (one
    small set per day count, no extra pass) and returned as text, None for no day.
    """
    seen = Observation(f"days-{uuid.uuid4().hex[:8]}")
    observed = df.observe(
        seen,
        F.collect_set(F.col("day").cast("string")).alias("days"),
        F.count_if(F.col("day").isNull()).alias("null_days"),
    )
    if order_by and gathered:
        observed = observed.sortWithinPartitions("day", *order_by)
    elif order_by:
        observed = observed.orderBy("day", *order_by)
    elif not gathered:
        observed = observed.hint("rebalance", "day")
    (
        observed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy("day")
        .parquet(path)
    )
    got = seen.get
    written = set(got["days"] or [])
    if got["null_days"]:
        written.add(None)
    if days is not None:
        empty = df.limit(0).drop("day")
        for d in days:
            key = None if d is None else str(d)
            if key not in written:
                empty.write.mode("overwrite").parquet(os.path.join(path, day_folder(d)))
    return sorted(written, key=lambda d: (d is None, d))


def read_days(spark: SparkSession, path: str, schema=None, days: Iterable | None = None) -> DataFrame:
    """Read a day-partitioned table (optionally only some days)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return select_days(reader.parquet(path), days)


class VersionedTable:
    """An undivided table that is replaced as a whole without a moment in which it is missing.

    Every version has a folder of its own under ``path``. The table ``versions`` names them in
    order; its last entry counts, and is written only when that version is complete.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _last(self) -> tuple[int, str] | None:
        try:
            named = self.spark.read.schema("n long, folder string").parquet(os.path.join(self.path, "versions"))
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        last = named.orderBy(F.desc("n")).first()
        return last and (last["n"], last["folder"])

    def read(self) -> DataFrame | None:
        """The table as it stands, or None if it was never written."""
        last = self._last()
        return self.spark.read.parquet(os.path.join(self.path, last[1])) if last else None

    def replace(self, df: DataFrame) -> DataFrame:
        """Makes ``df``, which may read the table itself, its new content."""
        last, folder = self._last(), f"version-{uuid.uuid4().hex[:12]}"
        df.write.parquet(os.path.join(self.path, folder))
        entry = self.spark.createDataFrame([(last[0] + 1 if last else 0, folder)], "n long, folder string")
        entry.coalesce(1).write.mode("append").parquet(os.path.join(self.path, "versions"))
        return self.read()
