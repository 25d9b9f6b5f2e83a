"""What a re-delivered settlement day would change, before it replaces the stored one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.functions.schema import TAP_COLUMNS
from faregate.operators.cleaning import select_days
from faregate.sources.pages import INGEST_PAGES_TO_RAW_SQL, PAGE_COMPLETENESS_AUDIT_SQL


def review_redelivered_days(stored: DataFrame, delivered: DataFrame, completeness: DataFrame) -> DataFrame:
    """Per delivered day: distinct taps on each side, kept, added and lost ones, and the pages
    missing from the day's download runs (NULL without a run).

    Both sides go through one aggregation over whole rows, in which repeats and NULLs take
    care of themselves. Of the stored table only the delivered days are read.
    """
    days = [r["day"] for r in delivered.select("day").distinct().collect()]
    both = select_days(stored, days).select(*TAP_COLUMNS, F.lit(1).alias("side")).unionByName(delivered.select(*TAP_COLUMNS, F.lit(2).alias("side")))
    # 1: stored only, 2: delivered only, 3: both.
    rows = both.groupBy(*TAP_COLUMNS).agg(F.bit_or("side").alias("side"))
    counted = rows.groupBy("day").agg(
        F.count_if(F.col("side") != 2).alias("n_stored"),
        F.count_if(F.col("side") != 1).alias("n_delivered"),
        F.count_if(F.col("side") == 3).alias("n_kept"),
        F.count_if(F.col("side") == 2).alias("n_added"),
        F.count_if(F.col("side") == 1).alias("n_lost"),
    )
    missing = completeness.groupBy("settle_day").agg(F.sum("n_missing").alias("n_missing_pages"))
    return counted.join(missing, F.col("day") == F.col("settle_day"), "left").drop("settle_day")


# Reference SQL (DuckDB) over the stored tables ``fare_taps``, ``tap_pages`` and ``fetch_runs``.
REVIEW_REDELIVERED_DAYS_SQL = (
    f"WITH d AS (SELECT DISTINCT * FROM ({INGEST_PAGES_TO_RAW_SQL})), s AS (SELECT DISTINCT {', '.join(TAP_COLUMNS)} FROM fare_taps), "
    f"k AS (SELECT {', '.join(TAP_COLUMNS)} FROM d INTERSECT SELECT * FROM s), "
    f"p AS (SELECT settle_day, sum(n_missing)::BIGINT AS n FROM ({PAGE_COMPLETENESS_AUDIT_SQL}) GROUP BY settle_day), "
    "c AS (SELECT day, count(*) AS n_delivered, (SELECT count(*) FROM s WHERE s.day IS NOT DISTINCT FROM d.day) AS n_stored, "
    "(SELECT count(*) FROM k WHERE k.day IS NOT DISTINCT FROM d.day) AS n_kept FROM d GROUP BY day) "
    "SELECT day, n_stored, n_delivered, n_kept, n_delivered - n_kept AS n_added, n_stored - n_kept AS n_lost, "
    "p.n AS n_missing_pages FROM c LEFT JOIN p ON p.settle_day = c.day"
)
