"""Reading the stored input tables.

Each table is a Parquet dataset named ``<name>.parquet`` under a tables folder. Reads
declare nothing beyond the path, so Catalyst prunes columns and pushes filters into
the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan one stored table, optionally only some of its columns."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def fare_taps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw tap table: one row per tap as delivered, partitioned by settlement ``day``."""
    return read_table(spark, tables_dir, "fare_taps")
