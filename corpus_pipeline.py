"""A training corpus from raw documents: filter, deduplicate, decontaminate and pack.

``run(spark, tables_dir)`` takes the ``documents`` in ``tables_dir`` through all stages.
Every stage works on all documents the one before it kept, and its result is stored. All
but the last return documents with their columns as they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.llm import decontamination, jobs, near_duplicates, quality, toxicity
from faregate.llm.store import stored


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a stored ``_row`` that no other row has; doc_id may repeat or be null."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")


def _by_row(keyed: DataFrame) -> DataFrame:
    """The texts as operators take them, with the row's key as doc_id."""
    return keyed.select(F.col("_row").alias("doc_id"), "text")


def _without(keyed: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents without the rows whose key is a doc_id of ``rejected``."""
    return keyed.join(rejected.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(*keyed.drop("_row").columns)


def _apart(docs: DataFrame) -> DataFrame:
    """The documents as scorers take them: ``text``, and all other columns in ``rest``."""
    rest = F.struct(*(c for c in docs.columns if c != "text"))
    return docs.select("doc_id", "text", rest.alias("rest"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes documents with a toxicity score of 0.5 or more."""
    scored = toxicity.score_toxicity(_apart(docs), jobs.toxicity_model(spark, tables_dir), keep=["text", "rest"])
    return scored.where("score < 0.5").select("text", "rest.*").select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes documents with a quality score below 0.7."""
    scored = quality.score_quality(_apart(docs), jobs.quality_model(spark, tables_dir), keep=["text", "rest"])
    return scored.where("score >= 0.7").select("text", "rest.*").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of every group of near duplicates: one with the smallest doc_id."""
    keyed = _keyed(docs)
    groups = near_duplicates.near_duplicates(_by_row(keyed)).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    kept = keyed.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first.alias("first"))
    return keyed.join(kept.select("first._row"), "_row", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes documents that repeat a benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    keyed = _keyed(docs)
    return _without(keyed, decontamination.benchmark_passages(_by_row(keyed), benchmark))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of up to 2048, returned with their ids."""
    return jobs.pack_for_training(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
