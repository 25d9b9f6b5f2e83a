"""Random shards of equal row counts by a two-pass external shuffle.

The first pass scatters records uniformly into buckets that fit in memory, by a seeded
hash. The second shuffles each bucket (Fisher-Yates) and writes it. Read bucket after
bucket, the result is one random order of all records; shards are equal consecutive runs
of it, so their row counts differ by one at most and few buckets cross a shard's limits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregate.llm.store import stored


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, key: str | None = "doc_id", bucket_bytes: int = 24 << 20
) -> DataFrame:
    """Every record of ``docs`` as the struct ``record``, with its ``shard`` and ``slot``.

    Shards count from 0, slots from 0 without gaps. The order depends on ``seed`` and the
    values of ``key`` alone, which should be nearly unique. With ``key=None`` records are
    scattered by their place in the stored table instead: repeated or null keys then
    spread evenly as well, but another split of the input gives another order. An empty
    table gives no rows; with fewer records than shards, some shards stay empty.
    """
    text_bytes = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)
    buckets = max(1, -(-(docs.agg(text_bytes).first()[0] or 0) // bucket_bytes))
    place = F.monotonically_increasing_id() if key is None else F.col(key)
    records = docs.select(
        F.struct(*docs.columns).alias("record"), F.xxhash64(F.lit(seed), place).alias("order")
    ).withColumn("bucket", F.pmod("order", F.lit(buckets)))

    def fisher_yates(bucket: pa.Table) -> pa.Table:
        number = bucket.column("bucket")[0].as_py()
        bucket = bucket.take(np.argsort(bucket.column("order").to_numpy(), kind="stable"))
        mixed = bucket.take(np.random.default_rng([seed, number]).permutation(len(bucket)))
        return mixed.select(["record", "bucket"]).append_column("at", pa.array(np.arange(len(bucket))))

    kind = records.schema["record"].dataType.simpleString()
    shuffled = stored(
        records.groupBy("bucket").applyInArrow(fisher_yates, f"record {kind}, bucket long, at long"), "shuffled"
    )
    # One row per bucket, so the running total is over a small table.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = shuffled.groupBy("bucket").agg(F.count("*").alias("n"))
    begins = sizes.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    total = shuffled.count()
    position = F.col("begin") + F.col("at")
    return (
        shuffled.join(F.broadcast(begins), "bucket")
        .withColumn("position", position)
        .withColumn("shard", F.expr(f"(position * {shards}) div {max(total, 1)}"))
        .select(
            "record",
            F.col("shard").cast("int").alias("shard"),
            F.expr(f"position - (shard * {total} + {shards - 1}) div {shards}").alias("slot"),
        )
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes the records as one folder per shard under ``path``, with their slots."""
    sharded.select("record.*", "slot", "shard").write.partitionBy("shard").parquet(path)


def shard_assignment(docs: DataFrame, shards: int = 24, seed: int = 0, **options: int) -> DataFrame:
    """Where each document went, from the shuffled records: size is UTF-8 bytes plus 8.

    Documents are scattered by their place in the stored table, so that a repeated or null
    doc_id does not gather in one task. ``options`` go to ``shuffle_into_shards``.
    """
    text = F.coalesce("record.text", F.lit(""))
    return shuffle_into_shards(docs.select("doc_id", "text"), shards, seed, key=None, **options).select(
        "record.doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
