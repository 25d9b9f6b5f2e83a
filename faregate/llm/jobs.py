"""Runnable jobs: each takes a SparkSession and the folder that holds the input tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.llm import decontamination, fingerprints, language_id, language_model, lexical_search, near_duplicates, packing, quality, sharding, token_files, toxicity, web_archive


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    """The part of 0 to ``parts - 1`` that a document falls into by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _label(spark: SparkSession, tables_dir: str, name: str, learn_from: Column) -> DataFrame:
    return _table(spark, tables_dir, "labels").where(learn_from).select("doc_id", F.col(name).alias("label"))


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """Labelled examples of ``labels.toxic``, without the held-out fifth of documents."""
    return toxicity.fit_toxicity(_table(spark, tables_dir, "documents"), _label(spark, tables_dir, "toxic", _fold(5) != 0))


def quality_model(spark: SparkSession, tables_dir: str) -> quality.QualityModel:
    """A classifier of ``labels.quality``, fitted without the held-out quarter of documents."""
    return quality.fit_quality(_table(spark, tables_dir, "documents"), _label(spark, tables_dir, "quality", _fold(4) != 2))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; 0.5 and more counts as toxic."""
    scored = toxicity.score_toxicity(_table(spark, tables_dir, "documents"), toxicity_model(spark, tables_dir))
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", predicted.alias("predicted"), "evidence")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; 0.7 and more counts as good."""
    scored = quality.score_quality(_table(spark, tables_dir, "documents"), quality_model(spark, tables_dir))
    predicted = (F.col("score") >= 0.7).cast("int")
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", predicted.alias("predicted"))


def token_files_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents, written as plane-shuffled files and read back."""
    docs = _table(spark, tables_dir, "documents")
    return token_files.token_file_round_trip(spark, docs, _tokenizer("word_bpe_49k.json"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in random order in 24 shards of equal row counts."""
    return sharding.shard_assignment(_table(spark, tables_dir, "documents"))


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Sequences of up to 2048 tokens with their ids and the documents they hold."""
    return packing.pack_documents(docs, _tokenizer("byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: the place and a checksum of every piece."""
    return packing.piece_checksums(pack_for_training(_table(spark, tables_dir, "documents")))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to an indexed web archive and read back by lookup."""
    return web_archive.archive_round_trip(spark, _table(spark, tables_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), size=4, percent=80)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of the documents outside the held-out seventh."""
    docs = _table(spark, tables_dir, "documents")
    model = language_model.fit_language_model(docs.where(_fold(7) != 2))
    scored = language_model.score_texts(docs, model)
    return scored.select("doc_id", (_fold(7) == 2).alias("held_out"), *scored.columns[1:])


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of half-edited ones, with their likeness."""
    return fingerprints.edited_fingerprints(_table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the passage; clean documents have no row."""
    docs, benchmark = (_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return decontamination.benchmark_passages(docs, benchmark)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from ``documents.lang`` outside the held-out third."""
    docs = _table(spark, tables_dir, "documents")
    found = language_id.identify_languages(docs, language_id.fit_language_id(docs.where(_fold(3) != 1)))
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return lexical_search.best_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
