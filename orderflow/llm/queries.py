"""The corpus operators applied to the tables of a data folder, each to the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import (decontamination, impact_search, language_id, lexical_search, line_dedup, neighbours, ngram_join, secret_scan, sharding,
                           source_mix, whitening)
from orderflow.sources.tables import table_path


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones; the rest is held out."""
    docs = _read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.fit(docs.filter(~held_out))
    return language_id.identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85% or more of their four-word shingles."""
    return ngram_join.similar_groups(_read(spark, data_dir, "documents"), width=4, percent=85)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in 40 shards of near equal bytes."""
    docs = _read(spark, data_dir, "documents")
    slim = sharding.shard_by_bytes(docs.select("doc_id", "text"), 40)
    crc = F.crc32(F.coalesce("text", F.lit("")))
    return slim.select("doc_id", "size", crc.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the passages of three or more lines, or whole shorter texts, that stand earlier in the corpus."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark item."""
    return decontamination.contained_items(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the certain kinds, their spans' digest, and all spans."""
    found = secret_scan.find_secrets(_read(spark, data_dir, "documents"))
    kinds = ("assign", "access", "hex")
    number = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, kinds), F.sha2(secret_scan.span_list(F.col("found"), kinds), 256).alias("base_sha256"),
                        secret_scan.span_list(F.col("found")).alias("spans"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix takes of each document."""
    return source_mix.plan_mix(_read(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    return neighbours.nearest(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def largest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector, exactly."""
    return impact_search.largest_products(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty highest-ranked documents for each benchmark item."""
    return lexical_search.best_documents(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's coordinates along the 16 strongest components, in units of their deviation."""
    return whitening.whiten(_read(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
