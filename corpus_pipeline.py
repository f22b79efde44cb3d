"""Prepare a training corpus: from raw documents to balanced shards.

Each stage takes the documents that the one before has kept and returns
those it keeps, with the same columns; the last adds ``size``, ``shard`` and
``slot``.  Between stages the documents are written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import decontamination, language_id, ngram_join, sharding, source_mix
from orderflow.sources.tables import table_path
from orderflow.storage import work_dir

SHARDS = 40


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach, with ``lang`` set to it; texts without a letter go."""
    found = language_id.identify(docs, language_id.fit(docs)).filter("lang_pred <> 'und'")
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies (five-word shingles, 80% alike): the one with the smallest id."""
    return ngram_join.one_of_each_group(docs)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item of three words or more; shorter ones are everyday phrases."""
    return decontamination.without_benchmark(docs, spark.read.parquet(table_path(data_dir, "benchmark")), shortest=3)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents, and repeats and excerpts of them, that bring each source to its weight."""
    return source_mix.mix_sources(docs)


def balanced_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mixed documents with their shard and their slot in it."""
    return sharding.shard_by_bytes(docs, SHARDS)


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_texts),
    ("benchmark", clean_of_benchmark),
    ("mix", mixed_sources),
    ("shards", balanced_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; the stages' tables stay in the shared work folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        folder = work_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
