"""Topic records: read (batch or stream), decode, replay from offsets.

A topic record carries ``key, value, topic, partition, offset, timestamp``.
The same decoder serves a Kafka source, a file stream over a dump of the
topic, and a batch table of records.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.decode import NUMBER_TEXTS, bytes_to_text, mistyped_numbers, named_event_columns, with_parsed_event
from orderflow.schema import DECODED_FIELDS, LINEAGE_FIELDS, MESSAGE_SCHEMA


def _parsed(records: DataFrame) -> DataFrame:
    """Lineage columns, the value's text ``_raw`` and its parsed ``_event``."""
    return with_parsed_event(
        records.select(
            bytes_to_text(F.col("value")).alias("_raw"),
            F.col("topic"),
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            F.col("timestamp").alias("kafka_timestamp"),
        )
    )


def decode_messages(records: DataFrame) -> DataFrame:
    """Topic records -> 17 typed event fields + ``topic, kafka_partition, kafka_offset, kafka_timestamp``.

    The key is dropped.  An undecodable value gives a row whose event fields
    are all NULL; the row is kept so it can reach the error table.
    """
    return _parsed(records).select(*named_event_columns(), *LINEAGE_FIELDS)


def parsed_messages(records: DataFrame) -> DataFrame:
    """:func:`decode_messages` with the value's text ``_raw`` and whether it ``is_object``, one JSON object."""
    return _parsed(records).select("_raw", F.coalesce(F.col("_event").isNotNull(), F.lit(False)).alias("is_object"), *named_event_columns(), *LINEAGE_FIELDS)


def decode_mistyped_numbers(records: DataFrame) -> DataFrame:
    """The records that lack a number, decoded with numbers of the wrong JSON type read as well.

    ``"3"``, ``3.0`` and ``"3.0"`` all give quantity 3, and ``"12.50"`` a price
    of 12.5.  Columns are those of :func:`decode_messages`.  Only records with
    a missing number are parsed a second time.
    """
    numbers = NUMBER_TEXTS.fieldNames()
    lacking = _parsed(records).select("_raw", *named_event_columns(), *LINEAGE_FIELDS).filter(" or ".join(f"{n} is null" for n in numbers))
    read = mistyped_numbers("_numbers", "_raw")
    return (with_parsed_event(lacking, "_raw", "_numbers", NUMBER_TEXTS)
            .withColumns({n: F.coalesce(F.col(n), read[n]) for n in numbers}).select(*DECODED_FIELDS))


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to one topic; lost offsets are tolerated rather than fatal.

    ``max_offsets_per_trigger`` bounds a micro-batch (and so the memory a
    sink holds); ``min_partitions`` splits large topic partitions into more
    Spark tasks, so decoding keeps every core busy without a shuffle.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def read_record_files_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream topic records landed as Parquet files (a topic dump), oldest file first.

    ``path`` is a landing folder, or a single file, which is watched through a
    glob that matches only that file (a file stream needs a folder or glob).
    With ``max_files_per_trigger`` few tasks read each micro-batch, so its
    records are then dealt to all cores: decoding takes far longer than reading.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.parquet(_watchable(spark, path))
    return records.repartition(spark.sparkContext.defaultParallelism) if max_files_per_trigger else records


def _watchable(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        stripped = path.rstrip("/")
        return f"{stripped[:-1]}[{stripped[-1]}]"
    return path


def start_filter(start: str | Mapping[int, int]) -> Column:
    """Predicate selecting records at or after a consumer's start position.

    ``start`` is ``'earliest'``, ``'latest'`` (no existing record) or a map
    from partition to first offset; partitions absent from the map start at
    their earliest record.  Offsets below the first available one simply read
    from the first (lost offsets are tolerated).  The predicate is a plain
    OR of column comparisons, so it reaches the Parquet scan.
    """
    if isinstance(start, str):
        if start == "earliest":
            return F.lit(True)
        if start == "latest":
            return F.lit(False)
        raise ValueError(f"start must be 'earliest', 'latest' or a partition->offset map, not {start!r}")
    if not start:
        return F.lit(True)
    listed = [int(p) for p in start]
    cond = ~F.col("partition").isin(listed)
    for partition, offset in start.items():
        cond = cond | ((F.col("partition") == int(partition)) & (F.col("offset") >= int(offset)))
    return cond


def replay_from_offsets(records: DataFrame, start: str | Mapping[int, int] = "earliest") -> DataFrame:
    """Decode the records a consumer restarted at ``start`` would read."""
    return decode_messages(records.filter(start_filter(start)))
