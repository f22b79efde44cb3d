"""Uploaded JSON-lines files as a stream into the fact and error tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators.quality import enrich_events
from orderflow.rules import DEFAULT_RULES, RuleProfile
from orderflow.sources.jsonl import scan_jsonl
from orderflow.streaming.event_sink import EventSink
from orderflow.streaming.pipeline import TRIGGER, _start


def read_upload_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The events of the files that arrive in a folder or below it, each file once.

    Files must appear whole: write them elsewhere and move them in.  Lines have
    no numbers here, as a stream reads a file's pieces on their own.
    """
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.text(landing).select(F.col("_metadata.file_path").alias("file_name"), F.lit(None).cast("int").alias("line_no"), F.col("value").alias("line"))
    return scan_jsonl(lines).drop("line_no")


def start_upload_stream(
    spark: SparkSession,
    landing: str,
    facts: str,
    errors: str,
    checkpoint: str,
    rules: RuleProfile = DEFAULT_RULES,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
    loader: str = "uploads",
    after_write: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Load files as they arrive, beside the topic's stream if that runs: each loader has its own folders.

    The checkpoint remembers the files read, so a restart loads only new ones.
    A batch whose commit was lost is written again in its own place.
    """
    events = enrich_events(read_upload_stream(spark, landing, files_per_batch), rules)
    sink = EventSink(facts, errors, loader, after_write)
    return _start(events, sink, loader, sink.tables, checkpoint, trigger or TRIGGER, f"{loader}_events")
