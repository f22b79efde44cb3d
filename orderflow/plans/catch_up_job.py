"""Load what the curated tables lack after an outage or a late start."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.catch_up import missing_events
from orderflow.operators.quality import enrich_events, invalid_rows, valid_rows
from orderflow.rules import DEFAULT_RULES, RuleProfile
from orderflow.schema import FACT_FIELDS, FACT_SCHEMA
from orderflow.sources.jsonl import scan_jsonl
from orderflow.sources.topic import decode_messages
from orderflow.storage import cut_lineage
from orderflow.streaming.sinks import _fs


def catch_up(records: DataFrame, lines: DataFrame, facts: str, errors: str, quarantine: str, rules: RuleProfile = DEFAULT_RULES, ingest_at=None) -> DataFrame:
    """Append the events that the Parquet tables ``facts`` and ``errors`` lack; returns them.

    ``records`` are topic records, ``lines`` uploaded JSON lines.  Upload lines
    without an event id go to the folder ``quarantine``, each once.  Events are
    looked up in both tables, so a rerun loads nothing, and one after a failure
    between the two appends loads just the rest.  Files that were uploaded since
    the last run are loaded by the next.  One writer at a time is assumed.
    """
    spark = records.sparkSession
    stored = spark.read.schema(FACT_SCHEMA).parquet(facts).unionByName(spark.read.schema(FACT_SCHEMA).parquet(errors))
    uploads = scan_jsonl(lines)
    batch = (stored.agg(F.max("batch_id")).first()[0] or 0) + 1
    events = enrich_events(missing_events(decode_messages(records), uploads, stored), rules, ingest_at)
    loaded = cut_lineage(events.withColumn("batch_id", F.lit(batch).cast("long")).select(*FACT_FIELDS))

    line = ["file_name", "line_no"]
    unknown = uploads.filter("event_id is null").select(*line).distinct()
    fs, path = _fs(spark, quarantine)
    if fs.exists(path):
        unknown = unknown.join(spark.read.parquet(quarantine).select(*line), line, "left_anti")
    cut_lineage(lines.join(unknown, line).dropDuplicates(line)).write.mode("append").parquet(quarantine)
    valid_rows(loaded).write.mode("append").parquet(facts)
    invalid_rows(loaded).write.mode("append").parquet(errors)
    return loaded
