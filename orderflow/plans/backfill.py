"""Loading landed JSON-lines files into the fact and error tables, once per file.

The loaded-file manifest lives beside the fact table.  A run anti-joins the
scanned lines with the manifest on the file name, so files loaded by an
earlier run are skipped; the manifest only grows by one row per file.

A run's batch id is one more than the highest in the manifest, and the
manifest is appended last.  A run that dies before that leaves the manifest
as it was, so the rerun gets the same batch id and overwrites the same
``loader=backfill/batch_id=…`` folders instead of loading the files twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.quality import enrich_events, invalid_rows, valid_rows
from orderflow.rules import DEFAULT_RULES, RuleProfile
from orderflow.schema import FACT_FIELDS
from orderflow.sources.jsonl import scan_jsonl
from orderflow.storage import cut_lineage
from orderflow.streaming.sinks import _fs, write_batch

LOADER = "backfill"


def manifest_path(fact_path: str) -> str:
    return f"{fact_path.rstrip('/')}/_loaded_files"


def load_backfill(
    lines: DataFrame,
    fact_path: str,
    error_path: str,
    ingest_at: dt.datetime | str | None = None,
    rules: RuleProfile = DEFAULT_RULES,
) -> DataFrame:
    """Load every not-yet-loaded file among ``lines``; returns the rows appended (both tables).

    Each scanned line is cleaned and flagged like a topic record, with NULL
    topic lineage; blank lines give no row, broken lines are error rows.
    """
    spark = lines.sparkSession
    manifest = manifest_path(fact_path)
    fs, p = _fs(spark, manifest)
    batch_id = 0
    if fs.exists(p):
        previous = spark.read.parquet(manifest)
        last = previous.agg(F.max("batch_id")).first()[0]
        batch_id = 0 if last is None else int(last) + 1
        lines = lines.join(previous.select("file_name").distinct(), "file_name", "left_anti")
    events = scan_jsonl(lines).drop("line_no")
    staged = cut_lineage(
        enrich_events(events, rules, ingest_at).withColumn("batch_id", F.lit(batch_id).cast("bigint")).select(*FACT_FIELDS)
    )
    valid, invalid = valid_rows(staged), invalid_rows(staged)
    if not valid.isEmpty():
        write_batch(valid, fact_path, LOADER, batch_id, FACT_FIELDS)
    if not invalid.isEmpty():
        write_batch(invalid, error_path, LOADER, batch_id, FACT_FIELDS)
    files = lines.select("file_name").distinct().withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    files.write.mode("append").parquet(manifest)
    return staged.select(*FACT_FIELDS)
