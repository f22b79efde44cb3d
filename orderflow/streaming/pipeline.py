"""The streaming sales job: topic records -> fact, error and metrics tables.

One enriched stream feeds two independent queries, each with its own
checkpoint.  One decodes each micro-batch once and sorts it into the fact and
the error table, and can keep a report of every batch and the events that the
metrics dropped as late.  The other writes watermarked per-minute metrics
(update mode) to the metrics change log.  Sinks are idempotent per micro-batch
(see :mod:`orderflow.streaming.sinks`).  The first failing query stops the
other and its error is raised.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators.metrics import minute_metrics
from orderflow.operators.quality import enrich_events, valid_rows
from orderflow.rules import DEFAULT_RULES, RuleProfile
from orderflow.schema import METRIC_LOG_FIELDS
from orderflow.sources.topic import decode_messages
from orderflow.streaming.event_sink import EventSink
from orderflow.streaming.sinks import BatchSink, bind_checkpoint

WATERMARK = "10 minutes"
TRIGGER = {"processingTime": "15 seconds"}
BACKLOG_TRIGGER = {"availableNow": True}


@dataclass(frozen=True)
class StreamTables:
    """Where one streaming job writes: its tables and the checkpoint base folder.

    What has no folder isn't computed: the events (both tables or neither) or
    the metrics.  With ``late_drops`` the job also stores the events dropped
    as late, and a report of each micro-batch.
    """

    facts: str | None
    errors: str | None
    metrics: str | None
    checkpoints: str
    late_drops: str | None = None


def _start(df: DataFrame, sink: Callable[[DataFrame, int], None], loader: str, tables: list[str], checkpoint: str, trigger: dict, name: str, mode: str = "append") -> StreamingQuery:
    bind_checkpoint(df.sparkSession, tables, checkpoint, loader)
    return (
        df.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .outputMode(mode)
        .trigger(**trigger)
        .queryName(name)
        .start()
    )


def start_sales_stream(
    records: DataFrame,
    tables: StreamTables,
    rules: RuleProfile = DEFAULT_RULES,
    trigger: dict | None = None,
    watermark: str = WATERMARK,
    loader: str = "sales_stream",
    after_write: Callable[[DataFrame, int], None] | None = None,
    rebalance: int | None = None,
) -> list[StreamingQuery]:
    """Start the event and metrics queries over a stream of topic records.

    ``trigger`` defaults to every 15 seconds; pass ``{"availableNow": True}``
    to process the backlog once and stop.  ``after_write`` runs after each
    fact or error micro-batch is written (for example the insight job).
    ``rebalance`` spreads each micro-batch's records over that many tasks
    before decoding; use it only for small sources with few splits (a Kafka
    source splits with its ``minPartitions`` option instead).
    """
    trigger = trigger or TRIGGER
    if rebalance:
        records = records.repartition(rebalance)
    enriched = enrich_events(decode_messages(records), rules)
    base = tables.checkpoints.rstrip("/")
    queries = []
    if tables.facts and tables.errors:
        events = EventSink(tables.facts, tables.errors, loader, after_write, tables.late_drops, _delay_micros(watermark))
        queries.append(_start(enriched, events, loader, events.tables, f"{base}/events", trigger, f"{loader}_events"))
    if tables.metrics:
        metrics = minute_metrics(valid_rows(enriched), distinct="approx", watermark=watermark)
        sink = BatchSink(tables.metrics, loader, METRIC_LOG_FIELDS)
        queries.append(_start(metrics, sink, loader, [tables.metrics], f"{base}/metric_log", trigger, f"{loader}_metrics", "update"))
    return queries


def start_console_metrics(records: DataFrame, rules: RuleProfile = DEFAULT_RULES, trigger: dict | None = None, watermark: str = WATERMARK) -> StreamingQuery:
    """The default entry point: per-minute metrics to the console, untruncated, no checkpoint."""
    enriched = enrich_events(decode_messages(records), rules)
    metrics = minute_metrics(valid_rows(enriched), distinct="approx", watermark=watermark)
    return (
        metrics.writeStream.format("console")
        .outputMode("update")
        .option("truncate", "false")
        .option("numRows", 2**31 - 1)
        .trigger(**(trigger or TRIGGER))
        .start()
    )


def await_all(queries: list[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait until every query ends; on the first failure, or after ``timeout_s``, stop all of them and raise an error."""
    deadline = None if timeout_s is None else dt.datetime.now() + dt.timedelta(seconds=timeout_s)
    try:
        while any(q.isActive for q in queries):
            for q in queries:
                if q.isActive:
                    q.awaitTermination(1)
                if not q.isActive and q.exception() is not None:
                    raise q.exception()
            if deadline is not None and dt.datetime.now() >= deadline and any(q.isActive for q in queries):
                raise TimeoutError(f"streaming queries still ran after {timeout_s} s")
        for q in queries:
            if q.exception() is not None:
                raise q.exception()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def _delay_micros(delay: str) -> int:
    amount, unit = delay.split()
    seconds = {"second": 1, "minute": 60, "hour": 3600}[unit.rstrip("s")]
    return int(float(amount) * seconds * 1_000_000)


def run_backlog(
    spark: SparkSession,
    records: DataFrame,
    tables: StreamTables,
    rules: RuleProfile = DEFAULT_RULES,
    loader: str = "sales_stream",
    after_write: Callable[[DataFrame, int], None] | None = None,
    timeout_s: float | None = None,
) -> None:
    """Process everything the source holds now, once, then stop (``availableNow``)."""
    queries = start_sales_stream(records, tables, rules, BACKLOG_TRIGGER, loader=loader, after_write=after_write)
    await_all(queries, timeout_s)
