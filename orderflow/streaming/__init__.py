"""Structured Streaming jobs and their idempotent table sinks."""

from orderflow.streaming.pipeline import (
    BACKLOG_TRIGGER,
    TRIGGER,
    StreamTables,
    await_all,
    run_backlog,
    start_console_metrics,
    start_sales_stream,
)
from orderflow.streaming.sinks import BatchSink, bind_checkpoint, read_fact_table, read_metric_log

__all__ = [
    "BACKLOG_TRIGGER", "BatchSink", "StreamTables", "TRIGGER", "await_all", "bind_checkpoint",
    "read_fact_table", "read_metric_log", "run_backlog", "start_console_metrics", "start_sales_stream",
]
