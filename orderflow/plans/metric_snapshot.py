"""A stored snapshot of the latest metric versions, so that reports read little of the change log.

The stream logs a minute group again with each micro-batch that changed it, so
the log outgrows the groups many times.  The snapshot holds each group's latest
version up to some batch of each loader.  Reading merges it with the batches
after that one; of the log's files, only those are read.

A refresh writes the dates that changed to a new folder, then a small state
file that names the folder of each date and the batches covered.  Readers
follow the newest state file, so a refresh that dies leaves the snapshot as it
was.  The newest batch of a loader stays out: it may still be in the writing,
or be replayed after a crash.  One refresh at a time is assumed.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.metrics import latest_metrics
from orderflow.schema import METRIC_LOG_FIELDS, METRIC_LOG_SCHEMA
from orderflow.streaming.sinks import _fs, _read_text, _write_text, read_metric_log, utc_date

DATE = "window_date"


@dataclass
class SnapshotState:
    """The refresh that holds each date, and the last batch covered of each loader."""

    dates: dict[str, int] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)


def refresh_snapshot(spark: SparkSession, log_path: str, snapshot_path: str) -> list[str]:
    """Bring the snapshot up to the log's last finished batches; returns the dates written anew."""
    state = read_state(spark, snapshot_path)
    new = read_metric_log(spark, log_path, with_date=True, with_loader=True).filter(_after(state.batches))
    finished = {r.loader: r.newest - 1 for r in new.groupBy("loader").agg(F.max("batch_id").alias("newest")).collect()}
    changed = new.filter(~_after(finished))
    dates = sorted(str(r[0]) for r in changed.select(DATE).distinct().collect())
    if not dates:
        return []
    number = 1 + max([0, *_numbers(spark, snapshot_path, "refresh=")])
    known = _read_dates(spark, snapshot_path, {d: n for d, n in state.dates.items() if d in dates})
    merged = latest_metrics(known.unionByName(changed.select(*METRIC_LOG_FIELDS)))
    placed = merged.withColumn(DATE, utc_date(F.col("window_start"))).hint("rebalance", DATE)
    placed.write.partitionBy(DATE).parquet(f"{snapshot_path}/refresh={number}")
    _write_state(spark, snapshot_path, number, SnapshotState(state.dates | dict.fromkeys(dates, number), state.batches | finished))
    return dates


def read_latest_metrics(spark: SparkSession, log_path: str, snapshot_path: str) -> DataFrame:
    """The latest version of every metric group, as :func:`latest_metrics` finds it in the whole log."""
    state = read_state(spark, snapshot_path)
    later = read_metric_log(spark, log_path, with_loader=True).filter(_after(state.batches)).select(*METRIC_LOG_FIELDS)
    return latest_metrics(_read_dates(spark, snapshot_path, state.dates).unionByName(later))


def read_state(spark: SparkSession, snapshot_path: str) -> SnapshotState:
    numbers = _numbers(spark, snapshot_path, "_state-")
    return SnapshotState(**json.loads(_read_text(spark, f"{snapshot_path}/_state-{max(numbers)}"))) if numbers else SnapshotState()


def _write_state(spark: SparkSession, snapshot_path: str, number: int, state: SnapshotState) -> None:
    """Written under another name first, so that no reader meets half a file."""
    draft = f"{snapshot_path}/_draft-{number}"
    _write_text(spark, draft, json.dumps(asdict(state)))
    fs, path = _fs(spark, draft)
    if not fs.rename(path, _fs(spark, f"{snapshot_path}/_state-{number}")[1]):
        raise RuntimeError(f"could not publish refresh {number} of {snapshot_path}")


def _numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    fs, pattern = _fs(spark, f"{folder}/{prefix}*")
    return [int(s.getPath().getName().removeprefix(prefix)) for s in fs.globStatus(pattern) or []]


def _after(batches: dict[str, int]) -> Column:
    """Whether a log row is of a later batch than those given; on partition columns alone, so it prunes files."""
    later = F.lit(True)
    for loader, last in batches.items():
        later &= (F.col("loader") != loader) | (F.col("batch_id") > last)
    return later


def _read_dates(spark: SparkSession, snapshot_path: str, dates: dict[str, int]) -> DataFrame:
    folders = [f"{snapshot_path}/refresh={number}/{DATE}={date}" for date, number in dates.items()]
    return spark.read.schema(METRIC_LOG_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], METRIC_LOG_SCHEMA)
