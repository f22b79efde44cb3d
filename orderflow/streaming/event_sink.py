"""Sorts each micro-batch of events into the fact and error tables, and reports on it."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.operators.metrics import DIMENSIONS
from orderflow.operators.quality import INVALID, VALID, invalid_rows, valid_rows
from orderflow.schema import FACT_FIELDS
from orderflow.streaming.sinks import BatchSink, _fs, write_batch

_COUNTS = ("input_rows", "fact_rows", "error_rows", "late_rows", "metric_rows")
BATCH_REPORT = T.StructType([
    T.StructField("batch_no", T.LongType()), T.StructField("first_arrival", T.TimestampType()), T.StructField("last_arrival", T.TimestampType()),
    *(T.StructField(c, T.LongType()) for c in _COUNTS),
    T.StructField("watermark", T.TimestampType()), T.StructField("processing_seconds", T.DoubleType()),
])
_MINUTE = 60_000_000


def report_path(late_drops: str, loader: str) -> str:
    return f"{late_drops.rstrip('/')}/_batches/loader={loader}"


def read_batch_report(spark: SparkSession, late_drops: str, loader: str = "sales_stream") -> DataFrame:
    """One row per micro-batch of a stream that stores its late events in ``late_drops``.

    ``late_rows`` are the valid events that came after their minute was closed,
    ``metric_rows`` the minute groups that the others changed, and
    ``watermark`` the time up to which minutes were closed.
    """
    path = report_path(late_drops, loader)
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return spark.createDataFrame([], BATCH_REPORT)
    return spark.read.schema(T.StructType([*BATCH_REPORT.fields, T.StructField("newest", T.LongType())])).parquet(f"{path}/batch=*").select(*BATCH_REPORT.fieldNames())


class EventSink:
    """``foreachBatch`` writer of enriched events: decodes a batch once for all that is stored of it.

    With ``late_drops`` it also stores the valid events that the metrics drop as
    late, and the batch's figures.  Spark's watermark for a batch is the newest
    event time of the batches before less the delay; an event is dropped if its
    minute has ended by then.  The newest time is stored with each batch, so a
    restart goes on from there, and a replayed batch replaces its own figures.
    """

    def __init__(self, facts: str, errors: str, loader: str, after_write: Callable[[DataFrame, int], None] | None = None,
                 late_drops: str | None = None, delay_micros: int = 0) -> None:
        self.sinks = {VALID: BatchSink(facts, loader, FACT_FIELDS, after_write), INVALID: BatchSink(errors, loader, FACT_FIELDS, after_write)}
        self.tables = [facts, errors, *([late_drops] if late_drops else [])]
        self.loader, self.late_drops, self.delay = loader, late_drops, delay_micros
        self._newest: dict[int, int] | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        started = time.monotonic()
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # This pass decodes the batch; the counts tell how far to spread the writes.
            rows = dict(batch.groupBy("quality_status").count().collect())
            self.sinks[VALID](valid_rows(batch), batch_id, rows.get(VALID, 0))
            self.sinks[INVALID](invalid_rows(batch), batch_id, rows.get(INVALID, 0))
            if self.late_drops:
                self._report(batch, int(batch_id), started)
        finally:
            batch.unpersist()

    def _watermark(self, spark: SparkSession, batch_id: int) -> int:
        """The watermark of a batch; after a restart the earlier batches' newest time is read from their figures."""
        if self._newest is None:
            self._newest = {}
            path = report_path(self.late_drops, self.loader)
            fs, p = _fs(spark, path)
            if fs.exists(p):
                known = spark.read.parquet(f"{path}/batch=*").filter(F.col("batch_no") < batch_id).agg(F.max("newest")).first()[0]
                self._newest = {-1: known} if known is not None else {}
        return max([0, *(newest - self.delay for b, newest in self._newest.items() if b < batch_id)])

    def _report(self, batch: DataFrame, batch_id: int, started: float) -> None:
        spark = batch.sparkSession
        watermark = self._watermark(spark, batch_id)
        at = F.unix_micros("event_timestamp")
        minute = at - F.pmod(at, F.lit(_MINUTE))
        valid = F.col("quality_status") == VALID
        late = valid & F.coalesce(minute + _MINUTE <= watermark, F.lit(False))
        figures = batch.agg(
            F.min("kafka_timestamp").alias("first_arrival"), F.max("kafka_timestamp").alias("last_arrival"), F.count(F.lit(1)).alias("input_rows"),
            F.count_if(valid).alias("fact_rows"), F.count_if(~valid).alias("error_rows"), F.count_if(late).alias("late_rows"),
            F.count_distinct(F.when(valid & ~late & at.isNotNull(), F.struct(minute.alias("minute"), *DIMENSIONS))).alias("metric_rows"),
            F.max(F.when(valid, at)).alias("newest")).first()
        write_batch(batch.filter(late), self.late_drops, self.loader, batch_id, FACT_FIELDS, figures.late_rows)
        if figures.newest is not None:
            self._newest[batch_id] = figures.newest
        stored = spark.createDataFrame([figures], "first_arrival timestamp, last_arrival timestamp, input_rows long, fact_rows long, error_rows long, late_rows long, metric_rows long, newest long")
        (stored.withColumns({"batch_no": F.lit(batch_id).cast("long"), "watermark": F.timestamp_micros(F.lit(watermark)), "processing_seconds": F.lit(time.monotonic() - started)})
         .select(*BATCH_REPORT.fieldNames(), "newest").coalesce(1).write.mode("overwrite").parquet(f"{report_path(self.late_drops, self.loader)}/batch={batch_id}"))
