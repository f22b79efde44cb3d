"""Idempotent micro-batch table sinks on plain Parquet folders.

A curated table is a folder partitioned by the UTC date of its rows, then by
``loader`` (which job wrote them) and ``batch_id``.  A micro-batch is written
in one pass and replaces exactly its own ``…/loader=…/batch_id=…`` folders, so
a batch that is replayed after a crash between the write and the checkpoint
commit replaces its earlier output instead of duplicating it.  A table is
bound to one checkpoint per loader: batch ids restart at 0 under a new
checkpoint, so writing a table from a different checkpoint would overwrite
older batches, and is refused.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.schema import FACT_SCHEMA, METRIC_LOG_SCHEMA

_BINDING = "_bound_checkpoint_{loader}"
_OWNER = "_orderflow_sink"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _qualified(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def bind_checkpoint(spark: SparkSession, tables: Sequence[str], checkpoint_path: str, loader: str) -> None:
    """Tie each (table, loader) to one checkpoint and the checkpoint to these tables; refuse a mismatch."""
    ckpt_q = _qualified(spark, checkpoint_path)
    markers = {t: f"{t.rstrip('/')}/{_BINDING.format(loader=loader)}" for t in tables}
    bound = {t: _read_text(spark, marker) for t, marker in markers.items()}
    for table, checkpoint in bound.items():
        if checkpoint is not None and checkpoint != ckpt_q:
            raise RuntimeError(f"table {table} (loader {loader}) is bound to checkpoint {checkpoint}, not {ckpt_q}")
    owner = f"{checkpoint_path.rstrip('/')}/{_OWNER}"
    owned, owns = _read_text(spark, owner), "|".join([*(_qualified(spark, t) for t in tables), loader])
    if owned is not None and owned != owns:
        raise RuntimeError(f"checkpoint {ckpt_q} belongs to {owned}, not {owns}")
    for table, marker in markers.items():
        if bound[table] is None:
            _write_text(spark, marker, ckpt_q)
    if owned is None:
        _write_text(spark, owner, owns)


#: Files that a batch of metrics leaves for each date at most.
METRIC_FILES = 4
#: A batch with more events than this is written by several tasks, even if all have the same date.
FILE_ROWS = 50_000
# The time column whose UTC date partitions each table kind.
DATE_SOURCE = {"event_timestamp": "event_date", "window_start": "window_date"}


def utc_date(ts):
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def write_batch(df: DataFrame, table_path: str, loader: str, batch_id: int, columns: Sequence[str], rows: int = 0) -> None:
    """Put the rows of one (loader, batch) in the table, in place of any the same batch left before.

    Rows are gathered by the UTC date of their event time (facts, errors) or
    window start (metrics), so a batch leaves few files per date: one, unless
    adaptive execution splits a large date.  If the caller knows that there
    are more than ``FILE_ROWS`` rows, dates are split earlier, so that one task
    doesn't write while the other cores wait.  Stateful queries run without
    adaptive execution.  There a date's metrics, which are small beside the
    events, go to ``METRIC_FILES`` files at most.  No rows leave no folder.
    """
    source = next(c for c in DATE_SOURCE if c in columns)
    date = DATE_SOURCE[source]
    placed = df.select(
        *[c for c in columns if c != "batch_id"],
        utc_date(F.col(source)).alias(date), F.lit(loader).alias("loader"), F.lit(int(batch_id)).cast("long").alias("batch_id"),
    )
    if source == "window_start":
        spread = F.pmod(F.hash("window_start"), F.lit(METRIC_FILES))
        placed = placed.repartition(date, spread)
    elif rows > FILE_ROWS:
        piece = F.pmod(F.xxhash64("event_id", "kafka_partition", "kafka_offset"), F.lit(-(-rows // FILE_ROWS)))
        placed = placed.withColumn("_piece", piece).hint("rebalance", date, "_piece").drop("_piece")
    else:
        placed = placed.hint("rebalance", date)
    (
        placed.write.partitionBy(date, "loader", "batch_id")
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .parquet(table_path)
    )


class BatchSink:
    """``foreachBatch`` writer: writes each batch once, stamps the batch id, fixes the column order.

    ``after_write`` gets the fact or error rows as they were written, if there were any.
    """

    def __init__(
        self,
        table_path: str,
        loader: str,
        columns: Sequence[str],
        after_write: Callable[[DataFrame, int], None] | None = None,
    ) -> None:
        self.table_path = table_path
        self.loader = loader
        self.columns = list(columns)
        self.after_write = after_write

    def __call__(self, batch_df: DataFrame, batch_id: int, rows: int = 0) -> None:
        write_batch(batch_df, self.table_path, self.loader, batch_id, self.columns, rows)
        if self.after_write is not None:
            written = read_fact_batch(batch_df.sparkSession, self.table_path, self.loader, batch_id)
            if written is not None:
                self.after_write(written, batch_id)


def _read(spark: SparkSession, table_path: str, folders: str, schema: T.StructType, date_column: str) -> DataFrame:
    placed = [T.StructField(date_column, T.DateType()), T.StructField("loader", T.StringType()), T.StructField("batch_id", T.LongType())]
    full = T.StructType([f for f in schema.fields if f.name != "batch_id"] + placed)
    return spark.read.schema(full).option("basePath", table_path).parquet(folders)


def read_batched_table(spark: SparkSession, path: str, schema: T.StructType, date_column: str, with_date: bool = False, with_loader: bool = False) -> DataFrame:
    """Read a date/loader/batch partitioned table with an explicit schema (so ``batch_id`` is bigint).

    ``with_date`` and ``with_loader`` keep these partition columns, so filters
    on them prune folders.  A table no batch has been written to yet reads as empty.
    """
    kept = [*([T.StructField(date_column, T.DateType())] if with_date else []), *([T.StructField("loader", T.StringType())] if with_loader else [])]
    fs, p = _fs(spark, path)
    if not fs.exists(p) or not [s for s in fs.listStatus(p) if s.getPath().getName().startswith(f"{date_column}=")]:
        return spark.createDataFrame([], T.StructType(schema.fields + kept))
    return _read(spark, path, path, schema, date_column).select(*schema.fieldNames(), *[f.name for f in kept])


def read_fact_batch(spark: SparkSession, path: str, loader: str, batch_id: int) -> DataFrame | None:
    """The rows that one batch left in a fact or error table, None if it had none; other batches' folders aren't listed."""
    folders = f"{path.rstrip('/')}/event_date=*/loader={loader}/batch_id={int(batch_id)}"
    fs, p = _fs(spark, folders)
    if not fs.globStatus(p):
        return None
    return _read(spark, path, folders, FACT_SCHEMA, "event_date").select(*FACT_SCHEMA.fieldNames())


def read_fact_table(spark: SparkSession, path: str, with_date: bool = False) -> DataFrame:
    return read_batched_table(spark, path, FACT_SCHEMA, "event_date", with_date)


def read_metric_log(spark: SparkSession, path: str, with_date: bool = False, with_loader: bool = False) -> DataFrame:
    return read_batched_table(spark, path, METRIC_LOG_SCHEMA, "window_date", with_date, with_loader)


def compact_table(table: DataFrame, target: str, date_column: str) -> None:
    """Write a table, read ``with_date``, to the new folder ``target`` with few files per date.

    Many small micro-batches leave many small files.  The copy keeps every
    row and its batch id, and is partitioned by date alone.  The source
    stays as it is: its streams go on writing there.
    """
    table.hint("rebalance", date_column).write.partitionBy(date_column).parquet(target)


__all__ = [
    "BatchSink", "bind_checkpoint", "compact_table", "read_batched_table", "read_fact_batch",
    "read_fact_table", "read_metric_log", "utc_date", "write_batch",
]
