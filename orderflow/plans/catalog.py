"""Namespaces and curated tables in the Spark catalog.

``create_tables`` declares the three namespaces and the four curated tables
over their storage folders (Parquet, partitioned the way the sinks write
them), so SQL clients can query them by name; ``store_mart_views`` in
:mod:`orderflow.plans.views` adds the report views on top.  Statements are
``IF NOT EXISTS``: running it again changes nothing.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.schema import FACT_SCHEMA, INSIGHT_SCHEMA, METRIC_LOG_SCHEMA
from orderflow.streaming.sinks import _fs, _read_text, _write_text

NAMESPACES = ("raw", "curated", "marts")


def _columns(schema: T.StructType, skip: tuple[str, ...] = ()) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name not in skip)


def table_ddl(name: str, location: str) -> str:
    """``CREATE TABLE IF NOT EXISTS`` for one curated table at ``location``."""
    if name in ("fact_events", "error_events"):
        cols = _columns(FACT_SCHEMA, ("batch_id",)) + ", `event_date` date, `loader` string, `batch_id` bigint"
        layout = "PARTITIONED BY (event_date, loader, batch_id)"
    elif name == "metric_log":
        cols = _columns(METRIC_LOG_SCHEMA, ("batch_id",)) + ", `window_date` date, `loader` string, `batch_id` bigint"
        layout = "PARTITIONED BY (window_date, loader, batch_id)"
    elif name == "anomaly_insights":
        cols, layout = _columns(INSIGHT_SCHEMA), ""
    else:
        raise ValueError(f"unknown curated table {name!r}")
    return f"CREATE TABLE IF NOT EXISTS curated.{name} ({cols}) USING parquet {layout} LOCATION '{location}'"


def create_tables(spark: SparkSession, locations: dict[str, str]) -> list[str]:
    """Create the namespaces and the curated tables at the given folders; returns the table names.

    The fact, error and metric tables carry the sinks' partition columns (UTC
    date, ``loader``, ``batch_id``) after the table's own columns.
    """
    for ns in NAMESPACES:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns}")
    created = []
    for name, location in locations.items():
        spark.sql(table_ddl(name, location))
        created.append(f"curated.{name}")
    refresh_partitions(spark, created)
    return created


def _write_new(rows: DataFrame, table: str) -> str:
    """Write rows into a new folder in the storage of the table's database; returns the folder."""
    database, name = table.split(".")
    home = rows.sparkSession.catalog.getDatabase(database).locationUri
    folder = f"{home.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(folder)
    return folder


def create_filled_tables(spark: SparkSession, rows: dict[str, DataFrame]) -> DataFrame:
    """Create the namespaces and, in ``curated``, each absent table with the given rows; describes all columns.

    A table that exists keeps its definition and rows.  A table appears in the
    catalog only after all its rows are written.  With a catalog that outlives the
    session, later sessions read the tables by name.
    Returns ``table_name, ordinal, column_name, data_type, row_count``.
    """
    for namespace in NAMESPACES:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    described = []
    for name, given in rows.items():
        table = f"curated.{name}"
        if not spark.catalog.tableExists(table):
            spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_columns(given.schema)}) USING parquet LOCATION '{_write_new(given, table)}'")
        stored = spark.table(table)
        columns = F.array(*[F.struct(F.lit(k).alias("ordinal"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"))
                            for k, f in enumerate(stored.schema.fields, 1)])
        described.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), F.inline(columns), "row_count"))
    out = described[0]
    for more in described[1:]:
        out = out.unionByName(more)
    return out.select("table_name", "ordinal", "column_name", "data_type", "row_count")


def _point_to(spark: SparkSession, table: str, folder: str) -> None:
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def _intentions(spark: SparkSession, tables: list[str]) -> str:
    """The folder that records where the tables were meant to point, one file for each joint change."""
    home = spark.catalog.getDatabase(tables[0].split(".")[0]).locationUri
    return f"{home.rstrip('/')}/_replaced/{'+'.join(sorted(tables))}"


def replace_rows(spark: SparkSession, rows: dict[str, DataFrame]) -> None:
    """Give catalog tables new rows, which may be computed from the old ones.

    All rows are written to new folders first; only then do the tables point
    to them.  If the job fails before that, every table is as it was.  If it
    fails when some tables are changed, :func:`finish_replacement` changes
    the rest; call it before reading them for the next change.  The old folders
    stay.  For tables without partitions.
    """
    folders = {table: _write_new(new, table) for table, new in rows.items()}
    _write_text(spark, f"{_intentions(spark, list(rows))}/{time.time_ns():020d}", json.dumps(folders))
    for table, folder in folders.items():
        _point_to(spark, table, folder)


def finish_replacement(spark: SparkSession, tables: list[str]) -> None:
    """Complete the tables' last joint change if it stopped half-way; else change nothing."""
    fs, path = _fs(spark, _intentions(spark, tables))
    if not fs.exists(path):
        return
    last = max(s.getPath().toString() for s in fs.listStatus(path))
    folders = json.loads(_read_text(spark, last))
    name = lambda location: location.rstrip("/").rsplit("/", 1)[-1]
    located = {t: name(spark.sql(f"DESCRIBE TABLE EXTENDED {t}").filter("col_name = 'Location'").first().data_type) for t in folders}
    waiting = [t for t, folder in folders.items() if located[t] != name(folder)]
    if len(waiting) < len(folders):
        for table in waiting:
            _point_to(spark, table, folders[table])


def refresh_partitions(spark: SparkSession, tables: list[str]) -> None:
    """Register micro-batch folders written since the last refresh."""
    for table in tables:
        if spark.sql(f"DESCRIBE TABLE {table}").filter("col_name = '# Partition Information'").count():
            spark.catalog.recoverPartitions(table)
