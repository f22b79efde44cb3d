"""Locating and reading the tables of one data folder.

A data folder holds one Parquet table per name: the topic records
(``order_messages``), landed JSON lines (``backfill_lines``) and the four
curated tables (``fact_events``, ``error_events``, ``metric_log``,
``anomaly_insights``).  Columns are selected in their declared order so
that downstream code never depends on the physical column order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.schema import FACT_FIELDS, INSIGHT_FIELDS, METRIC_LOG_FIELDS

TABLE_COLUMNS = {
    "order_messages": ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"],
    "backfill_lines": ["file_name", "line_no", "line"],
    "fact_events": FACT_FIELDS,
    "error_events": FACT_FIELDS,
    "metric_log": METRIC_LOG_FIELDS,
    "anomaly_insights": INSIGHT_FIELDS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*[F.col(c) for c in cols]) if cols else df
