"""The stored views return what the DataFrame views return, also to another session."""

import uuid

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from orderflow.plans.views import VIEW_NAMES, mart_views, store_mart_views
from orderflow.sources.tables import read_table

TIMES = ("event_timestamp", "window_start", "window_end")


@pytest.mark.parametrize("recent", [True, False])
def test_stored_views_match(spark, scratch, recent):
    name = f"views_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch}/{name}'")
    names = ["fact_events", "error_events", "metric_log", "anomaly_insights"]
    # Some rows are moved into the trailing hour: the last hour before 2 March starts 10 minutes from its end.
    now = spark.sql("SELECT unix_micros(current_timestamp()) AS t").first().t
    shift = now - 1_772_409_600_000_000 + (600_000_000 if recent else -10**15)
    for table in names:
        rows = read_table(spark, data_dir("odd"), table)
        moved = {c: F.timestamp_micros(F.unix_micros(c) + shift) for c in TIMES if c in rows.columns}
        rows.withColumns(moved).write.option("path", f"{scratch}/{name}-{table}").saveAsTable(f"{name}.{table}")
    tables = [f"{name}.{t}" for t in names]
    store_mart_views(spark, *tables, namespace=name)
    other = spark.newSession()
    expected = mart_views(*map(spark.table, tables))
    for view in VIEW_NAMES:
        got, want = other.table(f"{name}.{view}"), expected[view]
        assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in want.schema], view
        assert sorted(map(repr, got.drop("generated_at").collect())) == sorted(map(repr, want.drop("generated_at").collect())), view
    assert (other.table(f"{name}.vw_ai_business_summary").first().total_orders > 0) == recent
