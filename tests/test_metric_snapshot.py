"""Reports from the stored snapshot equal those from the whole change log."""

from pyspark.sql import functions as F

from conftest import data_dir
from orderflow.operators.metrics import latest_metrics
from orderflow.plans.metric_snapshot import read_latest_metrics, read_state, refresh_snapshot
from orderflow.sources.tables import read_table
from orderflow.streaming.sinks import read_metric_log, utc_date


def _log(rows, path, loader="sales_stream"):
    """Store log rows as the stream lays them out."""
    placed = rows.withColumns({"window_date": utc_date(F.col("window_start")), "loader": F.lit(loader)})
    placed.write.partitionBy("window_date", "loader", "batch_id").mode("append").parquet(path)


def _same(spark, log, snapshot):
    got, want = (sorted(map(repr, df.collect())) for df in (read_latest_metrics(spark, log, snapshot), latest_metrics(read_metric_log(spark, log))))
    assert got == want
    return len(got)


def test_snapshot_follows_the_log(spark, scratch):
    rows = read_table(spark, data_dir("odd"), "metric_log").repartition(1)
    batches = sorted(r[0] for r in rows.select("batch_id").distinct().collect())
    third = batches[len(batches) // 3]
    day_before = rows.filter(F.col("batch_id") < batches[len(batches) // 6]).withColumns({c: F.col(c) - F.expr("INTERVAL 1 DAY") for c in ("window_start", "window_end")})
    log, snapshot = f"{scratch}/log", f"{scratch}/snapshot"
    assert read_latest_metrics(spark, log, snapshot).count() == 0 and refresh_snapshot(spark, log, snapshot) == []

    _log(rows.filter(F.col("batch_id") < third).unionByName(day_before), log)
    assert _same(spark, log, snapshot) > 0
    assert len(refresh_snapshot(spark, log, snapshot)) == 2
    _same(spark, log, snapshot)
    assert refresh_snapshot(spark, log, snapshot) == []

    # Later batches of one day, and another loader whose batches start anew.
    _log(rows.filter(F.col("batch_id") >= third), log)
    _log(rows.filter(F.col("batch_id") >= third).withColumns({"batch_id": F.col("batch_id") - third, "order_count": F.col("order_count") + 1}), log, "other")
    _same(spark, log, snapshot)
    first = read_state(spark, snapshot)
    assert len(refresh_snapshot(spark, log, snapshot)) == 1
    second = read_state(spark, snapshot)
    assert sorted(second.dates.values()) == [1, 2] and set(second.batches) == {"sales_stream", "other"}
    assert second.batches["sales_stream"] == batches[-1] - 1 > first.batches["sales_stream"]
    _same(spark, log, snapshot)


def test_only_later_batches_are_read(spark, scratch):
    log, snapshot = f"{scratch}/log", f"{scratch}/snapshot"
    rows = read_table(spark, data_dir("odd"), "metric_log").repartition(1)
    _log(rows, log)
    refresh_snapshot(spark, log, snapshot)
    newest = rows.agg(F.max("batch_id")).first()[0]
    plan = read_latest_metrics(spark, log, snapshot)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    pruned = [line for line in plan.splitlines() if line.startswith("PartitionFilters") and "batch_id" in line]
    assert pruned and str(newest - 1) in pruned[0]


def test_a_replayed_batch_and_a_dead_refresh_change_nothing(spark, scratch):
    log, snapshot = f"{scratch}/log", f"{scratch}/snapshot"
    rows = read_table(spark, data_dir("odd"), "metric_log").repartition(1)
    newest = rows.agg(F.max("batch_id")).first()[0]
    _log(rows.filter(F.col("batch_id") < newest), log)
    refresh_snapshot(spark, log, snapshot)
    # A refresh that died after its data left a folder that no state names.
    read_metric_log(spark, log).withColumns({"order_count": F.lit(10**6).cast("long"), "window_date": utc_date(F.col("window_start"))}).write.partitionBy("window_date").parquet(f"{snapshot}/refresh=2")
    _log(rows.filter(F.col("batch_id") == newest), log)
    _same(spark, log, snapshot)
    refresh_snapshot(spark, log, snapshot)
    assert set(read_state(spark, snapshot).dates.values()) == {3}
    _same(spark, log, snapshot)
