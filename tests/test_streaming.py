"""Streaming job: micro-batch updates, late data, restart, replay and checkpoint binding."""

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from orderflow.operators.metrics import latest_metrics
from orderflow.schema import EVENT_FIELDS, FACT_FIELDS, FACT_SCHEMA, MESSAGE_SCHEMA
from orderflow.sources.topic import read_record_files_stream
from orderflow.streaming.event_sink import read_batch_report
from orderflow.streaming.pipeline import BACKLOG_TRIGGER, StreamTables, await_all, start_sales_stream
from orderflow.streaming.sinks import METRIC_FILES, compact_table, read_fact_table, read_metric_log, write_batch

# Made-up event times, one landed file per micro-batch, all valid and in one group.
BATCHES = [["12:00:10"], ["12:00:40"], ["12:30:00"], ["12:30:10"], ["12:00:50", "12:19:30", "12:20:05"]]


def _record(i, t):
    ev = dict.fromkeys(EVENT_FIELDS)
    ev.update(event_id=f"EVT-{i}", event_time=f"2026-05-17T{t}+00:00", order_id=f"ORD-{i}", customer_id=f"CUST-{i}",
              category="home", sales_channel="web", currency="USD", quantity=1, unit_price=10.0, order_amount=10.0)
    broker = dt.datetime(2026, 5, 17, 13, 0, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=i)
    return (ev["order_id"].encode(), json.dumps(ev).encode(), "sales", 0, i, broker, 0)


def _land(spark, scratch, landing, batches, start):
    os.makedirs(landing, exist_ok=True)
    n = sum(len(b) for b in BATCHES[:start])
    for k, times in enumerate(batches, start=start):
        rows = [_record(n + j, t) for j, t in enumerate(times)]
        n += len(times)
        stage = f"{scratch}/stage-{k}"
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(stage)
        part = glob.glob(f"{stage}/part-*.parquet")[0]
        target = f"{landing}/records-{k:03d}.parquet"
        os.rename(part, target)
        os.utime(target, (1_700_000_000 + 60 * k, 1_700_000_000 + 60 * k))


def _tables(scratch, late=True):
    return StreamTables(f"{scratch}/facts", f"{scratch}/errors", f"{scratch}/metrics", f"{scratch}/ckpt",
                        f"{scratch}/late" if late else None)


def _run(spark, landing, tables):
    queries = start_sales_stream(read_record_files_stream(spark, landing, 1), tables, trigger=BACKLOG_TRIGGER)
    await_all(queries)
    return queries


def _hm(ts):
    return ts.strftime("%H:%M")


def test_updates_and_late_rows(spark, scratch):
    landing = f"{scratch}/landing"
    _land(spark, scratch, landing, BATCHES, 0)
    tables = _tables(scratch)
    queries = _run(spark, landing, tables)
    log = read_metric_log(spark, tables.metrics).orderBy("batch_id").collect()
    assert [(_hm(r["window_start"]), r["order_count"]) for r in log] == [
        ("12:00", 1), ("12:00", 2), ("12:30", 1), ("12:30", 2), ("12:20", 1)
    ]
    assert read_fact_table(spark, tables.facts).count() == 7
    latest = {(_hm(r["window_start"]), r["order_count"]) for r in latest_metrics(read_metric_log(spark, tables.metrics)).collect()}
    assert latest == {("12:00", 2), ("12:20", 1), ("12:30", 2)}
    late = sorted(r["event_time"][11:19] for r in read_fact_table(spark, tables.late_drops).collect())
    assert late == ["12:00:50", "12:19:30"]
    # Spark dropped exactly these rows: no 12:19 window exists and 12:00 stayed at 2.
    assert ("12:19", 1) not in latest
    report = read_batch_report(spark, tables.late_drops).orderBy("batch_no").collect()
    assert [(r.batch_no, r.input_rows, r.fact_rows, r.error_rows, r.late_rows, r.metric_rows) for r in report] == [
        (0, 1, 1, 0, 0, 1), (1, 1, 1, 0, 0, 1), (2, 1, 1, 0, 0, 1), (3, 1, 1, 0, 0, 1), (4, 3, 3, 0, 2, 1)]
    assert [_hm(r.watermark) for r in report] == ["00:00", "11:50", "11:50", "12:20", "12:20"]
    metrics_query = [q for q in queries if q.name.endswith("_metrics")][0]
    assert any(p["stateOperators"] and p["stateOperators"][0].get("numRowsDroppedByWatermark", 0) > 0 for p in metrics_query.recentProgress)


def test_all_cores_decode_a_micro_batch_of_one_file(spark, scratch):
    landing = f"{scratch}/landing"
    _land(spark, scratch, landing, BATCHES[:1], 0)
    tasks = []
    query = (read_record_files_stream(spark, landing, 1).writeStream.foreachBatch(lambda batch, _: tasks.append(batch.rdd.getNumPartitions()))
             .option("checkpointLocation", f"{scratch}/ckpt").trigger(**BACKLOG_TRIGGER).start())
    await_all([query])
    assert tasks == [spark.sparkContext.defaultParallelism]


def test_restart_with_a_lost_commit_neither_loses_nor_doubles(spark, scratch):
    landing = f"{scratch}/landing"
    tables = _tables(scratch)
    _land(spark, scratch, landing, BATCHES[:3], 0)
    _run(spark, landing, tables)
    commits = sorted(glob.glob(f"{tables.checkpoints}/events/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    # Lose the last commit (and its checksum sidecar), as a stop between write and commit would.
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    _land(spark, scratch, landing, BATCHES[3:], 3)
    _run(spark, landing, tables)
    facts = read_fact_table(spark, tables.facts).select(*FACT_FIELDS).collect()
    assert sorted(r["event_id"] for r in facts) == [f"EVT-{i}" for i in range(7)]
    report = read_batch_report(spark, tables.late_drops).orderBy("batch_no").collect()
    assert [(r.batch_no, r.input_rows, r.late_rows) for r in report] == [(0, 1, 0), (1, 1, 0), (2, 1, 0), (3, 1, 0), (4, 3, 2)]
    per_batch = {}
    for r in facts:
        per_batch.setdefault(r["batch_id"], set()).add(r["event_id"])
    assert sum(len(v) for v in per_batch.values()) == 7
    latest = {(_hm(r["window_start"]), r["order_count"]) for r in latest_metrics(read_metric_log(spark, tables.metrics)).collect()}
    assert latest == {("12:00", 2), ("12:20", 1), ("12:30", 2)}


def test_a_table_refuses_a_second_checkpoint(spark, scratch):
    landing = f"{scratch}/landing"
    _land(spark, scratch, landing, BATCHES[:1], 0)
    _run(spark, landing, _tables(scratch, late=False))
    other = StreamTables(f"{scratch}/facts", f"{scratch}/errors2", f"{scratch}/metrics2", f"{scratch}/ckpt2")
    with pytest.raises(RuntimeError, match="bound to checkpoint"):
        start_sales_stream(read_record_files_stream(spark, landing, 1), other, trigger=BACKLOG_TRIGGER)


def test_stream_leaves_the_batch_metrics(spark):
    from conftest import data_dir
    from orderflow.plans import jobs

    d = data_dir("sf0.01")
    batch = {tuple(r[:5]): r for r in jobs.minute_metrics_exact(spark, d).collect()}
    stream = jobs.stream_latest_metrics(spark, d).collect()
    assert len(stream) == len(batch)
    for r in stream:
        b = batch[tuple(r[:5])]
        assert (r["window_end"], r["order_count"], r["gross_sales"], r["avg_order_value"], r["anomaly_count"]) == (
            b["window_end"], b["order_count"], b["gross_sales"], b["avg_order_value"], b["anomaly_count"])
        assert abs(r["unique_customers"] - b["unique_customers"]) <= max(5, 0.3 * b["unique_customers"])
    facts = jobs.stream_fact_sink(spark, d)
    assert facts.count() == jobs.valid_events(spark, d).count()
    assert facts.select("batch_id").distinct().count() == 1


def test_a_batch_leaves_one_file_per_date(spark, scratch):
    from conftest import data_dir
    from orderflow.plans import jobs

    t = jobs.run_stream_over(spark, jobs.table_path(data_dir("sf0.001"), "order_messages"), "files")
    files = lambda df: [r[0] for r in df.select("_metadata.file_path").distinct().collect()]
    facts = read_fact_table(spark, t.facts, with_date=True)
    dates = facts.select("event_date").distinct().count()
    stored = spark.read.parquet(t.facts)
    assert len(files(stored)) == dates > 1
    log = read_metric_log(spark, t.metrics, with_date=True)
    assert len(files(spark.read.parquet(t.metrics))) <= METRIC_FILES * log.select("window_date").distinct().count()
    # Two further copies of the same rows, as later batches would leave them.
    for k in (1, 2):
        write_batch(facts, t.facts, "sales_stream", k, FACT_FIELDS)
    assert len(files(spark.read.parquet(t.facts))) == 3 * dates
    whole = read_fact_table(spark, t.facts, with_date=True)
    compact_table(whole, f"{scratch}/compact", "event_date")
    compacted = spark.read.parquet(f"{scratch}/compact")
    assert len(files(compacted)) == dates
    assert sorted(compacted.groupBy("batch_id").count().collect()) == sorted(whole.groupBy("batch_id").count().collect())


def test_several_tasks_write_a_large_batch_of_one_date(spark, scratch):
    n = 120_000
    texts = {"event_id", "order_id", "customer_id"}
    events = spark.range(n).select(*[
        F.sha2(F.concat(F.lit(f.name), F.col("id")), 256).alias(f.name) if f.name in texts
        else F.lit(dt.datetime(2026, 5, 17, 12)).alias(f.name) if f.name == "event_timestamp"
        else F.lit(None).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields])
    write_batch(events, f"{scratch}/facts", "sales_stream", 0, FACT_FIELDS, n)
    stored = read_fact_table(spark, f"{scratch}/facts")
    assert stored.select("event_id").distinct().count() == stored.count() == n
    assert len(glob.glob(f"{scratch}/facts/event_date=2026-05-17/loader=sales_stream/batch_id=0/*.parquet")) > 1


def test_trailing_hour_reads_prune_date_folders(spark):
    from conftest import data_dir
    from orderflow.operators import marts
    from orderflow.plans import jobs

    d = data_dir("sf0.001")
    t = jobs.run_stream_over(spark, jobs.table_path(d, "order_messages"), "pruning")
    facts = read_fact_table(spark, t.facts, with_date=True)
    as_of = "2026-03-05T12:00:00Z"
    totals = marts.hourly_totals(facts, as_of)
    plan = totals._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PartitionFilters: [isnotnull(event_date" in plan
    plain = marts.hourly_totals(read_fact_table(spark, t.facts), as_of)
    assert totals.collect() == plain.collect()
    log = read_metric_log(spark, t.metrics, with_date=True)
    assert marts.live_kpis(log, as_of).collect() == marts.live_kpis(read_metric_log(spark, t.metrics), as_of).collect()
