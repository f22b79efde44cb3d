"""JSON-lines backfill runs once per file; plans stay JVM-side with scans pruned and filtered."""

import pyarrow.parquet as pq

from conftest import data_dir
from orderflow.plans import jobs
from orderflow.plans.backfill import load_backfill
from orderflow.schema import FACT_FIELDS
from orderflow.sources.jsonl import read_jsonl_lines
from orderflow.sources.tables import read_table
from orderflow.streaming.sinks import read_fact_table

FOLDER = "sf0.01"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_backfill_loads_each_file_once(spark, scratch):
    lines = read_table(spark, data_dir(FOLDER), "backfill_lines")
    facts, errors = f"{scratch}/facts", f"{scratch}/errors"
    first = load_backfill(lines, facts, errors, "2026-03-09T01:00:00Z")
    n = first.count()
    raw = pq.read_table(f"{data_dir(FOLDER)}/backfill_lines.parquet").to_pylist()
    non_blank = [r for r in raw if r["line"].lstrip("﻿").strip(" \t\r\n")]
    assert n == len(non_blank)
    assert first.filter("topic IS NOT NULL OR kafka_offset IS NOT NULL").count() == 0
    assert read_fact_table(spark, facts).count() + read_fact_table(spark, errors).count() == n
    assert read_fact_table(spark, facts).filter("quality_status <> 'valid'").count() == 0
    again = load_backfill(lines, facts, errors, "2026-03-09T01:00:00Z")
    assert again.count() == 0
    assert read_fact_table(spark, facts).count() + read_fact_table(spark, errors).count() == n
    assert first.columns == FACT_FIELDS


def test_jsonl_files_are_numbered_per_file(spark, scratch):
    import os

    os.makedirs(f"{scratch}/landing")
    # Made-up upload with a byte-order mark, a comment header, a blank line and a carriage return.
    with open(f"{scratch}/landing/store-1.jsonl", "w", encoding="utf-8") as f:
        f.write('﻿# export\n{"order_id": "ORD-1", "quantity": 1}\r\n\n{"order_id": "ORD-2"}\n')
    from orderflow.sources.jsonl import scan_jsonl

    rows = scan_jsonl(read_jsonl_lines(spark, f"{scratch}/landing")).orderBy("line_no").collect()
    assert [(r["line_no"], r["order_id"]) for r in rows] == [(1, None), (2, "ORD-1"), (4, "ORD-2")]


def test_line_numbers_survive_many_splits(spark, scratch):
    import json
    import os

    os.makedirs(f"{scratch}/many")
    for name, n in [("a", 40), ("b", 5)]:
        with open(f"{scratch}/many/{name}.jsonl", "w") as f:
            f.writelines(f'{{"n": {i}, "pad": "xxxxxxxxxxxxxxxxxxxx"}}\n' for i in range(1, n + 1))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        lines = read_jsonl_lines(spark, f"{scratch}/many")
        assert lines.rdd.getNumPartitions() > 2
        rows = lines.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 45
    assert all(json.loads(r["line"])["n"] == r["line_no"] for r in rows)


def test_event_plans_parse_json_once_and_stay_jvm_side(spark):
    plan = _plan(jobs.minute_metrics_exact(spark, data_dir(FOLDER)))
    assert plan.count("from_json") == 1
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
    assert "ReadSchema: struct<value:binary>" in jobs.minute_metrics_exact(spark, data_dir(FOLDER))._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_trailing_hour_filter_reaches_the_scan(spark):
    explained = jobs.hourly_totals(spark, data_dir(FOLDER))._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(event_timestamp), GreaterThanOrEqual(event_timestamp" in explained
    explained = jobs.live_kpis(spark, data_dir(FOLDER))._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "GreaterThanOrEqual(window_end" in explained


def test_report_plans_have_no_python_and_no_cartesian_product(spark):
    for fn in [jobs.business_summary, jobs.invalid_event_rate, jobs.all_insights, jobs.latest_metric_versions,
               jobs.hourly_business_summaries, jobs.load_reconciliation, jobs.kpi_cards]:
        plan = _plan(fn(spark, data_dir(FOLDER)))
        assert "Python" not in plan and "CartesianProduct" not in plan, fn.__name__


def test_curated_tables_in_the_catalog(spark, scratch):
    from orderflow.plans.catalog import create_tables, refresh_partitions

    lines = read_table(spark, data_dir("sf0.001"), "backfill_lines")
    facts, errors = f"{scratch}/facts", f"{scratch}/errors"
    loaded = load_backfill(lines, facts, errors, "2026-03-09T01:00:00Z").count()
    spark.read.parquet(f"{data_dir('sf0.001')}/anomaly_insights.parquet").write.parquet(f"{scratch}/insights")
    names = create_tables(spark, {"fact_events": facts, "error_events": errors, "anomaly_insights": f"{scratch}/insights"})
    assert names == ["curated.fact_events", "curated.error_events", "curated.anomaly_insights"]
    assert spark.sql("SELECT count(*) FROM curated.fact_events").first()[0] + spark.sql(
        "SELECT count(*) FROM curated.error_events").first()[0] == loaded
    assert spark.table("curated.anomaly_insights").count() == pq.read_table(f"{data_dir('sf0.001')}/anomaly_insights.parquet").num_rows
    create_tables(spark, {"fact_events": facts})
    refresh_partitions(spark, names)
    assert {r[0] for r in spark.sql("SHOW DATABASES").collect()} >= {"raw", "curated", "marts"}
    for t in names:
        spark.sql(f"DROP TABLE {t}")


def test_results_do_not_depend_on_the_session_time_zone(spark):
    d = data_dir(FOLDER)
    queries = [jobs.minute_metrics_exact, jobs.quality_alerts, jobs.events_per_second, jobs.hourly_business_summaries,
               jobs.cleaned, jobs.business_summary, jobs.live_kpis]
    def rows(q):
        return sorted((tuple("nan" if v != v else v for v in r) for r in q(spark, d).collect()), key=str)

    in_utc = [rows(q) for q in queries]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    try:
        elsewhere = [rows(q) for q in queries]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for q, a, b in zip(queries, in_utc, elsewhere):
        assert a == b, q.__name__


def test_results_do_not_depend_on_ansi_mode(spark):
    d = data_dir("odd")
    queries = [jobs.valid_events, jobs.invalid_events, jobs.minute_metrics_exact, jobs.all_insights, jobs.kpi_cards,
               jobs.business_summary, jobs.hourly_totals, jobs.load_reconciliation]

    def rows(q):
        return sorted((tuple("nan" if v != v else v for v in r) for r in q(spark, d).drop("ingestion_timestamp").collect()), key=str)

    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        strict = [rows(q) for q in queries]
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = [rows(q) for q in queries]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    for q, a, b in zip(queries, strict, lenient):
        assert a == b, q.__name__


def test_backfill_rerun_after_a_lost_manifest_write_does_not_duplicate(spark, scratch):
    import shutil

    lines = read_table(spark, data_dir("sf0.001"), "backfill_lines")
    facts, errors = f"{scratch}/facts", f"{scratch}/errors"
    n = load_backfill(lines, facts, errors, "2026-03-09T01:00:00Z").count()
    # Lose the manifest entry, as a run stopped after its data writes would.
    shutil.rmtree(f"{facts}/_loaded_files")
    again = load_backfill(lines, facts, errors, "2026-03-09T01:00:00Z").count()
    assert again == n
    assert read_fact_table(spark, facts).count() + read_fact_table(spark, errors).count() == n
