"""Insight runs against a writable copy of the stored insight table."""

import hashlib
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from orderflow.plans import jobs
from orderflow.plans.insight_job import insert_new_insights, run_insight_job

FOLDER = "sf0.01"
GENERATED_AT = "2026-03-02T00:00:00Z"


def _copy(spark, scratch):
    path = f"{scratch}/anomaly_insights"
    spark.read.parquet(f"{data_dir(FOLDER)}/anomaly_insights.parquet").write.parquet(path)
    return path


def _iid(order_id, reason):
    return hashlib.sha256(f"{order_id}|{reason}".encode()).hexdigest()[:32]


def _feed_rows():
    cols = ["event_timestamp", "order_id", "customer_id", "product_id", "category", "quantity", "order_amount",
            "currency", "sales_channel", "anomaly_reason"]
    facts = pq.read_table(f"{data_dir(FOLDER)}/fact_events.parquet").to_pylist()
    errors = pq.read_table(f"{data_dir(FOLDER)}/error_events.parquet").to_pylist()
    return [{c: r[c] for c in cols} for r in facts if r["is_anomaly"]] + [{c: r[c] for c in cols} for r in errors]


def _stored():
    return pq.read_table(f"{data_dir(FOLDER)}/anomaly_insights.parquet").to_pylist()


def test_first_candidate_per_id_wins(spark, scratch):
    table = _copy(spark, scratch)
    feed = jobs.feed(spark, data_dir(FOLDER))
    # Two made-up copies of one anomaly under one id: the newer event must win.
    base = feed.filter(F.col("order_id").isNotNull() & F.col("event_timestamp").isNotNull()).limit(1)
    older = base.withColumn("event_timestamp", F.col("event_timestamp") - F.expr("INTERVAL 1 DAY")).withColumn("order_id", F.lit("ORD-TWICE"))
    newer = base.withColumn("order_id", F.lit("ORD-TWICE"))
    got = insert_new_insights(older.unionByName(newer), table, GENERATED_AT).collect()
    assert len(got) == 1
    assert got[0]["event_timestamp"] == newer.first()["event_timestamp"]


def test_insight_job_takes_newest_unexplained(spark, scratch):
    table = _copy(spark, scratch)
    feed = jobs.feed(spark, data_dir(FOLDER))
    fetched = jobs.newest_unexplained(spark, data_dir(FOLDER), 10).collect()
    report = run_insight_job(feed, table, 10, GENERATED_AT)
    assert report.fetched == len(fetched) == 10
    fetched_ids = [_iid(r["order_id"], r["anomaly_reason"]) for r in fetched]
    stored_ids = {r["insight_id"] for r in _stored()}
    want = []
    for i in fetched_ids:
        if i not in stored_ids and i not in want:
            want.append(i)
    assert sorted(r["insight_id"] for r in report.rows.collect()) == sorted(want)


def test_null_orders_are_always_unexplained(spark):
    rows = jobs.unexplained_anomalies(spark, data_dir(FOLDER))
    feed_nulls = sum(1 for r in _feed_rows() if r["order_id"] is None)
    assert rows.filter(F.col("order_id").isNull()).count() == feed_nulls
    explained = {r["order_id"] for r in _stored() if r["order_id"] is not None}
    assert rows.filter(F.col("order_id").isin(list(explained))).count() == 0
