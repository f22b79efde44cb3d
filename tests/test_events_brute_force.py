"""Decode, clean, flag, route and aggregate topic records; compare with the plain-Python rules."""

import math

import pyarrow.parquet as pq
import pytest

from brute_force import FIELDS, clean, decode_bytes, decode_text, minute_metrics, reason
from conftest import data_dir
from orderflow.plans import jobs

FOLDERS = ["sf0.01", "odd"]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def _messages(folder):
    return pq.read_table(f"{data_dir(folder)}/order_messages.parquet").to_pylist()


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def expected(folder):
    rows = {}
    for m in _messages(folder):
        ev = decode_bytes(m["value"])
        r = clean(ev)
        r["anomaly_reason"] = reason(r)
        nb = clean(ev, normalised=("customer_email",))
        nb["anomaly_reason"] = reason(nb, "notebook")
        rows.setdefault((m["partition"], m["offset"]), []).append((ev, r, nb, m))
    return rows


def test_decode_matches_json_rules(spark, folder, expected):
    got = jobs.decoded(spark, data_dir(folder)).collect()
    assert len(got) == sum(len(v) for v in expected.values())
    for row in got:
        ev = expected[(row["kafka_partition"], row["kafka_offset"])][0][0]
        for f in FIELDS:
            assert _same(row[f], ev[f]), (f, row[f], ev[f])


def test_clean_and_flags_match_rules(spark, folder, expected):
    got = jobs.valid_events(spark, data_dir(folder)).unionByName(jobs.invalid_events(spark, data_dir(folder))).collect()
    assert len(got) == sum(len(v) for v in expected.values())
    for row in got:
        r = expected[(row["kafka_partition"], row["kafka_offset"])][0][1]
        for f in ["event_timestamp", "customer_email", "category", "sales_channel", "computed_order_amount",
                  "is_valid_quantity", "is_valid_amount", "is_amount_consistent", "quality_status", "anomaly_reason"]:
            assert _same(row[f], r[f]), (f, row[f], r[f], row["event_time"])
        assert row["is_anomaly"] == (r["anomaly_reason"] is not None)


def test_routing_is_a_partition_of_the_records(spark, folder):
    d = data_dir(folder)
    total = jobs.decoded(spark, d).count()
    valid, invalid = jobs.valid_events(spark, d), jobs.invalid_events(spark, d)
    assert valid.count() + invalid.count() == total
    assert valid.filter("quality_status <> 'valid'").count() == 0
    assert invalid.filter("quality_status <> 'invalid'").count() == 0


def test_minute_metrics_match_decimal_arithmetic(spark, folder, expected):
    rows = [r for v in expected.values() for (_, r, _, _) in v]
    want = minute_metrics(rows)
    got = jobs.minute_metrics_exact(spark, data_dir(folder)).collect()
    assert len(got) == len(want)
    for g in got:
        key = (g["window_start"], g["sales_channel"], g["category"], g["currency"])
        assert key in want
        assert (g["order_count"], g["gross_sales"], g["avg_order_value"], g["unique_customers"], g["anomaly_count"]) == want[key]
        assert (g["window_end"] - g["window_start"]).total_seconds() == 60


def test_estimated_customers_within_bounds(spark, folder):
    d = data_dir(folder)
    exact = {tuple(r[:5]): r for r in jobs.minute_metrics_exact(spark, d).collect()}
    approx = jobs.minute_metrics_estimated(spark, d).collect()
    assert len(approx) == len(exact)
    misses = 0
    for a in approx:
        e = exact[tuple(a[:5])]
        assert a["order_count"] == e["order_count"] and a["gross_sales"] == e["gross_sales"]
        err = abs(a["unique_customers"] - e["unique_customers"])
        assert err <= max(5, 0.3 * e["unique_customers"])
        misses += err > max(2, 0.15 * e["unique_customers"])
        assert (a["unique_customers"] == 0) == (e["unique_customers"] == 0)
    assert misses <= 0.01 * len(approx)


def test_notebook_profile_matches_rules(spark, folder, expected):
    got = jobs.notebook_profile(spark, data_dir(folder)).collect()
    for row in got:
        nb = expected[(row["kafka_partition"], row["kafka_offset"])][0][2]
        for f in ["customer_email", "category", "sales_channel", "computed_order_amount", "quality_status", "anomaly_reason"]:
            assert _same(row[f], nb[f]), (f, row[f], nb[f])
        assert row["quality_status"] == "valid" or row["anomaly_reason"] is not None


def test_notebook_metrics_group_raw_dimensions(spark, folder, expected):
    rows = [nb for v in expected.values() for (_, _, nb, _) in v]
    want = minute_metrics(rows)
    got = jobs.notebook_minute_metrics(spark, data_dir(folder)).collect()
    assert len(got) == len(want)
    for g in got:
        key = (g["window_start"], g["sales_channel"], g["category"], g["currency"])
        assert (g["order_count"], g["gross_sales"], g["avg_order_value"], g["unique_customers"], g["anomaly_count"]) == want[key]


def test_replay_from_offsets(spark, folder):
    msgs = _messages(folder)
    parts = sorted({m["partition"] for m in msgs})
    lo = {p: min(m["offset"] for m in msgs if m["partition"] == p) for p in parts}
    start = {parts[0]: lo[parts[0]] + 10, parts[1]: 0, parts[2]: 10**12}
    want = sum(1 for m in msgs if m["partition"] not in start or m["offset"] >= start[m["partition"]])
    assert jobs.topic_replay(spark, data_dir(folder), start).count() == want
    assert jobs.topic_replay(spark, data_dir(folder), "latest").count() == 0
    assert jobs.topic_replay(spark, data_dir(folder), "earliest").count() == len(msgs)


def test_currency_and_late_flags(spark, folder, expected):
    d = data_dir(folder)
    for row in jobs.currency_rule(spark, d).collect():
        ev = expected[(row["kafka_partition"], row["kafka_offset"])][0][0]
        want = None if ev["currency"] is None else ev["currency"] in ("USD", "GBP", "EUR")
        assert row["currency_accepted"] == want
    for row in jobs.late_events(spark, d).collect():
        _, r, _, m = expected[(row["kafka_partition"], row["kafka_offset"])][0]
        if r["event_timestamp"] is None:
            assert row["lateness_seconds"] is None and row["is_late_event"] is None
        else:
            secs = (m["timestamp"].replace(tzinfo=None) - r["event_timestamp"]).total_seconds()
            assert abs(row["lateness_seconds"] - secs) < 1e-6
            assert row["is_late_event"] == (secs > 600)


def test_jsonl_scan_matches_json_rules(spark, folder):
    lines = pq.read_table(f"{data_dir(folder)}/backfill_lines.parquet").to_pylist()
    want = {}
    for ln in lines:
        text = ln["line"]
        if text.startswith("﻿"):
            text = text[1:]
        if text.strip(" \t\r\n") == "":
            continue
        want[(ln["file_name"], ln["line_no"])] = decode_text(text)
    got = jobs.jsonl_events(spark, data_dir(folder)).collect()
    assert len(got) == len(want)
    for row in got:
        ev = want[(row["file_name"], row["line_no"])]
        for f in FIELDS:
            assert _same(row[f], ev[f]), (f, row[f], ev[f])


def test_load_reconciliation_adds_up(spark, folder):
    msgs = _messages(folder)
    got = jobs.load_reconciliation(spark, data_dir(folder)).collect()
    assert sum(r["record_count"] for r in got) == len(msgs)
    for r in got:
        offs = [m["offset"] for m in msgs if m["partition"] == r["kafka_partition"]]
        assert r["distinct_offsets"] == len(set(offs))
        assert (r["min_offset"], r["max_offset"]) == (min(offs), max(offs))
        assert r["valid_count"] + r["invalid_count"] == r["record_count"]


def test_quality_alerts_thresholds(spark, folder, expected):
    rows = [r for v in expected.values() for (_, r, _, _) in v if r["event_timestamp"] is not None]
    per = {}
    for r in rows:
        k = r["event_timestamp"].replace(second=0, microsecond=0)
        n, bad, anom = per.get(k, (0, 0, 0))
        per[k] = (n + 1, bad + (r["quality_status"] == "invalid"), anom + (r["anomaly_reason"] is not None))
    want = {k for k, (n, bad, anom) in per.items() if bad / n > 0.05 or anom >= 5}
    got = {r["window_start"] for r in jobs.quality_alerts(spark, data_dir(folder)).collect()}
    assert got == want
