"""Thresholds, NULL paths and text formats on small hand-made rows."""

import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from orderflow.operators import marts
from orderflow.operators.quality import add_anomaly_flags, clean_events, enrich_events
from orderflow.rules import NOTEBOOK_RULES
from orderflow.schema import EVENT_FIELDS, FACT_SCHEMA, METRIC_LOG_SCHEMA, MESSAGE_SCHEMA
from orderflow.sources.publish import encode_events
from orderflow.sources.topic import decode_messages

# Made-up events for the rule thresholds: (case, quantity, unit_price, order_amount,
# flags, status, reason, notebook reason, score, level).
CASES = [
    ("E01", 2, 50.0, 100.0, (True, True, True), "valid", None, None, None, None),
    ("E02", 0, 50.0, 0.0, (False, False, True), "invalid", "non_positive_quantity", "quality_rule_failed", 70, "MEDIUM"),
    ("E03", -1, 50.0, 6000.0, (False, True, False), "invalid", "non_positive_quantity", "high_value_order", 100, "HIGH"),
    ("E04", 20, 10.0, 200.0, (True, True, True), "valid", "unusually_high_quantity", "unusually_high_quantity", 60, "MEDIUM"),
    ("E05", 1, 5000.0, 5000.0, (True, True, True), "valid", "high_value_order", "high_value_order", 65, "MEDIUM"),
    ("E06", 50, 400.0, 20000.0, (True, False, True), "invalid", "unusually_high_quantity", "unusually_high_quantity", 90, "HIGH"),
    ("E07", None, 50.0, 50.0, (None, True, None), "invalid", None, "quality_rule_failed", 35, "LOW"),
    ("E08", 1, 100.0, 100.06, (True, True, False), "invalid", "amount_mismatch", "quality_rule_failed", 55, "MEDIUM"),
    ("E09", 1, 100.0, 100.05, (True, True, True), "valid", None, None, None, None),
    ("E10", 1, 10.0, 10.05, (True, True, False), "invalid", "amount_mismatch", "quality_rule_failed", 55, "MEDIUM"),
    ("E11", 1, 10000.0, 10000.0, (True, True, True), "valid", "high_value_order", "high_value_order", 65, "MEDIUM"),
    ("E12", 1, 10000.01, 10000.01, (True, False, True), "invalid", "high_value_order", "high_value_order", 65, "MEDIUM"),
    ("E13", 1, 0.0, 0.0, (True, False, True), "invalid", None, "quality_rule_failed", 35, "LOW"),
    ("E14", 19, 10.0, 190.0, (True, True, True), "valid", None, None, None, None),
]


def _event(case, q, p, a, **extra):
    ev = dict.fromkeys(EVENT_FIELDS)
    ev.update(event_id=f"EVT-{case}", event_time="2026-05-17T12:00:00+00:00", order_id=f"ORD-{case}",
              customer_id="CUST-1", category=" Home ", sales_channel="WEB", currency="USD",
              quantity=q, unit_price=p, order_amount=a)
    ev.update(extra)
    return ev


def _messages(spark, texts):
    rows = [(None, None if t is None else t.encode("utf-8"), "t", 0, i, None, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


@pytest.fixture(scope="module")
def cases(spark):
    texts = [json.dumps(_event(c[0], c[1], c[2], c[3])) for c in CASES] + ["{bad"]
    return decode_messages(_messages(spark, texts))


def test_rule_thresholds(cases):
    got = {r["event_id"]: r for r in add_anomaly_flags(clean_events(cases)).collect()}
    for case, *_, flags, status, reason, _nb, _s, _l in CASES:
        r = got[f"EVT-{case}"]
        assert (r["is_valid_quantity"], r["is_valid_amount"], r["is_amount_consistent"]) == flags, case
        assert r["quality_status"] == status, case
        assert r["anomaly_reason"] == reason, case
        assert r["category"] == "home" and r["sales_channel"] == "web"
    bad = got[None]
    assert bad["quality_status"] == "invalid" and bad["anomaly_reason"] is None


def test_notebook_reasons(cases):
    got = {r["event_id"]: r for r in add_anomaly_flags(clean_events(cases, NOTEBOOK_RULES), NOTEBOOK_RULES).collect()}
    for case, *_, _flags, _status, _reason, nb, _s, _l in CASES:
        assert got[f"EVT-{case}"]["anomaly_reason"] == nb, case
        assert got[f"EVT-{case}"]["category"] == " Home "
    assert got[None]["anomaly_reason"] == "quality_rule_failed"


def test_time_parsing_forms(spark):
    texts = ["2026-05-17T14:00:05+02:00", "2026-05-17 12:00:05Z", "2026-05-17T12:00:05", "2026-05-17T12:00:05.123456",
             "2026-02-30T10:00:00Z", "not-a-time", "", "1772625605123", "2026-05-17T12:00:05.1234567Z", None]
    events = [json.dumps(_event("T", 1, 1.0, 1.0, event_time=t)) for t in texts]
    got = [r["event_timestamp"] for r in clean_events(decode_messages(_messages(spark, events))).orderBy("kafka_offset").collect()]
    assert [str(g) if g else None for g in got] == [
        "2026-05-17 12:00:05", "2026-05-17 12:00:05", "2026-05-17 12:00:05", "2026-05-17 12:00:05.123456",
        None, None, None, None, None, None,
    ]


def test_wrong_json_types_become_null(spark):
    texts = ['{"quantity": "3", "unit_price": 1.5, "order_id": "A"}', '{"quantity": 2.0, "unit_price": "1.5"}',
             '{"unit_price": NaN, "order_amount": "NaN"}', '{"category": {"nested": 1}, "order_id": "B", "extra": [1]}',
             '[{"order_id": "C"}]', "null", "", '{"is_test_event": "true", "quantity": 99999999999}',
             '{"order_id": "D"} trailing', '  {"order_id": "E"}\r\n']
    got = decode_messages(_messages(spark, texts)).orderBy("kafka_offset").collect()
    assert (got[0]["quantity"], got[0]["unit_price"], got[0]["order_id"]) == (None, 1.5, "A")
    assert (got[1]["quantity"], got[1]["unit_price"]) == (None, None)
    assert math.isnan(got[2]["unit_price"]) and got[2]["order_amount"] is None
    assert (got[3]["category"], got[3]["order_id"]) == (None, "B")
    assert all(all(r[f] is None for f in EVENT_FIELDS) for r in got[4:7])
    assert (got[7]["is_test_event"], got[7]["quantity"]) == (None, None)
    assert got[8]["order_id"] is None and got[9]["order_id"] == "E"


def test_invalid_utf8_becomes_replacement_character(spark):
    rows = [(None, b'{"order_id": "A\xffB"}', "t", 0, 0, None, 0)]
    got = decode_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)).first()
    assert got["order_id"] == "A�B"


def test_publish_round_trip(spark):
    # Made-up events with awkward values: NaN, infinities, Unicode, quotes and padding.
    events = [_event("R1", 3, float("nan"), float("inf"), customer_email=' x"y\\z\t ', category="électronique"),
              _event("R2", None, -0.0, 1e-300, order_id=None, is_test_event=True),
              _event("R3", -5, 0.1 + 0.2, -float("inf"), source_system="😀 pos")]
    df = spark.createDataFrame([tuple(e[f] for f in EVENT_FIELDS) for e in events], ",".join(
        f"{f} {'int' if f == 'quantity' else 'double' if f in ('unit_price', 'order_amount') else 'boolean' if f == 'is_test_event' else 'string'}"
        for f in EVENT_FIELDS))
    msgs = encode_events(df).select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    back = decode_messages(msgs).select(*EVENT_FIELDS).collect()
    for orig, row in zip(events, back):
        for f in EVENT_FIELDS:
            a, b = orig[f], row[f]
            if isinstance(a, float):
                assert (math.isnan(a) and math.isnan(b)) or (a == b and math.copysign(1, a) == math.copysign(1, b)), f
            else:
                assert a == b, f
    keys = [r["key"] for r in encode_events(df).collect()]
    assert keys == [b"ORD-R1", None, b"ORD-R3"]
    assert all(len(json.loads(r["value"].decode().replace("NaN", "null").replace("-Infinity", "null").replace("Infinity", "null"))) == 17
               for r in encode_events(df).collect())


def test_empty_tables_give_one_summary_row(spark):
    facts = spark.createDataFrame([], FACT_SCHEMA)
    log = spark.createDataFrame([], METRIC_LOG_SCHEMA)
    rows = marts.business_summary(facts, log, "2026-05-17T12:30:00Z").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["total_orders"], r["total_sales"], r["avg_order_value"], r["anomaly_count"]) == (0, None, None, 0)
    assert r["business_summary"] == (
        "In the last hour, the platform processed 0 orders with total sales of 0. Average order value was 0. "
        "The top category was n/a and the leading channel was n/a. Detected anomaly count was 0."
    )
    kpis = marts.live_kpis(log, "2026-05-17T12:30:00Z").collect()
    assert len(kpis) == 1 and all(v is None for v in kpis[0])
    assert marts.top_category(log, "2026-05-17T12:30:00Z").count() == 0


def test_two_sample_events_summary(spark):
    # The two valid sample events of the job's documentation, made up as table rows.
    samples = [
        _event("S1", 1, 499.0, 499.0, event_time="2026-05-17T12:00:00+00:00", sales_channel="web", category="electronics"),
        _event("S2", 3, 89.0, 267.0, event_time="2026-05-17T12:00:05+00:00", sales_channel="mobile", category="home", currency="GBP"),
    ]
    facts = enrich_events(decode_messages(_messages(spark, [json.dumps(s) for s in samples])))
    from orderflow.operators.metrics import minute_metrics

    log = minute_metrics(facts, distinct="exact").withColumn("batch_id", F.lit(0).cast("long"))
    k = marts.live_kpis(log, "2026-05-17T12:30:00Z").first()
    assert (str(k["latest_window"]), k["orders_last_loaded_period"], k["sales_last_loaded_period"], k["avg_order_value"],
            k["anomalies_last_loaded_period"]) == ("2026-05-17 12:01:00", 2, 766.0, 383.0, 0)
    s = marts.business_summary(facts.withColumn("batch_id", F.lit(0).cast("long")), log, "2026-05-17T12:30:00Z").first()
    assert (s["top_category"], s["top_channel"]) == ("electronics", "web")
    assert "total sales of 766.00. Average order value was 383.00." in s["business_summary"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.decimals(min_value=0, max_value=10000, places=2).map(float),
                          st.floats(min_value=1e-6, max_value=1e6, allow_nan=False)), min_size=1, max_size=40),
       st.integers(min_value=1, max_value=6))
def test_exact_money_matches_decimal_arithmetic(spark, values, parts):
    from decimal import ROUND_HALF_UP, Decimal

    from orderflow.functions.money import cents, exact, exact_mean

    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(parts)
    row = df.agg(F.sum(exact(F.col("x"))).alias("s"), F.count("x").alias("n")).select(
        cents(F.col("s")).alias("total"), cents(exact_mean(F.col("s"), F.col("n"))).alias("mean")).first()
    total = sum(Decimal(repr(v)) for v in values)
    assert row["total"] == float(total.quantize(Decimal("0.01"), ROUND_HALF_UP))
    assert row["mean"] == float((total / len(values)).quantize(Decimal("0.01"), ROUND_HALF_UP))
