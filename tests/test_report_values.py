"""Report values worked out by hand on a few made-up rows with ties, NULL groups and repeated versions."""

import datetime as dt

from orderflow.operators import marts, reports
from orderflow.operators.metrics import latest_metrics
from orderflow.plans import jobs
from orderflow.schema import FACT_SCHEMA, INSIGHT_SCHEMA, MESSAGE_SCHEMA, METRIC_LOG_SCHEMA

AS_OF = "2026-03-02T00:00:00Z"


def _at(hour, minute=0, second=0, micros=0):
    return dt.datetime(2026, 3, 1, hour, minute, second, micros, tzinfo=dt.timezone.utc)


def _rows(spark, schema, *rows):
    return spark.createDataFrame([tuple(r.get(name) for name in schema.fieldNames()) for r in rows], schema)


def _log(spark):
    def row(hour, minute, channel, category, currency, orders, sales, average, anomalies, batch):
        return (_at(hour, minute), _at(hour, minute + 1), channel, category, currency, orders, sales, average, 1, anomalies, batch)

    return spark.createDataFrame([
        row(23, 10, "web", "home", "USD", 1, 10.0, 10.0, 0, 0),
        row(23, 10, "web", "home", "USD", 2, 30.0, 15.0, 1, 1),
        row(23, 10, "store", "home", "USD", 1, 40.0, 40.0, 0, 0),
        row(23, 20, None, None, "EUR", 3, 0.3, 0.1, 0, 1),
        row(20, 0, "web", "toys", "USD", 4, 8.0, 2.0, 2, 0),
    ], METRIC_LOG_SCHEMA)


def _events(spark):
    repeated = {"event_id": "E2", "order_id": "O2", "order_amount": 5.0, "is_anomaly": False, "event_timestamp": _at(23)}
    facts = _rows(spark, FACT_SCHEMA, {"event_id": "E1", "order_id": "O1", "order_amount": 10.0, "is_anomaly": True, "sales_channel": "web",
                                       "anomaly_reason": "high_value_order", "event_timestamp": _at(23, 30), "batch_id": 0},
                  {**repeated, "batch_id": 0}, {**repeated, "batch_id": 1})
    return facts, _rows(spark, FACT_SCHEMA, {"event_id": "E2", "batch_id": 1}, {"anomaly_reason": "high_value_order"})


def _set(df):
    return {tuple(v.replace(tzinfo=dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r) for r in df.collect()}


def test_charts_read_the_latest_versions(spark):
    latest = latest_metrics(_log(spark))
    assert _set(reports.sales_over_time(latest)) == {(_at(23, 10), 70.0), (_at(23, 20), 0.3), (_at(20), 8.0)}
    assert _set(reports.sales_by_category_over_time(latest)) == {(_at(23, 10), "home", 70.0), (_at(23, 20), None, 0.3), (_at(20), "toys", 8.0)}
    assert _set(reports.orders_by_channel(latest)) == {("web", 6), ("store", 1), (None, 3)}
    assert _set(reports.category_currency_matrix(latest)) == {("home", "USD", 3, 70.0, 23.33), (None, "EUR", 3, 0.3, 0.1), ("toys", "USD", 4, 8.0, 2.0)}
    assert marts.sales_trends(_log(spark)).count() == 5


def test_cards_and_their_slices(spark):
    recent = marts.recent_versions(_log(spark), AS_OF)
    card = lambda **lists: tuple(reports.kpi_cards(recent, AS_OF, **lists).first())
    assert card() == (6, 70.3, 11.72, 1)
    assert card(currencies=["USD"]) == (3, 70.0, 23.33, 1)
    assert card(channels=["web", "phone"], categories=["home"]) == (2, 30.0, 15.0, 1)
    assert card(categories=["toys"]) == card(channels=[]) == (0, 0.0, None, 0)
    kpis = marts.live_kpis(_log(spark), AS_OF, latest_only=True)
    assert {(r[0], r[1], r[2], round(r[3], 6), r[4]) for r in _set(kpis)} == {(_at(23, 21), 6, 70.3, 18.366667, 1)}


def test_anomaly_and_load_reports(spark):
    facts, errors = _events(spark)
    feed = marts.anomaly_feed(facts, errors)
    assert _set(reports.anomaly_list(feed)) == {("O1", "high_value_order", "web", 10.0), (None, None, None, None), (None, "high_value_order", None, None)}
    assert _set(reports.anomalies_by_reason(feed)) == {("high_value_order", 2), (None, 1)}
    assert _set(reports.invalid_event_rate(facts, errors)) == {(3, 2, 0.4)}
    tables = {"facts": facts, "errors": errors, "none": facts.filter("false")}
    assert _set(reports.table_counts(tables)) == {("facts", 3), ("errors", 2), ("none", 0)}
    assert _set(reports.rows_per_batch(tables)) == {("facts", 0, 2), ("facts", 1, 1), ("errors", 1, 1), ("errors", None, 1)}
    assert _set(reports.duplicate_events(facts, errors)) == {("E2", 3, 2, 1, 0, 1)}


def test_hourly_summaries_break_ties_by_name(spark):
    facts, _ = _events(spark)
    got = _set(reports.hourly_business_summaries(facts, _log(spark), "2026-03-01T23:00:00Z", AS_OF))
    # Both channels logged 40.00 in the last hour.
    assert got == {(_at(23), 0, None, None, 0, None, None), (_at(23) + dt.timedelta(hours=1), 3, 20.0, 6.67, 1, "home", "store")}


def test_insight_reports(spark, scratch):
    insights = _rows(spark, INSIGHT_SCHEMA, {"insight_id": "a", "generated_at": _at(9), "risk_score": 35, "risk_level": "LOW"},
                     {"insight_id": "b", "generated_at": _at(9), "order_id": "O1", "risk_score": 80, "risk_level": "HIGH", "anomaly_reason": "r",
                      "anomaly_explanation": "e", "recommended_action": "act"},
                     {"insight_id": "c", "order_id": "O0", "risk_level": "HIGH"})
    assert _set(reports.average_risk_score(insights)) == {(57.5, 3)}
    assert _set(reports.orders_by_risk_level(insights)) == {("LOW", 0), ("HIGH", 2)}
    assert ("O1", "HIGH", "r", "e", "act") in _set(reports.insight_list(insights))
    assert marts.insight_view(insights).columns == insights.columns[1:]
    insights.write.parquet(f"{scratch}/anomaly_insights.parquet")
    assert [r["order_id"] for r in jobs.latest_insights(spark, scratch, 2).collect()] == ["O1", None]


def test_topic_reports(spark):
    records = spark.createDataFrame([
        (b"k", b"v", "sales", 0, 1, _at(12, 0, 0, 100), 0), (b"k", b"v", "sales", 0, 5, _at(12, 0, 0, 999_999), 0),
        (None, b"v", "sales", 0, 6, _at(12, 0, 1), 0), (None, b"v", "sales", 0, 6, _at(12, 0, 1), 0), (b"k", b"v", "sales", 1, 1, _at(12, 0, 2), 0),
    ], MESSAGE_SCHEMA)
    assert _set(reports.events_per_second(records)) == {(_at(12), 2), (_at(12, 0, 1), 2), (_at(12, 0, 2), 1)}
    resent = {(r["key"] and bytes(r["key"]), *r[2:6]) for r in reports.resent_records(records).collect()}
    assert resent == {(b"k", 2, 2, 1, 5), (None, 2, 1, 6, 6)}
