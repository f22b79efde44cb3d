"""Repairs of the stored tables, on a few made-up rows."""

import datetime as dt
import uuid

import pytest

from conftest import data_dir
from orderflow.operators.case_review import case_review
from orderflow.operators.metrics import minute_metrics
from orderflow.operators.quality import valid_rows
from orderflow.operators.repair import metric_differences, rebuild_events, recovered_events
from orderflow.plans import catalog, jobs
from orderflow.plans.catalog import create_filled_tables, replace_rows
from orderflow.plans.repair_job import rebuild_stored_events, recover_rejected
from orderflow.schema import FACT_SCHEMA, INSIGHT_SCHEMA, MESSAGE_SCHEMA, METRIC_LOG_SCHEMA
from orderflow.sources.tables import read_table

T0 = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
GOOD = {"event_time": "2026-03-01T12:00:00Z", "quantity": 2, "unit_price": 5.0, "order_amount": 10.0, "category": " Toys ", "ingestion_timestamp": T0, "batch_id": 4}


def _rows(spark, schema, *rows):
    return spark.createDataFrame([tuple(r.get(name) for name in schema.fieldNames()) for r in rows], schema)


def _bag(df):
    return sorted(map(repr, df.collect()))


def test_each_event_is_kept_once_and_judged_anew(spark):
    facts = _rows(
        spark, FACT_SCHEMA,
        {**GOOD, "event_id": "A", "order_id": "late", "ingestion_timestamp": T0 + dt.timedelta(1)},
        {**GOOD, "event_id": "A", "order_id": "later batch", "batch_id": 5},
        {**GOOD, "event_id": "A", "order_id": None},
        {**GOOD, "event_id": "A", "order_id": "kept"},
        {**GOOD, "event_id": "B", "quantity": 0, "quality_status": "valid"},
    )
    record = {"topic": "t", "kafka_partition": 0, "kafka_offset": 7, "ingestion_timestamp": T0, "batch_id": 1}
    errors = _rows(spark, FACT_SCHEMA, {**GOOD, "event_id": "C", "quality_status": "invalid"}, record, {**record, "batch_id": 2},
                   {**record, "topic": None}, {**record, "topic": None}, {**record, "topic": None, "batch_id": 2})
    out = rebuild_events(facts, errors)
    got = sorted((r.event_id or "", r.order_id or "", r.quality_status, r.batch_id, r.topic or "") for r in out.collect())
    assert got == [("", "", "invalid", 1, ""), ("", "", "invalid", 1, "t"), ("", "", "invalid", 2, ""),
                   ("A", "kept", "valid", 4, ""), ("B", "", "invalid", 4, ""), ("C", "", "valid", 4, "")]
    kept = out.filter("event_id = 'A'").first()
    assert (kept.category, kept.computed_order_amount, kept.event_timestamp is not None, kept.is_anomaly) == ("toys", 10.0, True, False)
    assert out.columns == FACT_SCHEMA.fieldNames()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_a_second_rebuild_changes_nothing(spark, folder):
    once = rebuild_events(read_table(spark, data_dir(folder), "fact_events"), read_table(spark, data_dir(folder), "error_events"))
    again = rebuild_events(valid_rows(once), once.filter("quality_status = 'invalid'"))
    assert _bag(once) == _bag(again)
    # The facts' own metrics, as a log, agree with them.
    facts = valid_rows(once)
    log = minute_metrics(facts).selectExpr("*", "0L as batch_id")
    assert metric_differences(facts, log).isEmpty()


def test_groups_that_disagree_are_listed(spark):
    event = {"event_timestamp": T0, "order_amount": 10.0, "currency": "USD", "is_anomaly": False}
    facts = _rows(spark, FACT_SCHEMA, event, {**event, "category": "toys"}, {**event, "category": "home"}, {**event, "event_timestamp": None})
    group = {"window_start": T0, "window_end": T0, "currency": "USD", "order_count": 1, "gross_sales": 10.0, "batch_id": 1}
    log = _rows(spark, METRIC_LOG_SCHEMA, group, {**group, "category": "toys", "gross_sales": 10.01}, {**group, "category": "books"})
    got = {(r.category, r.logged_orders, r.fact_orders, r.logged_sales, r.fact_sales) for r in metric_differences(facts, log).collect()}
    assert got == {("toys", 1, 1, 10.01, 10.0), ("home", None, 1, None, 10.0), ("books", 1, None, 10.0, None)}


def _messages(spark, *events):
    made = [{"topic": "t", "partition": 0, "offset": k, "timestamp": T0, "timestampType": 0, "value": bytearray(e.encode())} for k, e in enumerate(events)]
    return _rows(spark, MESSAGE_SCHEMA, *made)


def _message(quantity, price="5.0", amount="10.0"):
    return f'{{"event_id": "E", "quantity": {quantity}, "unit_price": {price}, "order_amount": {amount}}}'


def test_numbers_of_the_wrong_type_are_recovered(spark):
    good = ['"2"', "2.0", '"2.00"', "2e0", "0.2e1"]
    bad = ["2", '"2.5"', "2.5", '"two"', '" 2"', '"2e0"', "null", '"2,0"', "true", "[2]", '"99999999999"', '"2."', '"-2"', '"2\\n"']
    texts = [_message(q) for q in good + bad] + [_message(2, '"5.0"', '"10"'), _message(2, '"NaN"'), _message("2.0") + "x", _message(2, "null")]
    found = recovered_events(_messages(spark, *texts))
    assert sorted(r.kafka_offset for r in found.collect()) == [*range(len(good)), len(good + bad)]
    assert {(r.quantity, r.unit_price, r.order_amount, r.quality_status) for r in found.collect()} == {(2, 5.0, 10.0, "valid")}
    assert found.columns == FACT_SCHEMA.fieldNames()[:-1]


def _store(spark, scratch, facts, errors):
    name = f"repair_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch}/{name}'")
    for table, rows in (("facts", facts), ("errors", errors)):
        rows.write.option("path", f"{scratch}/{name}-{table}").saveAsTable(f"{name}.{table}")
    return f"{name}.facts", f"{name}.errors"


def test_recovered_sales_move_once_from_errors_to_facts(spark, scratch):
    records = _messages(spark, _message('"2"'), _message(0))
    errors = jobs.enrich_events(jobs.decode_messages(records)).selectExpr("*", "3L as batch_id")
    facts, errors = _store(spark, scratch, errors.limit(0), errors)
    for _ in range(2):
        assert recover_rejected(spark, records, facts, errors).count() == 1
        assert [(r.kafka_offset, r.quantity) for r in spark.table(facts).collect()] == [(0, 2)]
        assert [r.kafka_offset for r in spark.table(errors).collect()] == [1]


def test_a_rebuild_replaces_both_tables_or_none(spark, scratch):
    row = {**GOOD, "event_id": "A"}
    facts, errors = _store(spark, scratch, _rows(spark, FACT_SCHEMA, row, row, {**row, "event_id": "B", "quantity": 0}), _rows(spark, FACT_SCHEMA, row))
    with pytest.raises(Exception, match="made up"):
        replace_rows(spark, {facts: spark.table(facts).limit(0), errors: spark.table(errors).selectExpr("raise_error('made up') as x")})
    assert (spark.table(facts).count(), spark.table(errors).count()) == (3, 1)
    assert rebuild_stored_events(spark, facts, errors).count() == 2
    assert [r.event_id for r in spark.table(facts).collect()] == ["A"]
    assert [r.event_id for r in spark.table(errors).collect()] == ["B"]


def test_a_change_that_stops_half_way_is_completed(spark, scratch, monkeypatch):
    stored = [read_table(spark, data_dir("odd"), n) for n in ("fact_events", "error_events")]
    wanted = _bag(rebuild_stored_events(spark, *_store(spark, scratch, *stored)))
    tables, changed, point = _store(spark, scratch, *stored), [], catalog._point_to

    def stop_at_the_second(*change):
        if changed:
            raise RuntimeError("stopped")
        changed.append(point(*change))

    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped"):
        m.setattr(catalog, "_point_to", stop_at_the_second)
        rebuild_stored_events(spark, *tables)
    assert _bag(rebuild_stored_events(spark, *tables)) == wanted


def test_curated_tables_are_filled_once(spark):
    name = f"made_{uuid.uuid4().hex[:8]}"
    rows = _rows(spark, FACT_SCHEMA, GOOD, GOOD)
    first = create_filled_tables(spark, {name: rows}).collect()
    assert [(r.ordinal, r.column_name, r.data_type) for r in first] == [(k, f.name, f.dataType.simpleString()) for k, f in enumerate(FACT_SCHEMA.fields, 1)]
    assert {(r.table_name, r.row_count) for r in first} == {(name, 2)}
    assert create_filled_tables(spark, {name: rows.limit(1)}).collect() == first
    assert spark.newSession().table(f"curated.{name}").count() == 2
    spark.sql(f"DROP TABLE curated.{name}")


def test_case_review_spans(spark):
    day = dt.timedelta(1)
    case = {"insight_id": "i", "customer_id": "c", "anomaly_reason": "r", "event_timestamp": T0}
    insights = _rows(spark, INSIGHT_SCHEMA, case, case, {**case, "insight_id": "no time", "event_timestamp": None})
    event = {"customer_id": "c", "anomaly_reason": "r", "is_anomaly": True}
    times = [T0, T0 - dt.timedelta(microseconds=1), T0 - 3 * day, T0 - 3 * day - dt.timedelta(microseconds=1), T0 - 6 * day, T0 - 7 * day]
    facts = _rows(spark, FACT_SCHEMA, *[{**event, "event_timestamp": t, "order_amount": float(k)} for k, t in enumerate(times)])
    got = [(r.insight_id, r.customer_events, r.customer_avg_amount, r.category_events, r.category_avg_amount, r.similar_events, r.similar_events_before)
           for r in case_review(insights, facts, facts.limit(0)).collect()]
    assert sorted(got) == [("i", 2, 1.5, 0, None, 2, 2)] * 2 + [("no time", 0, None, 0, None, 0, 0)]
