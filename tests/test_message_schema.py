"""The report of message members against a plain version that reads each message with Python's JSON parser."""

import collections
import json

from conftest import data_dir

from orderflow.operators.message_schema import message_schema_report
from orderflow.plans import jobs
from orderflow.schema import EVENT_FIELDS, MESSAGE_SCHEMA
from orderflow.sources.topic import parsed_messages


def kind(value):
    if isinstance(value, bool):
        return "boolean"
    return {str: "text", int: "integer", float: "decimal", type(None): "null", dict: "object", list: "array"}[type(value)]


def plain_report(rows):
    counts, seen = collections.Counter(), collections.defaultdict(list)
    for r in rows:
        try:
            members = json.loads(r.value.decode("utf-8", "replace"))
        except ValueError:
            members = None
        found = [(None, "malformed")]
        if isinstance(members, dict):
            found = [(k, kind(v)) for k, v in members.items()] + [(n, "missing") for n in EVENT_FIELDS if n not in members]
        for key in found:
            counts[key] += 1
            seen[key].append(r.timestamp)
    return {(*key, n, min(seen[key]), max(seen[key])) for key, n in counts.items()}


def test_members_match_a_plain_reading(spark):
    rows = spark.read.parquet(jobs.table_path(data_dir("sf0.01"), "order_messages"))
    got = jobs.message_schema_report(spark, data_dir("sf0.01")).collect()
    assert {(r.field_name, r.json_type, r.record_count, r.first_seen, r.last_seen) for r in got} == plain_report(rows.collect())


def test_lost_values(spark, scratch):
    # Made-up messages with unknown fields, wrong types and a repeated name.
    texts = ['{"quantity": "3", "order_id": 7, "extra": null, "more": 1}', '{"quantity": 2.5, "quantity": 2, "order_amount": NaN}',
             '{"quantity": 99999999999999999999, "category": {"a": 1}}', "{", '{"order_id":"A"},"x":5']
    rows = [(None, t.encode(), "t", 0, k, None, 0) for k, t in enumerate(texts)]
    got = message_schema_report(parsed_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA))).collect()
    assert {(r.field_name, r.json_type): (r.record_count, r.lost_count) for r in got if r.json_type != "missing"} == {
        ("quantity", "text"): (1, 1), ("order_id", "integer"): (1, 0), ("extra", "null"): (1, 0), ("more", "integer"): (1, 1),
        ("quantity", "integer"): (2, 1), ("order_amount", "decimal"): (1, 0), ("category", "object"): (1, 1), (None, "malformed"): (2, 2)}
    assert all(r.lost_count == 0 for r in got if r.json_type == "missing")
