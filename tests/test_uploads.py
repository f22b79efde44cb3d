"""Uploaded files are loaded once each, between runs and after a lost commit."""

import os

from orderflow.streaming.pipeline import BACKLOG_TRIGGER, await_all
from orderflow.streaming.sinks import read_fact_table
from orderflow.streaming.uploads import start_upload_stream


def _put(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/.{name}", "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    os.rename(f"{folder}/.{name}", f"{folder}/{name}")


def _sale(i):
    return f'{{"order_id": "ORD-{i}", "event_time": "2026-05-17T12:00:0{i}Z", "quantity": 1, "unit_price": 2.5, "order_amount": 2.5}}'


def test_each_file_is_loaded_once(spark, scratch):
    landing, tables = f"{scratch}/landing", [f"{scratch}/facts", f"{scratch}/errors"]

    def run():
        await_all([start_upload_stream(spark, landing, *tables, f"{scratch}/checkpoint", trigger=BACKLOG_TRIGGER, files_per_batch=1)])
        facts, errors = (read_fact_table(spark, t).collect() for t in tables)
        assert all(r.topic is None and r.kafka_offset is None for r in facts + errors)
        return sorted(r.order_id for r in facts), len(errors)

    # Made-up uploads: a byte-order mark with a comment, a blank line, and a line cut short.
    _put(f"{landing}/dt=2026-05-17", "a.jsonl", ["﻿# export", _sale(1), "", _sale(2) + "\r"])
    _put(landing, "b.jsonl", [_sale(3), _sale(4)[:30]])
    assert run() == (["ORD-1", "ORD-2", "ORD-3"], 2)
    assert run() == (["ORD-1", "ORD-2", "ORD-3"], 2)
    _put(landing, "c.jsonl", [_sale(5)])
    assert run() == (["ORD-1", "ORD-2", "ORD-3", "ORD-5"], 2)
    # The last batch was written, but its commit got lost.
    commits = f"{scratch}/checkpoint/commits"
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    assert run() == (["ORD-1", "ORD-2", "ORD-3", "ORD-5"], 2)
