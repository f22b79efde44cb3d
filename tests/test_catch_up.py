"""Catching up, the weekly comparison and customer reach against plain versions over whole tables."""

import collections
import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from conftest import data_dir

from orderflow.operators import reach
from orderflow.plans import jobs
from orderflow.plans.catch_up_job import catch_up
from orderflow.schema import FACT_FIELDS
from orderflow.sources.tables import read_table

RECORD = ("topic", "kafka_partition", "kafka_offset")


def plain_missing(spark, folder):
    """Keys of the events to load, with the record or line that each is taken from."""
    stored = [r for n in ("fact_events", "error_events") for r in read_table(spark, folder, n).select("event_id", *RECORD).collect()]
    ids, places = {r.event_id for r in stored} - {None}, {tuple(r)[1:] for r in stored}
    first = {}
    for r in jobs.decoded(spark, folder).collect():
        place = tuple(r[c] for c in RECORD)
        key = r.event_id or place
        if key not in ids and (r.event_id or place not in places):
            first[key] = min(first.get(key, (9,)), (0, r.kafka_timestamp, *place))
    for r in jobs.jsonl_events(spark, folder).filter("event_id is not null").collect():
        if r.event_id not in ids:
            first[r.event_id] = min(first.get(r.event_id, (9,)), (1, r.file_name, r.line_no))
    return first


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_each_missing_event_is_loaded_once(spark, scratch, name):
    folder = data_dir(name)
    facts, errors, held = f"{scratch}/facts", f"{scratch}/errors", f"{scratch}/held"
    read_table(spark, folder, "fact_events").write.parquet(facts)
    read_table(spark, folder, "error_events").write.parquet(errors)
    before = spark.read.parquet(facts, errors).count()
    records, lines = read_table(spark, folder, "order_messages"), read_table(spark, folder, "backfill_lines")
    want = plain_missing(spark, folder)
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    # The last file arrives after the first run.
    loaded = catch_up(records, lines.filter(lines.file_name != files[-1]), facts, errors, held, ingest_at=jobs.INGEST_AT).collect()
    loaded += catch_up(records, lines, facts, errors, held, ingest_at=jobs.INGEST_AT).collect()
    got = [r.event_id or tuple(r[c] for c in RECORD) for r in loaded]
    assert len(got) == len(want) and set(got) == set(want)
    assert all(tuple(r[c] for c in ("kafka_timestamp", *RECORD)) == want[r.event_id][1:] for r in loaded if r.event_id and want[r.event_id][0] == 0)
    assert catch_up(records, lines, facts, errors, held, ingest_at=jobs.INGEST_AT).count() == 0
    after = spark.read.parquet(facts, errors)
    assert after.count() == before + len(want) and after.select(*FACT_FIELDS).count()
    unknown = jobs.jsonl_events(spark, folder).filter("event_id is null").select("file_name", "line_no").distinct().count()
    assert spark.read.parquet(held).count() == unknown > 0


def test_weeks_add_up(spark, scratch):
    folder = data_dir("odd")
    facts, errors = f"{scratch}/facts", f"{scratch}/errors"
    from orderflow.operators.repair import rebuild_events

    stored = [read_table(spark, folder, n) for n in ("fact_events", "error_events")]
    for table, path in zip(stored, (facts, errors), strict=True):
        table.write.parquet(path)
    rows = rebuild_events(*stored).collect()
    rows += catch_up(read_table(spark, folder, "order_messages"), read_table(spark, folder, "backfill_lines"), facts, errors, f"{scratch}/held").collect()
    end, week = dt.datetime(2026, 3, 9), dt.timedelta(days=7)
    want = collections.defaultdict(lambda: [0, 0, Decimal(0), Decimal(0)])
    for r in rows:
        if r.quality_status == "valid" and r.event_timestamp and end - 2 * week <= r.event_timestamp < end:
            earlier = r.event_timestamp < end - week
            sums = want[r.sales_channel, r.category, r.currency]
            sums[earlier] += 1
            sums[2 + earlier] += Decimal(repr(r.order_amount))
    money = lambda d: float(d.quantize(Decimal("0.01"), ROUND_HALF_UP))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.weekly_sales_comparison(spark, folder).collect()}
    assert got == {k: (a, b, money(c), money(d), money(c) / money(d) if d else None) for k, (a, b, c, d) in want.items()}


def test_reach_from_summaries_of_two_loads(spark, scratch):
    events = jobs.valid_events(spark, data_dir("sf0.01")).cache()
    # Two loads, as if half of the records had come later.
    for half in (0, 1):
        reach.minute_summaries(events.filter(events.kafka_offset % 2 == half)).write.mode("append").parquet(f"{scratch}/minutes")
    got = reach.customer_reach(spark.read.parquet(f"{scratch}/minutes")).collect()
    orders, customers = collections.Counter(), collections.defaultdict(set)
    for r in events.filter("event_timestamp is not null").collect():
        for period, start in (("hour", r.event_timestamp.replace(minute=0, second=0, microsecond=0)), ("day", r.event_timestamp.replace(hour=0, minute=0, second=0, microsecond=0))):
            for key in ((period, start, "all", None), (period, start, "sales_channel", r.sales_channel), (period, start, "category", r.category)):
                orders[key] += 1
                customers[key] |= {r.customer_id} - {None}
    assert {tuple(r)[:4]: r.order_count for r in got} == orders and len(got) == len(orders)
    assert all(abs(r.unique_customers - len(customers[tuple(r)[:4]])) <= max(2, 0.15 * len(customers[tuple(r)[:4]])) for r in got)
    assert all((r.unique_customers > 0) == bool(customers[tuple(r)[:4]]) for r in got)
