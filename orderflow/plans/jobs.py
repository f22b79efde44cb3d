"""Named jobs over one data folder, each a function ``(spark, data_dir) -> DataFrame``.

A data folder holds the topic records (``order_messages``), landed JSON lines
(``backfill_lines``) and the curated tables (``fact_events``,
``error_events``, ``metric_log``, ``anomaly_insights``) as Parquet.  Every
job reads whole tables and returns a lazy DataFrame; jobs that write (the
stream, the backfill) write into fresh folders under the session's
checkpoint directory and return what they wrote.

Defaults for the clock-dependent parameters are fixed instants so results
are reproducible; pass ``as_of=None`` to a mart function for "now".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import insights as ins
from orderflow.operators import marts, reach, reports
from orderflow.operators.case_review import case_review
from orderflow.operators.catch_up import missing_events, weekly_comparison
from orderflow.operators.message_schema import message_schema_report as schema_report
from orderflow.operators.metrics import DIMENSIONS, latest_metrics, minute_metrics
from orderflow.operators.quality import (
    add_anomaly_flags,
    clean_events,
    currency_flag,
    enrich_events,
    invalid_rows,
    late_event_flag,
    valid_rows,
)
from orderflow.operators.repair import metric_differences, rebuild_events
from orderflow.plans.backfill import load_backfill
from orderflow.plans.catalog import create_filled_tables
from orderflow.plans.views import register_mart_views
from orderflow.rules import DEFAULT_RULES, NOTEBOOK_RULES
from orderflow.schema import FACT_FIELDS, METRIC_FIELDS
from orderflow.sources.jsonl import scan_jsonl
from orderflow.sources.publish import encode_events
from orderflow.sources.tables import read_table, table_path
from orderflow.sources.topic import decode_messages, parsed_messages, read_record_files_stream, replay_from_offsets
from orderflow.storage import work_dir
from orderflow.streaming.pipeline import BACKLOG_TRIGGER, StreamTables, await_all, start_console_metrics, start_sales_stream
from orderflow.streaming.sinks import read_fact_table, read_metric_log

INGEST_AT = "2026-03-09T01:00:00Z"
AS_OF = "2026-03-02T00:00:00Z"
GENERATED_AT = "2026-03-02T00:00:00Z"
WEEK_END = "2026-03-09T00:00:00Z"
SUMMARY_FROM = "2026-02-23T01:00:00Z"
SUMMARY_TO = "2026-03-02T00:00:00Z"


# ---------------------------------------------------------------- events

def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record decoded into the 17 event fields plus topic lineage."""
    return decode_messages(read_table(spark, data_dir, "order_messages"))


def cleaned(spark: SparkSession, data_dir: str, ingest_at=INGEST_AT) -> DataFrame:
    """Decoded records with parsed time, normalised text, recomputed amount and rule flags."""
    return clean_events(decoded(spark, data_dir), DEFAULT_RULES, ingest_at)


def anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """First matching anomaly reason per record, independent of validity."""
    return add_anomaly_flags(cleaned(spark, data_dir)).select(
        "kafka_partition", "kafka_offset", "event_id", "order_id", "quantity", "order_amount",
        "is_amount_consistent", "quality_status", "anomaly_reason", "is_anomaly",
    )


def enriched(spark: SparkSession, data_dir: str, rules=DEFAULT_RULES, ingest_at=INGEST_AT) -> DataFrame:
    """Decoded records cleaned and flagged: the 30 columns a fact or error row carries."""
    return enrich_events(decoded(spark, data_dir), rules, ingest_at)


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records passing every rule, as the fact table receives them."""
    return valid_rows(enriched(spark, data_dir))


def invalid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records failing (or not checkable by) a rule, as the error table receives them."""
    return invalid_rows(enriched(spark, data_dir))


def minute_metrics_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute metrics of valid records with exact distinct customers."""
    return minute_metrics(valid_events(spark, data_dir), distinct="exact")


def minute_metrics_estimated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute metrics with the HyperLogLog customer estimate the stream uses."""
    return minute_metrics(valid_events(spark, data_dir), distinct="approx")


def notebook_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notebook rule profile: same validity, its own reasons, only email normalised."""
    flagged = add_anomaly_flags(clean_events(decoded(spark, data_dir), NOTEBOOK_RULES, INGEST_AT), NOTEBOOK_RULES)
    return flagged.select(
        "kafka_partition", "kafka_offset", "event_id", "customer_email", "category", "sales_channel",
        "computed_order_amount", "quality_status", "anomaly_reason", "is_anomaly",
    )


def notebook_minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute metrics under the notebook profile, grouped by raw category and channel."""
    return minute_metrics(valid_rows(enriched(spark, data_dir, NOTEBOOK_RULES)), distinct="exact")


def currency_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each record's currency is an accepted code (exact match)."""
    return currency_flag(decoded(spark, data_dir)).select("kafka_partition", "kafka_offset", "event_id", "currency", "currency_accepted")


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker arrival minus event time, and whether it exceeds the allowed delay."""
    return late_event_flag(cleaned(spark, data_dir)).select(
        "kafka_partition", "kafka_offset", "event_id", "event_timestamp", "kafka_timestamp", "lateness_seconds", "is_late_event"
    )


def topic_replay(spark: SparkSession, data_dir: str, start="earliest") -> DataFrame:
    """Records a consumer restarted at ``start`` (per-partition offsets) would decode."""
    return replay_from_offsets(read_table(spark, data_dir, "order_messages"), start)


def jsonl_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed JSON lines decoded into events, keyed by file and line."""
    return scan_jsonl(read_table(spark, data_dir, "backfill_lines"))


def published_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact events encoded as topic messages keyed by order id."""
    return encode_events(read_table(spark, data_dir, "fact_events"))


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute windows over all records whose invalid rate or anomaly count passes a threshold."""
    return reports.quality_alerts(enriched(spark, data_dir))


def events_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records received per broker-time second."""
    return reports.events_per_second(read_table(spark, data_dir, "order_messages"))


def resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records sent more than once (same partition, key and value)."""
    return reports.resent_records(read_table(spark, data_dir, "order_messages"))


def message_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members and types that the topic's messages have, and how many values decoding drops."""
    return schema_report(parsed_messages(read_table(spark, data_dir, "order_messages")))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, distinct offsets, offset range, valid and invalid counts."""
    return reports.load_reconciliation(enriched(spark, data_dir))


# ---------------------------------------------------------------- curated tables

def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def latest_metric_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics change log collapsed to the latest version of each minute group."""
    return latest_metrics(_t(spark, data_dir, "metric_log"))


def sales_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged metric row without window end and batch id (the sales-trends view)."""
    return marts.sales_trends(_t(spark, data_dir, "metric_log"))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anomaly feed: anomalous facts plus every error row."""
    return marts.anomaly_feed(_t(spark, data_dir, "fact_events"), _t(spark, data_dir, "error_events"))


def insight_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored insights without their id (the insight view)."""
    return marts.insight_view(_t(spark, data_dir, "anomaly_insights"))


def live_kpis(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """KPI row over the trailing hour of the metrics log, every logged version summed."""
    return marts.live_kpis(_t(spark, data_dir, "metric_log"), as_of)


def live_kpis_latest(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """KPI row over the trailing hour, reading only the latest version of each metric group."""
    return marts.live_kpis(_t(spark, data_dir, "metric_log"), as_of, latest_only=True)


def hourly_totals(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Trailing-hour order count, sales, average order value and anomaly count from the facts."""
    return marts.hourly_totals(_t(spark, data_dir, "fact_events"), as_of)


def category_sales_last_hour(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Trailing-hour gross sales per category from the metrics log."""
    return marts.category_sales_last_hour(_t(spark, data_dir, "metric_log"), as_of)


def channel_sales_last_hour(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Trailing-hour gross sales per sales channel from the metrics log."""
    return marts.channel_sales_last_hour(_t(spark, data_dir, "metric_log"), as_of)


def top_category(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """The category with the highest trailing-hour sales (ties to the smallest name)."""
    return marts.top_category(_t(spark, data_dir, "metric_log"), as_of)


def top_channel(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """The sales channel with the highest trailing-hour sales (ties to the smallest name)."""
    return marts.top_channel(_t(spark, data_dir, "metric_log"), as_of)


def business_summary(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """One-row summary of the trailing hour: totals, leaders and a plain-English sentence."""
    return marts.business_summary(_t(spark, data_dir, "fact_events"), _t(spark, data_dir, "metric_log"), as_of)


def hourly_business_summaries(spark: SparkSession, data_dir: str, start=SUMMARY_FROM, end=SUMMARY_TO) -> DataFrame:
    """Totals and leaders for every hour of a period, each hour bounded on both sides."""
    return reports.hourly_business_summaries(_t(spark, data_dir, "fact_events"), _t(spark, data_dir, "metric_log"), start, end)


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based risk score and level for every anomaly-feed row."""
    return ins.with_risk(feed(spark, data_dir)).select("order_id", "anomaly_reason", "quantity", "order_amount", "risk_score", "risk_level")


def insight_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explanation sentence and recommended action for every anomaly-feed row."""
    built = ins.build_insights(feed(spark, data_dir), GENERATED_AT)
    return built.select("order_id", "anomaly_reason", "risk_level", "anomaly_explanation", "recommended_action")


def insight_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable insight id (SHA-256 of order and reason) for every anomaly-feed row."""
    return feed(spark, data_dir).select("order_id", "anomaly_reason", ins.insight_id().alias("insight_id"))


def all_insights(spark: SparkSession, data_dir: str, generated_at=GENERATED_AT) -> DataFrame:
    """A full insight record for every feed row, before any existence check."""
    return ins.build_insights(feed(spark, data_dir), generated_at)


def unexplained_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly-feed rows whose order has no stored insight yet."""
    return ins.unexplained_anomalies(feed(spark, data_dir), _t(spark, data_dir, "anomaly_insights"))


def newest_unexplained(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The newest ``n`` unexplained anomaly rows, the batch an insight run works on."""
    return ins.newest(unexplained_anomalies(spark, data_dir), n)


def latest_insights(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most recently generated stored insights."""
    view = insight_view(spark, data_dir)
    first = ["generated_at", "order_id", "anomaly_reason", "event_timestamp"]
    order = [F.col("generated_at").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in first[1:]]
    order += [F.col(c).asc_nulls_last() for c in view.columns if c not in first]
    return view.orderBy(*order).limit(n)


def custom_explainer_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insights for the unexplained backlog, with explanations from a pluggable Python explainer."""
    from orderflow.operators.explainers import template_batch_explainer

    return ins.build_insights(
        unexplained_anomalies(spark, data_dir),
        GENERATED_AT,
        explainer=template_batch_explainer(),
        model_provider="custom_batch_explainer",
    )


def average_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean risk score and number of stored insights."""
    return reports.average_risk_score(_t(spark, data_dir, "anomaly_insights"))


def orders_by_risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored insight rows with an order id, per risk level."""
    return reports.orders_by_risk_level(_t(spark, data_dir, "anomaly_insights"))


def insight_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored insights for review: order, level, reason, explanation, action."""
    return reports.insight_list(_t(spark, data_dir, "anomaly_insights"))


def kpi_cards(spark: SparkSession, data_dir: str, as_of=AS_OF, currencies=None, channels=None, categories=None) -> DataFrame:
    """Trailing-hour KPI cards over the latest metric versions, optionally sliced by dimension."""
    recent = marts.recent_versions(_t(spark, data_dir, "metric_log"), as_of)
    return reports.kpi_cards(recent, as_of, currencies, channels, categories)


def sales_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross sales per minute window over the latest metric versions."""
    return reports.sales_over_time(latest_metric_versions(spark, data_dir))


def sales_by_category_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross sales per minute window and category over the latest metric versions."""
    return reports.sales_by_category_over_time(latest_metric_versions(spark, data_dir))


def orders_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per sales channel over the latest metric versions."""
    return reports.orders_by_channel(latest_metric_versions(spark, data_dir))


def category_currency_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, gross sales and weighted average per category and currency."""
    return reports.category_currency_matrix(latest_metric_versions(spark, data_dir))


def anomaly_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order, reason, channel and amount of every anomaly-feed row."""
    return reports.anomaly_list(feed(spark, data_dir))


def anomalies_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly-feed rows per reason, the NULL reason included."""
    return reports.anomalies_by_reason(feed(spark, data_dir))


def invalid_event_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error rows over fact plus error rows."""
    return reports.invalid_event_rate(_t(spark, data_dir, "fact_events"), _t(spark, data_dir, "error_events"))


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids stored more than once across the fact and error tables."""
    return reports.duplicate_events(_t(spark, data_dir, "fact_events"), _t(spark, data_dir, "error_events"))


def rows_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per micro-batch in each curated table."""
    return reports.rows_per_batch({n: _t(spark, data_dir, n) for n in ("fact_events", "error_events", "metric_log")})


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each curated table."""
    return reports.table_counts({n: _t(spark, data_dir, n) for n in ("fact_events", "error_events", "metric_log", "anomaly_insights")})


def anomaly_case_review(spark: SparkSession, data_dir: str, days: int = 3) -> DataFrame:
    """Each insight beside its customer's, its category's and similar anomalies' recent events."""
    return case_review(_t(spark, data_dir, "anomaly_insights"), _t(spark, data_dir, "fact_events"), _t(spark, data_dir, "error_events"), days)


def metrics_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute groups whose logged orders or sales disagree with the repaired facts."""
    events = rebuild_events(_t(spark, data_dir, "fact_events"), _t(spark, data_dir, "error_events"))
    return metric_differences(valid_rows(events), _t(spark, data_dir, "metric_log"))


def weekly_sales_comparison(spark: SparkSession, data_dir: str, as_of=WEEK_END) -> DataFrame:
    """The last seven days' sales beside those of the seven before, over stored events and all that the tables lack."""
    facts, errors = _t(spark, data_dir, "fact_events"), _t(spark, data_dir, "error_events")
    missing = missing_events(decoded(spark, data_dir), jsonl_events(spark, data_dir), facts.unionByName(errors))
    columns = ["event_timestamp", "order_amount", *DIMENSIONS]
    valid = [valid_rows(events).select(*columns) for events in (rebuild_events(facts, errors), enrich_events(missing, DEFAULT_RULES, INGEST_AT))]
    return weekly_comparison(valid[0].unionByName(valid[1]), as_of)


def customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per hour and day, from summaries per minute that are stored first."""
    summaries = f"{work_dir(spark, 'customer_reach')}/minutes"
    reach.minute_summaries(valid_events(spark, data_dir)).write.mode("append").parquet(summaries)
    return reach.customer_reach(spark.read.parquet(summaries))


def create_curated_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the curated tables that are absent from the catalog, filled from the data folder; describes all four."""
    return create_filled_tables(spark, {n: _t(spark, data_dir, n) for n in ("fact_events", "error_events", "metric_log", "anomaly_insights")})


def mart_view_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five report views over the tables and describe their columns."""
    return register_mart_views(
        spark, _t(spark, data_dir, "fact_events"), _t(spark, data_dir, "error_events"),
        _t(spark, data_dir, "metric_log"), _t(spark, data_dir, "anomaly_insights"),
    )


# ---------------------------------------------------------------- streaming and loading

def stream_tables(spark: SparkSession, name: str, late_drops: bool = False, events: bool = True, metrics: bool = True) -> StreamTables:
    """Fresh output folders for one streaming run, under the session's checkpoint directory."""
    base = work_dir(spark, name)
    return StreamTables(
        facts=f"{base}/fact_events" if events else None, errors=f"{base}/error_events" if events else None,
        metrics=f"{base}/metric_log" if metrics else None,
        checkpoints=f"{base}/_checkpoints", late_drops=f"{base}/late_drops" if late_drops else None,
    )


def run_stream_over(spark: SparkSession, records_path: str, name: str, rules=DEFAULT_RULES, loader="sales_stream",
                    max_files_per_trigger: int | None = None, **outputs: bool) -> StreamTables:
    """Run the streaming job over landed topic records until the backlog is consumed; ``outputs`` as in :func:`stream_tables`."""
    tables = stream_tables(spark, name, **outputs)
    records = read_record_files_stream(spark, records_path, max_files_per_trigger)
    await_all(start_sales_stream(records, tables, rules, BACKLOG_TRIGGER, loader=loader))
    return tables


def _stream_once(spark: SparkSession, data_dir: str, name: str, rules=DEFAULT_RULES, loader="sales_stream", **outputs: bool) -> StreamTables:
    return run_stream_over(spark, table_path(data_dir, "order_messages"), name, rules, loader, **outputs)


def sales_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every topic record once into fact, error and metric tables; returns the fact and error rows."""
    t = _stream_once(spark, data_dir, "sales_stream")
    return read_fact_table(spark, t.facts).unionByName(read_fact_table(spark, t.errors)).select(*FACT_FIELDS)


def stream_fact_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every topic record once; return the rows the fact sink wrote."""
    return read_fact_table(spark, _stream_once(spark, data_dir, "stream_facts", metrics=False).facts)


def stream_error_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every topic record once; return the rows the error sink wrote."""
    return read_fact_table(spark, _stream_once(spark, data_dir, "stream_errors", metrics=False).errors)


def stream_metric_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every topic record once; return the metrics change log it wrote."""
    return read_metric_log(spark, _stream_once(spark, data_dir, "stream_metrics", events=False).metrics)


def stream_latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every topic record once; return the latest logged version of every metric group."""
    log = read_metric_log(spark, _stream_once(spark, data_dir, "stream_latest", events=False).metrics)
    return latest_metrics(log).select(*METRIC_FIELDS)


def notebook_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming job under the notebook profile; returns the fact and error rows."""
    t = _stream_once(spark, data_dir, "notebook_stream", NOTEBOOK_RULES, loader="notebook_stream")
    return read_fact_table(spark, t.facts).unionByName(read_fact_table(spark, t.errors)).select(*FACT_FIELDS)


def console_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream metrics to the console once over the backlog; returns each micro-batch's progress."""
    records = read_record_files_stream(spark, table_path(data_dir, "order_messages"))
    # A query keeps as many progress reports as the session said at its start.
    kept = "spark.sql.streaming.numRecentProgressUpdates"
    before = spark.conf.get(kept)
    spark.conf.set(kept, str(2**31 - 1))
    try:
        query = start_console_metrics(records, trigger=BACKLOG_TRIGGER)
    finally:
        spark.conf.set(kept, before)
    await_all([query])
    progress = [
        (int(p["batchId"]), int(p.get("numInputRows", 0)), int(p.get("sink", {}).get("numOutputRows", -1)))
        for p in query.recentProgress
    ]
    return spark.createDataFrame(progress, "batch_id long, input_rows long, output_rows long")


def jsonl_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed lines into fresh fact and error tables; returns the rows appended."""
    base = work_dir(spark, "jsonl_backfill")
    return load_backfill(_t(spark, data_dir, "backfill_lines"), f"{base}/fact_events", f"{base}/error_events", INGEST_AT)

