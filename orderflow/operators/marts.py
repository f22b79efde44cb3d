"""Report views over the curated tables.

Each view is a function of DataFrames (plus an ``as_of`` instant where it
looks back from "now"), so it runs on any copy of the tables and can be
registered as a SQL view.  Trailing-hour predicates compare bare columns
with a literal, so they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.money import cents, exact, exact_mean
from orderflow.functions.text import money_text
from orderflow.functions.timeparse import instant_or_now
from orderflow.operators.metrics import latest_metrics
from orderflow.schema import FEED_FIELDS, INSIGHT_FIELDS

LOOK_BACK = "INTERVAL 1 HOUR"


def since(as_of: dt.datetime | str | None) -> Column:
    """Start of the trailing hour before ``as_of`` (the current time when None)."""
    return instant_or_now(as_of) - F.expr(LOOK_BACK)


def _utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def after(df: DataFrame, column: str, start: Column) -> DataFrame:
    """Rows with ``column >= start``; on tables partitioned by date also a date predicate that prunes folders.

    Facts carry ``event_date`` (UTC date of ``event_timestamp``) and the
    metrics log ``window_date`` (UTC date of ``window_start``, which is at
    most one minute before ``window_end``).
    """
    out = df.filter(F.col(column) >= start)
    if column == "event_timestamp" and "event_date" in df.columns:
        out = out.filter(F.col("event_date") >= _utc_date(start))
    if column == "window_end" and "window_date" in df.columns:
        out = out.filter(F.col("window_date") >= _utc_date(start - F.expr("INTERVAL 1 MINUTE")))
    return out


def sales_trends(metric_log: DataFrame) -> DataFrame:
    """Every logged metric row without window end and batch id."""
    return metric_log.select(
        "window_start", "sales_channel", "category", "currency", "order_count",
        "gross_sales", "avg_order_value", "unique_customers", "anomaly_count",
    )


def anomaly_feed(facts: DataFrame, errors: DataFrame) -> DataFrame:
    """Anomalous facts plus every error row (bag union, ten columns)."""
    return facts.filter(F.col("is_anomaly")).select(*FEED_FIELDS).unionByName(errors.select(*FEED_FIELDS))


def insight_view(insights: DataFrame) -> DataFrame:
    return insights.select(*[c for c in INSIGHT_FIELDS if c != "insight_id"])


def trailing_metrics(metric_log: DataFrame, as_of=None) -> DataFrame:
    return after(metric_log, "window_end", since(as_of))


def recent_versions(metric_log: DataFrame, as_of=None) -> DataFrame:
    """Latest versions of the metric groups, without groups that began before all windows of the trailing hour.

    All versions of a group share their window's start, so none of a group
    in the trailing hour is lost, and the scan skips the older log.
    """
    first = trailing_metrics(metric_log, as_of).agg(F.min("window_start")).scalar()
    return latest_metrics(metric_log.filter(F.col("window_start") >= first))


def live_kpis(metric_log: DataFrame, as_of=None, latest_only: bool = False) -> DataFrame:
    """One KPI row over the trailing hour of the metrics log.

    By default every logged version is summed, as the KPI view reads the
    change log; ``latest_only`` first collapses the log to the latest
    version of each group.  Sums are exact and unrounded; the average is the
    unweighted mean of the per-group averages.  All NULL without rows.
    """
    log = recent_versions(metric_log, as_of) if latest_only else metric_log
    rows = trailing_metrics(log, as_of)
    return rows.agg(
        F.max("window_end").alias("latest_window"),
        F.sum("order_count").alias("orders_last_loaded_period"),
        F.sum(exact(F.col("gross_sales"))).cast("double").alias("sales_last_loaded_period"),
        exact_mean(F.sum(exact(F.col("avg_order_value"))), F.count("avg_order_value")).cast("double").alias("avg_order_value"),
        F.sum("anomaly_count").alias("anomalies_last_loaded_period"),
    )


def hourly_totals(facts: DataFrame, as_of=None) -> DataFrame:
    """Trailing-hour totals from the fact table: orders, sales, average, anomalies."""
    return totals(after(facts, "event_timestamp", since(as_of)))


def totals(rows: DataFrame, *keys: str) -> DataFrame:
    agg = (rows.groupBy(*keys) if keys else rows).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(exact(F.col("order_amount"))).alias("_sales"),
        F.count(exact(F.col("order_amount"))).alias("_n"),
        F.count(F.when(F.col("is_anomaly"), F.lit(1))).alias("anomaly_count"),
    )
    return agg.select(
        *keys,
        "total_orders",
        cents(F.col("_sales")).alias("total_sales"),
        cents(exact_mean(F.col("_sales"), F.col("_n"))).alias("avg_order_value"),
        "anomaly_count",
    )


def sales_by(metric_log: DataFrame, dimension: str, value_name: str, as_of=None) -> DataFrame:
    """Trailing-hour gross sales of the metrics log per value of one dimension."""
    return (
        trailing_metrics(metric_log, as_of)
        .groupBy(dimension)
        .agg(cents(F.sum(exact(F.col("gross_sales")))).alias(value_name))
    )


def category_sales_last_hour(metric_log: DataFrame, as_of=None) -> DataFrame:
    return sales_by(metric_log, "category", "category_sales", as_of)


def channel_sales_last_hour(metric_log: DataFrame, as_of=None) -> DataFrame:
    return sales_by(metric_log, "sales_channel", "channel_sales", as_of)


def leader(ranked: DataFrame, dimension: str, value_name: str) -> DataFrame:
    """The row with the highest value; ties to the smallest name, NULL names last.

    ``orderBy().limit(1)`` plans as a top-1 (TakeOrderedAndProject): each
    task keeps one candidate, so only one row per task reaches the driver.
    """
    return ranked.orderBy(F.col(value_name).desc(), F.col(dimension).asc_nulls_last()).limit(1)


def top_category(metric_log: DataFrame, as_of=None) -> DataFrame:
    return leader(category_sales_last_hour(metric_log, as_of), "category", "category_sales")


def top_channel(metric_log: DataFrame, as_of=None) -> DataFrame:
    return leader(channel_sales_last_hour(metric_log, as_of), "sales_channel", "channel_sales")


def summary_sentence(orders: Column, sales: Column, average: Column, category: Column, channel: Column, anomalies: Column) -> Column:
    return F.concat(
        F.lit("In the last hour, the platform processed "),
        F.coalesce(orders.cast("string"), F.lit("0")),
        F.lit(" orders with total sales of "),
        money_text(sales),
        F.lit(". Average order value was "),
        money_text(average),
        F.lit(". The top category was "),
        F.coalesce(category, F.lit("n/a")),
        F.lit(" and the leading channel was "),
        F.coalesce(channel, F.lit("n/a")),
        F.lit(". Detected anomaly count was "),
        F.coalesce(anomalies.cast("string"), F.lit("0")),
        F.lit("."),
    )


def business_summary(facts: DataFrame, metric_log: DataFrame, as_of=None) -> DataFrame:
    """Exactly one row: trailing-hour totals, the two leaders and a sentence.

    The totals are a global aggregate (always one row); each leader is a
    zero-or-one-row top-1, attached with an always-true left join so the
    row survives when there is no leader.  Both leader sides are at most one
    row, so broadcasting them is safe at any data size.
    """
    sales = hourly_totals(facts, as_of)
    cat = top_category(metric_log, as_of).select(F.col("category").alias("top_category"))
    chan = top_channel(metric_log, as_of).select(F.col("sales_channel").alias("top_channel"))
    joined = sales.join(F.broadcast(cat), F.lit(True), "left").join(F.broadcast(chan), F.lit(True), "left")
    return joined.select(
        instant_or_now(as_of).alias("generated_at"),
        summary_sentence(
            F.col("total_orders"), F.col("total_sales"), F.col("avg_order_value"),
            F.col("top_category"), F.col("top_channel"), F.col("anomaly_count"),
        ).alias("business_summary"),
        "total_orders", "total_sales", "avg_order_value", "anomaly_count", "top_category", "top_channel",
    )
