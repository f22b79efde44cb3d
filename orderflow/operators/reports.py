"""Dashboard and load-monitoring reports.

All reports are aggregations whose inputs are reduced map-side (counts,
exact decimal sums), and all read the latest metric versions where a chart
must not double count a group logged several times.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.money import cents, exact, exact_mean
from orderflow.functions.timeparse import MICROS_PER_HOUR, MICROS_PER_MINUTE, MICROS_PER_SECOND, floor_time, instant_or_now
from orderflow.operators.marts import since, totals
from orderflow.operators.quality import INVALID, VALID


def _in_list(col: str, values: Sequence[str] | None):
    return F.lit(True) if values is None else F.col(col).isin(list(values))


def kpi_cards(
    latest: DataFrame,
    as_of=None,
    currencies: Sequence[str] | None = None,
    channels: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Trailing-hour KPI cards over the latest metric versions, optionally sliced.

    A slice list keeps exact matches only (a NULL value matches only "all").
    The average is weighted by orders.  Always one row.
    """
    rows = latest.filter(
        (F.col("window_end") >= since(as_of))
        & _in_list("currency", currencies)
        & _in_list("sales_channel", channels)
        & _in_list("category", categories)
    )
    agg = rows.agg(
        F.sum("order_count").alias("_orders"),
        F.sum(exact(F.col("gross_sales"))).alias("_sales"),
        F.sum("anomaly_count").alias("_anomalies"),
    )
    return agg.select(
        F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce(cents(F.col("_sales")), F.lit(0.0)).alias("gross_sales"),
        cents(F.when(F.col("_orders") > 0, exact_mean(F.col("_sales"), F.col("_orders")))).alias("avg_order_value"),
        F.coalesce(F.col("_anomalies"), F.lit(0)).cast("bigint").alias("anomaly_count"),
    )


def sales_over_time(latest: DataFrame) -> DataFrame:
    return latest.groupBy("window_start").agg(cents(F.sum(exact(F.col("gross_sales")))).alias("gross_sales"))


def sales_by_category_over_time(latest: DataFrame) -> DataFrame:
    return latest.groupBy("window_start", "category").agg(cents(F.sum(exact(F.col("gross_sales")))).alias("gross_sales"))


def orders_by_channel(latest: DataFrame) -> DataFrame:
    return latest.groupBy("sales_channel").agg(F.sum("order_count").cast("bigint").alias("order_count"))


def category_currency_matrix(latest: DataFrame) -> DataFrame:
    agg = latest.groupBy("category", "currency").agg(
        F.sum("order_count").cast("bigint").alias("order_count"),
        F.sum(exact(F.col("gross_sales"))).alias("_sales"),
    )
    return agg.select(
        "category", "currency", "order_count",
        cents(F.col("_sales")).alias("gross_sales"),
        cents(exact_mean(F.col("_sales"), F.col("order_count"))).alias("avg_order_value"),
    )


def anomaly_list(feed: DataFrame) -> DataFrame:
    return feed.select("order_id", "anomaly_reason", "sales_channel", "order_amount")


def anomalies_by_reason(feed: DataFrame) -> DataFrame:
    return feed.groupBy("anomaly_reason").agg(F.count(F.lit(1)).alias("anomaly_count"))


def invalid_event_rate(facts: DataFrame, errors: DataFrame) -> DataFrame:
    """Errors over facts plus errors, from one aggregate over both tables."""
    tagged = facts.select(F.lit(1).alias("_fact"), F.lit(0).alias("_error")).unionByName(
        errors.select(F.lit(0).alias("_fact"), F.lit(1).alias("_error"))
    )
    agg = tagged.agg(
        F.coalesce(F.sum("_fact"), F.lit(0)).cast("bigint").alias("fact_rows"),
        F.coalesce(F.sum("_error"), F.lit(0)).cast("bigint").alias("error_rows"),
    )
    return agg.select(
        "fact_rows", "error_rows",
        F.try_divide(F.col("error_rows").cast("double"), (F.col("fact_rows") + F.col("error_rows")).cast("double")).alias("invalid_rate"),
    )


def average_risk_score(insights: DataFrame) -> DataFrame:
    return insights.agg(
        F.avg(F.col("risk_score").cast("double")).alias("avg_risk_score"),
        F.count(F.lit(1)).alias("insight_count"),
    )


def orders_by_risk_level(insights: DataFrame) -> DataFrame:
    return insights.groupBy("risk_level").agg(F.count("order_id").alias("order_count"))


def insight_list(insights: DataFrame) -> DataFrame:
    return insights.select("order_id", "risk_level", "anomaly_reason", "anomaly_explanation", "recommended_action")


def quality_alerts(enriched: DataFrame, max_invalid_rate: float = 0.05, max_anomalies: int = 5) -> DataFrame:
    """Minute windows whose invalid rate exceeds, or anomaly count reaches, a threshold."""
    rows = enriched.filter(F.col("event_timestamp").isNotNull())
    agg = rows.groupBy(floor_time(F.col("event_timestamp"), MICROS_PER_MINUTE).alias("window_start")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count(F.when(F.col("quality_status") == INVALID, F.lit(1))).alias("invalid_count"),
        F.count(F.when(F.col("is_anomaly"), F.lit(1))).alias("anomaly_count"),
    )
    out = agg.withColumn("invalid_rate", F.col("invalid_count") / F.col("event_count"))
    return out.filter((F.col("invalid_rate") > F.lit(float(max_invalid_rate))) | (F.col("anomaly_count") >= max_anomalies))


def events_per_second(records: DataFrame) -> DataFrame:
    return records.groupBy(floor_time(F.col("timestamp"), MICROS_PER_SECOND).alias("second_start")).agg(
        F.count(F.lit(1)).alias("record_count")
    )


def rows_per_batch(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per (table, batch id); batch ids of different tables are never combined."""
    parts = [
        df.groupBy("batch_id").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "batch_id", "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count (0 for an empty table)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_events(facts: DataFrame, errors: DataFrame) -> DataFrame:
    """Event ids stored more than once across the fact and error tables.

    Replayed micro-batches and reloads after a restart store an event again
    under a later batch id.  One aggregate over both tables (partial
    counts per id, so a much-repeated id is combined map-side) gives each
    repeated id its copies, where they are and the batch ids they span.
    NULL ids (undecodable records) are not events and are left out.
    """
    tagged = facts.select("event_id", "batch_id", F.lit(1).alias("_fact")).unionByName(
        errors.select("event_id", "batch_id", F.lit(0).alias("_fact"))
    )
    per_id = tagged.filter(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.sum("_fact").cast("bigint").alias("fact_copies"),
        (F.count(F.lit(1)) - F.sum("_fact")).cast("bigint").alias("error_copies"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
    )
    return per_id.filter(F.col("copies") > 1)


def resent_records(records: DataFrame) -> DataFrame:
    """Topic records whose key and value were sent more than once in a partition.

    Producer retries and replays put the same message at a later offset
    (and a copied record can appear twice at one offset).  Messages are
    grouped by partition, key and a SHA-256 digest of the value, a compact
    shuffle key for values of any size; counts are combined map-side.
    """
    grouped = records.groupBy("partition", "key", F.sha2(F.col("value"), 256).alias("_digest")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("offset").alias("distinct_offsets"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return grouped.filter(F.col("copies") > 1).select(
        F.col("partition").alias("kafka_partition"), "key", "copies", "distinct_offsets",
        "first_offset", "last_offset", "first_seen", "last_seen",
    )


def load_reconciliation(routed: DataFrame) -> DataFrame:
    """Per topic partition: records, distinct offsets, offset range and routing counts.

    Two aggregation levels, both with partial combining: first per
    (partition, offset), which collapses repeated records, then per
    partition.  No distinct aggregate has to hold a partition's offsets in
    one task.
    """
    per_offset = routed.groupBy("kafka_partition", "kafka_offset").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("quality_status") == VALID, F.lit(1))).alias("_valid"),
        F.count(F.when(F.col("quality_status") == INVALID, F.lit(1))).alias("_invalid"),
    )
    return per_offset.groupBy("kafka_partition").agg(
        F.sum("_n").cast("bigint").alias("record_count"),
        F.count("kafka_offset").alias("distinct_offsets"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
        F.sum("_valid").cast("bigint").alias("valid_count"),
        F.sum("_invalid").cast("bigint").alias("invalid_count"),
    )


def hourly_business_summaries(
    facts: DataFrame,
    metric_log: DataFrame,
    start: dt.datetime | str,
    end: dt.datetime | str,
) -> DataFrame:
    """Totals and leaders for every hour ending in [start, end] (whole UTC hours).

    The hour spine is generated from the two parameters (its size is the
    period length, known up front).  Facts and metric rows are bucketed by
    the hour their time falls in and aggregated once; the leader per hour is
    chosen with a window over the already aggregated (hour, value) rows,
    which hold at most one row per hour and dimension value.
    """
    lo, hi = instant_or_now(start), instant_or_now(end)
    hours = facts.sparkSession.range(1).select(
        F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))).alias("hour_end")
    )

    def hour_of(ts):
        return floor_time(ts, MICROS_PER_HOUR) + F.expr("INTERVAL 1 HOUR")

    window_lo = lo - F.expr("INTERVAL 1 HOUR")
    fact_rows = facts.filter((F.col("event_timestamp") >= window_lo) & (F.col("event_timestamp") < hi)).withColumn(
        "hour_end", hour_of(F.col("event_timestamp"))
    )
    hourly = totals(fact_rows, "hour_end")
    metric_rows = metric_log.filter((F.col("window_end") >= window_lo) & (F.col("window_end") < hi)).withColumn(
        "hour_end", hour_of(F.col("window_end"))
    )

    def leaders(dimension: str, name: str) -> DataFrame:
        sales = metric_rows.groupBy("hour_end", dimension).agg(cents(F.sum(exact(F.col("gross_sales")))).alias("_sales"))
        rank = Window.partitionBy("hour_end").orderBy(F.col("_sales").desc(), F.col(dimension).asc_nulls_last())
        return sales.withColumn("_rank", F.row_number().over(rank)).filter("_rank = 1").select("hour_end", F.col(dimension).alias(name))

    out = (
        hours.join(hourly, "hour_end", "left")
        .join(leaders("category", "top_category"), "hour_end", "left")
        .join(leaders("sales_channel", "top_channel"), "hour_end", "left")
    )
    return out.select(
        "hour_end",
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        "total_sales",
        "avg_order_value",
        F.coalesce(F.col("anomaly_count"), F.lit(0)).cast("bigint").alias("anomaly_count"),
        "top_category",
        "top_channel",
    )
