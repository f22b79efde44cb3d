"""Per-minute sales metrics and the metrics change log.

``minute_metrics`` groups valid events by a one-minute tumbling window and
the three dimensions.  Every aggregate is algebraic (count, exact decimal
sum, distinct count or HLL sketch), so Spark combines partial aggregates
map-side before the shuffle: a hot customer or channel never lands whole in
one task.  The same function serves a stream, where the window plus a
watermark bounds the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.money import cents, exact, exact_mean
from orderflow.schema import METRIC_FIELDS, METRIC_KEYS, METRIC_LOG_FIELDS

DIMENSIONS = ["sales_channel", "category", "currency"]


def minute_metrics(
    valid_events: DataFrame,
    distinct: str = "exact",
    watermark: str | None = None,
    anomaly_col: str = "is_anomaly",
) -> DataFrame:
    """Metrics per (minute, channel, category, currency) of valid events.

    ``distinct='exact'`` counts distinct non-NULL customers exactly (batch
    only); ``'approx'`` uses Spark's HyperLogLog++ estimate, which streams
    support.  ``watermark`` (e.g. ``'10 minutes'``) makes a stream drop
    events whose window has closed and lets Spark evict finished windows.
    Rows without an event time are in no window.
    """
    events = valid_events.filter(F.col("event_timestamp").isNotNull())
    if watermark:
        events = events.withWatermark("event_timestamp", watermark)
    if distinct == "exact":
        customers = F.countDistinct("customer_id")
    elif distinct == "approx":
        customers = F.approx_count_distinct("customer_id")
    else:
        raise ValueError("distinct must be 'exact' or 'approx'")
    grouped = events.groupBy(F.window("event_timestamp", "1 minute").alias("window"), *DIMENSIONS).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum(exact(F.col("order_amount"))).alias("_sales"),
        customers.alias("unique_customers"),
        F.count(F.when(F.col(anomaly_col), F.lit(1))).alias("anomaly_count"),
    )
    return grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *DIMENSIONS,
        "order_count",
        cents(F.col("_sales")).alias("gross_sales"),
        cents(exact_mean(F.col("_sales"), F.col("order_count"))).alias("avg_order_value"),
        F.col("unique_customers").cast("bigint").alias("unique_customers"),
        "anomaly_count",
    ).select(*METRIC_FIELDS)


def latest_metrics(metric_log: DataFrame) -> DataFrame:
    """One row per metric group: the version with the highest batch id.

    Ties on the batch id go to the higher order count, then the higher gross
    sales.  Implemented as ``max`` over a struct led by the ordering keys: an
    aggregate with map-side partial combining, not a window sort, so a group
    logged many times costs one row per map task in the shuffle.
    """
    rest = [c for c in METRIC_LOG_FIELDS if c not in METRIC_KEYS + ["batch_id", "order_count", "gross_sales"]]
    best = F.max(F.struct("batch_id", "order_count", "gross_sales", *rest)).alias("_best")
    return metric_log.groupBy(*METRIC_KEYS).agg(best).select(
        *METRIC_KEYS, *[F.col(f"_best.{c}").alias(c) for c in ["batch_id", "order_count", "gross_sales", *rest]]
    ).select(*METRIC_LOG_FIELDS)
