"""What a customer, a category and an anomaly reason did in the days before each insight's event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.money import exact
from orderflow.functions.timeparse import MICROS_PER_HOUR, MICROS_PER_MINUTE, floor_time
from orderflow.operators.marts import anomaly_feed

CASE_FIELDS = ["insight_id", "order_id", "customer_id", "category", "anomaly_reason", "risk_level", "event_timestamp", "order_amount"]


def spans_before(events: DataFrame, cases: DataFrame, column: str, days: int, spans: int = 1) -> DataFrame:
    """For each (``column``, event_timestamp) of ``cases``: events and amounts in the ``spans`` spans of ``days`` before it.

    A span's count is the difference of two running totals, so no case is
    paired with events.  Totals run over minutes for a whole key, and over
    single times only within a minute: a category that holds most events
    is spread over all its minutes.  Columns ``events_1``, ``amount_1`` are of
    the latest span, ``events_2`` and ``amount_2`` of the one before.
    """
    summed = (events.filter(F.col(column).isNotNull() & F.col("event_timestamp").isNotNull())
              .groupBy(F.col(column).alias("key"), F.col("event_timestamp").alias("at"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum(exact(F.col("order_amount"))).alias("amount")))
    asked = (cases.select(F.col(column).alias("key"), F.col("event_timestamp").alias("case")).dropna().distinct()
             .select("key", "case", F.explode(F.sequence(F.lit(0), F.lit(spans))).alias("back"))
             .withColumn("at", F.timestamp_micros(F.unix_micros("case") - F.col("back") * (days * 24 * MICROS_PER_HOUR))))
    points = summed.unionByName(asked, allowMissingColumns=True).withColumn("minute", floor_time(F.col("at"), MICROS_PER_MINUTE))

    # Cases come before events of the same time, which their span doesn't include.
    within = Window.partitionBy("key", "minute").orderBy("at", F.col("case").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("key").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    placed = points.select("key", "minute", "case", "back", F.sum("n").over(within).alias("n"), F.sum("amount").over(within).alias("amount")).filter("case is not null")
    minutes = (points.groupBy("key", "minute").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
               .select("key", "minute", F.sum("n").over(earlier).alias("n_before"), F.sum("amount").over(earlier).alias("amount_before")))
    totals = placed.join(minutes, ["key", "minute"]).select(
        "key", "case", "back",
        (F.coalesce("n", zero) + F.coalesce("n_before", zero)).alias("n"),
        (F.coalesce("amount", zero) + F.coalesce("amount_before", zero)).alias("amount"),
    )

    def at(back: int, value: str):
        return F.max(F.when(F.col("back") == back, F.col(value)))

    return totals.groupBy(F.col("key").alias(column), F.col("case").alias("event_timestamp")).agg(
        *[(at(k - 1, "n") - at(k, "n")).alias(f"events_{k}") for k in range(1, spans + 1)],
        *[(at(k - 1, "amount") - at(k, "amount")).cast("double").alias(f"amount_{k}") for k in range(1, spans + 1)],
    )


def case_review(insights: DataFrame, facts: DataFrame, errors: DataFrame, days: int = 3) -> DataFrame:
    """Each insight beside its customer's and category's events, and similar anomalies, of the ``days`` before it.

    ``similar_events_before`` counts the equally long span before that one.
    Without an event time, or for a NULL customer, category or reason, counts
    are 0; the mean amount of no events is NULL.
    """
    out = insights.select(*CASE_FIELDS)
    for column, name in (("customer_id", "customer"), ("category", "category")):
        found = spans_before(facts, insights, column, days)
        count = F.coalesce("events_1", F.lit(0))
        out = out.join(found, [column, "event_timestamp"], "left").withColumns(
            {f"{name}_events": count, f"{name}_avg_amount": F.when(count > 0, F.col("amount_1") / count)}).drop("events_1", "amount_1")
    similar = spans_before(anomaly_feed(facts, errors), insights, "anomaly_reason", days, spans=2)
    return out.join(similar, ["anomaly_reason", "event_timestamp"], "left").select(
        *CASE_FIELDS, "customer_events", "customer_avg_amount", "category_events", "category_avg_amount",
        F.coalesce("events_1", F.lit(0)).alias("similar_events"), F.coalesce("events_2", F.lit(0)).alias("similar_events_before"))
