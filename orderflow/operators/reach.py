"""Distinct customers over any period, from small summaries kept per minute.

Counts of distinct customers can't be added up.  A HyperLogLog sketch can be
merged with others, so one sketch per minute, channel and category serves
every longer period and every breakdown, and new events only add summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.timeparse import MICROS_PER_HOUR, MICROS_PER_MINUTE, floor_time

#: Base-2 logarithm of a sketch's registers; the usual error is about 1.6%.
SKETCH_BITS = 12
PERIODS = {"hour": MICROS_PER_HOUR, "day": 24 * MICROS_PER_HOUR}
BREAKDOWNS = ("sales_channel", "category")


def minute_summaries(valid_events: DataFrame) -> DataFrame:
    """``minute, sales_channel, category, order_count, customers`` (a sketch) of the events that have a time."""
    minute = floor_time(F.col("event_timestamp"), MICROS_PER_MINUTE)
    return (valid_events.filter("event_timestamp is not null").groupBy(minute.alias("minute"), *BREAKDOWNS)
            .agg(F.count(F.lit(1)).alias("order_count"), F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers")))


def customer_reach(summaries: DataFrame) -> DataFrame:
    """``period, period_start, breakdown, value, order_count, unique_customers`` per UTC hour and day.

    A minute may have several summaries, as later events leave them.
    ``unique_customers`` is an estimate; events without a customer don't count in it.
    """
    starts = F.array(*[F.struct(F.lit(p).alias("period"), floor_time(F.col("minute"), length).alias("period_start")) for p, length in PERIODS.items()])
    values = F.array(F.struct(F.lit("all").alias("breakdown"), F.lit(None).cast("string").alias("value")),
                     *[F.struct(F.lit(b).alias("breakdown"), F.col(b).alias("value")) for b in BREAKDOWNS])
    each = summaries.select("order_count", "customers", F.inline(starts), values.alias("values")).select("order_count", "customers", "period", "period_start", F.inline("values"))
    return (each.groupBy("period", "period_start", "breakdown", "value")
            .agg(F.sum("order_count").alias("order_count"), F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("unique_customers")))
