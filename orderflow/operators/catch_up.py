"""Events that the curated tables lack, from the topic and the store uploads, each once; and what they add up to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.money import cents, exact
from orderflow.functions.timeparse import utc_literal
from orderflow.operators.metrics import DIMENSIONS
from orderflow.operators.quality import with_lineage_columns
from orderflow.schema import DECODED_FIELDS

#: What names a topic record.
RECORD = ["topic", "kafka_partition", "kafka_offset"]


def missing_events(topic_events: DataFrame, upload_events: DataFrame, stored: DataFrame) -> DataFrame:
    """Decoded events that ``stored`` (fact and error rows) lacks, each once.

    An event is known by its event id; a topic record without one by its place
    in the topic.  Of several candidates for an event the topic's first is
    taken, then the uploads' first.  Upload lines without an event id are left
    out, as a later run could not know them again.  A much-repeated event is
    reduced to its first within each task before the shuffle.
    """
    none = {c: F.lit(None).cast(t) for c, t in (("file_name", "string"), ("line_no", "int"))}
    named = topic_events.withColumns(none).unionByName(with_lineage_columns(upload_events)).filter("event_id is not null")
    known = stored.filter("event_id is not null").select("event_id").distinct()
    # Uploads have no broker time and come after all records that do.
    place = F.struct(F.col("topic").isNull().alias("upload"), "kafka_timestamp", *RECORD, "file_name", "line_no")
    first = (named.join(known, "event_id", "left_anti").groupBy("event_id")
             .agg(F.min(F.struct(place.alias("place"), F.struct(*DECODED_FIELDS).alias("event"))).alias("first")).select("first.event.*"))
    placed = stored.select(*RECORD).distinct()
    unnamed = topic_events.filter("event_id is null").join(placed, RECORD, "left_anti").dropDuplicates(RECORD)
    return first.select(*DECODED_FIELDS).unionByName(unnamed.select(*DECODED_FIELDS))


def weekly_comparison(valid_events: DataFrame, as_of: dt.datetime | str, days: int = 7) -> DataFrame:
    """Orders and sales per channel, category and currency of the ``days`` before ``as_of`` beside those of the days before them.

    Currencies aren't converted.  ``sales_ratio`` is NULL without earlier sales.
    """
    end = utc_literal(as_of)
    middle, start = (end - F.make_dt_interval(F.lit(k * days)) for k in (1, 2))
    at = F.col("event_timestamp")
    rows = valid_events.filter((at >= start) & (at < end)).select(*DIMENSIONS, "order_amount", (at >= middle).alias("now"))

    def week(which) -> tuple:
        return F.count_if(which), F.coalesce(cents(F.sum(F.when(which, exact(F.col("order_amount"))))), F.lit(0.0))

    (orders, sales), (previous_orders, previous_sales) = week(F.col("now")), week(~F.col("now"))
    return (rows.groupBy(*DIMENSIONS).agg(orders.alias("orders"), previous_orders.alias("previous_orders"), sales.alias("sales"), previous_sales.alias("previous_sales"))
            .withColumn("sales_ratio", F.try_divide("sales", "previous_sales")))
