"""Publishing events to the sales topic as JSON messages keyed by order id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.schema import EVENT_SCHEMA


def _json_number(c: Column) -> Column:
    # Spark's JSON writer quotes NaN and infinities, which a reader would
    # take for text; write them as the bare tokens the decoder accepts.
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(F.isnan(c), F.lit("NaN"))
        .when(c == F.lit(float("inf")), F.lit("Infinity"))
        .when(c == F.lit(float("-inf")), F.lit("-Infinity"))
        .otherwise(c.cast("string"))
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Events -> ``key, value`` messages.

    ``key`` is the order id as UTF-8 (NULL when absent); ``value`` is one JSON
    object with exactly the 17 event fields, NULLs written as ``null``.
    Doubles are written with Java's round-trip text, so decoding returns the
    same bits.
    """
    doubles = [f.name for f in EVENT_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)]
    others = [f.name for f in EVENT_SCHEMA.fields if f.name not in doubles]
    head = F.to_json(F.struct(*[F.col(n) for n in others]), {"ignoreNullFields": "false"})
    tail = F.concat(*[F.concat(F.lit(f',"{n}":'), _json_number(F.col(n))) for n in doubles])
    value = F.concat(F.expr("substring(_head, 1, length(_head) - 1)"), tail, F.lit("}"))
    return (
        events.select(F.col("order_id"), head.alias("_head"), *[F.col(n) for n in doubles])
        .select(F.encode(F.col("order_id"), "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"))
    )


def publish_events(events: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write events to the topic at least once, each acknowledged by all in-sync replicas.

    A Spark task that is retried sends its messages again; readers can drop
    the copies by event id.
    """
    (
        encode_events(events)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("kafka.acks", "all")
        .option("kafka.enable.idempotence", "true")
        .save()
    )
