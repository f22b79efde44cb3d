"""How the producers' messages depart from the expected event schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.schema import EVENT_FIELDS

#: JSON type by the start of Spark's name for the type of a parsed value.
_TYPES = {"STRING": "text", "BIGINT": "integer", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
_ALLOW_REPEATED = "spark.sql.variant.allowDuplicateKeys"


def _json_type(value: Column) -> Column:
    name = F.schema_of_variant(value)
    # Whole numbers beyond a long are decimals with more digits than a long has.
    found = F.when(name.rlike(r"^DECIMAL\((?:19|[23]\d),0\)"), F.lit("integer"))
    for start, kind in _TYPES.items():
        found = found.when(name.startswith(start), F.lit(kind))
    return found.otherwise(F.lit("decimal"))


def message_schema_report(parsed: DataFrame) -> DataFrame:
    """``field_name, json_type, record_count, lost_count, first_seen, last_seen`` of all message members.

    ``parsed`` has each record's text ``_raw``, whether it ``is_object``, the
    decoded event fields and ``kafka_timestamp``.  A message without an event
    field counts for it as ``missing``; one that is no JSON object as
    ``malformed``, with a NULL field name.  ``lost_count`` counts the values that
    decoding drops: those of unknown fields and those of the wrong type.  Of a
    repeated name the last value counts.
    """
    spark = parsed.sparkSession
    # The parser knows no NaN or Infinity; any other decimal number has their type here.
    text = F.regexp_replace("_raw", r"(?<=[:\s])[+-]?(?:NaN|INF|Infinity)(?=\s*[,}])", "0.5")
    before = spark.conf.get(_ALLOW_REPEATED)
    # The parser keeps the setting it is made with.
    spark.conf.set(_ALLOW_REPEATED, "true")
    try:
        members = F.map_entries(F.try_variant_get(F.try_parse_json(text), "$", "map<string,variant>"))
        found = parsed.select(
            "kafka_timestamp", "is_object", F.when(F.col("is_object"), members).alias("members"),
            F.filter(F.array(*[F.when(F.col(n).isNotNull(), F.lit(n)) for n in EVENT_FIELDS]), lambda n: n.isNotNull()).alias("decoded"))
    finally:
        spark.conf.set(_ALLOW_REPEATED, before)
    typed = F.transform("members", lambda m: F.struct(m["key"].alias("field_name"), _json_type(m["value"]).alias("json_type")))
    absent = F.array_except(F.array(*map(F.lit, EVENT_FIELDS)), F.transform("members", lambda m: m["key"]))
    missing = F.transform(absent, lambda n: F.struct(n.alias("field_name"), F.lit("missing").alias("json_type")))
    malformed = F.array(F.struct(F.lit(None).cast("string").alias("field_name"), F.lit("malformed").alias("json_type")))
    each = found.select("kafka_timestamp", "decoded", F.inline(F.when(F.col("is_object"), F.concat(typed, missing)).otherwise(malformed)))
    kept = F.col("json_type").isin("missing", "null") | F.coalesce(F.array_contains("decoded", F.col("field_name")), F.lit(False))
    return each.groupBy("field_name", "json_type").agg(
        F.count(F.lit(1)).alias("record_count"), F.count_if(~kept).alias("lost_count"),
        F.min("kafka_timestamp").alias("first_seen"), F.max("kafka_timestamp").alias("last_seen"))
