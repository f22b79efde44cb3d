"""Repairs of the stored history: repeated events, rejected sales and metrics that disagree with the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.money import round2
from orderflow.operators.metrics import latest_metrics, minute_metrics
from orderflow.operators.quality import enrich_events, re_evaluate, valid_rows
from orderflow.rules import DEFAULT_RULES, RuleProfile
from orderflow.schema import FACT_FIELDS, METRIC_KEYS
from orderflow.sources.topic import decode_mistyped_numbers


def rebuild_events(facts: DataFrame, errors: DataFrame, rules: RuleProfile = DEFAULT_RULES) -> DataFrame:
    """Each stored event once, judged by the current rules; ``quality_status`` names the table it belongs to.

    Rows are one event if they share the event id or, without one, the topic
    record they came from; rows with neither are one event if they end up equal.
    The row that was ingested first is kept.  Spark keeps only the first row
    of each event in a task before the shuffle, so a much-repeated event
    doesn't gather in one place.  Rebuilding the result changes nothing.
    """
    stored = facts.select(*FACT_FIELDS).unionByName(errors.select(*FACT_FIELDS))
    record = ["topic", "kafka_partition", "kafka_offset"]
    has_record = F.lit(True)
    for column in record:
        has_record &= F.col(column).isNotNull()

    def first_of(rows: DataFrame, keys: list[str]) -> DataFrame:
        lead = ["ingestion_timestamp", "batch_id"]
        order = [F.col(c).asc_nulls_last() for c in lead + [c for c in FACT_FIELDS if c not in lead + keys]]
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return rows.withColumn("_place", place).filter("_place = 1").drop("_place")

    unnamed = stored.filter("event_id is null")
    known = first_of(stored.filter("event_id is not null"), ["event_id"]).unionByName(first_of(unnamed.filter(has_record), record))
    return re_evaluate(known, rules).unionByName(re_evaluate(unnamed.filter(~has_record), rules).distinct())


def recovered_events(records: DataFrame, rules: RuleProfile = DEFAULT_RULES, ingest_at=None) -> DataFrame:
    """Rejected topic records that are valid once numbers of the wrong JSON type are read; no missing value is guessed.

    A record without one of its numbers is always rejected, so those are the
    only candidates and none of them is a valid event already.
    """
    return valid_rows(enrich_events(decode_mistyped_numbers(records), rules, ingest_at))


def metric_differences(facts: DataFrame, metric_log: DataFrame) -> DataFrame:
    """Minute groups whose latest logged orders or sales differ from those of the valid ``facts``.

    A group on one side only has NULL in the other's columns.  Both sides
    hold one row per group, so one aggregate puts them side by side; NULL
    dimensions meet as any other value does.
    """
    sides = {"logged": latest_metrics(metric_log), "fact": minute_metrics(facts, distinct="approx")}
    none = {"orders": F.lit(None).cast("long"), "sales": F.lit(None).cast("double")}
    measures = {"orders": F.col("order_count"), "sales": F.col("gross_sales")}
    columns = [f"{side}_{m}" for m in measures for side in sides]
    logged, fact = (
        rows.select(*METRIC_KEYS, *[(measures if side == own else none)[m].alias(f"{side}_{m}") for m in measures for side in sides])
        for own, rows in sides.items()
    )
    paired = logged.unionByName(fact).groupBy(*METRIC_KEYS).agg(*[F.max(c).alias(c) for c in columns])
    agree = F.col("logged_orders").eqNullSafe(F.col("fact_orders")) & round2(F.col("logged_sales")).eqNullSafe(round2(F.col("fact_sales")))
    return paired.filter(~agree)
