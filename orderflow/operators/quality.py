"""Cleaning, quality rules, anomaly reasons and routing of sales events.

All functions are pure column projections and filters: they run unchanged
on a batch table or on a stream, and Catalyst collapses them into a single
projection inside one whole-stage-codegen span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.memo import per_context
from orderflow.functions.money import round2
from orderflow.functions.timeparse import instant_or_now, parse_event_time
from orderflow.rules import DEFAULT_RULES, RuleProfile
from orderflow.schema import CLEAN_FIELDS, ENRICHED_FIELDS, FACT_FIELDS, LINEAGE_SCHEMA

VALID = "valid"
INVALID = "invalid"


def _normalise(c: Column) -> Column:
    # Leading and trailing U+0020 only; tabs and other white space stay.
    return F.lower(F.trim(c))


def with_lineage_columns(events: DataFrame) -> DataFrame:
    """Add NULL topic lineage columns to events that did not come from the topic."""
    present = set(events.columns)
    adds = {f.name: F.lit(None).cast(f.dataType) for f in LINEAGE_SCHEMA.fields if f.name not in present}
    return events.withColumns(adds) if adds else events


def clean_events(
    events: DataFrame,
    rules: RuleProfile = DEFAULT_RULES,
    ingest_at: dt.datetime | str | None = None,
) -> DataFrame:
    """Parse time, normalise text, recompute the amount and evaluate the three rules.

    Rule flags are three-valued: a NULL input gives a NULL flag, and only
    three true flags make an event ``valid``.  ``ingest_at`` fixes the
    ingestion time (the query's current time when None).
    """
    derived, flags, status = _clean_columns(rules, ingest_at)
    stage = with_lineage_columns(events).withColumns(derived).withColumns(flags)
    return stage.withColumn("quality_status", status).select(*CLEAN_FIELDS)


@per_context
def _clean_columns(rules: RuleProfile, ingest_at) -> tuple[dict, dict, Column]:
    q, p, a = F.col("quantity"), F.col("unit_price"), F.col("order_amount")
    derived = {
        "event_timestamp": parse_event_time(F.col("event_time")),
        "ingestion_timestamp": instant_or_now(ingest_at),
        **{c: _normalise(F.col(c)) for c in rules.normalised_text},
        "computed_order_amount": round2(q * p),
    }
    flags = {
        "is_valid_quantity": q > 0,
        "is_valid_amount": (a > 0) & (a <= F.lit(float(rules.max_order_amount))),
        "is_amount_consistent": F.abs(a - F.col("computed_order_amount")) <= F.lit(float(rules.amount_tolerance)),
    }
    status = F.when(
        F.col("is_valid_quantity") & F.col("is_valid_amount") & F.col("is_amount_consistent"), F.lit(VALID)
    ).otherwise(F.lit(INVALID))
    return derived, flags, status


def _check(name: str, rules: RuleProfile) -> Column:
    q, a = F.col("quantity"), F.col("order_amount")
    if name == "non_positive_quantity":
        return q <= 0
    if name == "high_quantity":
        return q >= rules.high_quantity
    if name == "high_value":
        return a >= F.lit(float(rules.high_value))  # NaN sorts above every number
    if name == "amount_mismatch":
        return ~F.col("is_amount_consistent")
    if name == "quality_failed":
        return F.col("quality_status") == INVALID
    raise ValueError(name)


@per_context
def anomaly_reason(rules: RuleProfile = DEFAULT_RULES) -> Column:
    """The first reason of the profile whose check holds; a check on NULL does not hold."""
    expr = None
    for check, reason in rules.reasons:
        cond = _check(check, rules)
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def add_anomaly_flags(cleaned: DataFrame, rules: RuleProfile = DEFAULT_RULES) -> DataFrame:
    """Add ``anomaly_reason`` and ``is_anomaly``; independent of validity."""
    return cleaned.withColumn("anomaly_reason", anomaly_reason(rules)).withColumn(
        "is_anomaly", F.col("anomaly_reason").isNotNull()
    )


def enrich_events(
    events: DataFrame,
    rules: RuleProfile = DEFAULT_RULES,
    ingest_at: dt.datetime | str | None = None,
) -> DataFrame:
    """Decoded events -> the 30 enriched columns in table order.

    A profile that does not keep the rule flags or the lineage (the notebook
    profile) writes them as NULL, so both profiles fill the same table.
    """
    out = add_anomaly_flags(clean_events(events, rules, ingest_at), rules)
    nulls = {}
    if not rules.keeps_rule_flags:
        nulls.update({c: F.lit(None).cast("boolean") for c in ("is_valid_quantity", "is_valid_amount", "is_amount_consistent")})
    if not rules.keeps_lineage:
        nulls.update({f.name: F.lit(None).cast(f.dataType) for f in LINEAGE_SCHEMA.fields})
    if nulls:
        out = out.withColumns(nulls)
    return out.select(*ENRICHED_FIELDS)


def re_evaluate(stored: DataFrame, rules: RuleProfile = DEFAULT_RULES) -> DataFrame:
    """Stored fact or error rows with every derived column computed afresh; ingestion time, lineage and batch stay."""
    derived, flags, status = _clean_columns(rules, None)
    derived = {name: column for name, column in derived.items() if name != "ingestion_timestamp"}
    cleaned = stored.withColumns(derived).withColumns(flags).withColumn("quality_status", status)
    return add_anomaly_flags(cleaned, rules).select(*FACT_FIELDS)


def valid_rows(enriched: DataFrame) -> DataFrame:
    return enriched.filter(F.col("quality_status") == VALID)


def invalid_rows(enriched: DataFrame) -> DataFrame:
    return enriched.filter(F.col("quality_status") == INVALID)


def currency_flag(events: DataFrame, accepted: tuple[str, ...] = DEFAULT_RULES.accepted_currencies) -> DataFrame:
    """Add ``currency_accepted``: exact match against the accepted codes, NULL for a NULL currency."""
    return events.withColumn("currency_accepted", F.col("currency").isin(list(accepted)))


def late_event_flag(cleaned: DataFrame, late_minutes: int = DEFAULT_RULES.late_event_minutes) -> DataFrame:
    """Add ``lateness_seconds`` (broker time minus event time) and ``is_late_event``."""
    lateness = (F.unix_micros("kafka_timestamp") - F.unix_micros("event_timestamp")) / F.lit(1_000_000.0)
    return cleaned.withColumn("lateness_seconds", lateness).withColumn(
        "is_late_event", F.col("lateness_seconds") > F.lit(60.0 * late_minutes)
    )
