"""Jobs that repair the stored fact and error tables of a catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.quality import invalid_rows, valid_rows
from orderflow.operators.repair import rebuild_events, recovered_events
from orderflow.plans.catalog import finish_replacement, replace_rows
from orderflow.rules import DEFAULT_RULES, RuleProfile
from orderflow.schema import FACT_FIELDS
from orderflow.storage import cut_lineage

#: Batch id of rows that no load wrote.
REPAIR_BATCH = -1


def rebuild_stored_events(spark: SparkSession, facts: str, errors: str, rules: RuleProfile = DEFAULT_RULES) -> DataFrame:
    """Keep each stored event once and sort it anew into the tables ``facts`` and ``errors``; returns the rows of both."""
    finish_replacement(spark, [facts, errors])
    rows = cut_lineage(rebuild_events(spark.table(facts), spark.table(errors), rules))
    replace_rows(spark, {facts: valid_rows(rows), errors: invalid_rows(rows)})
    return spark.table(facts).unionByName(spark.table(errors))


def recover_rejected(spark: SparkSession, records: DataFrame, facts: str, errors: str, rules: RuleProfile = DEFAULT_RULES, ingest_at=None) -> DataFrame:
    """Move rejected sales whose numbers came in the wrong JSON type from ``errors`` to ``facts``; returns them.

    Records that the facts hold already aren't added again, so a rerun changes nothing.
    """
    finish_replacement(spark, [facts, errors])
    record = ["topic", "kafka_partition", "kafka_offset"]
    found = cut_lineage(recovered_events(records, rules, ingest_at))
    new = found.join(spark.table(facts).select(*record), record, "left_anti").withColumn("batch_id", F.lit(REPAIR_BATCH).cast("long"))
    left = spark.table(errors).join(found.select(*record), record, "left_anti")
    replace_rows(spark, {facts: spark.table(facts).unionByName(new.select(*FACT_FIELDS)), errors: left.select(*FACT_FIELDS)})
    return found
