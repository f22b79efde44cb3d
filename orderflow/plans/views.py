"""The five report views for SQL clients: temporary ones over any DataFrames, or stored ones over catalog tables."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import marts
from orderflow.schema import FEED_FIELDS, INSIGHT_FIELDS, METRIC_FIELDS

VIEW_NAMES = ["vw_realtime_kpis", "vw_sales_trends", "vw_anomaly_events", "vw_ai_anomaly_insights", "vw_ai_business_summary"]


def mart_views(facts: DataFrame, errors: DataFrame, metric_log: DataFrame, insights: DataFrame, as_of=None) -> dict[str, DataFrame]:
    """The views as DataFrames; with ``as_of=None`` each query reads the current time."""
    return {
        "vw_realtime_kpis": marts.live_kpis(metric_log, as_of),
        "vw_sales_trends": marts.sales_trends(metric_log),
        "vw_anomaly_events": marts.anomaly_feed(facts, errors),
        "vw_ai_anomaly_insights": marts.insight_view(insights),
        "vw_ai_business_summary": marts.business_summary(facts, metric_log, as_of),
    }


def register_mart_views(
    spark: SparkSession,
    facts: DataFrame,
    errors: DataFrame,
    metric_log: DataFrame,
    insights: DataFrame,
    as_of=None,
) -> DataFrame:
    """Register (or replace) the five views as temporary views and describe their columns.

    Returns ``view_name, ordinal, column_name, data_type`` with ordinals from
    1 in column order and Spark's simple type names.
    """
    described = []
    for name, df in mart_views(facts, errors, metric_log, insights, as_of).items():
        df.createOrReplaceTempView(name)
        for i, field in enumerate(spark.table(name).schema.fields, start=1):
            described.append((name, i, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(described, "view_name string, ordinal int, column_name string, data_type string").orderBy(
        F.array_position(F.array(*[F.lit(v) for v in VIEW_NAMES]), F.col("view_name")), "ordinal"
    )


def store_mart_views(
    spark: SparkSession,
    facts: str = "curated.fact_events",
    errors: str = "curated.error_events",
    metric_log: str = "curated.metric_log",
    insights: str = "curated.anomaly_insights",
    namespace: str = "marts",
) -> None:
    """Store the five views in the catalog, over catalog tables, for other sessions to query.

    Their trailing hour ends when they are queried.  Views of the same names are replaced.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    text = resources.files("orderflow.plans").joinpath("stored_views.sql").read_text().format(
        names="names in braces", marts=namespace, facts=facts, errors=errors, metric_log=metric_log, insights=insights,
        trend_columns=", ".join(c for c in METRIC_FIELDS if c != "window_end"),
        feed_columns=", ".join(FEED_FIELDS), insight_columns=", ".join(c for c in INSIGHT_FIELDS if c != "insight_id"),
    )
    for statement in text.split(";"):
        spark.sql(statement)
