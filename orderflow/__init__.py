"""orderflow: sales-event analytics on Spark.

Decodes JSON sales events from a topic or from JSON-lines files, checks them
against quality rules, routes valid and invalid events to their tables, flags
anomalies, computes per-minute metrics (batch or watermarked stream), serves
the report views over the curated tables and turns anomalies into scored,
explained insights.  Every transformation is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so the same code runs on a table
and on a stream.
"""

from orderflow.rules import DEFAULT_RULES, NOTEBOOK_RULES, RuleProfile

__all__ = ["DEFAULT_RULES", "NOTEBOOK_RULES", "RuleProfile"]
