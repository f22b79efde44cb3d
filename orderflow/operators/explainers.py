"""Pluggable explainers that run Python over Arrow batches.

:func:`orderflow.operators.insights.build_insights` takes an *explainer*: a
function from the risk-level column to ``(explanation, action)`` columns.
The built-in template explainer is pure Spark SQL.  :func:`batch_explainer`
adapts a Python function over a pandas batch of feed rows (for example one
that calls a local language model) into such an explainer, via a vectorised
pandas UDF, so the model runs inside the executors on Arrow batches and never
on the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.operators.insights import ACTIONS, EXPLANATION_TEMPLATE, UNKNOWN_REASON, Explainer

# Ship this module's functions to the Python workers by value, so executors
# need no installed copy of the package to run an explainer.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BatchFn = Callable[[pd.DataFrame], tuple[pd.Series, pd.Series]]
INPUT_COLUMNS = ["order_id", "anomaly_reason", "sales_channel", "category", "quantity", "order_amount", "amount_is_null", "risk_level"]


def batch_explainer(fn: BatchFn) -> Explainer:
    """Wrap ``fn(batch) -> (explanations, actions)`` over the feed columns and risk level."""

    @F.pandas_udf("explanation string, action string")
    def explain(order_id: pd.Series, reason: pd.Series, channel: pd.Series, category: pd.Series,
                quantity: pd.Series, amount: pd.Series, amount_is_null: pd.Series, level: pd.Series) -> pd.DataFrame:
        # pandas turns a NULL double into NaN; the flag keeps NULL and NaN apart.
        cols = [order_id, reason, channel, category, quantity, amount, amount_is_null, level]
        batch = pd.DataFrame(dict(zip(INPUT_COLUMNS, cols)))
        explanations, actions = fn(batch)
        return pd.DataFrame({"explanation": list(explanations), "action": list(actions)})

    def explainer(level: Column) -> tuple[Column, Column]:
        feed_cols = [F.col(c) for c in INPUT_COLUMNS[:6]]
        out = explain(*feed_cols, F.col("order_amount").isNull(), level)
        return out.getField("explanation"), out.getField("action")

    return explainer


def _template_rows(batch: pd.DataFrame) -> tuple[pd.Series, pd.Series]:
    text = lambda name: batch[name].astype(object).where(batch[name].notna(), "None")
    values = [
        text("order_id"),
        batch["anomaly_reason"].astype(object).where(batch["anomaly_reason"].notna() & (batch["anomaly_reason"] != ""), UNKNOWN_REASON),
        text("sales_channel"),
        text("category"),
        batch["quantity"].astype("Int64").astype(object).map(str).where(batch["quantity"].notna(), "None"),
        batch["order_amount"].astype(float).map(repr).where(~batch["amount_is_null"], "None"),
        batch["risk_level"],
    ]
    first, *rest = EXPLANATION_TEMPLATE.split("%s")
    explanations = first
    for value, words in zip(values, rest, strict=True):
        explanations = explanations + value + words
    return explanations, batch["risk_level"].map(ACTIONS)


def template_batch_explainer() -> Explainer:
    """The fixed template rendered in Python per batch: a baseline to compare custom explainers with."""
    return batch_explainer(_template_rows)
