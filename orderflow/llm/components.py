"""Connected components of a link table, wholly in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.storage import cut_lineage


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of the undirected links ``a``-``b``; component is the smallest node.

    Each round points a node's larger neighbours, then its smaller ones, at
    the smallest node it knows of, until every component is a star around
    its smallest node.  All steps are joins and minima per node, which
    combine before the shuffle.  Links with a null end are ignored.
    """
    edges = cut_lineage(
        links.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u <> v").distinct()
    )
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        edges = both.join(low, "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = edges.groupBy("u").agg(F.min("v").alias("low"))
        near = edges.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).filter("u <> v")
        edges = cut_lineage(near.union(low).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
