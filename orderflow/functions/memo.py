"""Reuse of built column expressions within one Spark application.

A ``Column`` is an unresolved expression, independent of any DataFrame, but
building a large one from Python costs one JVM call per node.  Builders
decorated with :func:`per_context` run once per Spark context and argument
tuple; later calls return the same expressions.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext


def per_context(build):
    cache: dict = {}

    @functools.wraps(build)
    def cached(*args):
        sc = SparkContext._active_spark_context
        key = (id(sc), args)
        hit = cache.get(key)
        if hit is None or hit[0] is not sc:
            hit = (sc, build(*args))
            cache[key] = hit
        return hit[1]

    return cached
