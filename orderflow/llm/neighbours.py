"""Nearest neighbours by shifted space-filling curves.

Vectors are projected to a few dimensions, shifted, and ordered along a
Hilbert curve; several projections and shifts give several orders.  Each
order is cut into ranges of near equal size, which Spark spreads over tasks.
A query looks through the ranges around its own place on every curve.  What
it finds there is merged and ranked by the exact distance of the original
vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orderflow.storage import cut_lineage

CURVES, DIMENSIONS, BITS = 8, 6, 10
#: Share of all rows that a query looks through on each curve.  Vectors without any
#: structure need this much; clustered ones reach the same recall with far less.
WINDOW = 0.22
#: A window has this many rows for each neighbour asked for at least, so a small table is searched whole.
ROWS_PER_NEIGHBOUR = 10
#: Ranges of a curve at least, rows of a range at most, and queries compared at once, about.
RANGES, RANGE_ROWS, QUERY_ROWS = 50, 100_000, 20_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of integer points, ``bits`` bits in each dimension."""
    x = cells.astype(np.int64).copy()
    n = x.shape[1]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for k in range(n):
            swap = np.where((x[:, k] >> level) & 1, 0, (x[:, 0] ^ x[:, k]) & low)
            x[:, 0] ^= np.where((x[:, k] >> level) & 1, low, swap)
            x[:, k] ^= swap
    # The points' Gray codes become positions.
    for k in range(1, n):
        x[:, k] ^= x[:, k - 1]
    turn = np.zeros(len(x), np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[:, n - 1] >> level) & 1, (1 << level) - 1, 0)
    x ^= turn[:, None]
    key = np.zeros(len(x), np.int64)
    for level in range(bits - 1, -1, -1):
        for k in range(n):
            key = (key << 1) | ((x[:, k] >> level) & 1)
    return key


def curve_keys(vectors: np.ndarray, curve: int, usual: float = 1.0, seed: int = 5) -> np.ndarray:
    """Positions on one of the curves: a random projection, scaled by the vectors' usual length and shifted."""
    rng = np.random.default_rng([seed, curve, vectors.shape[1]])
    axes = np.linalg.qr(rng.normal(size=(vectors.shape[1], min(DIMENSIONS, vectors.shape[1]))))[0]
    # The arc tangent keeps far points on the curve.
    unit = 0.5 + np.arctan((vectors / usual) @ axes * np.sqrt(vectors.shape[1])) / np.pi
    return hilbert_keys(((unit + rng.random(axes.shape[1])) / 2 * (2**BITS - 1)).astype(np.int64), BITS)


def nearest(vectors: DataFrame, is_query, k: int = 10, key: str = "vec_id", vector: str = "embedding", window: float = WINDOW) -> DataFrame:
    """(query_id, rank, key, score): the ``k`` nearest other vectors found for each row that ``is_query`` selects.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller key.  Vectors that are null, zero, or hold a null or a value that
    isn't finite take no part; those of each length are searched on their own.  Of equal
    vectors only the ``k + 1`` smallest keys can be a neighbour, so only they
    are kept as candidates.  Rows without a key are left out.
    """
    values = F.transform(vector, lambda x: x.cast("double"))
    sound = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("v", lambda x: x != 0)
    rows = vectors.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), values.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks")).filter(sound)
    lengths = sorted(r.n for r in rows.select(F.size("v").alias("n")).distinct().collect())
    found = [_nearest_of_length(rows.filter(F.size("v") == n), k, window) for n in lengths]
    out = "query_id long, rank int, other long, score double"
    return reduce(DataFrame.union, found, vectors.sparkSession.createDataFrame([], out)).withColumnRenamed("other", key)


def _nearest_of_length(rows: DataFrame, k: int, window: float) -> DataFrame:
    """(query_id, rank, other, score) for ``rows`` (id, v, asks) of sound vectors of one length."""
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    usual = min(max(rows.agg(F.percentile_approx(length, 0.5)).first()[0], 1e-150), 1e150)
    equal = W.partitionBy("v").orderBy("id")
    candidates = rows.withColumn("copy", F.row_number().over(equal)).filter(F.col("copy") <= k + 1).select("id", "v", F.lit(False).alias("asks"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            matrix = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            packed = pa.array([x.tobytes() for x in matrix], pa.binary())
            for curve in range(CURVES):
                columns = [batch.column(0), packed, batch.column(2), pa.array([curve] * len(matrix), pa.int32()), pa.array(curve_keys(matrix, curve, usual))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "v", "asks", "curve", "place"])

    schema = "id long, v binary, asks boolean, curve int, place long"
    placed = cut_lineage(candidates.union(rows.filter("asks")).mapInArrow(place, schema))
    total = placed.filter("curve = 0 and not asks").count()
    asked = placed.filter("curve = 0 and asks").count()
    if not total or not asked:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, other long, score double")
    ranges = max(RANGES, -(-total // RANGE_ROWS))
    share = min(1.0, max(window, ROWS_PER_NEIGHBOUR * k / total))
    chunks = max(1, round(asked * share / QUERY_ROWS))
    ends = [i / ranges for i in range(1, ranges)]
    cuts = placed.filter("not asks").groupBy("curve").agg(F.percentile_approx("place", ends, 20 * ranges).alias("cuts")).collect()
    cuts = {r.curve: np.array(r.cuts) for r in cuts}
    side = max(1, round(ranges * share / 2))

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for curve, part in batch.groupby("curve"):
                own = np.searchsorted(cuts[curve], part["place"].to_numpy(), "left")
                asks = part["asks"].to_numpy()
                for chunk in range(chunks):
                    yield part[~asks].assign(range=own[~asks], chunk=chunk)[["id", "v", "asks", "curve", "range", "chunk"]]
                # At either end the window reaches further to the other side.
                first = np.clip(own[asks] - side, 0, max(0, ranges - 2 * side - 1))
                for step in range(min(ranges, 2 * side + 1)):
                    yield part[asks].assign(range=first + step, chunk=part["id"][asks] // 7 % chunks)[["id", "v", "asks", "curve", "range", "chunk"]]

    def compare(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids = table.column("id").to_numpy()
        matrix = np.frombuffer(b"".join(table.column("v").to_pylist()), float).reshape(len(ids), -1)
        order = np.argsort(ids[~asks])
        others, points = ids[~asks][order], matrix[~asks][order]
        out = []
        for own, point in zip(ids[asks].tolist(), matrix[asks], strict=True):
            gap = points - point
            far = np.sqrt(np.einsum("ij,ij->i", gap, gap))
            far[others == own] = np.inf
            if len(far) > k:
                limit = np.partition(far, k - 1)[k - 1]
                near = np.flatnonzero(far <= limit)
                near = near[np.argsort(far[near], kind="stable")][:k]
            else:
                near = np.arange(len(far))
            near = near[np.isfinite(far[near])]
            out.append((np.full(len(near), own), others[near], far[near]))
        made = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table({"query_id": made[0], "other": made[1], "score": made[2]})

    dealt = placed.mapInPandas(spread, "id long, v binary, asks boolean, curve int, range long, chunk long")
    found = dealt.groupBy("curve", "range", "chunk").applyInArrow(compare, "query_id long, other long, score double")
    merged = found.groupBy("query_id", "other").agg(F.min("score").alias("score"))
    best = W.partitionBy("query_id").orderBy("score", "other")
    return (merged.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "other", "score"))
