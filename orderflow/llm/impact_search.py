"""Exact search for the largest inner products with an impact-ordered index.

The candidates are dealt into blocks of bounded size.  For every dimension a
block lists its vectors in segments of similar value.  What a segment can add
to a query's score at most is its impact, and a query goes through the
segments of all dimensions from the highest impact down.  At any time the
impacts seen, and the next one for each dimension not seen yet, bound every
vector's score.  The query stops when the bounds prove that few vectors can
still be among the best; those are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orderflow.storage import cut_lineage

#: Vectors of a block, and queries compared with a block at once, about.
BLOCK_ROWS, CHUNK_QUERIES = 10_000, 20_000
#: Segments of a dimension, and shares of all postings after which the bounds are checked.
SEGMENTS, CHECKS = 16, (0.5, 0.6, 0.7, 0.8, 0.9, 1.0)
#: A query stops early once at most this share of a block can be among the best.
POSSIBLE = 0.05


class ImpactIndex:
    """Vectors of whole numbers (rows of ``points``, in the order of ``ids``), listed by value in each dimension."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.points = ids[order], points[order]
        self.lists, starts, stops, dims, least, most = [], [], [], [], [], []
        for dim, values in enumerate(self.points.T):
            listed = np.argsort(values, kind="stable")
            values = values[listed]
            cuts = np.unique(np.searchsorted(values, np.linspace(values[0], values[-1], SEGMENTS + 1)[1:-1]))
            ends = np.unique(np.concatenate(([0], cuts, [len(values)])))
            self.lists.append(listed)
            starts.append(ends[:-1])
            stops.append(ends[1:])
            dims.append(np.full(len(ends) - 1, dim))
            least.append(values[ends[:-1]])
            most.append(values[ends[1:] - 1])
        self.first_of = np.cumsum([0, *(len(s) for s in starts[:-1])])
        self.starts, self.stops, self.dims, self.least, self.most = map(np.concatenate, (starts, stops, dims, least, most))

    def best(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the ``k`` largest inner products with vectors of another id, largest first, ties by id."""
        wide = query.astype(float)[self.dims]
        most = np.maximum(wide * self.least, wide * self.most)
        # Impacts count from the least that any vector gets in the dimension.
        floor = np.minimum.reduceat(most, self.first_of)
        impact = most - floor[self.dims]
        highest = np.maximum.reduceat(impact, self.first_of)
        ahead = np.argsort(-impact, kind="stable")
        sizes = (self.stops - self.starts)[ahead]
        seen_by = np.cumsum(sizes)
        allowed = self.ids != own
        slack = 1e-12 * (np.abs(floor).sum() + highest.sum())
        total, met, at = np.zeros(len(self.ids)), np.zeros(len(self.ids)), 0
        for share in CHECKS:
            to = min(len(ahead), int(np.searchsorted(seen_by, share * seen_by[-1])) + 1)
            segments = ahead[at:to]
            if len(segments):
                listed = np.concatenate([self.lists[d][a:b] for d, a, b in zip(self.dims[segments].tolist(), self.starts[segments].tolist(), self.stops[segments].tolist(), strict=True)])
                total += np.bincount(listed, np.repeat(impact[segments], sizes[at:to]), len(total))
                met += np.bincount(listed, minlength=len(total))
            at = to
            coming = impact[ahead[at]] if at < len(ahead) else 0.0
            # A dimension not met yet adds no more than the next impact, nor than its own highest.
            bound = floor.sum() + total - met * coming + np.minimum(highest, coming).sum() + slack
            bound[~allowed] = -np.inf
            if len(bound) > k:
                tried = np.argpartition(bound, -k)[-k:]
                tried = tried[allowed[tried]]
                kth = (self.points[tried] @ query).min() if len(tried) == k else -np.inf
                possible = np.flatnonzero(allowed & (bound >= kth))
            else:
                possible = np.flatnonzero(allowed)
            if len(possible) <= max(k, POSSIBLE * len(bound)):
                break
        scores = self.points[possible] @ query
        first = np.argsort(-scores, kind="stable")[:k]
        return self.ids[possible[first]], scores[first]


def largest_products(vectors: DataFrame, is_query: Column, k: int = 5, grid: int = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, key, score): the ``k`` highest-scoring other vectors for each row that ``is_query`` selects.

    Entries become whole numbers ``floor(grid * entry)`` and ``score`` is their
    inner product; ties go to the smaller key.  Nothing is approximate.

    Left out are rows without a key, and vectors that are null, hold a null or
    an entry that isn't finite, or are so long (2**31 on the grid) that a score
    might not fit a long.  Vectors are compared with others of their length;
    empty ones have the score 0.  Of rows equal in key and vector one counts.
    """
    spark = vectors.sparkSession
    entries = F.transform(vector, lambda e: F.floor(e.cast("double") * grid))
    finite = F.forall(vector, lambda e: F.coalesce(F.abs(e.cast("double") * grid) < 2.0**31, F.lit(False)))
    square = F.aggregate("x", F.lit(0.0), lambda total, e: total + e.cast("double") * e)
    rows = (vectors.filter(finite & F.col(key).isNotNull())
            .select(F.col(key).cast("long").alias("id"), entries.cast("array<int>").alias("x"), F.coalesce(is_query, F.lit(False)).alias("asks"))
            .filter(square < 2.0**62).groupBy("id", "x").agg(F.max("asks").alias("asks")))
    rows = cut_lineage(rows)
    total, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    if not asked:
        return spark.createDataFrame([], f"query_id long, rank int, `{key}` long, score long")
    blocks, chunks = -(-total // BLOCK_ROWS), -(-asked // CHUNK_QUERIES)
    place = F.xxhash64("id", "x")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    listed = rows.select("id", "x", F.lit(False).alias("asks"), F.pmod(place, F.lit(blocks)).cast("int").alias("block"), every(chunks).alias("chunk"))
    asking = rows.filter("asks").select("id", "x", "asks", every(blocks).alias("block"), F.pmod(place, F.lit(chunks)).cast("int").alias("chunk"))

    def search(table: pa.Table) -> pa.Table:
        asks, ids = table.column("asks").to_numpy(), table.column("id").to_numpy()
        points = table.column("x").combine_chunks().flatten().to_numpy().astype(np.int64).reshape(len(ids), -1)
        found = []
        if asks.any() and not asks.all():
            if points.shape[1]:
                index = ImpactIndex(ids[~asks], points[~asks])
                found = [(own, *index.best(query, own, k)) for own, query in zip(ids[asks].tolist(), points[asks], strict=True)]
            else:
                others = np.sort(ids[~asks])[: k + 1]
                found = [(own, near, np.zeros(len(near), np.int64)) for own in ids[asks].tolist() for near in [others[others != own][:k]]]
        made = [np.repeat([own for own, _, _ in found], [len(near) for _, near, _ in found]).astype(np.int64)]
        made += [np.concatenate([f[c] for f in found]) if found else np.zeros(0, np.int64) for c in (1, 2)]
        return pa.table(dict(zip(("query_id", "other", "score"), made, strict=True)))

    compared = listed.union(asking).withColumn("length", F.size("x"))
    found = compared.groupBy("length", "block", "chunk").applyInArrow(search, "query_id long, other long, score long")
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "other")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("other").alias(key), "score"))
