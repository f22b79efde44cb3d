"""Mix sources to target weights in blocks of equal word counts.

Each source's documents are laid end to end in a seeded order and cut into
blocks of equal words.  Sainte-Laguë apportionment gives every source a whole
number of blocks in proportion to its target, and every shard of a source its
share of those.  A shard then draws its blocks from a seeded start.
"""

from __future__ import annotations

import heapq
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.llm.shingles import WORD, word_counts
from orderflow.storage import cut_lineage

#: Words of a block at most; and blocks of the smallest target at least, so a small source gets its share as exactly.
BLOCK_WORDS, LEAST_BLOCKS = 64, 8
#: Words and documents of a shard (about), which one task lays out.
SHARD_WORDS, SHARD_DOCS = 50_000_000, 500_000


def apportion(votes: np.ndarray, seats: int) -> np.ndarray:
    """Seats by the highest quotients votes / 1, 3, 5 ...; ties go to the earlier party.

    The seats won at a common divisor come first, so only a few are dealt one by one.
    """
    votes = np.asarray(votes, float)
    won = np.zeros(len(votes), np.int64)
    if seats <= 0 or votes.sum() <= 0:
        return won
    won = np.maximum(0, np.floor(votes * max(0, seats - len(votes)) / votes.sum() + 0.5).astype(np.int64) - 1)
    ahead = [(-v / (2 * n + 1), k) for k, (v, n) in enumerate(zip(votes.tolist(), won.tolist(), strict=True))]
    heapq.heapify(ahead)
    for _ in range(seats - int(won.sum())):
        k = ahead[0][1]
        won[k] += 1
        heapq.heapreplace(ahead, (-votes[k] / (2 * won[k] + 1), k))
    return won


def capped_targets(sizes: np.ndarray, weights: np.ndarray, total: float, most: float = 2.0) -> np.ndarray:
    """Shares of ``total`` by weight, none above ``most`` times its size; what is cut goes to the others by weight."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    targets, full = np.zeros(len(sizes)), np.zeros(len(sizes), bool)
    while True:
        free = ~full & (weights > 0)
        left = total - targets[full].sum()
        targets[free] = left * weights[free] / weights[free].sum() if free.any() else 0
        over = free & (targets > most * sizes)
        if not over.any():
            return targets
        targets[over] = most * sizes[over]
        full |= over


def draw_blocks(words: np.ndarray, quota: int, most: int, seed: int | list[int], block: int = BLOCK_WORDS) -> list[list[tuple[int, int]]]:
    """For documents laid end to end: the word ranges of each that the drawn blocks take.

    All blocks are taken as often as the quota holds them all.  The rest of it
    goes to the blocks after a seeded start, around the end to the first ones:
    the documents lie in random order already, and this way few of them are cut.
    A range appears once for each time it is taken.
    """
    ends = np.cumsum(words)
    total = int(ends[-1]) if len(ends) else 0
    blocks = -(-total // block)
    if not blocks:
        return [[] for _ in words]
    rounds, rest = divmod(min(quota, most * blocks), blocks)
    start = int(np.random.default_rng(seed).integers(blocks))
    runs = [(0, max(0, start + rest - blocks)), (start, min(blocks, start + rest))]
    runs = [(a * block, min(total, b * block)) for a, b in runs if a < b]
    taken = []
    for n, end in zip(words.tolist(), ends.tolist(), strict=True):
        cut = [(max(0, a - end + n), min(n, b - end + n)) for a, b in runs]
        taken.append([(0, n)] * (rounds if n else 0) + [(a, b) for a, b in cut if a < b])
    return taken


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 17,
             key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """(key, source, place, size, source_size, target, taken, parts) for every document.

    ``size`` counts words (null text: 0).  Sources, ordered by name with null
    last, get the weights in turn and share ``share`` times all words; no
    source's ``target`` exceeds ``most`` times its size.  ``parts`` are the word
    ranges (start, stop) that the mix takes of the document, repeated where it
    takes them more than once; ``taken`` is their length.  ``place`` is the
    document's seeded position.  It depends on key and text alone, so reruns
    agree, and rows that share both are drawn alike.
    """
    spark = docs.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.array(word_counts(batch.column(3)), pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in range(3)), sizes], ["doc", "source", "place", "size"])

    placed = docs.select(F.col(key).cast("long").alias("doc"), F.col(source).cast("string").alias("source"),
                         _place(seed, key, text).alias("place"), F.col(text).alias("words"))
    keys = cut_lineage(placed.mapInArrow(count, "doc long, source string, place long, size long"))
    totals = keys.groupBy("source").agg(F.sum("size").alias("n"), F.count("*").alias("docs")).orderBy(F.col("source").asc_nulls_last()).collect()
    sizes = np.array([r.n for r in totals], float)
    targets = capped_targets(sizes, np.resize(np.array(weights, float), len(sizes)), share * sizes.sum(), most)
    block = int(np.clip(min(targets[targets > 0], default=0) // LEAST_BLOCKS, 1, BLOCK_WORDS))
    seats = apportion(targets, round(targets.sum() / block))
    shards = max(1, -(-int(sizes.sum()) // SHARD_WORDS), -(-sum(r.docs for r in totals) // SHARD_DOCS))
    plan = spark.createDataFrame(
        [(r.source, r.n, float(t), int(s)) for r, t, s in zip(totals, targets, seats, strict=True)],
        "name string, source_size long, target double, seats long")

    def quotas(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part")
        return group.assign(quota=apportion(group["n"].to_numpy(), int(group["seats"].iloc[0])))[["name", "part", "quota"]]

    laid = keys.select("source", "place", "size", F.pmod("place", F.lit(shards)).alias("shard")).distinct()
    shares = (laid.groupBy("source", "shard").agg(F.sum("size").alias("n"))
              .join(plan, F.col("source").eqNullSafe(F.col("name"))).select("name", F.col("shard").alias("part"), "n", "seats")
              .groupBy("name").applyInPandas(quotas, "name string, part long, quota long"))

    def draw(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending"), ("size", "ascending")])
        first = table.column("place")[0].as_py() % 2**32 if len(table) else 0
        parts = draw_blocks(table.column("size").to_numpy(), table.column("quota")[0].as_py(), most, [seed, first], block)
        span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
        return pa.table({"of": table.column("source"), "at": table.column("place"), "parts": pa.array([[{"start": a, "stop": b} for a, b in p] for p in parts], pa.list_(span))})

    drawn = (laid.join(shares, F.col("source").eqNullSafe(F.col("name")) & (F.col("shard") == F.col("part")))
             .select("source", "shard", "place", "size", "quota")
             .groupBy("source", "shard").applyInArrow(draw, "of string, at long, parts array<struct<start:long,stop:long>>"))
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["stop"] - p["start"])
    return (keys.join(drawn, (F.col("place") == F.col("at")) & F.col("source").eqNullSafe(F.col("of"))).join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name")))
            .select(F.col("doc").alias(key), F.col("source").alias(source), "place", "size", "source_size", "target", taken.alias("taken"), "parts"))


def _place(seed: int, key: str, text: str) -> Column:
    return F.xxhash64(F.lit(seed), F.col(key).cast("long"), F.xxhash64(text))


def mix_sources(docs: DataFrame, seed: int = 17, key: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mixed corpus: ``docs`` with one row for each word range that :func:`plan_mix` takes, and no others.

    A range that holds all of a document keeps its text as it is; another
    keeps the text from its first word to its last.
    """
    plan = (plan_mix(docs, seed=seed, key=key, text=text, source=source, **options)
            .select(F.col(source).alias("of"), F.col("place").alias("at"), "size", "parts").distinct())
    rows = docs.select(F.struct("*").alias("row"), F.col(source).cast("string").alias("source"), _place(seed, key, text).alias("place"))
    taken = (rows.join(plan.filter(F.size("parts") > 0), (F.col("place") == F.col("at")) & F.col("source").eqNullSafe(F.col("of")))
             .select("row", "size", F.explode("parts").alias("part")).select("row", "size", "part.start", "part.stop"))
    cut = taken.filter("start > 0 or stop < size")
    whole = taken.filter("start = 0 and stop = size").select("row.*")

    def excerpt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for words, start, stop in zip(batch.column("words"), batch.column("start").to_pylist(), batch.column("stop").to_pylist(), strict=True):
                words = words.as_py()
                spans = [m.span() for m in itertools.islice(re.finditer(WORD, words), stop)]
                texts.append(words[spans[start][0] : spans[-1][1]])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "words"])

    schema = T.StructType([T.StructField("row", cut.schema["row"].dataType), T.StructField("words", T.StringType())])
    excerpts = cut.select("row", F.col(f"row.{text}").alias("words"), "start", "stop").mapInArrow(excerpt, schema)
    return whole.union(excerpts.select(F.col("row").withField(text, F.col("words")).alias("row")).select("row.*"))
