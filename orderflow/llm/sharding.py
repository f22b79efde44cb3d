"""Shards of near equal bytes by a histogram sort.

Documents are ordered by a hash of their text and then by id, so equal texts
lie side by side.  The splitters between shards are found first: each round
counts the exact bytes and rows below some candidate keys over all
partitions, and narrows the search to the keys around each target, until
every splitter is within the tolerance.  Only then are the rows exchanged,
once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orderflow.storage import cut_lineage

#: Candidate keys for each splitter and round.
PROBES = 24
#: A splitter moves so far, in parts of a shard, to keep equal texts together; or by one document.
KEPT_TOGETHER = 0.1
#: Bytes that one task sorts; larger shards are sorted in several pieces.
PIECE_BYTES = 4 << 30


def _reached(high: np.ndarray, low: np.ndarray, h: np.ndarray, w: np.ndarray) -> np.ndarray:
    """How many of the ascending keys (high, low) each key (h, w) has reached, by binary search."""
    at, end = np.searchsorted(high, h, "left"), np.searchsorted(high, h, "right")
    tied = np.flatnonzero(at < end)
    for start in np.unique(at[tied]).tolist():
        own = tied[at[tied] == start]
        at[own] = start + np.searchsorted(low[start : end[own[0]]], w[own], "right")
    return at


def _below(keys: DataFrame, probes: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """(bytes, rows) of the keys (high, low) below each of the ascending probes, over all partitions."""
    high = np.array([p[0] for p in probes], np.int64)
    low = np.array([p[1] for p in probes], np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, rows = np.zeros(len(high) + 1, np.int64), np.zeros(len(high) + 1, np.int64)
        for batch in batches:
            h, w, b = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(3))
            at = _reached(high, low, h, w)
            np.add.at(size, at, b)
            rows += np.bincount(at, minlength=len(rows))
        held = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(size[held]), pa.array(rows[held])], ["at", "size", "n"])

    size, rows = np.zeros(len(high) + 1, np.int64), np.zeros(len(high) + 1, np.int64)
    counted = keys.mapInArrow(count, "at long, size long, n long").groupBy("at").agg(F.sum("size"), F.sum("n"))
    for at, s, n in counted.collect():
        size[at], rows[at] = s, n
    return list(zip(np.cumsum(size)[:-1].tolist(), np.cumsum(rows)[:-1].tolist(), strict=True))


def splitters(keys: DataFrame, parts: int, tolerance: float) -> list[tuple[int, int, int]]:
    """(high, low, rows below) of the ``parts - 1`` keys that cut the bytes of ``keys`` (high, low, size) evenly.

    A splitter is final when the bytes below it are within ``tolerance`` of a
    part's mean, or when no key is left between the two nearest candidates.  One
    that falls among keys of the same ``high`` then moves to the nearer end of
    them, unless they are too many bytes for that.
    """
    total, rows, least, most = keys.agg(F.sum("size"), F.count("*"), F.min("low"), F.max("low")).first()
    if not rows or parts < 2:
        return [(2**63 - 1, 2**63 - 1, rows)] * (parts - 1)
    bits = (most - least + 1).bit_length()
    as_key = lambda x: ((x >> bits) - 2**63, (x & ((1 << bits) - 1)) + least)
    # Each search: the keys below and above the target, with the bytes and rows below them.
    found, open_ = {}, {k: ((0, 0, 0), ((2**64 << bits) - 1, total, rows)) for k in range(1, parts)}
    while open_:
        tries = {k: sorted({a[0] + (b[0] - a[0]) * i // (PROBES + 1) for i in range(1, PROBES + 1)} - {a[0], b[0]}) for k, (a, b) in open_.items()}
        probes = sorted({x for xs in tries.values() for x in xs})
        below = dict(zip(probes, _below(keys, [as_key(x) for x in probes]), strict=True)) if probes else {}
        for k, (a, b) in list(open_.items()):
            target = total * k / parts
            seen = [a, *((x, *below[x]) for x in tries[k]), b]
            a, b = max(s for s in seen if s[1] <= target), min(s for s in seen if s[1] >= target)
            best = min((a, b), key=lambda s: abs(s[1] - target))
            if abs(best[1] - target) <= tolerance * total / parts or b[2] - a[2] <= 1 or b[0] - a[0] <= 1:
                found[k] = best
                del open_[k]
            else:
                open_[k] = (a, b)
    last = (2**64 - 1) << bits
    ends = {x: (start, min(start + (1 << bits), last)) for x, _, _ in found.values() for start in [min(x >> bits << bits, last)]}
    probes = sorted({e for pair in ends.values() for e in pair})
    below = dict(zip(probes, _below(keys, [as_key(x) for x in probes]), strict=True))
    cuts = []
    for x, size, n in found.values():
        near = min(((e, *below[e]) for e in ends[x]), key=lambda e: abs(e[1] - size))
        cuts.append(near if abs(near[2] - n) <= 1 or abs(near[1] - size) <= KEPT_TOGETHER * total / parts else (x, size, n))
    return [(*as_key(x), n) for x, _, n in sorted(cuts)]


def _piece_finder(cuts: list[tuple[int, int, int]], pieces: int) -> Callable:
    """A function of a row's key: the number of cuts it has reached, and how many of its shard's rows lie in earlier pieces."""
    high, low = (np.array([c[k] for c in cuts], np.int64) for k in (0, 1))
    starts = np.array([0, *(c[2] for c in cuts)], np.int64)
    first = starts - starts[np.arange(len(starts)) // pieces * pieces]

    @F.pandas_udf("piece int, first long")
    def find(h: pd.Series, w: pd.Series) -> pd.DataFrame:
        piece = _reached(high, low, h.to_numpy(), w.to_numpy())
        return pd.DataFrame({"piece": piece.astype(np.int32), "first": first[piece]})

    return find


def shard_by_bytes(docs: DataFrame, n_shards: int, tolerance: float = 0.005, overhead: int = 16,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``size`` (UTF-8 bytes of the text plus ``overhead``), ``shard`` and ``slot``.

    Shards run from 0 to ``n_shards - 1`` and their sizes differ by about the
    tolerance, or by a document where one is larger than that.  ``slot`` numbers a
    shard's documents from 0 without gaps.  Equal texts share a shard unless
    their group is too large for even shards.  Null texts count as empty, null keys
    come first among equal texts.  Columns named like the new ones are replaced.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + overhead
    order = (F.xxhash64(F.coalesce(text, F.lit(""))).alias("high"), F.coalesce(F.col(key).cast("long"), F.lit(-(2**62))).alias("low"))
    keys = cut_lineage(docs.select(*order, size.alias("size")))
    total = keys.agg(F.sum("size")).first()[0] or 0
    pieces = max(1, -(-total // (n_shards * PIECE_BYTES)))
    cuts = splitters(keys, n_shards * pieces, tolerance)
    kept = [c for c in docs.columns if c.lower() not in ("size", "shard", "slot")]
    placed = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), *order, size.alias("size"))
    placed = placed.withColumn("found", _piece_finder(cuts, pieces)("high", "low")).select("row", "size", "high", "low", "found.*")
    slot = F.row_number().over(W.partitionBy("piece").orderBy("high", "low")) - 1 + F.col("first")
    return placed.select("row.*", "size", F.floor(F.col("piece") / pieces).cast("int").alias("shard"), slot.cast("long").alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own folder ``shard=N`` under ``path``, rows in slot order."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
