"""Rank documents for query texts with the Best Position Algorithm.

The documents' counts of query terms are dealt into blocks of bounded size.
A block lists each term's documents by falling impact.  A query reads the
lists of its terms from the top.  Each document met is looked up directly in
all the lists, which also marks its places there as seen.  All places above
a list's best position are seen, so an unseen document can't have more than
the impacts at the best positions add up to.  That falls faster than the
impacts at the places last read, and the query stops once it is strictly
below the last score wanted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orderflow.llm.id_filter import HashFilter
from orderflow.llm.shingles import words_of
from orderflow.storage import cut_lineage

#: Documents and term counts of a block, and queries that meet a block at once, about.
BLOCK_DOCS, BLOCK_COUNTS, CHUNK_QUERIES = 20_000, 4_000_000, 10_000
#: Places read from each list at first; each further turn reads twice as many.
FIRST_READ = 16
#: A term is a run of ASCII letters and digits and all characters beyond ASCII.
_BETWEEN = np.array([not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b > 127) for b in range(256)])


class ImpactLists:
    """A block's documents, for each term by falling impact; (document, term, impact) triples in document order."""

    def __init__(self, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_docs: int):
        self.terms, which = np.unique(terms, return_inverse=True)
        order = np.lexsort((-impacts, which))
        self.listed, self.falling = docs[order], impacts[order]
        self.starts = np.searchsorted(which[order], np.arange(len(self.terms) + 1))
        # For direct access: each document's terms, with its place in their lists.
        self.which, self.impacts, self.places = which, impacts, np.empty(len(order), np.int64)
        self.places[order] = np.arange(len(order))
        self.held = np.searchsorted(docs, np.arange(n_docs + 1))

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) of the ``k`` highest scores above 0, highest first, ties by document."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        found = self.terms[at] == terms
        lists, weights = at[found], weights[found]
        weight_of = np.zeros(len(self.terms), np.int64)
        weight_of[lists] = weights
        best, ends = self.starts[lists].copy(), self.starts[lists + 1]
        seen = np.zeros(len(self.listed), bool)
        scores = np.zeros(len(self.held) - 1, np.int64)
        met = np.zeros(len(scores), bool)
        read = FIRST_READ
        while (best < ends).any():
            fresh = np.zeros(len(scores), bool)
            for a, b in zip(best.tolist(), ends.tolist(), strict=True):
                fresh[self.listed[a : min(b, a + read)]] = True
            new = np.flatnonzero(fresh & ~met)
            met[new] = True
            # All terms of the new documents, one document after the other.
            first, many = self.held[new], self.held[new + 1] - self.held[new]
            own = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
            seen[self.places[own]] = True
            gained = weight_of[self.which[own]] * self.impacts[own]
            scores[new] = np.add.reduceat(gained, np.cumsum(many) - many) if len(new) else 0
            for i, (a, b) in enumerate(zip(best.tolist(), ends.tolist(), strict=True)):
                if a < b:
                    ahead = seen[a:b]
                    next_ = int(ahead.argmin())
                    best[i] = b if ahead[next_] else a + next_
            open_ = best < ends
            unseen = int((weights[open_] * self.falling[best[open_]]).sum())
            if met.sum() >= k and np.partition(scores, -k)[-k] > unseen:
                break
            read *= 2
        order = np.flatnonzero(scores > 0)
        order = order[np.argsort(-scores[order], kind="stable")][:k]
        return order, scores[order]


def _query_terms(queries: DataFrame, item: str, text: str) -> DataFrame:
    """The distinct (item, term) pairs."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [np.unique(words) for words in words_of(batch.column(1), _BETWEEN)]
            repeated = pa.array(np.repeat(np.arange(len(terms)), [len(t) for t in terms]))
            flat = np.concatenate([*terms, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(repeated), pa.array(flat)], ["item", "term"])

    return queries.select(F.col(item).cast("long").alias("item"), F.col(text).alias("words")).mapInArrow(split, "item long, term long").distinct()


def _term_counts(docs: DataFrame, wanted: HashFilter, key: str, text: str) -> DataFrame:
    """(doc, n, terms, counts): each document's number of terms, and its counts of those in the filter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, terms, counts = [], [], []
            for words in words_of(batch.column(1), _BETWEEN):
                distinct, times = np.unique(words[wanted(words)], return_counts=True)
                n.append(len(words))
                terms.append(distinct.tobytes())
                counts.append(times.astype(np.int64).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())], ["doc", "n", "terms", "counts"])

    return docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("words")).mapInArrow(count, "doc long, n long, terms binary, counts binary")


def _document_frequencies(counted: DataFrame) -> DataFrame:
    """(term, df), added up within a task first."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, times = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(times, pa.int64())], ["term", "n"])

    return counted.select("terms").mapInArrow(tally, "term long, n long").groupBy("term").agg(F.sum("n").alias("df"))


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(item, rank, key, score): the ``k`` highest-scoring documents of each query text, ties by key.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with
    A-Z in lower case.  A query's terms count once each.  With N documents that
    have a term, L terms in all of them and df documents that hold a term, that
    term weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``.  A document of n terms
    that holds it tf times gains the weight times ``10**9 * tf div (1000 * tf +
    20 * m)``, where m is ``50 + 50 * n * N div L``.

    Query rows that share an item id are one query; a null id is an id.  Texts
    that are null or have no term find nothing and are not found.  Documents
    without a key count in N, L and df but aren't returned.  Only documents with
    a score above 0 are.
    """
    spark = docs.sparkSession
    asked = cut_lineage(_query_terms(queries, item, item_text))
    counted = cut_lineage(_term_counts(docs, HashFilter(asked, "term"), key, text))
    total, length, held = counted.agg(F.count_if(F.col("n") > 0), F.sum("n"), F.sum(F.octet_length("terms") / 8)).first()
    if not held:
        return spark.createDataFrame([], f"`{item}` long, rank int, `{key}` long, score long")
    weight = F.floor(1000 * F.log((2.0 * total + 2) / (2 * F.col("df") + 1)))
    weighed = (asked.join(_document_frequencies(counted), "term").groupBy("item")
               .agg(F.collect_list(F.struct("term", weight.cast("long").alias("weight"))).alias("t")).select("item", "t.term", "t.weight"))
    blocks = max(-(-total // BLOCK_DOCS), -(-int(held) // BLOCK_COUNTS))
    chunks = -(-asked.select("item").distinct().count() // CHUNK_QUERIES)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = (counted.filter("doc is not null and length(terms) > 0")
             .select("*", F.pmod(F.xxhash64("doc"), F.lit(blocks)).cast("int").alias("block"), every(chunks).alias("chunk")))
    asking = weighed.select("*", every(blocks).alias("block"), F.pmod(F.xxhash64("item"), F.lit(chunks)).cast("int").alias("chunk"))

    def search(own: pa.Table, asks: pa.Table) -> pa.Table:
        places, docs_, scores, rows = [], [], [], []
        if own.num_rows and asks.num_rows:
            own = own.sort_by("doc")
            ids, n = own.column("doc").to_numpy(), own.column("n").to_numpy()
            terms, times = (np.frombuffer(b"".join(own.column(c).to_pylist()), np.int64) for c in ("terms", "counts"))
            doc = np.repeat(np.arange(len(ids)), [len(t) // 8 for t in own.column("terms").to_pylist()])
            m = 50 + 50 * n * total // length
            lists = ImpactLists(doc, terms, 10**9 * times // (1000 * times + 20 * m[doc]), len(ids))
            for row, (term, weight) in enumerate(zip(asks.column("term"), asks.column("weight"), strict=True)):
                near, score = lists.best(term.values.to_numpy(), weight.values.to_numpy(), k)
                docs_.append(ids[near])
                scores.append(score)
                rows.append(np.full(len(near), row))
        none = np.zeros(0, np.int64)
        places = pa.array(np.concatenate([*rows, none]))
        return pa.table({"item": asks.column("item").take(places), "doc": np.concatenate([*docs_, none]), "score": np.concatenate([*scores, none])})

    found = dealt.groupBy("block", "chunk").cogroup(asking.groupBy("block", "chunk")).applyInArrow(search, "item long, doc long, score long")
    best = W.partitionBy("item").orderBy(F.desc("score"), "doc")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select(F.col("item").alias(item), "rank", F.col("doc").alias(key), "score"))
