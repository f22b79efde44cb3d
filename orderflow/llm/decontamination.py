"""Find benchmark items inside documents: a MinHash containment search, checked by exact shingle containment.

Items are partitioned by size.  An item's sketch holds its smallest shingle
hashes, so many for its size that a document with enough of the item must
hold at least one of them.  The sketches are looked up in each document's
whole shingle set, so a long document hides no short item.  Of documents with
such a hash, the shingles that any item has are joined with the items and
counted exactly.

The documents are read once, however large the benchmark is.  What their
tasks know of it are two bit tables of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.id_filter import HashFilter, drop_ids
from orderflow.llm.shingles import shingle_sets, word_counts
from orderflow.storage import cut_lineage


def sketch_size(n: int, percent: int) -> int:
    """Smallest hashes to keep of an item of ``n`` shingles.

    A document that holds ``percent`` hundredths of the item lacks at most
    the rest, so one more hash than that is enough.  All items of a size
    partition (a power of two) keep as many as its largest needs.
    """
    largest = (1 << n.bit_length()) - 1
    return min(n, largest * (100 - percent) // 100 + 1)


def item_shingles(benchmark: DataFrame, width: int, percent: int, shortest: int, item: str, text: str) -> DataFrame:
    """(item, version, width, n, hash, sketched): the ``n`` shingles of each text, those of its sketch marked.

    A text with fewer words than ``width`` is one shingle of its own length.
    ``version`` tells texts that share an item id apart.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = word_counts(batch.column(2))
            for own in range(shortest, width + 1):
                rows = pa.array(np.flatnonzero(words == own if own < width else words >= width))
                sets = list(shingle_sets(batch.column(2).take(rows), own))
                if sets:
                    sizes = np.array([len(s) for s in sets])
                    sketched = np.concatenate([np.arange(n) < sketch_size(n, percent) for n in sizes.tolist()])
                    repeated = pa.array(np.repeat(rows.to_numpy(), sizes))
                    made = [pa.array(np.full(sizes.sum(), own, np.int32)), pa.array(np.repeat(sizes, sizes)), pa.array(np.concatenate(sets).view(np.int64)), pa.array(sketched)]
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(repeated), batch.column(1).take(repeated), *made], ["item", "version", "width", "n", "hash", "sketched"])

    named = benchmark.filter(F.col(item).isNotNull()).select(F.col(item).cast("long").alias("item"), F.xxhash64(text).alias("version"), F.col(text).alias("words")).distinct()
    return named.mapInArrow(hashed, "item long, version long, width int, n long, hash long, sketched boolean")


def contained_items(docs: DataFrame, benchmark: DataFrame, width: int = 5, percent: int = 80, shortest: int = 1,
                    key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(key, item, n_shingles, n_shared, containment) for each item of which a document holds ``percent`` hundredths or more.

    Words are compared with A-Z in lower case.  An item with fewer than
    ``width`` words is found where a document has all of them in a row; one
    with fewer than ``shortest`` words matches nothing, as do null or empty
    texts.  Rows without a key or item id are left out.  A repeated document
    gives repeated results, a repeated item doesn't.
    """
    items = cut_lineage(item_shingles(benchmark, width, percent, shortest, item, item_text))
    widths = sorted(r.width for r in items.select("width").distinct().collect())
    sketched, known = HashFilter(items.filter("sketched"), "hash"), HashFilter(items, "hash")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for own in widths:
                for k, shingles in enumerate(shingle_sets(batch.column(2), own)):
                    if sketched(shingles).any():
                        found.append(shingles[known(shingles)])
                        rows.append(np.full(len(found[-1]), k))
            rows = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(np.concatenate(found).view(np.int64))], ["doc", "row", "hash"])

    # The row's number tells documents with the same key apart.
    named = docs.select(F.col(key).cast("long").alias("doc"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("words")).filter("doc is not null")
    held = cut_lineage(named.mapInArrow(search, "doc long, row long, hash long"))
    counted = held.join(items.select("item", "version", "n", "hash"), "hash").groupBy("doc", "row", "item", "version", "n").agg(F.count("*").alias("shared"))
    return (counted.filter(F.col("shared") * 100 >= F.col("n") * percent)
            .select(F.col("doc").alias(key), F.col("item").alias(item), F.col("n").alias("n_shingles"), F.col("shared").alias("n_shared"), (F.col("shared") / F.col("n")).alias("containment")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents in which no benchmark item is found; rows without a key stay."""
    key = options.get("key", "doc_id")
    return drop_ids(docs, key, contained_items(docs, benchmark, **options).select(key), key)
