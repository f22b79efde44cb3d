"""Exact Jaccard self-join of documents on their distinct word n-grams, with a token-group matrix.

Two documents link when their sets' intersection holds at least ``percent``
hundredths of their union.  The join runs in four steps:

1. Every set is cut by hash ranges into so many parts that two sets which
   link agree in at least one whole part.  Sets that share a part meet, and
   the smallest document id among them becomes the centre of a group.  N-grams
   of passages that very many documents hold are left out of the parts, so
   such a passage alone makes no documents meet.
2. For each group the union of its documents' n-grams is made, as short tokens.
   It bounds how many of a document's n-grams the others can hold.  Documents
   with too few leave the group, and a group is opened only if any are left:
   its texts are fetched, and the overlap of its documents counted exactly.
3. Groups too large for one task are compared in chunks, each with the centre.
   That links most near copies.  Only documents still apart from the centre
   are then compared with the other chunks.
4. All links are merged into connected components.

Nothing is capped or sampled: the parts, the bound and the comparisons are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.components import components
from orderflow.llm.id_filter import drop_ids, split_by_ids
from orderflow.llm.shingles import mix, shingle_sets
from orderflow.storage import cut_lineage

#: N-grams of the documents that one task compares, about; larger groups are compared in chunks.
GROUP_SHINGLES = 250_000
#: An n-gram is common if one document in so many holds it; at most so many n-grams are treated as common.
COMMON, MOST_COMMON = 1000, 1_000_000
#: Further cuts for sets with many empty parts.
CUTS = 12
#: Copies of each large group's row in joins by centre, as one group may hold a third of all documents.
SALTS = 64
#: Documents whose hashes a task holds at once.
SIGNED_DOCS = 2000
#: Bytes shuffled of each hash; sets that meet by a rare collision are only compared in vain.
HASH_BYTES = 6
#: Growth of set sizes within one size class.
CLASS_GROWTH = 1.4


def size_classes(percent: int, largest: int) -> list[tuple[int, int, int]]:
    """(largest set size, parts, spare parts) of each size class, up to one that holds ``largest``.

    Sets A and B that link differ in at most (100 - percent) / (100 + percent)
    of ``|A| + |B|`` elements.  With more parts than that they agree in one.
    Empty parts say nothing, so there are spare ones.
    """
    out, top, least = [], 1, 1
    while not out or out[-1][0] < largest:
        differ = (100 - percent) * 2 * top // (100 + percent)

        def hashes(spare: int, differ: int = differ, least: int = least) -> float:
            """Hashes to expect of a set of the class's least size, which is cut anew if by chance too many parts are empty."""
            parts = differ + 1 + spare
            empty = parts * math.exp(-least / parts)
            return parts / max(1e-9, 0.5 + 0.5 * math.erf((spare + 0.5 - empty) / math.sqrt(2 * empty)))

        spare = min(range(differ + 2), key=hashes) if differ else 0
        out.append((top, differ + 1 + spare, spare))
        least = -(-percent * (top + 1) // 100)
        top = max(top + 1, int(top * CLASS_GROWTH), -(-top * 100 // percent))
    return out


def part_signatures(own: np.ndarray, salt: int, parts: int) -> np.ndarray:
    """A hash for each non-empty part of the ascending set ``own``."""
    mark = np.uint64(salt << 32)
    if parts == 1 or not len(own):
        return mix(mix(own).sum(dtype=np.uint64, keepdims=True) + mark)[: len(own)]
    part = ((own >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
    return mix(np.add.reduceat(mix(own), first) + mix(part[first] + mark))


def signatures(own: np.ndarray, common: np.ndarray, percent: int, classes: list) -> list[np.ndarray]:
    """Hashes of which two sets that link share at least one.

    They agree in more parts than there are spare ones; if one of them has no
    more empty parts than that, they agree in a part that isn't empty.  A set
    with more is cut anew, by other hashes, until it has few enough.  As the
    other set of a pair does the same, the two have all cuts in common up to
    the first that is enough for one of them.  The first cut leaves out common
    elements: without them both sets differ in no more parts than before.
    """
    rare = own[common[np.minimum(np.searchsorted(common, own), len(common) - 1)] != own] if len(common) else own
    out = []
    for level in _classes_of(len(own), percent, classes):
        _, parts, spare = classes[level]
        for cut in range(CUTS + 1):
            chosen = rare if cut == 0 else np.sort(mix(own + np.uint64(cut)))
            made = part_signatures(chosen, level * (CUTS + 1) + cut, parts)
            out.append(made)
            if parts - len(made) <= spare:
                break
        else:
            # Practically never: with so bad luck in every cut, all such sets of a size class meet.
            out.append(mix(np.array([level], np.uint64)))
    return out


def repeated_shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ascending hashes of n-grams that three or more of the texts hold, and how many do.

    The hashes are sorted in place, as those of a whole batch take more memory than its texts.
    """
    held = bytearray()
    for own in shingle_sets(column, width):
        held += own.tobytes()
    hashes = np.frombuffer(held, np.uint64)
    hashes.sort()
    seen, times = np.unique(hashes[2:][hashes[2:] == hashes[:-2]], return_counts=True)
    return seen, times + 2


def common_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """Ascending hashes of n-grams that one document in ``COMMON`` holds, or more.

    All texts are counted, but an n-gram seen once or twice in a batch isn't
    worth sending.  Any choice of common n-grams gives the same links; of more
    than ``MOST_COMMON`` the most frequent are used.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, times = repeated_shingles(batch.column(1), width)
            yield pa.RecordBatch.from_arrays([pa.array(seen.view(np.int64)), pa.array(times)], ["token", "n"])

    total = texts.count()
    often = (texts.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
             .filter(F.col("n") >= max(10, total // COMMON)).orderBy(F.desc("n"), "token").limit(MOST_COMMON))
    return np.sort(np.array([r.token for r in often.select("token").collect()], np.int64).view(np.uint64))


def _classes_of(n: int, percent: int, classes: list) -> list[int]:
    """The size class of a set of ``n``, and the next if a larger set of it can still link."""
    level = next(k for k, c in enumerate(classes) if c[0] >= n)
    return [level, level + 1] if n * 100 >= percent * (classes[level][0] + 1) else [level]


def _signed(batch: pa.RecordBatch, width: int, percent: int, folders: int, known: dict, common: np.ndarray) -> Iterator[tuple]:
    """Folder, hashes and ids to shuffle, after copies within this task are folded into their first."""
    ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
    rows, hashes, owners = [], [], []
    classes = size_classes(percent, 1024)
    for doc, own in zip(ids.tolist(), shingle_sets(batch.column(1), width), strict=True):
        n = len(own)
        same = doc
        if n:
            mark = (n, int(own[0]), int(mix(own).sum(dtype=np.uint64)))
            same = known.setdefault(mark, doc)
            if same == doc:
                if n * 2 > classes[-1][0]:
                    classes = size_classes(percent, n * 4)
                for made in signatures(own, common, percent, classes):
                    hashes.append(made)
                    owners.append(np.full(len(made), doc, np.int64))
        rows.append((doc, same, n))
    flat = np.array(rows, np.int64).reshape(-1, 3)
    yield int(flat[0, 0]) % folders, None, flat.tobytes()
    if hashes:
        hashes, owners = np.concatenate(hashes), np.concatenate(owners)
        folder = (hashes % np.uint64(folders)).astype(np.int64)
        order = np.argsort(folder, kind="stable")
        bounds = np.searchsorted(folder[order], np.arange(folders + 1))
        hashes, owners = hashes[order], owners[order]
        for k in np.flatnonzero(np.diff(bounds)).tolist():
            a, b = bounds[k], bounds[k + 1]
            yield k, hashes[a:b].view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes(), owners[a:b].tobytes()


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the shuffled hashes: each document's row, and (document, centre, null) for those that share a part."""
    hashes, owners = [], []
    for batch in batches:
        for h, o in zip(batch.column(1), batch.column(2), strict=True):
            if h.is_valid:
                wide = np.zeros((len(h.as_buffer()) // HASH_BYTES, 8), np.uint8)
                wide[:, :HASH_BYTES] = np.frombuffer(h.as_buffer(), np.uint8).reshape(-1, HASH_BYTES)
                hashes.append(wide.view(np.uint64).ravel())
                owners.append(np.frombuffer(o.as_buffer(), np.int64))
            else:
                flat = np.frombuffer(o.as_buffer(), np.int64).reshape(-1, 3)
                yield pa.RecordBatch.from_arrays([pa.array(flat[:, k]) for k in range(3)], ["doc", "other", "n"])
    if not hashes:
        return
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    order = np.argsort(hashes)
    hashes, owners = hashes[order], owners[order]
    first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    sizes = np.diff(np.append(first, len(hashes)))
    centre = np.repeat(np.minimum.reduceat(owners, first), sizes)
    apart = owners != centre
    owners, centre = owners[apart], centre[apart]
    order = np.lexsort((centre, owners))
    owners, centre = owners[order], centre[order]
    new = np.ones(len(owners), bool)
    new[1:] = (owners[1:] != owners[:-1]) | (centre[1:] != centre[:-1])
    made = [pa.array(owners[new]), pa.array(centre[new]), pa.nulls(int(new.sum()), pa.int64())]
    yield pa.RecordBatch.from_arrays(made, ["doc", "other", "n"])


class GroupMatrix:
    """The token-group matrix of one group: which n-grams its documents hold, and how many hold each."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        _, self.tokens, self.held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        self.flags = np.zeros(len(self.held), bool)

    def linked(self, k: int) -> np.ndarray:
        """Documents that link with the ``k``-th, itself included; only it, unopened, if the others hold too few of its n-grams."""
        own = self.tokens[self.starts[k] : self.starts[k] + self.sizes[k]]
        if 100 * int((self.held[own] > 1).sum()) < self.percent * len(own):
            return np.array([k])
        self.flags[own] = True
        shared = np.add.reduceat(self.flags[self.tokens], self.starts, dtype=np.int64)
        self.flags[own] = False
        return np.flatnonzero(100 * shared >= self.percent * (self.sizes + len(own) - shared))


def _links_within(matrix: GroupMatrix, queries: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect whatever the queries' links connect, one for each newly reached document."""
    root = np.full(len(matrix.sizes), -1)
    for start in np.flatnonzero(queries).tolist():
        reached = [start] if root[start] < 0 else []
        root[start] = start if root[start] < 0 else root[start]
        while reached:
            k = reached.pop()
            if queries[k]:
                for near in matrix.linked(k).tolist():
                    if root[near] < 0:
                        root[near] = root[start]
                        reached.append(near)
                        yield k, near
                    elif root[near] != root[start]:
                        yield k, near


def qualifying(tokens: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of a group's sets can link with another of them, by the union of their short tokens.

    A token that no other set has stands for an n-gram that no other has.
    Unlike n-grams may share a token, so the bound errs only by keeping sets.
    """
    sizes = np.array([len(t) for t in tokens])
    flat = np.concatenate(tokens)
    held = np.bincount(flat, minlength=1 << 16)
    shared = np.add.reduceat(held[flat] > 1, np.cumsum(sizes) - sizes, dtype=np.int64)
    return 100 * shared >= percent * sizes


def groups_to_open(named: DataFrame, placed: DataFrame, width: int, percent: int) -> DataFrame:
    """The rows of ``placed`` (doc, centre, chunk, asks) whose documents can link within their group."""

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [own.astype(np.uint16).tobytes() for own in shingle_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tokens, pa.binary())], ["doc", "tokens"])

    def choose(table: pa.Table) -> pa.Table:
        tokens = [np.frombuffer(t.as_buffer(), np.uint16) for t in table.column("tokens")]
        return table.drop_columns("tokens").filter(pa.array(qualifying(tokens, percent)))

    texts = split_by_ids(named, "doc", placed.select("doc").distinct(), "doc")[0]
    tokens = texts.select("doc", "words").mapInArrow(shorten, "doc long, tokens binary").filter("length(tokens) > 0")
    return (placed.join(tokens, "doc").select("doc", "centre", "chunk", "asks", "tokens")
            .groupBy("centre", "chunk").applyInArrow(choose, "doc long, centre long, chunk string, asks boolean"))


def _with_group(members: DataFrame, large: DataFrame) -> DataFrame:
    """Left join by centre with columns of large groups, of which there are few; no centre's rows meet in one task."""
    copies = large.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    salt = F.pmod(F.xxhash64("doc", F.lit(2)), F.lit(SALTS))
    return members.withColumn("salt", salt).join(copies, ["centre", "salt"], "left").drop("salt")


def _group_links(named: DataFrame, placed: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) within each group of ``placed`` (doc, centre, chunk, asks), from the documents that ask."""
    placed = cut_lineage(groups_to_open(named, placed, width, percent).distinct())

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc")
        docs = table.column("doc").to_pylist()
        words = table.column("words").combine_chunks()
        matrix = GroupMatrix(list(shingle_sets(words.combine_chunks() if isinstance(words, pa.ChunkedArray) else words, width)), percent)
        found = list(_links_within(matrix, table.column("asks").to_numpy()))
        return pa.table({"a": pa.array([docs[x] for x, _ in found], pa.int64()), "b": pa.array([docs[y] for _, y in found], pa.int64())})

    texts = split_by_ids(named, "doc", placed.select("doc").distinct(), "doc")[0]
    # Texts are smaller to shuffle than their n-grams.
    return (placed.join(texts, "doc").select("doc", "centre", "chunk", "asks", "words")
            .groupBy("centre", "chunk").applyInArrow(link, "a long, b long"))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id) of each document with a key.

    ``component_id`` is the smallest key that links reach, the document's own
    if it has none.  A document with fewer than ``width`` words has its whole
    word sequence as its one n-gram; one without words or text has none and
    links with nothing.  Rows without a key are left out, and rows that share
    a key count as one document that links if any of its texts does.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("words")).filter("doc is not null")
    common = spark.sparkContext.broadcast(common_shingles(named, width))
    folders = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict = {}
        for batch in batches:
            for start in range(0, batch.num_rows, SIGNED_DOCS):
                made = list(zip(*_signed(batch.slice(start, SIGNED_DOCS), width, percent, folders, known, common.value), strict=True))
                kinds = (pa.int64(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(made, kinds, strict=True)], ["folder", "hashes", "owners"])

    shuffled = named.mapInArrow(sign, "folder long, hashes binary, owners binary").repartition(folders // 4, "folder")
    found = cut_lineage(shuffled.mapInArrow(_met, "doc long, other long, n long"))
    # Copies folded within a task follow the document they were folded into.
    rows = found.filter("n is not null")
    met = found.filter("n is null").select("doc", F.col("other").alias("centre")).distinct()
    sizes = rows.select("doc", "n").distinct()
    members = met.join(sizes, "doc")
    chunks = members.groupBy("centre").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).alias("chunks")).filter("chunks > 1")
    members = _with_group(members, chunks).withColumn("chunks", F.coalesce("chunks", F.lit(1).cast("long")))
    part = F.pmod(F.xxhash64("doc", F.lit(1)), "chunks")
    members = cut_lineage(members.select("doc", "centre", part.alias("part"), "chunks"))
    # A large group is compared in chunks, each with the group's centre.
    centres = members.select(F.col("centre").alias("doc"), "centre", "part").distinct()
    placed = members.select("doc", "centre", "part").union(centres).select("doc", "centre", F.col("part").cast("string").alias("chunk"), F.lit(True).alias("asks"))
    links = cut_lineage(_group_links(named, placed, width, percent))

    # Documents of large groups that haven't joined their centre may link to one in another chunk.
    large = members.filter("chunks > 1")
    if not large.isEmpty():
        near = components(links, "a", "b")
        own, mid = near.select(F.col("node").alias("doc"), F.col("component").alias("of_doc")), near.select(F.col("node").alias("centre"), F.col("component").alias("of_centre"))
        mid = mid.join(large.select("centre").distinct(), "centre")
        apart = cut_lineage(_with_group(large.join(own, "doc", "left"), mid)
                            .filter("coalesce(of_doc, doc) <> coalesce(of_centre, centre)").select("doc", "centre", "part", "chunks"))
        if not apart.isEmpty():
            blocks = F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)
            asking = apart.select("doc", "centre", "part", F.explode(blocks).alias("to")).filter("part <> to")
            asked = large.join(apart.select("centre", F.col("part").alias("from")).distinct(), "centre").filter("part <> from")
            pair = F.concat_ws("-", "part", "to")
            placed = (asking.select("doc", "centre", pair.alias("chunk"), F.lit(True).alias("asks"))
                      .union(asked.select("doc", "centre", F.concat_ws("-", "from", "part").alias("chunk"), F.lit(False).alias("asks"))))
            links = links.union(_group_links(named, placed, width, percent))
    links = links.union(rows.filter("doc <> other").select("doc", "other"))
    merged = components(links, "a", "b")
    return (rows.join(merged, rows.doc == merged.node, "left")
            .select(F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id")))


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that link to one with a smaller key; rows without a key stay."""
    groups = similar_groups(docs, width, percent, key, text)
    return drop_ids(docs, key, groups.filter(F.col("component_id") != F.col(key)).select(key), key)
