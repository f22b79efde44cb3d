"""Split a wide table by a list of ids without shuffling the rows that are surely not on it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter; it has at most BITS / 64 rows (6 MB), however many ids it stands for.
BITS = 1 << 24


def _place(column: Column | str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(BITS))


def split_by_ids(rows: DataFrame, key: str, ids: DataFrame, id_column: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` may be among the ids, and those where it surely isn't.

    The ids become a bit table of bounded size that is broadcast, so only
    the first, usually small, part needs an exact join.  With very many ids
    the table fills up and more rows go to that part; nothing is lost.
    A null key is never among the ids.
    """
    place = _place(id_column)
    bits = (ids.select(F.floor(place / 64).alias("_slot"), (place % 64).cast("int").alias("_bit")).distinct()
            .groupBy("_slot").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits")))
    here = _place(F.col(f"_row.{key}"))
    marked = (rows.select(F.struct("*").alias("_row"))
              .withColumn("_slot", F.floor(here / 64)).withColumn("_bit", (here % 64).cast("int"))
              .join(F.broadcast(bits), "_slot", "left")
              .withColumn("_maybe", F.expr(f"_row.{key} is not null and coalesce(shiftright(_bits, _bit) & 1, 0) = 1")))
    return marked.filter("_maybe").select("_row.*"), marked.filter("not _maybe").select("_row.*")


def drop_ids(rows: DataFrame, key: str, ids: DataFrame, id_column: str) -> DataFrame:
    """Rows whose ``key`` is not among the ids; rows with a null key stay."""
    maybe, rest = split_by_ids(rows, key, ids, id_column)
    gone = ids.select(F.col(id_column).alias("_gone")).distinct()
    return rest.union(maybe.join(gone, F.col(key) == F.col("_gone"), "left_anti"))


class HashFilter:
    """Tells which 64-bit hashes may be among those of a table; wrong in few cases, and never about one that is.

    Its size is fixed.  With very many hashes it fills up and lets more pass.
    """

    def __init__(self, hashes: DataFrame, column: str):
        word = F.floor(F.pmod(column, F.lit(BITS)) / 64)
        bit = f"bit_or(shiftleft(1L, cast(pmod(`{column}`, 64) as int)))"
        found = hashes.filter(F.col(column).isNotNull()).groupBy(word.alias("word")).agg(F.expr(bit).alias("bits")).collect()
        bits = np.zeros(BITS // 64, np.int64)
        bits[[r.word for r in found]] = [r.bits for r in found]
        self.bytes = bits.view(np.uint8)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes % np.uint64(BITS)
        return (self.bytes[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
