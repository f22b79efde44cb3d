"""Remove passages of three or more lines that an earlier document, or an earlier place, already holds.

Every window of three consecutive lines is hashed; a text with fewer lines is
one window, so that copies of short texts go too.  Where a window occurs
more than once, its first occurrence (smallest key, then first position)
stays; the lines under all later ones go, overlapping windows merged.  Where
a passage repeats within its own window, as in five equal lines, the later
windows take lines of the first with them: one line of each is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orderflow.llm.id_filter import split_by_ids
from orderflow.storage import cut_lineage


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, spans): the line ranges (start, stop) of each document that repeat an earlier passage.

    A span is three lines long at least, also where the text is shorter.
    """
    lines = docs.filter(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.split(text, "\n").alias("lines")).filter("lines is not null")
    # The hash of a window whose lines are all blank is null; such windows say nothing.
    hashed = F.expr("""transform(sequence(0, greatest(0, size(lines) - 3)), i ->
        case when trim(concat_ws('', lines[i], get(lines, i + 1), get(lines, i + 2))) <> ''
             then xxhash64(lines[i], get(lines, i + 1), get(lines, i + 2)) end)""")
    windows = cut_lineage(lines.select("doc", F.posexplode(hashed).alias("line", "hash")).filter("hash is not null"))
    first = (windows.groupBy("hash").agg(F.min(F.struct("doc", "line")).alias("first"), F.count("*").alias("n")).filter("n > 1"))
    later = windows.join(first.select("hash", "first"), "hash").filter(F.struct("doc", "line") > F.col("first")).select("doc", "line").distinct()
    order = W.partitionBy("doc").orderBy("line")
    begins = F.coalesce(F.col("line") > F.lag("line").over(order) + 3, F.lit(True))
    runs = later.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(order))
    spans = runs.groupBy("doc", "run").agg(F.min("line").alias("start"), (F.max("line") + 3).alias("stop"))
    return spans.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")).withColumnRenamed("doc", key)


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the repeated lines taken out of the text, and ``n_lines`` and ``n_removed``.

    A document with fewer than three lines goes whole if an earlier one has the
    same text, and else stays as it is.  One with a null key stays too, and its
    lines aren't compared.  A null text has 0 lines.  If all lines go, the text
    is empty.  Rows that share a key count as one document, so their equal
    lines don't repeat each other.
    """
    found = cut_lineage(repeated_spans(docs, key, text).select(F.col(key).alias("doc"), "spans"))
    maybe, rest = split_by_ids(docs, key, found, "doc")
    # The row is kept in a struct, so its columns may have any names.
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    own_text = F.col(f"row.`{text}`")
    lines = F.split(own_text, "\n")
    joined = maybe.select(whole).join(found, F.col(f"row.`{key}`") == F.col("doc"), "left").withColumn("lines", lines)
    # What stays lies between the end of one span and the start of the next.
    kept = F.expr("""array_join(flatten(transform(sequence(0, size(spans)), k -> slice(lines,
        case when k = 0 then 1 else spans[k - 1].stop + 1 end,
        greatest(0, case when k = size(spans) then size(lines) else least(spans[k].start, size(lines)) end
                    - case when k = 0 then 0 else spans[k - 1].stop end)))), '\\n')""")
    within = lambda line: F.least(line, F.size("lines"))
    none = F.lit(0).cast("long")
    removed = F.aggregate("spans", none, lambda n, s: n + within(s["stop"]) - within(s["start"]))
    total = F.when(own_text.isNull(), 0).otherwise(F.size(lines)).cast("long")
    out = [c for c in docs.columns if c.lower() not in ("n_lines", "n_removed")]

    def finished(rows: DataFrame, new_text, gone) -> DataFrame:
        return rows.select(*(new_text.alias(c) if c == text else F.col(f"row.`{c}`") for c in out), total.alias("n_lines"), gone.alias("n_removed"))

    hit = F.col("spans").isNotNull()
    return (finished(rest.select(whole), own_text, none)
            .union(finished(joined, F.when(hit, kept).otherwise(own_text), F.when(hit, removed).otherwise(none))))
