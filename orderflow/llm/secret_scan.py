"""Find secrets in texts, and weaker candidates where the other parts of a credential stand nearby.

Assigned passwords, cloud access ids and long hexadecimal strings are
reported wherever they occur.  A user or key id, a long mixed token or a
service address alone is usually harmless.  Each is reported only when its
counterpart occurs within the same scope: an id needs a secret, a secret an
id, and an address either of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.storage import cut_lineage

#: Characters between the starts of two parts that belong together, at most.
SCOPE = 300

#: Kind, pattern and role.  Spans that start together are listed in this order.
STRONG = (
    ("access", r"AKIA[A-Z0-9]{16,}", "id"),
    ("hex", r"[0-9a-f]{24,}", "secret"),
)
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_LEAST = 6
WEAK = (
    ("weak_id", r"""(?i)\b(?:user|client|account|access_?key)_?(?:id|name)?["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{4,}""", "id"),
    ("weak_secret", r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{32,}={0,2}", "secret"),
    ("endpoint", r"""\b(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://[^\s"'<>]+""", "endpoint"),
)
KINDS = ("assign", "access", "hex", "weak_id", "weak_secret", "endpoint")
#: Role of a weak part, and the roles of which one must be near.
NEEDS = {"id": ("secret",), "secret": ("id",), "endpoint": ("id", "secret")}


def _spans(text: Column, kind: str, pattern: str, role: str, value_group: int = 0, least: int = 0) -> Column:
    """Array of (start, kind number, stop, role, strong) of the pattern's matches, in code points.

    Spark returns matches without their positions.  The pieces between the
    matches are split out by the same pattern, and lengths add up to positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = F.transform(found, F.length)
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<long>").alias("starts"))
    # Matches are few beside the text, so appending to an array is cheap.
    starts = F.aggregate(F.arrays_zip(gaps.alias("gap"), lengths.alias("length")), start, lambda acc, x: F.struct(
        (acc["at"] + x["gap"] + F.coalesce(x["length"], F.lit(0))).alias("at"),
        F.when(x["length"].isNotNull(), F.concat(acc["starts"], F.array(acc["at"] + x["gap"]))).otherwise(acc["starts"]).alias("starts")))["starts"]
    enough = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)), lambda v: F.length(v) >= least) if value_group else None
    parts = F.arrays_zip(starts.alias("start"), lengths.alias("length"), *([enough.alias("enough")] if value_group else []))
    parts = F.filter(parts, lambda p: p["enough"]) if value_group else parts
    made = F.transform(parts, lambda p: F.struct(
        p["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (p["start"] + p["length"]).alias("stop"),
        F.lit(role).alias("role"), F.lit(not kind.startswith("weak") and kind != "endpoint").alias("strong")))
    return F.when(text.rlike(pattern), made).otherwise(F.array().cast("array<struct<start:long,kind:int,stop:long,role:string,strong:boolean>>"))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """(key, found): each document's spans (start, kind, stop), ordered by start and then as in ``KINDS``.

    Positions are code points, the stop exclusive.  A null or empty text has
    none.  Every input row gives a row, also one with a null or repeated key.
    """
    words = F.coalesce(F.col("text"), F.lit(""))
    parts = F.concat(_spans(words, "assign", ASSIGN, "secret", 2, ASSIGN_LEAST), *(_spans(words, *x) for x in (*STRONG, *WEAK)))
    named = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    rows = cut_lineage(named.select("doc", parts.alias("parts")).withColumn("row", F.monotonically_increasing_id()))

    each = rows.select("row", F.explode("parts").alias("part")).select("row", "part.*").withColumn("scope", F.floor(F.col("start") / scope))
    weak = each.filter("not strong")
    needs = F.create_map(*(F.lit(x) if isinstance(x, str) else F.array(*map(F.lit, x)) for pair in NEEDS.items() for x in pair))
    # A counterpart within the scope starts in the same or a neighbouring stretch of the text.
    near = each.select("row", F.col("start").alias("there"), F.col("role").alias("other"),
                       F.explode(F.array(*(F.col("scope") + k for k in (-1, 0, 1)))).alias("scope"))
    linked = weak.alias("w").join(
        near.alias("n"), (F.col("w.row") == F.col("n.row")) & (F.col("w.scope") == F.col("n.scope"))
        & (F.abs(F.col("w.start") - F.col("n.there")) <= scope) & F.array_contains(needs[F.col("w.role")], F.col("n.other")), "left_semi")
    linked = linked.groupBy("row").agg(F.collect_list(F.struct("start", "kind", "stop")).alias("linked"))
    strong = F.transform(F.filter("parts", lambda p: p["strong"]), lambda p: F.struct(p["start"].alias("start"), p["kind"].alias("kind"), p["stop"].alias("stop")))
    every = F.when(F.col("linked").isNull(), strong).otherwise(F.concat(strong, "linked"))
    return rows.join(linked, "row", "left").select(F.col("doc").alias(key), F.array_sort(every).alias("found"))


def span_list(found: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """The spans of these kinds as text: ``kind:start:stop``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    chosen = F.filter(found, lambda s: s["kind"].isin([KINDS.index(k) for k in kinds]))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"])), ",")
