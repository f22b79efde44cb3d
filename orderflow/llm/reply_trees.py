"""Turn trees of replies into training conversations.

Each root-to-leaf path of a reply tree is a possible conversation.  Branches
are ranked by the scores along them, and the best become formatted texts with
marked turns and a loss mask over the assistant's words.

Unbranched stretches of replies are merged first, by self-joins that double
their reach, so a long thread takes few rounds.  Further self-joins then walk
the branchings: down to add up scores, and up from the chosen leaves to list
their paths.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orderflow.storage import cut_lineage

TURN, SAYS, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that models read as control; within roles and texts they are escaped.
CONTROLS = (TURN, SAYS, END, "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "<unk>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def escape(text: Column) -> Column:
    """Double every backslash and put one after the first character of each control string; null becomes empty."""
    doubled = F.regexp_replace(F.coalesce(text, F.lit("")), r"\\", r"\\\\")
    return F.regexp_replace(doubled, r"(?s)(?=" + "|".join(re.escape(c) for c in CONTROLS) + r")(.)", r"$1\\")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation, as they were before formatting."""
    turns = re.findall(f"{re.escape(TURN)}(.*?){re.escape(SAYS)}(.*?){re.escape(END)}", formatted, re.S)
    return [(unescape(role), unescape(text)) for role, text in turns]


def read_masked(formatted: str, spans: list[tuple[int, int]]) -> str:
    """The text under a loss mask, as it was before formatting."""
    return "".join(unescape(formatted[a:b]) for a, b in spans)


def _stretches(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, id, parent, ...) with ``head``, the first message of their unbranched stretch, and ``step`` from it.

    Messages that follow one another in a circle have no root; they are left out.
    """
    fans = nodes.filter("parent is not null").groupBy("tree", F.col("parent").alias("of")).agg(F.count("*").alias("replies"))
    parents = nodes.select("tree", F.col("id").alias("of")).join(fans, ["tree", "of"], "left")
    reach = nodes.select("tree", "id", F.col("parent").alias("of")).join(parents, ["tree", "of"], "left").select(
        "tree", "id", F.when(F.col("replies") == 1, F.col("of")).otherwise(F.col("id")).alias("head"),
        F.when(F.col("replies") == 1, 1).otherwise(0).cast("long").alias("step"))
    reach, left = cut_lineage(reach), None
    while True:
        far = reach.select("tree", F.col("id").alias("head"), F.col("head").alias("further"), F.col("step").alias("more"))
        reach = cut_lineage(reach.join(far, ["tree", "head"]).select(
            "tree", "id", F.col("further").alias("head"), (F.col("step") + F.col("more")).alias("step"), (F.col("more") > 0).alias("moved")))
        moving = reach.filter("moved").count()
        # In a circle the steps only grow; elsewhere fewer messages move each round.
        if not moving or moving == left:
            return nodes.join(reach.filter("not moved").select("tree", "id", "head", "step"), ["tree", "id"])
        left = moving


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(tree, leaf, rank, at, ...) of the messages on each tree's best root-to-leaf paths, ``at`` counting from 0.

    ``messages`` has tree, id (unique in its tree), parent, score and any other
    columns, which are kept unless named like the new ones.  A parent that
    isn't there makes a root.  Paths are ranked by their mean score, null
    scores counting 0, ties by the smaller leaf.
    """
    own = ("tree", "id", "parent", "score")
    others = [F.col(f"`{c}`") for c in messages.columns if c.lower() not in (*own, "leaf", "rank", "at")]
    messages = messages.select(*own, F.struct(F.lit(0).alias("_"), *others).alias("others"))
    present = messages.select("tree", F.col("id").alias("parent"), F.lit(True).alias("there"))
    nodes = messages.join(present, ["tree", "parent"], "left").withColumn("parent", F.when(F.col("there"), F.col("parent"))).drop("there")
    nodes = cut_lineage(_stretches(nodes))
    heads = nodes.filter("step = 0").select("tree", "head", "parent")
    owners = nodes.select("tree", F.col("id").alias("parent"), F.col("head").alias("above"))
    parts = cut_lineage(nodes.groupBy("tree", "head").agg(F.sum(F.coalesce("score", F.lit(0.0))).alias("score"), F.count("*").alias("n"))
                        .join(heads, ["tree", "head"]).join(owners, ["tree", "parent"], "left").select("tree", "head", "above", "score", "n"))
    # Down the branchings: each part's score and length from the root.
    level = parts.filter("above is null").select("tree", "head", "score", "n")
    levels = [level]
    while True:
        down = level.select("tree", F.col("head").alias("above"), F.col("score").alias("before"), F.col("n").alias("first"))
        level = cut_lineage(parts.join(down, ["tree", "above"]).select(
            "tree", "head", (F.col("score") + F.col("before")).alias("score"), (F.col("n") + F.col("first")).alias("n")))
        if level.isEmpty():
            break
        levels = [cut_lineage(levels[0].union(level))]
    inner = parts.filter("above is not null").select("tree", F.col("above").alias("head")).distinct()
    order = W.partitionBy("tree").orderBy((F.col("score") / F.col("n")).desc(), "head")
    leaves = levels[0].join(inner, ["tree", "head"], "left_anti").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= branches)
    # Up from the chosen leaves: every part of their paths, and how many messages come before it.
    up = cut_lineage(leaves.select("tree", F.col("head").alias("leaf"), "rank", "head", F.col("n").alias("until")))
    listed = None
    while True:
        step = up.join(parts.select("tree", "head", "above", "n"), ["tree", "head"]).withColumn("before", F.col("until") - F.col("n"))
        step = cut_lineage(step.select("tree", "leaf", "rank", "head", "before", "above"))
        listed = step if listed is None else cut_lineage(listed.union(step))
        up = step.filter("above is not null").select("tree", "leaf", "rank", F.col("above").alias("head"), F.col("before").alias("until"))
        if up.isEmpty():
            break
    return (nodes.join(listed.select("tree", "head", "leaf", "rank", "before"), ["tree", "head"])
            .select(*own, "leaf", "rank", (F.col("before") + F.col("step")).alias("at"), "others.*").drop("_"))


def format_conversations(paths: DataFrame, learns: str = "assistant") -> DataFrame:
    """(tree, leaf, rank, n_turns, formatted, loss_spans) of each path of messages with role and text.

    ``loss_spans`` are the ranges (start, stop) of code points of ``formatted``
    that hold the texts of the role ``learns``, without marks.  Null roles and
    texts are empty.
    """
    order = W.partitionBy("tree", "leaf").orderBy("at")
    turns = (paths.select("tree", "leaf", "rank", "at", F.coalesce("role", F.lit("")).alias("role"), escape(F.col("role")).alias("by"), escape(F.col("text")).alias("said"))
             .withColumn("head", F.concat(F.lit(TURN), "by", F.lit(SAYS))))
    size = F.length("head") + F.length("said") + len(END)
    turns = turns.withColumn("stop", F.sum(size).over(order) - len(END)).withColumn("start", F.col("stop") - F.length("said"))
    each = F.struct("at", F.concat("head", "said", F.lit(END)).alias("piece"), (F.col("role") == learns).alias("learn"), "start", "stop")
    return (turns.groupBy("tree", "leaf", "rank").agg(F.sort_array(F.collect_list(each)).alias("turns"))
            .select("tree", "leaf", "rank", F.size("turns").cast("long").alias("n_turns"), F.array_join("turns.piece", "").alias("formatted"),
                    F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(t["start"], t["stop"])).alias("loss_spans")))


def as_reply_tree(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Plain conversations as reply trees of one branch: each turn answers the one before.

    Turns with the same number follow one another by role and text; rows
    without a conversation are left out.
    """
    order = W.partitionBy(conversation).orderBy(turn, role, text)
    return (rows.filter(F.col(conversation).isNotNull())
            .select(F.col(conversation).alias("tree"), F.row_number().over(order).cast("long").alias("id"), F.col(role).alias("role"), F.col(text).alias("text"))
            .select("tree", "id", F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"), F.lit(0.0).alias("score"), "role", "text"))


def conversation_digests(rows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What each formatted conversation of ``rows`` (conversation, turn, role, text) says when read back.

    ``turns_sha256`` covers role and text of every turn, each followed by a
    line feed; ``loss_chars`` and ``loss_sha256`` cover the text under the loss
    mask; ``formatted_chars`` is the formatted text's length.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for tree, formatted, spans in zip(batch["tree"], batch["formatted"], batch["loss_spans"], strict=True):
                turns = read_turns(formatted)
                masked = read_masked(formatted, [(s["start"], s["stop"]) for s in spans])
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                digests = [hashlib.sha256(x.encode()).hexdigest() for x in (said, masked)]
                out.append((tree, len(turns), digests[0], len(masked), digests[1], len(formatted)))
            yield pd.DataFrame(out, columns=[conversation, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    made = format_conversations(best_paths(as_reply_tree(rows, conversation)))
    return made.select("tree", "formatted", "loss_spans").mapInPandas(
        read, f"`{conversation}` long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
