"""JSON-lines event files (store uploads in a landing folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.decode import named_event_columns, with_parsed_event

_BOM = "﻿"


def read_jsonl_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the files under ``path`` as ``file_name, line_no, line``; numbers restart at 1 per file.

    Files are read line by line in ordinary splits, so a large upload is
    spread over many tasks.  A line belongs to the split (block) it starts
    in and rows of a block are read in order, so a line's number is the
    count of lines in the file's earlier blocks plus its position in its
    block.  The per-block table (one row per split) is small, and the
    running total runs per file over it.  Only line feeds end a line, so a
    carriage return before one stays part of the line.
    """
    raw = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        raw.groupBy("file_name", "_block")
        .agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_lines"))
        .withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    )
    number = F.col("_before") + F.col("_pos") - F.col("_first") + 1
    return raw.join(blocks, ["file_name", "_block"]).select("file_name", number.cast("int").alias("line_no"), "line")


def scan_jsonl(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` -> ``file_name, line_no`` + the 17 event fields.

    One leading byte-order mark is removed; blank lines (only spaces, tabs,
    carriage returns or line feeds) give no row; any other line gives one
    row, with all event fields NULL when it is not one JSON object (comment
    headers, truncated lines).
    """
    text = F.regexp_replace(F.col("line"), "^" + _BOM, "")
    staged = with_parsed_event(
        lines.select("file_name", "line_no", text.alias("_raw")).filter(~F.col("_raw").rlike(r"^[ \t\r\n]*\z"))
    )
    return staged.select("file_name", "line_no", *named_event_columns())
