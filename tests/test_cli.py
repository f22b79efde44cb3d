"""The command-line entry lists the jobs and writes one job's result."""

import json
import os

from conftest import data_dir
from orderflow.__main__ import job_names, main


def test_job_names_cover_the_jobs():
    names = job_names()
    assert {"minute_metrics_exact", "business_summary", "sales_stream_job", "jsonl_backfill_job"} <= set(names)
    assert "stream_tables" not in names


def test_main_writes_a_result(spark, scratch):
    out = os.path.join(scratch, "top")
    assert main(["top_category", data_dir("sf0.001"), out, "--format", "json"]) == 0
    rows = [json.loads(line) for f in os.listdir(out) if f.endswith(".json") for line in open(os.path.join(out, f))]
    assert len(rows) <= 1 and all(set(r) == {"category", "category_sales"} for r in rows)
