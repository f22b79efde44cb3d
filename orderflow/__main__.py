"""Run one named job over a data folder and write its result.

    python -m orderflow JOB DATA_DIR OUTPUT [--format parquet|json|csv] [--mode errorifexists|overwrite]

JOB is a function name in :mod:`orderflow.plans.jobs` (for example
``minute_metrics_exact`` or ``business_summary``); ``python -m orderflow
--list`` prints them.  The session comes from the environment (for example
``spark-submit``); set ``spark.checkpoint.dir`` for jobs that stage data.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from orderflow.plans import jobs


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
            names.append(name)
    return names


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m orderflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.data_dir and args.output) or args.job not in job_names():
        parser.error("give a JOB from --list, a DATA_DIR and an OUTPUT path")
    spark = SparkSession.builder.appName(f"orderflow-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    result.write.mode(args.mode).format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
