"""Work folders and lineage cuts in the cluster's shared checkpoint folder.

Jobs that stage rows (an insight run, a stream's output tables created for
a one-off run) put them under the folder the session names as its
checkpoint directory, which on a cluster is shared storage every executor
and a restarted driver can read.  Only a local-mode session without a
checkpoint directory gets a fresh temporary one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; in local mode one is created when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that stage data")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderflow-checkpoints-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of job ``name`` (not created yet)."""
    return f"{checkpoint_root(spark).rstrip('/')}/orderflow/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and forget how it was computed."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
