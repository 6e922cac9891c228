"""Shared output folders under the cluster's checkpoint directory.

Jobs that write tables (reports, upsert targets, stream sinks and checkpoints) put them
in the folder the session names in `spark.checkpoint.dir`, which on a cluster is a
shared file system every executor can reach. The setting is read, never invented:
a session without it is a configuration error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job`, so reruns never collide."""
    return f"{checkpoint_root(spark)}/crimelens/{job}/{uuid.uuid4().hex}"
