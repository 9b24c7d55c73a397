"""The shared folder where jobs keep the tables they write.

Jobs that store results (snapshots, ledgers, run history, delivery logs,
stream checkpoints) write under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. Only a local-mode
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up first in local mode if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="audience-engine-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, empty folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/jobs/{job}/{uuid.uuid4().hex}"
