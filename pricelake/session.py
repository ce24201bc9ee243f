"""Where a job keeps the tables and checkpoints it writes.

Jobs write under the cluster's shared checkpoint folder, read from the
session setting ``spark.checkpoint.dir``.  Only a local session may fall back
to a fresh temporary folder (tests, notebooks on a laptop); a cluster session
without the setting is refused, because a machine-local folder would not be
visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder on shared storage before running pricelake jobs"
            )
        root = tempfile.mkdtemp(prefix="pricelake-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job`` (runs never share state by accident)."""
    return f"{checkpoint_root(spark)}/pricelake/{job}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A session-unique identifier (temp views, databases)."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
