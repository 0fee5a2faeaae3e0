"""Where jobs keep their outputs and checkpoints.

Jobs that write tables, models or stream progress put them under the shared
folder the cluster names in ``spark.checkpoint.dir``, so that every executor
and any later session can read them. Without that setting, a local session (a
laptop or a test) gets a private folder, and one on a cluster an error, since
executors don't share the folders of the machine that started it.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set a private one only if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[[^,\]]*(,\d+)?\])?", master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors of {master} share")
        root = tempfile.mkdtemp(prefix="churnwise-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/churnwise/{name}-{uuid.uuid4().hex[:12]}"
