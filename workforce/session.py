"""Where jobs keep their own working tables.

Jobs that stage tables, save models or keep streaming progress need a folder
that every executor can reach. The cluster names it in
``spark.checkpoint.dir``; jobs read that setting from the session. Only a
local session (master ``local``), where driver and executors share one
machine, may fall back to a new private temporary folder; on a cluster the
job refuses to run without the setting.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="workforce-")
        if not root:
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder shared by all executors "
                "(for example on HDFS or an object store) before running this job")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/workforce/{purpose}-{uuid.uuid4().hex[:12]}"
