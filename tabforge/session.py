"""Session-level helpers: where to put checkpoints and job scratch output.

Jobs that cut lineage (``DataFrame.checkpoint``) or stage intermediate
tables write under the folder named by ``spark.checkpoint.dir``.  On a
cluster that folder is shared storage configured by the operator; it is
only chosen here when the session has none.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, configuring it if needed.

    Order: the SparkContext's current checkpoint dir, then the
    ``spark.checkpoint.dir`` setting.  A session with neither gets a folder of
    its own on Hadoop's default file system.  On a cluster whose default file
    system is local that is an error, because executors would not see it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    hadoop = sc._jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(sc._jsc.hadoopConfiguration())
    if hadoop.getScheme() != "file" or re.fullmatch(r"local(\[.*\])?", sc.master):
        sc.setCheckpointDir(f"/tmp/tabforge-{sc.applicationId}")
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage so that "
        "checkpoints and staged tables survive executor loss"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for one job's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
