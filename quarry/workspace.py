"""Where jobs stage intermediate and published data.

Jobs that publish tables need a folder every executor can reach. On a cluster that is
the shared folder named by ``spark.checkpoint.dir``; the session's setting is always
read, never replaced. Only a local-mode session without the setting (tests, a laptop)
gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up in local mode when it is missing."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is not None:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="quarry-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set: give the session a shared folder "
        "(HDFS, S3, ...) for checkpoints and staged tables"
    )


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/quarry-{label}-{uuid.uuid4().hex[:12]}"
