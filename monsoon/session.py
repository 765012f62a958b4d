"""Session-level helpers: where jobs keep their checkpoints and work tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep stream checkpoints put their files under
    this folder so that every executor can reach them.  The setting is read,
    never invented: a cluster must name a shared folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root and spark.conf.get("spark.master", "").startswith("local"):
        # A single-machine session has no shared storage to name; a private
        # folder of this process serves the same purpose.
        root = tempfile.mkdtemp(prefix="monsoon-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running this job"
        )
    return root.rstrip("/")


def use_checkpoint_root(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the configured root."""
    root = checkpoint_root(spark)
    try:
        sc = spark.sparkContext
    except PySparkException:
        # Spark Connect reads the checkpoint folder from the session setting.
        return root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root + "/rdd")
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/monsoon/{name}-{uuid.uuid4().hex[:12]}"
