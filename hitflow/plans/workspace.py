"""Where jobs write their stores.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``; each run takes a fresh sub-folder so concurrent
or repeated runs never collide. Only a local session without that setting
gets a folder of its own, because a folder on one machine is invisible to
the executors of a cluster.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession

_SETTING = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up for local sessions when missing."""
    sc = spark.sparkContext
    configured = sc.getConf().get(_SETTING, None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_SETTING} to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="hitflow-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{shared_dir(spark)}/hitflow/{job}-{uuid.uuid4().hex[:12]}"
