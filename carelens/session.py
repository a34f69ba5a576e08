"""Session helpers: a tuned local session and the shared folder for state and written layers."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew handling.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "carelens", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, incremental state and written layers.

    It is the cluster's ``spark.checkpoint.dir`` itself, so state written by one session is found by the
    next (Spark adds a per-context subfolder only for ``checkpoint()`` files). Only when the session has
    none (a local run or a test) a fresh folder is made and registered as the checkpoint directory; on a
    cluster that is an error, since executors would not see each other's files.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not base:
            if not sc.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            base = tempfile.mkdtemp(prefix="carelens-")
        sc.setCheckpointDir(base)
    if not base:
        base = sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    return base.rstrip("/")


def state_path(spark: SparkSession, job: str, source: str) -> str:
    """A per-job, per-input folder under the shared root, so different inputs never share state."""
    name = source if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(name.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/{job}/{tag}"
