"""Session settings and shared work folders.

Every job that writes (zones, rollups, model stores, stream checkpoints) puts
its output under the folder the cluster names in ``spark.checkpoint.dir``, so
that executors on any host can read it back.  A fresh sub-folder is taken per
run; nothing outside it is ever removed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings every job relies on.

    Readings carry wall-clock times without zone; a UTC session zone keeps the
    few conversions between zoned and zone-less timestamps exact.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster the setting must be present.  A local session without it
    (unit tests, notebooks) gets a private folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder for "
                "their zones, stores and checkpoints"
            )
        root = tempfile.mkdtemp(prefix="loadcurve-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh, unique place for one run of ``job`` under the checkpoint root; writers create it."""
    root = checkpoint_root(spark)
    return f"{root}/loadcurve/{job}-{uuid.uuid4().hex[:12]}"
