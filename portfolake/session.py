"""Session settings and the shared working folder.

The settings here are what the jobs are tuned for: adaptive execution (so
joins against small dimension tables become broadcast joins only after their
real size is known, and skewed shuffle partitions are split), UTC session
time, and no web UI.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Joins whose smaller side is measured below this size at runtime become
    # broadcast hash joins; bigger sides stay sort-merge joins.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def builder(master: str = "local[*]", shuffle_partitions: int = 8) -> SparkSession.Builder:
    """A session builder with the recommended settings, for local runs and tests."""
    b = SparkSession.builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their stored tables, rejects and streaming checkpoints below
    it, so the folder must be visible to every executor (HDFS, object store,
    shared mount).  It is never invented here: a cluster names it, and tests
    set it when it is unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        # A single-machine session has no shared folder to name; give it a private one.
        root = tempfile.mkdtemp(prefix="portfolake-")
        spark.sparkContext.setCheckpointDir(root)
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else root
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/portfolake-runs/{label}-{uuid.uuid4().hex[:12]}"


def computed_once(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df``, written to the shared run folder and read from there by every later use."""
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
