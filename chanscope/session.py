"""Session settings and the shared output folder.

Jobs that must persist state (new registry snapshots, edge tables, lake tables,
exports) write below the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared by all executors, so written tables survive the loss of an
executor and can be used to cut long lineages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

def builder(master: str = "local[*]", app_name: str = "chanscope", shuffle_partitions: int = 8):
    """A session builder with the settings the jobs assume.

    Adaptive execution re-plans joins from runtime sizes, coalesces small shuffle
    partitions and splits skewed ones (one channel may hold a large share of all
    messages).  The session zone is UTC because every stored timestamp is UTC.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC; month boundaries and exports depend on it."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    Raises when none is configured: jobs never fall back to a machine-local
    temporary folder, which other executors could not read.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name``, below the shared folder.

    Each run gets its own folder, so a snapshot being read is never overwritten.
    """
    return f"{shared_dir(spark)}/chanscope-out/{name}/{uuid.uuid4().hex}"
