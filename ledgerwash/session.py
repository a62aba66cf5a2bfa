"""Session helpers: a local session for development and the shared folder for
checkpoints and progress records."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ledgerwash") -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder: ``spark.checkpoint.dir``, else the context's checkpoint folder."""
    root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        try:
            root = spark.conf.get(CHECKPOINT_KEY, None)
        except Exception:
            root = None
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or None


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the context's
    checkpoint folder); it must be a shared file system on a cluster.
    ``parts`` name a subfolder for one job.
    """
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError(f"{CHECKPOINT_KEY} is not set; point it at a shared folder")
    return "/".join([root.rstrip("/"), *parts])


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return shared_dir(spark, job, uuid.uuid4().hex)


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_exists(path: str) -> bool:
    return is_local_path(path) and os.path.exists(path.replace("file:", "", 1))
