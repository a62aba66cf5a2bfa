"""Intermediate tables: written to the cluster's shared folder and read back, so that a lost executor costs no more than its running tasks."""

from __future__ import annotations

import gc
import tempfile
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ledgerwash.session import checkpoint_root, run_folder


#: Where stored() wrote each table.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession, job: str) -> str:
    """A new folder for ``job`` under ``spark.checkpoint.dir``; a session without that setting, as in tests, gets a scratch folder."""
    if not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerwash-"))
    return run_folder(spark, job)


def stored(table: DataFrame, job: str) -> DataFrame:
    """The table as written to the shared folder: computed once, with its lineage cut."""
    spark = table.sparkSession
    path = shared_folder(spark, job)
    table.write.option("compression", "zstd").parquet(path)
    written = spark.read.schema(table.schema).parquet(path)
    _folders[written] = path
    return written


def discard(*tables: DataFrame) -> None:
    """Delete what stored() wrote for these tables.  Nothing computed later may read them."""
    for table in tables:
        jvm, path = table.sparkSession._jvm, _folders.pop(table)
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def release_shuffles(spark: SparkSession) -> None:
    """Delete the shuffle files of finished steps now.

    Spark deletes them when the driver's JVM collects its garbage, which may take longer than a whole
    job; until then the files of all steps would share the executors' disks.
    """
    for _ in range(2):  # the first pass frees what Python still held
        gc.collect()
        spark.sparkContext._jvm.System.gc()
