"""Durable, replay-safe micro-batch output.

Each micro-batch writes its results under ``batch_id=<n>`` with overwrite, so
a batch that Spark replays after a failure rewrites its own folder instead of
adding rows.  Work already done is read from earlier batches only, so a
replayed batch never mistakes its own first attempt for old work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")


def earlier(spark: SparkSession, table: str, batch_id: int, columns: list[str]) -> DataFrame | None:
    """Rows of ``table`` written by batches before ``batch_id`` (None when there are none)."""
    try:
        t = spark.read.parquet(table)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise
    return t.filter(F.col("batch_id") < batch_id).select(*columns)


def next_batch(spark: SparkSession, table: str) -> int:
    """The number after the last batch in ``table``; 0 while there is none."""
    done = earlier(spark, table, 1 << 62, ["batch_id"])
    last = None if done is None else done.agg(F.max("batch_id")).first()[0]
    return 0 if last is None else last + 1


def read_all(spark: SparkSession, table: str, schema) -> DataFrame:
    try:
        return spark.read.parquet(table).drop("batch_id")
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return spark.createDataFrame([], schema)
        raise
