"""The stored run log: every run appends its rows once, under ids of their own."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import utc_stamp
from ..operators.sequence import row_positions

LOG_COLUMNS = [
    "etl_id", "p_timestamp", "exec_method", "exec_type", "client_id", "dest_file_id", "tool_id", "settings_id", "rec_file_name",
    "rec_file_checksum", "trans_file_name", "trans_file_checksum", "status", "response", "user_id", "entry_date",
]


def request_log_rows(verdicts: DataFrame, run_ts: Column) -> DataFrame:
    """Run-log rows of payload requests with status 200 or 400.

    A request that passes its checks has an output name, even if a rule fails then.
    """
    name = F.when((F.col("status") == 200) | (F.col("stage") == "rules"), F.col("log_name")).otherwise(F.lit(""))
    return verdicts.where("status IN (200, 400)").select(
        "request_id", utc_stamp(run_ts).alias("p_timestamp"), F.lit("API").alias("exec_method"), F.lit("API").alias("exec_type"),
        "client_id", "dest_file_id", "tool_id", "settings_id",
        name.alias("rec_file_name"), F.lit("").alias("rec_file_checksum"), name.alias("trans_file_name"), F.lit("").alias("trans_file_checksum"),
        "status", F.col("message").alias("response"), "user_id",
    )


def _complete_tries(spark: SparkSession, log: str) -> dict[str, str]:
    """For each run in the log, the folder of its first complete try."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{log}/run=*/try=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(marks)
    tries: dict[str, str] = {}
    for path in sorted(x.getPath().getParent().toString() for x in found or []):
        tries.setdefault(path.split("/run=")[-1].split("/")[0], path)
    return tries


def read_log(base: DataFrame, log: str) -> DataFrame:
    """The log: the rows of ``base``, unchanged, and those of all runs appended in the folder ``log``."""
    spark = base.sparkSession
    tries = _complete_tries(spark, log)
    rows = base.select(*LOG_COLUMNS)
    return rows.unionByName(spark.read.parquet(*tries.values()).select(*LOG_COLUMNS)) if tries else rows


def append_run(rows: DataFrame, base: DataFrame, log: str, run: str) -> DataFrame:
    """Append a run's rows to the log and return the whole log.

    ``run`` names the run (letters, digits, ``-`` and ``_``).  Its rows count once: a run that is in the log already isn't added
    again, and what a failed try left behind isn't read.  New rows get ids from the greatest
    one on; each task numbers its own rows from what the tasks before it have.
    """
    spark = rows.sparkSession
    if run not in _complete_tries(spark, log):
        staged = f"{log}/staged/{uuid.uuid4().hex}"
        rows.withColumn("_at", F.monotonically_increasing_id()).write.parquet(staged)
        top = read_log(base, log).agg(F.max("etl_id")).first()[0] or 0
        numbered = row_positions(spark.read.parquet(staged), "_at").withColumn("etl_id", F.col("position") + (top + 1))
        numbered.select(*LOG_COLUMNS).write.parquet(f"{log}/run={run}/try={uuid.uuid4().hex}")
    return read_log(base, log)
