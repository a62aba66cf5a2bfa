"""Scheduled runs: the schedules due on a date and the verdicts of their feeds' files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import utc_date
from ..operators.reports import active_feeds
from ..sources.tables import FILE_KEY


def scheduled_runs(verdicts: DataFrame, schedules: DataFrame, feeds: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per (due schedule, file of its feed that arrived by ``as_of``)."""
    due = active_feeds(schedules, feeds, as_of).select("scheduler_id", "settings_id")
    files = verdicts.filter(F.col("settings_id").isNotNull() & (utc_date("arrived_at") <= F.lit(as_of)))
    return files.join(due, "settings_id", "inner").select(
        "scheduler_id", "settings_id", *FILE_KEY, "status", "message"
    )


def execute(lines: DataFrame, schedules: DataFrame, feeds: DataFrame, clients: DataFrame, spec: DataFrame, as_of: dt.date,
            out_dir: str, log_path: str, verdict_path: str, run_ts: dt.datetime, user_id: int) -> DataFrame:
    """Run the due schedules' files with their side effects; run-log rows carry exec_type 'Scheduler'.

    Only files of feeds with a due schedule are processed; each is processed
    once even when two due schedules share its feed.
    """
    from . import file_run as FR

    due = active_feeds(schedules, feeds, as_of).select("settings_id").distinct()
    mine = lines.filter(utc_date("arrived_at") <= F.lit(as_of))
    FR.file_verdicts(mine, feeds, clients, spec).join(due, "settings_id", "left_semi") \
        .write.mode("errorifexists").parquet(verdict_path)
    v = lines.sparkSession.read.parquet(verdict_path)
    from ..sources.sinks import append_run_log

    FR.write_file_outputs(FR.file_outputs(mine, v, feeds, spec), out_dir)
    append_run_log(FR.run_log_rows(v, feeds, run_ts, "Scheduler", user_id), log_path)
    return scheduled_runs(v, schedules, feeds, as_of)
