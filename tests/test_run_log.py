"""The stored run log: appended once per run, with ids of its own, and readable by the reports."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerwash import jobs
from ledgerwash.operators import reports as RP
from ledgerwash.plans import run_log as RL
from ledgerwash.sources.tables import Tables


def test_log_after_a_run(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    t = Tables(spark, root)
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = jobs.update_run_log(spark, root, log=store).persist()
    old = t.etl_runs
    assert log.columns == RL.LOG_COLUMNS
    assert old.exceptAll(log.select(old.columns)).isEmpty()
    new = log.join(old, "etl_id", "left_anti")
    files = [r for r in jobs.run_files(spark, root).collect() if r.status in (200, 400)]
    requests = [r for r in jobs.run_payloads(spark, root).collect() if r.status in (200, 400)]
    rows = new.collect()
    assert sorted((r.status, r.response, r.settings_id or 0) for r in rows) == sorted((r.status, r.message, r.settings_id or 0) for r in [*files, *requests])
    top = old.agg(F.max("etl_id")).first()[0]
    assert sorted(r.etl_id for r in rows) == list(range(top + 1, top + 1 + len(rows)))
    assert {r.p_timestamp for r in rows} == {"20210101000000"}
    api = [r for r in rows if r.exec_method == "API"]
    assert {bool(r.rec_file_name) for r in api if r.status == 200} <= {True}
    assert all(r.rec_file_name == r.trans_file_name == "" for r in api if r.status == 400 and not r.response.startswith("Unable"))
    # A repeated run isn't added again.
    assert jobs.update_run_log(spark, root, log=store).count() == log.count()
    assert RP.latest_row(log).count() >= RP.latest_row(old).count()
    assert sum(r["runs"] for r in RP.runs_by_status(log).collect()) == log.count()


def test_failed_tries_are_not_read(spark, monkeypatch):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base = spark.createDataFrame([], "etl_id long, p_timestamp string, exec_method string, exec_type string, client_id long, dest_file_id long, tool_id long, settings_id long, rec_file_name string, rec_file_checksum string, trans_file_name string, trans_file_checksum string, status int, response string, user_id long, entry_date timestamp")
    rows = spark.range(1000, numPartitions=7).selectExpr("id AS client_id", *[f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in base.schema if f.name not in ("etl_id", "client_id")])
    failing = rows.withColumn("client_id", F.when(F.col("client_id") == 999, F.raise_error("stopped").cast("bigint")).otherwise(F.col("client_id")))
    with pytest.raises(Exception, match="stopped"):
        RL.append_run(failing, base, store, "first")
    assert RL.read_log(base, store).isEmpty()
    for run in ("first", "first", "second"):
        log = RL.append_run(rows, base, store, run)
    assert sorted(r.etl_id for r in log.collect()) == list(range(1, 2001))
