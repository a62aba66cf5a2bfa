"""Writers: gated ledger rows, catalog snapshots and scheduled runs."""

import os
import tempfile

from pyspark.sql import functions as F

from ledgerwash import jobs
from ledgerwash.operators import catalog as C
from ledgerwash.operators import ledger as L
from ledgerwash.operators import reconcile as X
from ledgerwash.operators.mapping import feed_specs, materialize_spec
from ledgerwash.plans import schedule_run as SR
from ledgerwash.sources.tables import Tables, load


def test_write_gate_splits_rows(spark, sf001):
    t = Tables(spark, sf001)
    spec = C.load_spec(t.rulesets, t.ruleset_columns, t.transform_rules, jobs.GL_RULESET)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    L.write_gate(t.gl_balances, spec, f"{work}/ok", f"{work}/quarantine")
    ok, bad = spark.read.parquet(f"{work}/ok"), spark.read.parquet(f"{work}/quarantine")
    assert ok.count() + bad.count() == t.gl_balances.count()
    assert bad.filter(F.size("errors") == 0).count() == 0
    assert ok.select("file_name").intersect(bad.select("file_name")).count() == 0


def test_readers_see_the_newest_complete_snapshot(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("rulesets", "ruleset_columns"):
        load(spark, sf001, name).write.parquet(f"{root}/{name}.parquet")
    t = Tables(spark, root)
    tid = C.ruleset_id_by_name(t.rulesets, "GLBALS lenient")
    before = t.ruleset_columns.select(X.SNAPSHOT_COLUMNS)
    others = sorted(map(str, before.filter(F.col("ruleset_id") != tid).collect()))
    assert len(others) < before.count()
    X.store_snapshot(X.replace_by_key(t.ruleset_columns, tid, before.limit(0)), root, "ruleset_columns", 9)
    assert sorted(map(str, t.ruleset_columns.collect())) == others
    # A refresh that was interrupted leaves part files without the mark of a finished write.
    os.remove(os.path.join(X.store_snapshot(before, root, "ruleset_columns", 10), "_SUCCESS"))
    assert sorted(map(str, t.ruleset_columns.collect())) == others


def test_scheduled_run_logs_scheduler(spark, sf001):
    t = Tables(spark, sf001)
    spec = materialize_spec(feed_specs(t.feeds, t.column_maps, t.rulesets, t.ruleset_columns, t.transform_rules))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = SR.execute(t.extract_lines, t.schedules, t.feeds, t.erp_clients, spec, jobs.AS_OF,
                     f"{work}/out", f"{work}/log", f"{work}/v", jobs.RUN_TS, 3)
    want = jobs.scheduled_runs(spark, sf001)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    log = spark.read.parquet(f"{work}/log")
    assert {r[0] for r in log.select("exec_type").distinct().collect()} <= {"Scheduler"}
