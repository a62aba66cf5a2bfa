"""Physical plans: no Python UDFs anywhere, and scans read only what they use."""

import os
import re

import pytest

from ledgerwash import jobs

STREAMS = {"ingest_new_files", "ingest_payload_stream", "runs_stream_counts"}
NAMES = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
               and getattr(getattr(jobs, n), "__module__", "") == "ledgerwash.jobs" and n not in STREAMS)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_no_python_udf(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(getattr(jobs, name)(spark, root))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas|MapInPandas", plan), name


def test_run_log_reports_prune_columns(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(jobs.runs_by_type(spark, root))
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert scans and all("response" not in s and "rec_file_name" not in s for s in scans)
    plan = _plan(jobs.feed_failure_rates(spark, root))
    assert "PushedFilters: [IsNotNull(settings_id)]" in plan
