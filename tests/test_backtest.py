"""Rulesets compared on past files, and missing string columns, against the plain-Python pipeline."""

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerwash import jobs
from ledgerwash.plans import file_run as FR
from ledgerwash.plans import payload_run as PR
from ledgerwash.sources.tables import Tables

from . import brute
from .test_file_run import _pandas


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def tables(root):
    t = _pandas(root)
    t["extract_lines"]["arrived_at"] = t["extract_lines"]["arrived_at"].dt.tz_convert("UTC").dt.tz_localize(None)
    return t


def _keys(verdict):
    _, status, message, *_ = verdict
    return [next(iter(x)) for x in json.loads(message)] if status == 400 and message.startswith("[") else []


def test_both_rulesets_judge_as_whole_runs_do(spark, root, tables):
    names = tables["rulesets"].sort_values("ruleset_id").drop_duplicates("ruleset_name").set_index("ruleset_name").ruleset_id
    partner = {r.ruleset_id: names.get(r.ruleset_name[:-9] + " lenient") for r in tables["rulesets"].itertuples() if r.ruleset_name.endswith(" standard")}
    partner = {a: b for a, b in partner.items() if b is not None}
    now = brute.run_files(tables)
    feeds = tables["feeds"].assign(ruleset_id=[partner.get(r, r) for r in tables["feeds"].ruleset_id])
    later = brute.run_files({**tables, "feeds": feeds})
    own = set(tables["feeds"][tables["feeds"].ruleset_id.isin(list(partner))].settings_id)
    want = {}
    for key, old in now.items():
        if old[0] in own and old[1] != 401:
            new = later[key]
            want[key] = (old[0], old[1], new[1], [k for k in _keys(old) if k not in _keys(new)], [k for k in _keys(new) if k not in _keys(old)])
    got = {(r.folder, r.file_name, pd.Timestamp(r.arrived_at)): tuple(r)[3:] for r in jobs.ruleset_backtest(spark, root).collect()}
    assert want and got == want


def test_missing_string_columns_reject_files_and_requests(spark, root, tables):
    """Each ruleset asks for two more text columns, one before and one after all others, that no layout has."""
    t = Tables(spark, root)
    extra = t.rulesets.select("ruleset_id").distinct().withColumn("ordinal", F.explode(F.array(F.lit(-1), F.lit(999)))).selectExpr(
        "100000 + ruleset_id * 2 + IF(ordinal > 0, 1, 0) AS rule_schema_id", "ruleset_id", "1L AS tool_id", "1L AS dest_file_id", "1L AS column_id",
        "IF(ordinal > 0, 'segment', 'branch') AS column_name", "'String' AS column_type", "3 AS column_length", "1 AS required", "'' AS rules", "ordinal")
    columns = t.ruleset_columns.unionByName(extra.select(t.ruleset_columns.columns))
    changed = {**tables, "ruleset_columns": columns.toPandas()}
    want = brute.run_files(changed)
    files = FR.run_files(t.extract_lines, t.feeds, t.erp_clients, t.column_maps, t.rulesets, columns, t.transform_rules).collect()
    assert {(r.folder, r.file_name, pd.Timestamp(r.arrived_at)): tuple(r)[3:] for r in files} == want
    assert any('"segment_": "Invalid type for segment expected string."' in x[2] for x in want.values())
    requests = PR.run_payloads(t.api_requests, t.dest_types, t.feeds, t.column_maps, t.rulesets, columns, t.transform_rules, jobs.RUN_TS).collect()
    assert {r.request_id: tuple(r)[1:] for r in requests} == brute.run_payloads(changed, jobs.RUN_TS.strftime("%Y%m%d%H%M%S"))
