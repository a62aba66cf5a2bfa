"""File runs agree with the plain-Python pipeline and keep their invariants."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerwash import jobs
from ledgerwash.operators.mapping import feed_specs
from ledgerwash.plans import file_run as FR
from ledgerwash.sources.tables import Tables

from . import brute

TABLES = ["extract_lines", "erp_clients", "feeds", "column_maps", "rulesets", "ruleset_columns", "transform_rules",
          "api_requests", "dest_types"]


def _pandas(root):
    return {t: pd.read_parquet(os.path.join(root, f"{t}.parquet")) for t in TABLES}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_run_files_matches_plain_python(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    t = _pandas(root)
    t["extract_lines"]["arrived_at"] = t["extract_lines"]["arrived_at"].dt.tz_convert("UTC").dt.tz_localize(None)
    want = brute.run_files(t)
    got = {}
    for r in jobs.run_files(spark, root).collect():
        got[(r["folder"], r["file_name"], pd.Timestamp(r["arrived_at"]))] = (
            r["settings_id"], r["status"], r["message"], r["rows_in"], r["rows_out"])
    assert len(got) == len(want)
    bad = [(k, got.get(k), w) for k, w in want.items() if got.get(k) != w]
    assert not bad, bad[:3]


def test_verdicts_do_not_depend_on_partitioning(spark, sf001):
    t = Tables(spark, sf001)
    spec = feed_specs(t.feeds, t.column_maps, t.rulesets, t.ruleset_columns, t.transform_rules)
    a = FR.file_verdicts(t.extract_lines.repartition(1), t.feeds, t.erp_clients, spec).select(*FR.RUN_COLUMNS)
    b = FR.file_verdicts(t.extract_lines.repartition(13, "line_no"), t.feeds, t.erp_clients, spec).select(*FR.RUN_COLUMNS)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_one_verdict_per_file_and_rows_add_up(spark, sf001):
    v = jobs.run_files(spark, sf001)
    files = Tables(spark, sf001).extract_lines.select("folder", "file_name", "arrived_at").distinct().count()
    assert v.count() == files
    assert v.select("folder", "file_name", "arrived_at").distinct().count() == files
    assert v.filter((F.col("status") == 200) & (F.col("rows_out") != F.col("rows_in"))).count() == 0
    assert v.filter((F.col("status") != 200) & (F.col("rows_out") != 0)).count() == 0
    assert {r[0] for r in v.select("status").distinct().collect()} <= {200, 400, 401}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_run_payloads_matches_plain_python(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = brute.run_payloads(_pandas(root), jobs.RUN_TS.strftime("%Y%m%d%H%M%S"))
    got = {r["request_id"]: (r["settings_id"], r["status"], r["message"], r["output_name"], r["rows_in"])
           for r in jobs.run_payloads(spark, root).collect()}
    assert len(got) == len(want)
    bad = [(k, got.get(k), w) for k, w in want.items() if got.get(k) != w]
    assert not bad, bad[:3]


def test_outputs_written_per_accepted_unit(spark, sf001):
    import tempfile

    from ledgerwash.operators.mapping import materialize_spec
    from ledgerwash.plans import payload_run as PR

    t = Tables(spark, sf001)
    spec = materialize_spec(feed_specs(t.feeds, t.column_maps, t.rulesets, t.ruleset_columns, t.transform_rules))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    v = FR.execute(t.extract_lines, t.feeds, t.erp_clients, spec, f"{work}/out", f"{work}/log", f"{work}/verdicts",
                   jobs.RUN_TS, "Manual", 7)
    ok = v.filter(F.col("status") == 200).collect()
    written = spark.read.text(f"{work}/out")
    assert {r["output_name"] for r in written.select("output_name").distinct().collect()} == {r["file_name"] for r in ok}
    assert written.count() == sum(r["rows_in"] + 1 for r in ok)
    log = spark.read.parquet(f"{work}/log")
    assert log.count() == v.filter(F.col("status").isin(200, 400)).count()
    assert {r[0] for r in log.select("user_id").distinct().collect()} == {7}
    pv = PR.execute(t.api_requests, t.dest_types, t.feeds, spec, f"{work}/pout", f"{work}/plog", f"{work}/pverdicts", jobs.RUN_TS)
    pok = pv.filter(F.col("status") == 200).collect()
    pw = spark.read.text(f"{work}/pout")
    assert pw.select("request_id").distinct().count() == len(pok)
    assert pw.count() == sum(r["rows_in"] + 1 for r in pok)
    assert spark.read.parquet(f"{work}/plog").count() == pv.filter(F.col("status").isin(200, 400)).count()


def _py_files(t):
    """Routed files in plain Python: key -> (feed, header, rows of cells with the missing-value set applied)."""
    import re

    from ledgerwash.functions import patterns as P

    from .test_delimited import py_fields

    cat = brute.Catalog(t)
    out = {}
    for key, g in t["extract_lines"].groupby(["folder", "file_name", "arrived_at"], sort=False):
        folder, name, _ = key
        cands = [f for f in cat.feeds.itertuples() if f.client_id in cat.clients and folder == "inbound/" + cat.clients[f.client_id]
                 and name.startswith(f.file_name_start) and name.endswith("." + f.file_name_format)]
        if len(cands) != 1:
            continue
        g = g.drop_duplicates("line_no").sort_values("line_no")
        recs = [r for text in g.line_text for r in re.split(r"\r\n|\r|\n", text) if r]
        delim = P.DELIMITERS.get(cands[0].column_delimiter, "\t")
        rows = [[None if v in P.NA_VALUES else v for v in py_fields(r, delim)] for r in recs[1:]]
        out[key] = (cands[0], py_fields(recs[0], delim), rows)
    return cat, out


def test_layout_queries_match_plain_python(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    t = _pandas(root)
    t["extract_lines"]["arrived_at"] = t["extract_lines"]["arrived_at"].dt.tz_convert("UTC").dt.tz_localize(None)
    cat, files = _py_files(t)
    conform, mapped, missing = set(), set(), set()
    for key, (feed, header, rows) in files.items():
        layout = cat.layout(feed.settings_id)
        for src in {s for _, s in layout}:
            pass
        for dest, src in layout:
            if src != "[BLANK]" and src not in header:
                missing.add((*key, dest, src))
        for no, vals in enumerate(rows, 1):
            for pos, (dest, src) in enumerate(layout, 1):
                i = header.index(src) if src in header and src != "[BLANK]" else None
                v = (vals[i] if i < len(vals) else None) if i is not None else None
                conform.add((*key, no, pos, dest, v))
                if i is not None:
                    mapped.add((*key, no, dest, v))

    def rows_of(df):
        return {tuple(pd.Timestamp(x) if hasattr(x, "year") and hasattr(x, "hour") else x for x in r) for r in df.collect()}

    assert rows_of(jobs.conform_layout(spark, root)) == conform
    assert rows_of(jobs.map_columns(spark, root)) == mapped
    assert rows_of(jobs.fill_missing_source(spark, root)) == missing
