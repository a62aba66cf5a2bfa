"""Cells of rejected files and suggested feeds, against the plain-Python file run."""

import json
import re
from collections import defaultdict

import pandas as pd
import pytest

from ledgerwash import jobs
from ledgerwash.functions import patterns as P

from .brute import Catalog, run_files
from .test_delimited import py_fields

NAMES = ("extract_lines", "erp_clients", "feeds", "column_maps", "rulesets", "ruleset_columns", "transform_rules")


@pytest.fixture(scope="module")
def tables(odd):
    t = {n: pd.read_parquet(f"{odd}/{n}.parquet") for n in NAMES}
    t["extract_lines"]["arrived_at"] = pd.to_datetime(t["extract_lines"].arrived_at, utc=True).dt.tz_localize(None)
    return t


def records_of(lines):
    lines = lines.drop_duplicates("line_no").sort_values("line_no")
    return [r for text in lines.line_text for r in re.split(r"\r\n|\r|\n", text) if r]


def test_every_rejected_file_lists_the_errors_of_its_message(spark, odd, tables):
    got, cells = defaultdict(set), {}
    for r in jobs.rejected_cells(spark, odd).collect():
        key = (r.folder, r.file_name, pd.Timestamp(r.arrived_at))
        assert (key, r.record_no, r.error_key) not in cells
        cells[key, r.record_no, r.error_key] = (r.column_name, r.value)
        got[key].add(r.error_key)
    expected, cat = {}, Catalog(tables)
    verdicts = run_files(tables)
    for key, (_, status, message, _, _) in verdicts.items():
        if status == 400:
            rule = re.fullmatch("Unable to apply the rule (.*) on column (.*)", message)
            expected[key] = {f"{rule[1]} on {rule[2]}"} if rule else {k for e in json.loads(message) for k in e}
    assert got == expected

    # Each listed value is the cell that stands in the file.
    groups = {k: g for k, g in tables["extract_lines"].groupby(["folder", "file_name", "arrived_at"])}
    feeds = tables["feeds"].set_index("settings_id")
    for (key, number, error), (column, value) in cells.items():
        if number == 0 or " on " in error or error == P.DUPLICATE_KEY:
            continue
        sid = verdicts[key][0]
        delim = P.DELIMITERS.get(feeds.loc[sid].column_delimiter, "\t")
        records = records_of(groups[key])
        source, header, fields = dict(reversed(cat.layout(sid)))[column], py_fields(records[0], delim), py_fields(records[number], delim)
        cell = fields[header.index(source)] if source in header and header.index(source) < len(fields) else None
        assert value == (None if cell in P.NA_VALUES else cell)


def test_suggested_feeds_match_plain_python(spark, odd, tables):
    short = dict(zip(tables["erp_clients"].client_id, tables["erp_clients"].client_short))
    sources = {s: set(g.source_column) - {P.BLANK_SOURCE} for s, g in tables["column_maps"].groupby("settings_id")}
    expected = set()
    for key, lines in tables["extract_lines"].groupby(["folder", "file_name", "arrived_at"]):
        own = [f for f in tables["feeds"].itertuples() if key[0] == f"inbound/{short.get(f.client_id)}"]
        hits = [f for f in own if key[1].startswith(f.file_name_start) and key[1].endswith("." + f.file_name_format)]
        if len(hits) == 1:
            continue
        fits = []
        for f in hits or own:
            header = set(py_fields((records_of(lines) or [""])[0], P.DELIMITERS.get(f.column_delimiter, "\t")))
            names = sources.get(f.settings_id, set())
            if names & header:
                fits.append((len(names ^ header), f.settings_id, len(names & header), tuple(sorted(names - header)), tuple(sorted(header - names))))
        best = [x[1:] for x in fits if x[0] == min(fits)[0]] or [(None, 0, (), ())]
        expected |= {(*key, *b) for b in best}
    rows = jobs.suggest_feeds(spark, odd).collect()
    got = {(r.folder, r.file_name, pd.Timestamp(r.arrived_at), r.settings_id, r.matched, tuple(r.missing), tuple(r.unused)) for r in rows}
    assert expected and got == expected and len(rows) == len(got)
