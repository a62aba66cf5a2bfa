"""Runs from a JSON configuration against a plain-Python version, and refused configurations."""

import json
import os
import re
from collections import defaultdict

import pytest

from ledgerwash.plans import configured_run as CR
from ledgerwash.sources.tables import GL_COLUMNS, load


def _clean(row):
    text = row["account"]
    row["account"] = None if text is None else text.strip().rjust(10, "0")
    text = row["accountdescription"]
    row["accountdescription"] = None if text is None else re.sub(r"\s+", " ", re.sub(r"[^\w\s]+", " ", text)).strip()
    row["ccy1amt"] = row["ccy1amt"] if row["ccy1amt"] is not None else "0.00"
    return row


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_default_configuration(spark, folder):
    gl = load(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder), "gl_balances")
    files = defaultdict(list)
    for r in gl.collect():
        files[r.file_name].append(r.asDict())
    whole = lambda x: re.fullmatch(r"\s*[+-]?\d+\s*", x) is not None
    want = []
    for name, rows in files.items():
        year, period = ([r[c] for r in rows] for c in ("fiscalyear", "period"))
        if any(x is None or not whole(x) or len(re.sub(r"^\s+|\s+$", "", x)) > 4 for x in year) or any(x is not None and (not whole(x) or len(x.strip()) > 2) for x in period):
            continue
        first = {}
        for r in sorted(rows, key=lambda r: r["line_no"]):
            first.setdefault(tuple(r[c] for c in GL_COLUMNS), r)
        want += [tuple(_clean(r)[c] for c in ("file_name", "line_no", *GL_COLUMNS)) for r in first.values()]
    got = [tuple(r) for r in CR.run_with_config(gl).collect()]
    assert want and sorted(got, key=str) == sorted(want, key=str)


def test_repeats_stay_unless_asked(spark):
    names = ["file_name", "line_no", *GL_COLUMNS]
    rows = [("f", 1, *["1"] * 23), ("f", 2, *["1"] * 23), ("g", 1, *["2"] * 23)]
    gl = spark.createDataFrame(rows, ", ".join(f"{c} {'int' if c == 'line_no' else 'string'}" for c in names))
    count = lambda **config: CR.run_with_config(gl, json.dumps(config)).count()
    assert count() == 3 and count(remove_duplicates=True) == 2 and count(remove_duplicates=True, unique_column=["account"]) == 1


@pytest.mark.parametrize("config, what", [
    ({"validation_rules": [{"column": "account", "type": "money"}]}, "type 'money'"),
    ({"validation_rules": [{"column": "acount", "type": "string"}]}, "column 'acount'"),
    ({"validation_rules": [{"column": "account", "length": "4"}]}, "length"),
    ({"transform_rules": [{"column": "account", "rules": ["strip_all"]}]}, "rule 'strip_all'"),
    ({"unique_column": ["key"]}, "column 'key'"),
    ({"remove_duplicate": True}, "field 'remove_duplicate'"),
    ([], "object"),
])
def test_unknown_parts_are_refused(config, what):
    with pytest.raises(ValueError, match=what):
        CR.run_with_config(None, json.dumps(config))
