"""Extract parsing: delimiters, quotes, line ends, missing values and header drift,
checked against a plain-Python reader of the same rules."""

import datetime as dt
import re

from pyspark.sql import functions as F

from ledgerwash.functions import patterns as P
from ledgerwash.sources import delimited as D
from ledgerwash.sources import files as SF

T0 = dt.datetime(2020, 1, 5, 10, 0, 0)


def py_fields(record, delim):
    """Plain-Python field splitter: quoted fields may hold the delimiter and doubled quotes."""
    out, i, n = [], 0, len(record)
    while True:
        if i < n and record[i] == '"':
            m = re.compile(r'"((?:[^"]|"")*)"(?=' + re.escape(delim) + r"|\Z)").match(record, i)
            if m:
                out.append(m.group(1).replace('""', '"'))
                i = m.end()
                if i >= n:
                    return out
                i += 1
                continue
        j = record.find(delim, i)
        if j < 0:
            out.append(record[i:])
            return out
        out.append(record[i:j])
        i = j + 1


def py_scan(files):
    """files: {(name, delim): [lines]} -> {(name, record_no, column): value}."""
    out = {}
    for (name, delim), lines in files.items():
        recs = [r for line in lines for r in re.split(r"\r\n|\r|\n", line) if r]
        header = py_fields(recs[0], delim)
        for no, rec in enumerate(recs[1:], 1):
            vals = py_fields(rec, delim)
            seen = set()
            for pos, col in enumerate(header):
                if col in seen:
                    continue
                seen.add(col)
                v = vals[pos] if pos < len(vals) else None
                out[(name, no, col)] = None if v is None or v in P.NA_VALUES else v
    return out


# Made-up extract files for the test.
FILES = {
    ("A_pipe.txt", "|"): ["acct|amt|ccy", " 001|1,620.00|USD", "002||NA", "003|\"4|5\"|EUR4|extra", "004"],
    ("B_comma.csv", ","): ["acct,amt,ccy\r", "\"x,y\",\"say \"\"hi\"\"\",#N/A\r", "  ,.5,null\r"],
    ("C_tab.txt", "\t"): ["ccy\tacct\tamt\r9\tz\t1\rUSD\tq\t-2\r"],
    ("D_tab.txt", "\t"): ["acct\tamt", "", "\"a\"b\"\t\"\"", "n/a\t\" \""],
}


def lines_df(spark):
    rows = []
    for (name, _), lines in FILES.items():
        for i, t in enumerate(lines):
            rows.append((name, "inbound/X", i, t, T0))
            if i == 1:
                rows.append((name, "inbound/X", i, t, T0))  # a copied line
    return spark.createDataFrame(rows, "file_name string, folder string, line_no int, line_text string, arrived_at timestamp")


def routed_df(spark):
    """Distinct lines with each file's feed and delimiter."""
    feeds = spark.createDataFrame(
        [(n, "inbound/X", T0, i + 1, d) for i, (n, d) in enumerate(FILES)],
        "file_name string, folder string, arrived_at timestamp, settings_id bigint, delim string",
    )
    return D.distinct_lines(lines_df(spark)).join(feeds, ["folder", "file_name", "arrived_at"], "inner")


def test_scan_matches_python_reader(spark):
    cells = D.scan_cells(D.numbered_records(routed_df(spark)))
    got = {(r["file_name"], r["record_no"], r["column_name"]): r["value"] for r in cells.collect()}
    assert got == py_scan(FILES)


def test_record_numbers_do_not_depend_on_partitioning(spark):
    a = D.scan_cells(D.numbered_records(routed_df(spark).repartition(1)))
    b = D.scan_cells(D.numbered_records(routed_df(spark).repartition(7, "line_no")))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_headers_and_bare_cr(spark):
    delims = routed_df(spark).select("folder", "file_name", "arrived_at", "delim").distinct()
    files = D.file_extents(lines_df(spark)).join(delims, ["folder", "file_name", "arrived_at"])
    h = {r["file_name"]: list(r["header"]) for r in D.with_headers(files, lines_df(spark)).collect()}
    assert h["C_tab.txt"] == ["ccy", "acct", "amt"]
    assert h["B_comma.csv"] == ["acct", "amt", "ccy"]


def test_discover_headers_split_on_tab_only(spark):
    got = SF.discover_headers(lines_df(spark)).filter(F.col("file_name") == "A_pipe.txt").collect()
    assert [r["column_name"] for r in got] == ["acct|amt|ccy"]
    c = SF.discover_headers(lines_df(spark)).filter(F.col("file_name") == "C_tab.txt").orderBy("position").collect()
    assert [r["column_name"] for r in c] == ["ccy", "acct", "amt"]


def test_delimiter_names(spark):
    df = spark.createDataFrame([("pipe",), ("comma",), ("tab",), ("semicolon",), (None,)], "d string")
    got = [r[0] for r in df.select(D.delimiter_char(F.col("d"))).collect()]
    assert got == ["|", ",", "\t", "\t", "\t"]


def test_records_without_quotes_or_breaks(spark):
    texts = ["", "a", "a|b||", "|", '"a|b"|c', 'a"|b', "x\ty,z|", "a|b\r\nc|d\r\re", "\n", None]
    delims = spark.createDataFrame([(x, d) for x in texts for d in ("\t", "|", ",")], "text string, delim string")
    rows = delims.select("text", "delim", D.split_records(F.col("text")).alias("records"), D.raw_fields(F.col("text"), F.col("delim")).alias("fields")).collect()
    for r in rows:
        if r["text"] is None:
            assert r["records"] is None and r["fields"] is None
            continue
        assert r["records"] == [x for x in r["text"].replace("\r\n", "\n").replace("\r", "\n").split("\n") if x]
        if '"' not in r["text"]:
            assert r["fields"] == r["text"].split(r["delim"])
    assert next(r["fields"] for r in rows if r["text"] == '"a|b"|c' and r["delim"] == "|") == ["a|b", "c"]
