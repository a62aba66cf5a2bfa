"""Output text: plain doubles, TSV quoting and the inline run's rendered files."""

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerwash.plans import inline_run as IR
from ledgerwash.sources.sinks import plain_double, plain_double_sql, tsv_field, write_text_outputs
from ledgerwash.sources.tables import GL_COLUMNS


@pytest.mark.parametrize("d,text", [
    (0.2, "0.2"), (1234.5, "1234.5"), (100.0, "100.0"), (-3.0, "-3.0"), (111934799.3, "111934799.3"),
    (1e-05, "0.00001"), (1.5e20, "150000000000000000000.0"), (123456789.0, "123456789.0"),
    (-0.0001234, "-0.0001234"), (None, None), (12345678.5, "12345678.5"),
])
def test_plain_double(spark, d, text):
    df = spark.createDataFrame([(d,)], "d double")
    assert df.select(plain_double(F.col("d"))).first()[0] == text
    assert df.select(F.expr(plain_double_sql("d"))).first()[0] == text


def test_tsv_field(spark):
    vals = ["a\tb", 'say "hi"', None, "plain", "two\nlines", ""]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "v string").select(tsv_field(F.col("v"))).collect()]
    assert got == ['"a\tb"', '"say ""hi"""', "", "plain", '"two\nlines"', ""]


def _gl(spark, rows):
    cols = ["file_name", "line_no", *GL_COLUMNS]
    full = []
    for r in rows:
        d = dict.fromkeys(GL_COLUMNS)
        d.update(r)
        full.append(tuple(d[c] for c in cols))
    schema = "file_name string, line_no int, " + ", ".join(f"{c} string" for c in GL_COLUMNS)
    return spark.createDataFrame(full, schema)


def test_inline_run_and_tsv(spark):
    # Made-up ledger rows for the test: f1 is clean (with a repeated row), f2 has a duplicate key,
    # f3 has an amount that cannot become a double.
    base = {"companycode": "1000", "ledger": "0L", "fiscalyear": "2019"}
    rows = [
        {"file_name": "f1", "line_no": 1, "account": "  100 ", "ccy1": " CH", "ccy1amt": "373.45-", "accountdescription": "a&&b  c", **base},
        {"file_name": "f1", "line_no": 2, "account": "200", "ccy1": None, "ccy1amt": "1.5e3", "accountdescription": 'x"y', **base},
        {"file_name": "f1", "line_no": 2, "account": "200", "ccy1": None, "ccy1amt": "1.5e3", "accountdescription": 'x"y', **base},
        {"file_name": "f2", "line_no": 1, "account": "300", "ccy1": "USD", "ccy1amt": "1", **base},
        {"file_name": "f2", "line_no": 2, "account": "300", "ccy1": "USD", "ccy1amt": "2", **base},
        {"file_name": "f3", "line_no": 1, "account": "400", "ccy1": "USD", "ccy1amt": "1,000", **base},
    ]
    df = _gl(spark, rows)
    out = IR.run_inline(df).orderBy("file_name", "line_no").collect()
    # f1 has the same key twice (the repeated row), so it is rejected too; drop the copy to accept it.
    assert out == []
    df = _gl(spark, [r for i, r in enumerate(rows) if i != 2])
    out = IR.run_inline(df).orderBy("file_name", "line_no").collect()
    assert [(r["file_name"], r["line_no"], r["account"], r["ccy1"], r["ccy1amt"], r["accountdescription"]) for r in out] == [
        ("f1", 1, "100", "CHZ", 373.45, "a b c"),
        ("f1", 2, "200", "USD", 1500.0, "x y"),
    ]
    tsv = {(r["output_name"], r["line_no"]): r["text"] for r in IR.write_tsv(IR.run_inline(df)).collect()}
    assert tsv == {
        ("f1", 1): "companycode\taccount\tledger\taccountdescription\tfiscalyear\tccy1\tccy1amt",
        ("f1", 2): "1000\t100\t0L\ta b c\t2019\tCHZ\t373.45",
        ("f1", 3): "1000\t200\t0L\tx y\t2019\tUSD\t1500.0",
    }


def test_results_do_not_depend_on_session_time_zone(spark):
    import os

    from ledgerwash import jobs

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    names = ["feed_failure_rates", "active_feeds", "late_arrivals", "run_events", "output_name", "scheduled_runs", "run_log"]
    utc = {n: sorted(map(tuple, getattr(jobs, n)(spark, root).collect())) for n in names}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for n in names:
            assert sorted(map(tuple, getattr(jobs, n)(spark, root).collect())) == utc[n], n
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_short_outputs_are_written_by_many_tasks(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    long = spark.range(8000).selectExpr("'a' AS output_name", "id AS line_no", "CAST(id AS STRING) AS text")
    short = spark.range(200).selectExpr("'b' || id AS output_name", "0L AS line_no", "'x' AS text")
    write_text_outputs(long.union(short), out)
    written = spark.read.text(out).select("output_name", F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).alias("task"))
    assert written.where("output_name != 'a'").select("task").distinct().count() > 1
    parts = sorted(Path(out, "output_name=a").glob("part-*"))
    assert "".join(p.read_text() for p in parts).split() == [str(i) for i in range(8000)]
