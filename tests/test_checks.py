"""Table-driven cases for every validation check."""

import pytest
from pyspark.sql import functions as F

from ledgerwash.functions import checks as V


def _eval(spark, values, pred):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(pred(F.col("v"))).collect()]


def test_required(spark):
    assert _eval(spark, ["  ", "a", None, ""], V.required_violation) == [False, False, True, True]


def test_length(spark):
    vals = ["INR  ", None, "EUR4", "  ab  ", "\tabcd"]
    assert _eval(spark, vals, lambda c: V.length_violation(c, 3)) == [False, False, True, False, True]


def test_currency(spark):
    ok = ["1,620.00", "  373.45-", ".5", "1-2", None, "1e5", "-0.0"]
    bad = ["abc", "  ", "1d", "#N/A", "", "0x1p3", "1.2.3"]
    assert _eval(spark, ok + bad, V.currency_violation) == [False] * len(ok) + [True] * len(bad)


@pytest.mark.parametrize("required", [True, False])
def test_numeric(spark, required):
    ok = [" 01 ", "+1", "-7", "9223372036854775807"]
    bad = ["1.0", "1,000", "20x9", "9223372036854775808", "", "  "]
    got = _eval(spark, ok + bad + [None], lambda c: V.numeric_violation(c, required))
    assert got == [False] * len(ok) + [True] * len(bad) + [required]


def test_date(spark):
    ok = ["12/31/2019", "1/2/2019", None]
    bad = ["2019-12-31", "02/30/2019", "12/31/19", "13/01/2019"]
    assert _eval(spark, ok + bad, V.date_violation) == [False] * len(ok) + [True] * len(bad)


def test_type_dispatch_ignores_case(spark):
    df = spark.createDataFrame([("abc", "Currency"), ("abc", "NUMERIC"), ("abc", "Date"), ("abc", "string"), ("abc", "Text")],
                               "v string, t string")
    got = [r[0] for r in df.select(V.type_violation(F.col("v"), F.col("t"), F.lit(False))).collect()]
    assert got == [True, True, True, False, False]
