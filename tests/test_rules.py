"""Table-driven cases for every cleansing rule, null, empty and blank values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerwash.functions import rules as R

NBSP = " "

CASES = {
    "remove_leading_space": [("  a ", "a "), ("\ta", "a"), (NBSP + "x", "x"), ("   ", ""), (None, None), ("a  b", "a  b")],
    "remove_trailing_space": [("  a ", "  a"), ("a\t", "a"), ("b" + NBSP, "b"), ("  ", ""), (None, None)],
    "change_upper_case": [("aB", "AB"), ("straße", "STRASSE"), ("é", "É"), (None, None)],
    "remove_leading_zero": [("0001", "1"), ("000", ""), ("0L", "L"), (" 01", " 01"), ("0.50", ".50"), (None, None)],
    "empty_to_zero": [(None, "0.00"), ("  ", "  "), ("", ""), ("5", "5")],
    "add_leading_zeros": [("123", "0000000123"), ("123456789012", "123456789012"), ("-5", "00000000-5"),
                          ("12345     ", "12345     "), (None, None)],
    "remove_whitespace_between": [(" a   b ", "a b"), ("\ta" + NBSP + "b", "a b"), ("   ", ""), (None, None)],
    "replace_values": [("373.45-", "373.45"), ("A-B", "AB"), ("-281,012.69", "281,012.69"), (None, None)],
    "change_to_uppercase": [("0l", "0L"), (None, None)],
    "change_to_lowercase": [("PC104", "pc104"), (" PC ", " pc "), (None, None)],
    "change_four_digit_currency_to_three": [("EUR4", "EU4"), ("CH", "CHZ"), ("C", "CZ"), ("INR  ", "IN "),
                                            ("USD", "USD"), ("", "Z"), (None, None)],
    "remove_special_characters": [("é_a&&%b", "é_a b"), ("-1.5", " 1 5"), ("BANK - OUTG. CHECKS", "BANK   OUTG  CHECKS"),
                                  ("Ölwerk 42", "Ölwerk 42"), (None, None)],
}


@pytest.mark.parametrize("rule", sorted(CASES))
def test_text_rule(spark, rule):
    fn = R.TEXT_RULES.get(rule) or getattr(R, rule)
    df = spark.createDataFrame([(v,) for v, _ in CASES[rule]], "v string")
    got = [r[0] for r in df.select(fn(F.col("v"))).collect()]
    assert got == [w for _, w in CASES[rule]]


def test_make_to_decimal(spark):
    cases = [(".20000", 0.2, False), (" 1.5 ", 1.5, False), ("1.2e3", 1200.0, False), ("1,000", None, True),
             ("1-", None, True), ("373.45-", None, True), ("", None, True), ("  ", None, True), ("abc", None, True),
             ("#N/A", None, True), ("1d", None, True), (None, None, False)]
    df = spark.createDataFrame([(v,) for v, _, _ in cases], "v string")
    got = df.select(R.decimal_value(F.col("v")), R.decimal_failed(F.col("v"))).collect()
    assert [(r[0], r[1]) for r in got] == [(d, f) for _, d, f in cases]


def test_dates(spark):
    cases = [("1/2/2019", dt.date(2019, 1, 2)), ("12/31/2019", dt.date(2019, 12, 31)), ("02/30/2019", None),
             ("12/31/19", None), ("2019-12-31", None), (" 1/2/2019", None), (None, None)]
    df = spark.createDataFrame([(v,) for v, _ in cases], "v string")
    assert [r[0] for r in df.select(R.parse_mdy(F.col("v"))).collect()] == [w for _, w in cases]
    iso = [r[0] for r in df.select(R.change_date_format(F.col("v"))).collect()]
    assert iso == [w.isoformat() if w else None for _, w in cases]


def test_split_date_parts(spark):
    cases = [("12/31/2019", ("12", "31", "2019")), ("12/31", ("12", "31", None)),
             ("2019-12-31", ("2019-12-31", None, None)), (None, (None, None, None)), ("1/2/3/4", ("1", "2", "3"))]
    df = spark.createDataFrame([(v,) for v, _ in cases], "v string")
    got = [tuple(r) for r in df.select(*R.split_date_parts(F.col("v"))).collect()]
    assert got == [w for _, w in cases]


def test_remove_matches(spark):
    df = spark.createDataFrame([("00100015  ",), ("a#b##",), (None,)], "v string")
    got = [r[0] for r in df.select(R.remove_matches(F.col("v"), "[^0-9]"), R.remove_matches(F.col("v"), "#+")).collect()]
    assert got == ["00100015", "", None]


def test_next_kind():
    assert R.next_kind(R.TEXT, "make_to_decimal") == (R.DOUBLE, False)
    assert R.next_kind(R.DOUBLE, "remove_leading_space") == (R.DOUBLE, True)
    assert R.next_kind(R.DOUBLE, "add_leading_zeros") == (R.TEXT, False)
    assert R.next_kind(R.DOUBLE, "remove_whitespace_between") == (R.TEXT, False)
    assert R.next_kind(R.TEXT, "remove_column") == (R.REMOVED, False)
    assert R.next_kind(R.REMOVED, "change_upper_case") == (R.REMOVED, True)
    assert R.next_kind(R.TEXT, "strip_hash")[1] is True
