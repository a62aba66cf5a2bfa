"""Rule lists given as data agree with a plain-Python fold over the same rules,
and with the fixed layered plan used for a known ruleset."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from ledgerwash.functions import rules as R
from ledgerwash.operators import ledger as L
from ledgerwash.operators.catalog import literal_spec

FLOAT = re.compile(r"^[ \t\n\x0b\f\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n\x0b\f\r]*\Z", re.ASCII)
VALUES = [None, "", "  ", " 1.5 ", ".20000", "1,000", "373.45-", "EUR4", "CH", "0012", "  a  b ", "é_a&&%b",
          "12/31/2019", "1/2/2019", "02/30/2019", "abc", "-5", "0.50", "INR  ", "straße", "1200"]
NAMES = sorted(R.KNOWN_RULES) + ["strip_hash", "99"]


def py_text(rule, s):
    if s is None:
        return "0.00" if rule == "empty_to_zero" else None
    if rule == "remove_leading_space":
        return s.lstrip()
    if rule == "remove_trailing_space":
        return s.rstrip()
    if rule in ("change_upper_case", "change_to_uppercase"):
        return s.upper()
    if rule == "change_to_lowercase":
        return s.lower()
    if rule == "remove_leading_zero":
        return s.lstrip("0")
    if rule == "empty_to_zero":
        return s
    if rule == "add_leading_zeros":
        return s if len(s) >= 10 else s.rjust(10, "0")
    if rule == "remove_whitespace_between":
        return " ".join(s.split())
    if rule == "replace_values":
        return s.replace("-", "")
    if rule == "change_four_digit_currency_to_three":
        return s[:2] + s[3:4] if len(s) > 3 else (s + "Z" if len(s) < 3 else s)
    if rule == "remove_special_characters":
        return re.sub(r"[^\w\s]+", " ", s)
    if rule == "change_date_format":
        if not re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", s, re.ASCII):
            return None
        try:
            return dt.datetime.strptime(s, "%m/%d/%Y").date().isoformat()
        except ValueError:
            return None
    if rule == "split_column_date":
        return s
    raise AssertionError(rule)


def py_chain(value, rules):
    """The plain-Python fold: (text, double, kind, first failing step)."""
    s, d, k, fail = value, None, R.TEXT, None
    for idx, rule in enumerate(rules, 1):
        new_k, static = R.next_kind(k, rule)
        if static:
            fail = fail or idx
            s, d = None, None
            continue
        if rule == "remove_column":
            s, d, k = None, None, R.REMOVED
        elif rule == "make_to_decimal":
            if k == R.TEXT:
                if s is not None and not FLOAT.match(s):
                    fail = fail or idx
                d = float(s) if s is not None and FLOAT.match(s) else None
                s = None
            k = R.DOUBLE
        elif k == R.DOUBLE:
            if rule == "empty_to_zero":
                d = 0.0 if d is None else d
            else:
                txt = None if d is None else repr(d)
                s, d, k = py_text(rule, txt), None, (R.TEXT if rule in R.DOUBLE_TO_TEXT_RULES else k)
        else:
            s = py_text(rule, s)
    return s, d, k, fail


def test_data_driven_chain_matches_python_fold(spark):
    rnd = random.Random(7)
    cases = []
    for _ in range(400):
        rules = [rnd.choice(NAMES) for _ in range(rnd.randint(0, 4))]
        cases.append((rnd.choice(VALUES), rules))
    df = spark.createDataFrame(
        [(i, v, [{"idx": j + 1, "rule": r} for j, r in enumerate(rules)]) for i, (v, rules) in enumerate(cases)],
        "i int, v string, steps array<struct<idx:int,rule:string>>",
    )
    got = {r["i"]: r["o"] for r in df.select("i", R.apply_chain("v", "steps").alias("o")).collect()}
    for i, (v, rules) in enumerate(cases):
        s, d, k, fail = py_chain(v, rules)
        o = got[i]
        assert (o["k"], o["fail"]) == (k, fail), (v, rules, o)
        if k == R.DOUBLE:
            assert o["d"] == d, (v, rules, o)
        elif k == R.TEXT:
            assert o["s"] == s, (v, rules, o)


def test_layered_plan_matches_data_driven_chain(spark):
    steps = [("a", "remove_leading_space"), ("a", "make_to_decimal"), ("b", "change_four_digit_currency_to_three"),
             ("a", "add_leading_zeros"), ("b", "remove_column"), ("b", "change_upper_case"), ("c", "make_to_decimal")]
    spec = literal_spec((), (), steps)
    rows = [("f1", 1, " 1.5", "EUR4", "1,000"), ("f1", 2, None, "CH", "2"), ("f2", 1, "x", None, None)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, a string, b string, c string")
    lay = L.layer_rules(df, spec, ["a", "b", "c"])
    assert "b" not in lay.df.columns
    assert lay.static_fails == [6]
    ff = {r["file_name"]: r["fail_step"] for r in L.first_failure(lay).collect()}
    assert ff == {"f1": 6, "f2": 2}
    vals = {(r["file_name"], r["line_no"]): (r["a"], r["c"]) for r in lay.df.collect()}
    assert vals[("f1", 1)] == ("00000001.5", None)
    assert vals[("f1", 2)] == (None, 2.0)
    chain_a = F.array(*[F.struct(F.lit(i).alias("idx"), F.lit(r).alias("rule")) for i, (c, r) in enumerate(steps, 1) if c == "a"])
    dyn = df.withColumn("ch", chain_a).select("file_name", "line_no", R.apply_chain("a", "ch").alias("o")).collect()
    for r in dyn:
        want = vals[(r["file_name"], r["line_no"])][0]
        assert r["o"]["s"] == want
