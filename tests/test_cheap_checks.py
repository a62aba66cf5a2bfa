"""The short ways that records take through checks and rules give what the long ways give."""

from pyspark.sql import functions as F

from ledgerwash.functions import checks as V
from ledgerwash.functions import patterns as P
from ledgerwash.functions import rules as R
from ledgerwash.operators.mapping import RECORD_SPEC, bind_records, with_spec

from .test_rule_chains import VALUES

NUMBERS = ["1e-5", "-1.5E3 ", "\t7", "+.5", "1-2", "1e5,0", "--3", "0"]


def test_numbers_skip_the_rule_list_only_where_it_cannot_fail(spark):
    lists = [["make_to_decimal"], ["make_to_decimal", "add_leading_zeros", "make_to_decimal"]]
    lists += [[rule, "make_to_decimal"] for rule in sorted(R.KNOWN_RULES - {"remove_column", "make_to_decimal"})]
    steps = [[(i + 1, rule) for i, rule in enumerate(x)] for x in lists]
    cases = spark.createDataFrame([(v, s) for v in VALUES + NUMBERS for s in steps], f"v string, steps {R.STEPS_TYPE}")
    sure = cases.where(F.expr(R.surely_read_sql("v", "steps")))
    assert sure.where("v IS NOT NULL").select("steps").distinct().count() == len(R.NUMBER_KEEPING_RULES) + 1
    assert sure.where(F.expr(f"{R.chain_sql('v', 'steps')}.fail IS NOT NULL")).isEmpty()


def test_currency_check_as_text_agrees(spark):
    cases = spark.createDataFrame([(v,) for v in VALUES + NUMBERS], "v string")
    rows = cases.select("v", F.expr(V.currency_sql("v")).alias("text"), V.currency_violation(F.col("v")).alias("column")).collect()
    assert all(r["text"] == r["column"] for r in rows) and len({r["text"] for r in rows}) == 2


def test_valid_numbers_take_no_rule_steps_and_records_no_messages(spark):
    kinds = ("array<struct<dest:string,src:string>>", "array<struct<ci:int,pos:int,kind:string,n:int,req:boolean,key:string,msg:string>>", "boolean",
             "array<int>", f"array<{R.STEPS_TYPE}>", f"array<{R.STEPS_TYPE}>")
    steps = [[(1, "replace_values"), (2, "make_to_decimal")]]
    spec = spark.createDataFrame([(1, [("x", "x")], [(3, 0, "currency", 0, False, "x_", "Invalid")], False, None, steps, steps)],
                                 "settings_id bigint, " + ", ".join(f"{n} {k}" for n, k in zip(RECORD_SPEC, kinds)))
    units = with_spec(spark.createDataFrame([(1, ["x"])], "settings_id bigint, header array<string>"), spec)
    assert units.selectExpr("inline(checks)").columns == ["ci", "pos", "kind", "n", "req"]
    bound = bind_records(units.withColumn("fields", F.explode(F.expr("array(array('1.5'), array('5-'), array('a'))"))))
    assert [(r["viol"], r["dyn_fail"]) for r in bound.collect()] == [([], None), ([], None), ([3], 2)]
    plan = bound.select("dyn_fail")._jdf.queryExecution().optimizedPlan().toString()
    assert P.FLOAT.split("(")[0] in plan.split("aggregate(")[0]
