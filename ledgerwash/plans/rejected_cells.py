"""The records and cells that made files fail, for the client to correct."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import patterns as P
from ..functions import rules as R
from ..operators.mapping import ABSENT, bind_records, with_spec
from ..sources import delimited as D
from ..sources.tables import FILE_KEY
from .file_run import file_verdicts

CELL_COLUMNS = [*FILE_KEY, "record_no", "error_key", "column_name", "value"]


def rejected_cells(lines: DataFrame, feeds: DataFrame, clients: DataFrame, spec: DataFrame) -> DataFrame:
    """One row for each record of a rejected file and each check that it breaks.

    ``value`` is the cell before cleansing.  Records that share a unique key have an empty
    column name and a null value.  If a rule failed, its records have the text that the rule
    was given.  What no single record causes, a missing column or a rule that cannot work, stands at record 0.
    """
    failed = file_verdicts(lines, feeds, clients, spec).where("status = 400")
    rule = lambda part: f"regexp_extract(message, {R.sql_str(P.FAILED_RULE)}, {part})"
    failed = failed.selectExpr(
        *FILE_KEY, "settings_id", "checks", "filter(checks, c -> array_contains(failing, c.ci)) AS failing_checks",
        f"exists(errors, e -> e.key = {R.sql_str(P.DUPLICATE_KEY)}) AS repeats", "stage = 'rules' AS by_rule", "coalesce(fail_step = static_fail, false) AS fixed", "fail_step",
        f"{rule(1)} || ' on ' || {rule(2)} AS rule_key", f"{rule(2)} AS rule_column",
    )

    delims = feeds.select("settings_id", D.delimiter_char(F.col("column_delimiter")).alias("delim"))

    def records_of(files: DataFrame) -> DataFrame:
        own = D.distinct_lines(lines).join(files.select(*FILE_KEY, "settings_id").join(delims, "settings_id").hint("shuffle_hash"), list(FILE_KEY))
        return with_spec(D.numbered_records(own), spec)

    # Each kind of failure is looked for only in the files that have it, and only by the checks that failed there.
    invalid = failed.where("NOT by_rule AND size(failing_checks) > 0")
    checked = records_of(invalid).drop("checks").join(invalid.select(*FILE_KEY, F.col("failing_checks").alias("checks")), list(FILE_KEY))
    broken = bind_records(checked).select(*FILE_KEY, "record_no", "layout", "cells", F.expr("explode(filter(checks, c -> array_contains(viol, c.ci)))").alias("c"))
    broken = broken.selectExpr(*FILE_KEY, "record_no", "c.key AS error_key", "get(layout, c.pos).dest AS column_name", "get(cells, c.pos) AS value")

    keyed = bind_records(records_of(failed.where("repeats"))).select(*FILE_KEY, "record_no", "key")
    shared = keyed.groupBy(*FILE_KEY, "key").count().where("count > 1")
    repeated = keyed.join(shared, [*FILE_KEY, "key"], "left_semi").select(
        *FILE_KEY, "record_no", F.lit(P.DUPLICATE_KEY).alias("error_key"), F.lit("").alias("column_name"), F.lit(None).cast("string").alias("value")
    )

    # The rule list of the failing column up to the failing step gives the text that the step saw.
    ruled = failed.where("by_rule AND NOT fixed")
    stepped = bind_records(records_of(ruled)).join(ruled.select(*FILE_KEY, "fail_step", "rule_key", "rule_column"), list(FILE_KEY))
    steps = lambda upto: f"filter(x.ch, s -> s.idx {upto} fail_step)"
    stepped = stepped.select(*FILE_KEY, "record_no", "fail_step", "rule_key", "rule_column", F.expr(
        "explode(filter(zip_with(dcells, dyn_chains, (v, ch) -> named_struct('v', v, 'ch', ch)), x -> exists(x.ch, s -> s.idx = fail_step)))"
    ).alias("x"))
    stepped = stepped.where(F.expr(f"{R.chain_sql('x.v', steps('<='))}.fail = fail_step")).selectExpr(
        *FILE_KEY, "record_no", "rule_key AS error_key", "rule_column AS column_name", f"{R.chain_sql('x.v', steps('<'))}.s AS value"
    )

    whole = "0 AS record_no"
    absent = failed.where("NOT by_rule").select(*FILE_KEY, F.explode("checks").alias("c")).where(F.col("c.kind") == ABSENT)
    absent = absent.selectExpr(*FILE_KEY, whole, "c.key AS error_key", "left(c.key, length(c.key) - 1) AS column_name", "CAST(NULL AS STRING) AS value")
    unable = failed.where("by_rule AND fixed").selectExpr(*FILE_KEY, whole, "rule_key AS error_key", "rule_column AS column_name", "CAST(NULL AS STRING) AS value")
    parts = [p.select(*CELL_COLUMNS) for p in (broken, repeated, stepped, absent, unable)]
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3]).union(parts[4])
