"""Checks and rules over general-ledger rows for one ruleset.

General-ledger rows arrive already split into the 23 ledger columns, one row
per data line, with ``file_name`` naming the extract each came from.  A file
is accepted only when every check passes for all of its rows.  For a fixed
ruleset the checks become one aggregate per file (every per-cell check in one
pass, with partial aggregation before the shuffle); the unique-key check runs
as its own two-level count so it does not force the other counters to group by
the full key.  Rules are applied in layers, one select per step, so rules that
read their input several times never nest into one huge expression.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import checks as V
from ..functions import patterns as P
from ..functions import rules as R
from ..sources.tables import GL_COLUMNS
from .catalog import RulesetSpec

FILE = "file_name"


def q(name: str) -> Column:
    """A column by exact name (names may hold dots or spaces)."""
    return F.expr(R.sql_name(name))


def defaulted_sql(spec: RulesetSpec, name: str) -> str:
    """The value the length check, type check and rules see: ccy1 filled with USD
    when the ruleset limits its length."""
    if name == P.DEFAULT_CURRENCY_COLUMN and spec.defaults_currency:
        return f"coalesce({R.sql_name(name)}, {R.sql_str(P.DEFAULT_CURRENCY)})"
    return R.sql_name(name)


def defaulted(df: DataFrame, spec: RulesetSpec, name: str) -> Column:
    return F.expr(defaulted_sql(spec, name))


def with_default_currency(df: DataFrame, spec: RulesetSpec) -> DataFrame:
    name = P.DEFAULT_CURRENCY_COLUMN
    if name in df.columns and spec.defaults_currency:
        return df.withColumn(name, defaulted(df, spec, name))
    return df


@dataclass
class Check:
    """One entry a failing file gets in its report."""

    order: int
    kind: str  # required, length or type
    column: str
    key: str
    message: str
    violation: str
    limit: int = 0


def column_checks(df: DataFrame, spec: RulesetSpec, kinds=("required", "length", "type")) -> list[Check]:
    """The checks of ``spec`` on the columns present in ``df``, in report order."""
    out: list[Check] = []
    n = 0
    for c in spec.checks:
        if c.name not in df.columns:
            continue
        raw, val = R.sql_name(c.name), defaulted_sql(spec, c.name)
        if c.required and "required" in kinds:
            n += 1
            out.append(Check(n, "required", c.name, c.name, f"{c.name} is required.", V.required_sql(raw)))
        if c.length > 0 and "length" in kinds:
            n += 1
            out.append(
                Check(n, "length", c.name, f"{c.name}_length", f"{c.name} length greater than {c.length}",
                      V.length_sql(val, str(c.length)), c.length)
            )
        if c.column_type in ("currency", "numeric", "date") and "type" in kinds:
            n += 1
            msg = {
                "currency": f"Invalid type for {c.name} expected float.",
                "numeric": f"Invalid type for {c.name} expected integer.",
                "date": f"Invalid format for {c.name} expected MM/DD/YYYY.",
            }[c.column_type]
            out.append(Check(n, c.column_type, c.name, f"{c.name}_", msg,
                             V.type_sql(val, R.sql_str(c.column_type), "true" if c.required else "false")))
    return out


def violation_counts(df: DataFrame, checks: list[Check], file_col: str = FILE) -> DataFrame:
    """One row per file: ``_rows`` and ``_v<order>`` violation counts."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.expr(f"count_if({c.violation})").alias(f"_v{c.order}") for c in checks]
    return df.groupBy(file_col).agg(*aggs)


def unique_counts(df: DataFrame, key: tuple[str, ...], file_col: str = FILE) -> DataFrame:
    """Per file: rows and distinct key tuples (exact values, null equal to null)."""
    if not key:
        return df.groupBy(file_col).agg(F.count(F.lit(1)).alias("rows")).withColumn("distinct_keys", F.col("rows"))
    cols = [q(k).alias(f"_k{i}") if k in df.columns else F.lit(None).cast("string").alias(f"_k{i}") for i, k in enumerate(key)]
    per_key = df.select(q(file_col).alias(file_col), *cols).groupBy(file_col, *[f"_k{i}" for i in range(len(key))]).count()
    return per_key.groupBy(file_col).agg(
        F.sum("count").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_keys")
    )


def check_unique(gl: DataFrame, spec: RulesetSpec) -> DataFrame:
    u = unique_counts(gl, spec.key)
    return u.select(FILE, "rows", "distinct_keys", (F.col("rows") > F.col("distinct_keys")).alias("fails"))


def _long_checks(df: DataFrame, checks: list[Check], with_limit: bool = False) -> DataFrame:
    counts = violation_counts(df, checks)
    lim = "'column_length', CAST({} AS INT), " if with_limit else ""
    if not checks:
        empty = "named_struct('column_name', CAST(NULL AS STRING), " + lim.format("NULL") + "'violations', CAST(NULL AS BIGINT))"
        return counts.select(FILE, F.expr(f"inline(array({empty}))")).filter(F.lit(False)).withColumn("fails", F.lit(False))
    entries = ", ".join(
        f"named_struct('column_name', {R.sql_str(c.column)}, " + lim.format(c.limit) + f"'violations', CAST(_v{c.order} AS BIGINT))"
        for c in checks
    )
    return counts.select(FILE, F.expr(f"inline(array({entries}))")).withColumn("fails", F.col("violations") > 0)


def check_required(gl: DataFrame, spec: RulesetSpec) -> DataFrame:
    return _long_checks(gl, column_checks(gl, spec, ("required",)))


def check_length(gl: DataFrame, spec: RulesetSpec) -> DataFrame:
    return _long_checks(gl, column_checks(gl, spec, ("length",)), with_limit=True)


def _typed(gl: DataFrame, spec: RulesetSpec, type_name: str) -> DataFrame:
    checks = [c for c in column_checks(gl, spec, ("type",)) if c.kind == type_name]
    return _long_checks(gl, checks)


def check_currency(gl: DataFrame, spec: RulesetSpec) -> DataFrame:
    return _typed(gl, spec, "currency")


def check_numeric(gl: DataFrame, spec: RulesetSpec) -> DataFrame:
    return _typed(gl, spec, "numeric")


ERROR_TYPE = "array<struct<key:string,message:string>>"


def report_errors(checks: list[Check], unique_fails: str) -> Column:
    """The ordered error list of a file from its counters."""
    def entry(key, msg):
        return f"named_struct('key', {R.sql_str(key)}, 'message', {R.sql_str(msg)})"

    parts = [f"CASE WHEN {unique_fails} THEN {entry(P.DUPLICATE_KEY, P.DUPLICATE_MESSAGE)} END"]
    parts += [f"CASE WHEN _v{c.order} > 0 THEN {entry(c.key, c.message)} END" for c in checks]
    return F.expr(f"CAST(array_compact(array({', '.join(parts)})) AS {ERROR_TYPE})")


def file_verdicts(gl: DataFrame, spec: RulesetSpec, file_col: str = FILE) -> DataFrame:
    """Per file: rows, errors (the validation report) and the counters behind it."""
    checks = column_checks(gl, spec)
    counts = violation_counts(gl, checks, file_col)
    uniq = unique_counts(gl, spec.key, file_col)
    joined = counts.join(uniq, file_col, "inner")
    return joined.withColumn("errors", report_errors(checks, "rows > distinct_keys"))


def validation_report(gl: DataFrame, spec: RulesetSpec) -> DataFrame:
    return file_verdicts(gl, spec).select(FILE, "errors")


def gate_files(gl: DataFrame, spec: RulesetSpec) -> DataFrame:
    """Every row with ``accepted``: its file's report is empty."""
    verdict = file_verdicts(gl, spec).select(FILE, (F.size("errors") == 0).alias("accepted"))
    return gl.select(FILE, "line_no").join(verdict, FILE, "inner")


def split_gate(gl: DataFrame, spec: RulesetSpec) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with their file's report)."""
    verdict = file_verdicts(gl, spec).select(FILE, "errors")
    accepted = gl.join(verdict.filter(F.size("errors") == 0).select(FILE), FILE, "left_semi")
    rejected = gl.join(verdict.filter(F.size("errors") > 0), FILE, "inner")
    return accepted, rejected


def write_gate(gl: DataFrame, spec: RulesetSpec, accepted_path: str, quarantine_path: str) -> None:
    """Write accepted rows, and rejected files' rows with their report, as Parquet."""
    accepted, rejected = split_gate(gl, spec)
    accepted.write.mode("errorifexists").parquet(accepted_path)
    rejected.write.mode("errorifexists").parquet(quarantine_path)


@dataclass
class Layered:
    """Rows after a rule list, with the facts needed to find failures."""

    df: DataFrame
    static_fails: list[int] = field(default_factory=list)
    value_flags: list[int] = field(default_factory=list)
    kinds: dict[str, int] = field(default_factory=dict)
    added: list[str] = field(default_factory=list)


def _step_expr(kinds: dict[str, int], out: Layered, col: str, rule: str, idx: int):
    """The select entries for one step, updating the tracked kinds; None drops the column."""
    kind = kinds.get(col, R.REMOVED)
    new_kind, fails = R.next_kind(kind, rule)
    x = R.sql_name(col)
    c = F.expr(x)
    extra: dict[str, Column] = {}
    expr: Column | None = c
    if fails:
        out.static_fails.append(idx)
        if kind != R.REMOVED:
            expr = F.lit(None).cast("double" if kind == R.DOUBLE else "string")
        else:
            expr = None
    elif rule == "remove_column":
        expr = None
    elif rule == "make_to_decimal":
        if kind == R.TEXT:
            extra[f"_f{idx}"] = F.expr(R.decimal_failed_sql(x))
            expr = F.expr(R.decimal_value_sql(x))
            out.value_flags.append(idx)
    elif kind == R.DOUBLE:
        if rule == "empty_to_zero":
            expr = F.coalesce(c, F.lit(0.0))
        elif rule == "change_date_format":
            expr = F.expr(R.change_date_format_sql(f"CAST({x} AS STRING)"))
            new_kind = R.TEXT
        else:
            expr = F.expr(R.TEXT_RULE_SQL[rule](f"CAST({x} AS STRING)"))
    elif rule == "split_column_date":
        m, d, y = R.split_date_parts(c)
        extra.update({"month": m, "day": d, "year": y})
        for e in ("month", "day", "year"):
            if e not in kinds:
                out.added.append(e)
            kinds[e] = R.TEXT
    elif rule == "empty_to_zero":
        expr = F.expr(R.empty_to_zero_sql(x))
    elif rule == "change_date_format":
        expr = F.expr(R.change_date_format_sql(x))
    else:
        expr = F.expr(R.TEXT_RULE_SQL[rule](x))
    if col in kinds:
        kinds[col] = new_kind
    return expr, extra


def layer_rules(df: DataFrame, spec: RulesetSpec, columns: list[str]) -> Layered:
    """Apply ``spec.steps`` in layers: layer k holds the k-th rule of every column.

    Columns' rule lists are independent, so one select per layer keeps the
    plan as deep as the longest list, not as the number of steps.  A step
    fails for every file when its column is absent or was removed, when its
    rule is unknown, or when it needs text and the column is double; such a
    step nulls the column.  ``make_to_decimal`` adds a flag ``_f<idx>`` that is
    true on rows whose value it cannot read.
    """
    kinds = {c: R.TEXT for c in columns if c in df.columns}
    out = Layered(df, kinds=kinds)
    per_col: dict[str, list] = {}
    for st in spec.steps:
        per_col.setdefault(st.column, []).append(st)
    depth = max((len(v) for v in per_col.values()), default=0)
    for k in range(depth):
        d = out.df
        exprs: dict[str, Column | None] = {}
        extras: dict[str, Column] = {}
        for col, steps in per_col.items():
            if k < len(steps):
                st = steps[k]
                e, extra = _step_expr(kinds, out, col, st.rule, st.idx)
                if col in d.columns:
                    exprs[col] = e
                extras.update(extra)
        sel = []
        for name in d.columns:
            if name in exprs:
                if exprs[name] is not None:
                    sel.append(exprs[name].alias(name))
            elif name not in extras:
                sel.append(q(name))
        sel += [v.alias(n) for n, v in extras.items()]
        out.df = d.select(*sel)
    out.static_fails.sort()
    return out


def apply_rules(gl: DataFrame, spec: RulesetSpec) -> DataFrame:
    """Every row after the ruleset's rules; removed columns are absent."""
    lay = layer_rules(gl, spec, list(GL_COLUMNS))
    keep = [c for c in GL_COLUMNS if lay.kinds.get(c) != R.REMOVED] + lay.added
    return lay.df.select(FILE, "line_no", *[q(c) for c in keep])


def first_failure(lay: Layered, file_col: str = FILE) -> DataFrame:
    """Per file: the first failing step index (null when none fails)."""
    aggs = [F.max(F.col(f"_f{i}").cast("int")).alias(f"_any{i}") for i in lay.value_flags]
    per_file = lay.df.groupBy(file_col).agg(F.count(F.lit(1)).alias("_n"), *aggs)
    cands = [F.lit(i) for i in lay.static_fails[:1]] + [F.when(F.col(f"_any{i}") == 1, F.lit(i)) for i in lay.value_flags]
    first = F.least(*cands, F.lit(None).cast("int")) if cands else F.lit(None).cast("int")
    return per_file.select(file_col, first.cast("int").alias("fail_step"))


def failure_message(spec: RulesetSpec, step: str) -> Column:
    if not spec.steps:
        return F.lit(None).cast("string")
    whens = " ".join(
        f"WHEN {st.idx} THEN {R.sql_str(f'Unable to apply the rule {st.rule} on column {st.column}')}" for st in spec.steps
    )
    return F.expr(f"CASE {step} {whens} END")


def rule_failures(gl: DataFrame, spec: RulesetSpec) -> DataFrame:
    lay = layer_rules(gl, spec, list(GL_COLUMNS))
    ff = first_failure(lay)
    return ff.select(FILE, F.col("fail_step").isNotNull().alias("failed"), failure_message(spec, "fail_step").alias("message"))


def default_currency(gl: DataFrame, spec: RulesetSpec) -> DataFrame:
    return gl.select(FILE, "line_no", defaulted(gl, spec, P.DEFAULT_CURRENCY_COLUMN).alias("ccy1"))


def remove_duplicates(gl: DataFrame) -> DataFrame:
    """Within each file, one row per distinct 23-cell tuple, at its first line."""
    return gl.groupBy(FILE, *GL_COLUMNS).agg(F.min("line_no").alias("line_no")).select(FILE, "line_no")


def rule_on_column(gl: DataFrame, column: str, fn) -> DataFrame:
    return gl.select(FILE, "line_no", fn(q(column)).alias("value"))


def make_to_decimal(gl: DataFrame, column: str = "ccy2amt") -> DataFrame:
    c = q(column)
    return gl.select(FILE, "line_no", R.decimal_value(c).alias("value"), R.decimal_failed(c).alias("failed"))


def remove_column(gl: DataFrame, column: str = "costcenter") -> DataFrame:
    return gl.drop(column)


def regex_rule(gl: DataFrame, pattern: str, column: str = "account") -> DataFrame:
    return gl.select(FILE, "line_no", R.remove_matches(q(column), pattern).alias("value"))


# ---- reference SQL (DuckDB), used as test oracles --------------------------------------

_GL_CELLS = ", ".join(GL_COLUMNS)

# The ruleset's checks, first row per column name, and the cells in long form.
_SPEC_CTE = """
WITH r AS (SELECT min(ruleset_id) AS id FROM rulesets WHERE ruleset_name = 'GLBALS standard'),
c AS (SELECT column_name,
             arg_min(lower(column_type), (ordinal, rule_schema_id)) AS column_type,
             arg_min(column_length, (ordinal, rule_schema_id)) AS column_length,
             arg_min(required, (ordinal, rule_schema_id)) AS required
      FROM ruleset_columns WHERE ruleset_id = (SELECT id FROM r) GROUP BY column_name),
d AS (SELECT coalesce(max(column_length), 0) > 0 AS on_ FROM c WHERE column_name = 'ccy1'),
u AS (SELECT file_name, line_no, column_name, value
      FROM gl_balances UNPIVOT INCLUDE NULLS (value FOR column_name IN ({cells}))),
v AS (SELECT u.*, CASE WHEN u.column_name = 'ccy1' AND (SELECT on_ FROM d) THEN coalesce(u.value, 'USD') ELSE u.value END AS dvalue
      FROM u)
""".format(cells=_GL_CELLS)

CHECK_REQUIRED_SQL = _SPEC_CTE + """
SELECT v.file_name, v.column_name,
       count(*) FILTER (WHERE v.value IS NULL OR length(v.value) = 0) AS violations,
       count(*) FILTER (WHERE v.value IS NULL OR length(v.value) = 0) > 0 AS fails
FROM v JOIN c USING (column_name) WHERE c.required = 1 GROUP BY v.file_name, v.column_name
"""

CHECK_LENGTH_SQL = _SPEC_CTE + """
SELECT v.file_name, v.column_name, CAST(c.column_length AS INTEGER) AS column_length,
       count(*) FILTER (WHERE length(regexp_replace(v.dvalue, '^{ws}+|{ws}+$', '', 'g')) > c.column_length) AS violations,
       count(*) FILTER (WHERE length(regexp_replace(v.dvalue, '^{ws}+|{ws}+$', '', 'g')) > c.column_length) > 0 AS fails
FROM v JOIN c USING (column_name) WHERE c.column_length > 0 GROUP BY v.file_name, v.column_name, c.column_length
""".format(ws=P.SQL_WS)

CHECK_CURRENCY_SQL = _SPEC_CTE + """
SELECT v.file_name, v.column_name,
       count(*) FILTER (WHERE v.dvalue IS NOT NULL AND NOT regexp_full_match(translate(v.dvalue, '-,', ''), '{f}')) AS violations,
       count(*) FILTER (WHERE v.dvalue IS NOT NULL AND NOT regexp_full_match(translate(v.dvalue, '-,', ''), '{f}')) > 0 AS fails
FROM v JOIN c USING (column_name) WHERE c.column_type = 'currency' GROUP BY v.file_name, v.column_name
""".format(f=P.SQL_FLOAT)

_NUMERIC_BAD = (
    "CASE WHEN v.dvalue IS NULL THEN c.required = 1 "
    "ELSE NOT (regexp_full_match(v.dvalue, '{i}') AND TRY_CAST(trim(v.dvalue, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') AS BIGINT) IS NOT NULL) END"
).format(i=P.SQL_INT)

CHECK_NUMERIC_SQL = _SPEC_CTE + f"""
SELECT v.file_name, v.column_name,
       count(*) FILTER (WHERE {_NUMERIC_BAD}) AS violations,
       count(*) FILTER (WHERE {_NUMERIC_BAD}) > 0 AS fails
FROM v JOIN c USING (column_name) WHERE c.column_type = 'numeric' GROUP BY v.file_name, v.column_name
"""

CHECK_UNIQUE_SQL = """
WITH k AS (SELECT file_name, count(*) AS n FROM gl_balances GROUP BY file_name, companycode, account, ledger)
SELECT file_name, sum(n) AS rows, count(*) AS distinct_keys, sum(n) > count(*) AS fails FROM k GROUP BY file_name
"""

DEFAULT_CURRENCY_SQL = _SPEC_CTE + """
SELECT file_name, line_no, CASE WHEN (SELECT on_ FROM d) THEN coalesce(ccy1, 'USD') ELSE ccy1 END AS ccy1 FROM gl_balances
"""

REMOVE_DUPLICATES_SQL = f"SELECT file_name, min(line_no) AS line_no FROM gl_balances GROUP BY file_name, {_GL_CELLS}"

ADD_LEADING_ZEROS_SQL = """
SELECT file_name, line_no, CASE WHEN length(account) >= 10 THEN account ELSE lpad(account, 10, '0') END AS value FROM gl_balances
"""

CHANGE_FOUR_DIGIT_CURRENCY_TO_THREE_SQL = """
SELECT file_name, line_no,
       CASE WHEN length(ccy1) > 3 THEN substr(ccy1, 1, 2) || substr(ccy1, 4, 1)
            WHEN length(ccy1) < 3 THEN ccy1 || 'Z' ELSE ccy1 END AS value
FROM gl_balances
"""

EMPTY_TO_ZERO_SQL = "SELECT file_name, line_no, coalesce(ccy1amt, '0.00') AS value FROM gl_balances"

REPLACE_VALUES_SQL = "SELECT file_name, line_no, replace(ccy1amt, '-', '') AS value FROM gl_balances"

REMOVE_LEADING_ZERO_SQL = "SELECT file_name, line_no, regexp_replace(period, '^0+', '') AS value FROM gl_balances"

CHANGE_TO_LOWERCASE_SQL = "SELECT file_name, line_no, lower(profitcenter) AS value FROM gl_balances"

CHANGE_TO_UPPERCASE_SQL = "SELECT file_name, line_no, upper(ledger) AS value FROM gl_balances"

REMOVE_LEADING_SPACE_SQL = f"SELECT file_name, line_no, regexp_replace(accountdescription, '^{P.SQL_WS}+', '') AS value FROM gl_balances"

REMOVE_TRAILING_SPACE_SQL = f"SELECT file_name, line_no, regexp_replace(account, '{P.SQL_WS}+$', '') AS value FROM gl_balances"

REMOVE_WHITESPACE_BETWEEN_SQL = f"""
SELECT file_name, line_no, trim(regexp_replace(accountdescription, '{P.SQL_WS}+', ' ', 'g')) AS value FROM gl_balances
"""

REMOVE_SPECIAL_CHARACTERS_SQL = f"""
SELECT file_name, line_no, regexp_replace(accountdescription, '[^\\pL\\p{{Nd}}_{P.SQL_WS[1:-1]}]+', ' ', 'g') AS value FROM gl_balances
"""

MAKE_TO_DECIMAL_SQL = f"""
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(ccy2amt, '{P.SQL_FLOAT}')
            THEN TRY_CAST(trim(ccy2amt, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') AS DOUBLE) END AS value,
       ccy2amt IS NOT NULL AND NOT regexp_full_match(ccy2amt, '{P.SQL_FLOAT}') AS failed
FROM gl_balances
"""

REMOVE_COLUMN_SQL = "SELECT * EXCLUDE (costcenter) FROM gl_balances"

REGEX_RULE_SQL = """
SELECT file_name, line_no, regexp_replace(account, (SELECT min_by(regexp, rule_id) FROM transform_rules
       WHERE rule_name = 'digits_only' AND regexp IS NOT NULL), '', 'g') AS value FROM gl_balances
"""
