"""Catalog lookups: rulesets, their column checks and their rule lists.

A ruleset lists, per destination column, a declared type, a length limit, a
required flag and a comma list of rule ids.  When a ruleset lists a column
twice, the first row (lowest ordinal) supplies the checks while every row
supplies rules.  All of these tables are catalog-sized, so the specs built here
are small; ``load_spec`` brings one ruleset's spec to the driver to build a
fixed plan for it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import patterns as P
from ..functions.rules import KNOWN_RULES


def first_per_key(ruleset_columns: DataFrame) -> DataFrame:
    """One row per (ruleset_id, column_name): the lowest ordinal, then lowest id."""
    best = F.min(
        F.struct(
            "ordinal", "rule_schema_id", "column_type", "column_length", "required"
        )
    ).alias("b")
    return (
        ruleset_columns.groupBy("ruleset_id", "column_name")
        .agg(best)
        .select(
            "ruleset_id",
            "column_name",
            F.col("b.rule_schema_id").alias("rule_schema_id"),
            F.col("b.column_type").alias("column_type"),
            F.col("b.column_length").alias("column_length"),
            F.col("b.required").alias("required"),
            F.col("b.ordinal").alias("ordinal"),
        )
    )


def rule_tokens(rules: F.Column) -> F.Column:
    """The comma list split into trimmed, non-empty tokens, in order."""
    return F.filter(F.transform(F.split(F.coalesce(rules, F.lit("")), ","), lambda t: F.trim(t)), lambda t: t != "")


def expand_rule_lists(ruleset_columns: DataFrame, transform_rules: DataFrame) -> DataFrame:
    """One row per rule token of each ruleset column, with the rule's name."""
    tokens = ruleset_columns.select(
        "rule_schema_id", F.posexplode(rule_tokens(F.col("rules"))).alias("pos", "token")
    )
    names = transform_rules.select("rule_id", "rule_name")
    return (
        tokens.withColumn("rule_id", F.col("token").try_cast("bigint"))
        .join(names, "rule_id", "left")
        .select(
            "rule_schema_id",
            (F.col("pos") + 1).cast("int").alias("position"),
            "rule_id",
            "rule_name",
            F.col("rule_name").isNotNull().alias("known"),
        )
    )


COLUMN_TYPES = ("string", "numeric", "currency", "date")


def feed_config_errors(
    feeds: DataFrame, clients: DataFrame, column_maps: DataFrame, rulesets: DataFrame, ruleset_columns: DataFrame, transform_rules: DataFrame
) -> DataFrame:
    """Every distinct error in the configuration of every feed: settings_id, problem, column_name, value.

    Finds feeds without client, ruleset or mapping, columns that a ruleset checks but
    the feed does not deliver, column types that no check knows and rules that runs cannot apply.
    """
    f = feeds.select("settings_id", "client_id", "ruleset_id")

    def errors(found: DataFrame, problem: str, column: str = "''", value: str = "''") -> DataFrame:
        return found.selectExpr("settings_id", f"'{problem}' AS problem", f"coalesce({column}, '') AS column_name", f"coalesce({value}, '') AS value")

    keys = rulesets.select("ruleset_id", F.explode(rule_tokens(F.col("uniq_flds"))).alias("column_name"))
    wanted = ruleset_columns.select("ruleset_id", "column_name").where("column_name IS NOT NULL").union(keys)
    mapped = column_maps.selectExpr("settings_id", "dest_column AS column_name")
    types = first_per_key(ruleset_columns).where(~F.coalesce(F.lower("column_type").isin(*COLUMN_TYPES), F.lit(False)))
    tokens = ruleset_columns.select("ruleset_id", "column_name", F.explode(rule_tokens(F.col("rules"))).alias("token"))
    applied = transform_rules.where(F.col("rule_name").isin(*KNOWN_RULES)).select("rule_id")
    unknown = tokens.withColumn("rule_id", F.col("token").try_cast("bigint")).join(applied, "rule_id", "left_anti")
    found = [
        errors(f.join(clients, "client_id", "left_anti"), "missing client"),
        errors(f.join(rulesets, "ruleset_id", "left_anti"), "missing ruleset"),
        errors(f.join(column_maps, "settings_id", "left_anti"), "no mapping"),
        errors(f.join(column_maps, "settings_id", "left_semi").join(wanted, "ruleset_id").join(mapped, ["settings_id", "column_name"], "left_anti"), "unmapped column", "column_name"),
        errors(f.join(types, "ruleset_id"), "unknown type", "column_name", "column_type"),
        errors(f.join(unknown, "ruleset_id"), "unknown rule", "column_name", "token"),
    ]
    return reduce(DataFrame.union, found).distinct()


def rule_steps(ruleset_columns: DataFrame, transform_rules: DataFrame) -> DataFrame:
    """Every rule step of every ruleset in application order.

    Rows go by ordinal (then row id), rules by list position; ``idx`` numbers
    the steps of a ruleset from 1.  ``rule`` is the rule's name, or the token
    itself when the id names no rule.
    """
    tokens = ruleset_columns.select(
        "ruleset_id",
        "rule_schema_id",
        "column_name",
        "ordinal",
        F.posexplode(rule_tokens(F.col("rules"))).alias("pos", "token"),
    )
    names = transform_rules.select("rule_id", "rule_name")
    order = Window.partitionBy("ruleset_id").orderBy("ordinal", "rule_schema_id", "pos")
    return (
        tokens.withColumn("rule_id", F.col("token").try_cast("bigint"))
        .join(names, "rule_id", "left")
        .select(
            "ruleset_id",
            "column_name",
            F.row_number().over(order).cast("int").alias("idx"),
            F.coalesce("rule_name", "token").alias("rule"),
        )
    )


def unique_key_names(uniq_flds: F.Column) -> F.Column:
    """The key columns of a ruleset: its comma list, trimmed, empties dropped."""
    return rule_tokens(uniq_flds)


def ruleset_id_by_name(rulesets: DataFrame, name: str) -> int:
    """The id of the (first) ruleset with this name."""
    row = rulesets.filter(F.col("ruleset_name") == name).agg(F.min("ruleset_id")).first()
    if row is None or row[0] is None:
        raise KeyError(f"no ruleset named {name!r}")
    return int(row[0])


@dataclass(frozen=True)
class ColumnCheck:
    name: str
    column_type: str
    length: int
    required: bool
    ordinal: int


@dataclass(frozen=True)
class RuleStep:
    idx: int
    column: str
    rule: str


@dataclass(frozen=True)
class RulesetSpec:
    """One ruleset's checks and rules, ready to build a fixed plan."""

    ruleset_id: int
    key: tuple[str, ...]
    checks: tuple[ColumnCheck, ...]
    steps: tuple[RuleStep, ...]

    def check(self, name: str) -> ColumnCheck | None:
        for c in self.checks:
            if c.name == name:
                return c
        return None

    @property
    def defaults_currency(self) -> bool:
        c = self.check(P.DEFAULT_CURRENCY_COLUMN)
        return c is not None and c.length > 0


def load_spec(rulesets: DataFrame, ruleset_columns: DataFrame, transform_rules: DataFrame, name: str) -> RulesetSpec:
    """Collect the spec of the ruleset named ``name`` (catalog-sized): two small jobs."""
    head = (
        rulesets.filter(F.col("ruleset_name") == name)
        .orderBy("ruleset_id")
        .select("ruleset_id", unique_key_names(F.col("uniq_flds")).alias("k"))
        .first()
    )
    if head is None:
        raise KeyError(f"no ruleset named {name!r}")
    rid = int(head["ruleset_id"])
    cols = ruleset_columns.filter(F.col("ruleset_id") == rid)
    checks = first_per_key(cols).select(
        F.lit("check").alias("part"), "column_name", "column_type", "column_length", "required", "ordinal",
        "rule_schema_id", F.lit(None).cast("int").alias("idx"), F.lit(None).cast("string").alias("rule"),
    )
    steps = rule_steps(cols, transform_rules).select(
        F.lit("step").alias("part"), "column_name", F.lit(None).cast("string").alias("column_type"),
        F.lit(None).cast("int").alias("column_length"), F.lit(None).cast("int").alias("required"),
        F.lit(None).cast("int").alias("ordinal"), F.lit(None).cast("bigint").alias("rule_schema_id"), "idx", "rule",
    )
    rows = checks.unionByName(steps).collect()
    check_rows = sorted((r for r in rows if r.part == "check"), key=lambda r: (r.ordinal, r.rule_schema_id))
    step_rows = sorted((r for r in rows if r.part == "step"), key=lambda r: r.idx)
    return RulesetSpec(
        rid,
        tuple(head["k"] or ()),
        tuple(ColumnCheck(r.column_name, (r.column_type or "").lower(), int(r.column_length or 0), int(r.required or 0) == 1,
                          int(r.ordinal)) for r in check_rows),
        tuple(RuleStep(int(r.idx), r.column_name, r.rule) for r in step_rows),
    )


def literal_spec(key, checks, steps) -> RulesetSpec:
    """A spec from literal values: key names, (name, type, length, required) checks and (column, rule) steps."""
    cs = tuple(ColumnCheck(n, t.lower(), int(length), bool(req), i) for i, (n, t, length, req) in enumerate(checks, 1))
    ss = tuple(RuleStep(i, c, r) for i, (c, r) in enumerate(steps, 1))
    return RulesetSpec(0, tuple(key), cs, ss)


# ---- reference SQL (DuckDB), used as test oracles --------------------------------------

FIRST_PER_KEY_SQL = """
SELECT ruleset_id, column_name,
       arg_min(rule_schema_id, (ordinal, rule_schema_id)) AS rule_schema_id,
       arg_min(column_type, (ordinal, rule_schema_id)) AS column_type,
       arg_min(column_length, (ordinal, rule_schema_id)) AS column_length,
       arg_min(required, (ordinal, rule_schema_id)) AS required
FROM ruleset_columns GROUP BY ruleset_id, column_name
"""

EXPAND_RULE_LISTS_SQL = """
WITH t AS (
  SELECT rule_schema_id, list_filter(list_transform(string_split(coalesce(rules, ''), ','), lambda x: trim(x)), lambda x: x <> '') AS toks
  FROM ruleset_columns),
u AS (SELECT rule_schema_id, unnest(toks) AS tok, unnest(generate_series(1, len(toks))) AS position FROM t WHERE len(toks) > 0)
SELECT u.rule_schema_id, CAST(u.position AS INTEGER) AS position, TRY_CAST(u.tok AS BIGINT) AS rule_id, r.rule_name,
       r.rule_name IS NOT NULL AS known
FROM u LEFT JOIN transform_rules r ON r.rule_id = TRY_CAST(u.tok AS BIGINT)
"""

FEED_CONFIG_ERRORS_SQL = """
WITH wanted AS (
  SELECT ruleset_id, column_name FROM ruleset_columns
  UNION SELECT ruleset_id, trim(unnest(string_split(uniq_flds, ','))) FROM rulesets),
firsts AS (SELECT ruleset_id, column_name, arg_min(column_type, (ordinal, rule_schema_id)) AS t FROM ruleset_columns GROUP BY ALL),
tokens AS (SELECT ruleset_id, column_name, trim(unnest(string_split(rules, ','))) AS token FROM ruleset_columns)
SELECT settings_id, 'missing client' AS problem, '' AS column_name, '' AS value FROM feeds WHERE client_id NOT IN (SELECT client_id FROM erp_clients)
UNION SELECT settings_id, 'missing ruleset', '', '' FROM feeds WHERE ruleset_id NOT IN (SELECT ruleset_id FROM rulesets)
UNION SELECT settings_id, 'no mapping', '', '' FROM feeds WHERE settings_id NOT IN (SELECT settings_id FROM column_maps)
UNION SELECT settings_id, 'unmapped column', column_name, '' FROM feeds f JOIN wanted USING (ruleset_id)
  WHERE column_name <> '' AND settings_id IN (SELECT settings_id FROM column_maps)
  AND NOT EXISTS (FROM column_maps m WHERE m.settings_id = f.settings_id AND m.dest_column = column_name)
UNION SELECT settings_id, 'unknown type', column_name, t FROM feeds JOIN firsts USING (ruleset_id)
  WHERE lower(t) NOT IN ('string', 'numeric', 'currency', 'date')
UNION SELECT settings_id, 'unknown rule', column_name, token FROM feeds JOIN tokens USING (ruleset_id)
  LEFT JOIN transform_rules ON rule_id = try_cast(token AS BIGINT)
  WHERE token <> '' AND coalesce(rule_name, '') NOT IN (
    'remove_leading_space', 'remove_trailing_space', 'change_upper_case', 'remove_leading_zero', 'remove_column', 'empty_to_zero',
    'make_to_decimal', 'add_leading_zeros', 'remove_whitespace_between', 'replace_values', 'change_date_format', 'change_to_uppercase',
    'change_to_lowercase', 'change_four_digit_currency_to_three', 'split_column_date', 'remove_special_characters')
"""
