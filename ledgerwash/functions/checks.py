"""Column checks of the validation stage, as violation predicates.

Each predicate is true for a value that breaks the check, false for one that
passes, and is meant to be counted per file with ``count_if``.  Parameters may
be Python values or columns, so the same predicate serves a fixed ruleset and
a ruleset given as data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import patterns as P
from .rules import parse_mdy, parse_mdy_sql, sql_str


def _col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def required_violation(c: Column) -> Column:
    """Null or zero-length text; white space alone passes."""
    return c.isNull() | (F.length(c) == 0)


def stripped_length(c: Column) -> Column:
    return F.length(F.regexp_replace(c, P.STRIP, ""))


def length_violation(c: Column, limit) -> Column:
    """Longer than ``limit`` characters once outer white space is removed; null passes."""
    return F.coalesce(stripped_length(c) > _col(limit), F.lit(False))


def currency_violation(c: Column) -> Column:
    """Not a number once every '-' and ',' is removed; null passes."""
    cleaned = F.translate(c, "-,", "")
    return c.isNotNull() & ~F.coalesce(cleaned.rlike(P.FLOAT), F.lit(False))


def numeric_violation(c: Column, required) -> Column:
    """Not a signed 64-bit integer; null fails only when required."""
    ok = c.rlike(P.INT) & c.try_cast("bigint").isNotNull()
    return F.when(c.isNull(), _col(required).cast("boolean")).otherwise(~F.coalesce(ok, F.lit(False)))


def date_violation(c: Column) -> Column:
    """Not a real month/day/year date; null passes."""
    return c.isNotNull() & parse_mdy(c).isNull()


def type_violation(c: Column, column_type, required) -> Column:
    """The check for a declared type, chosen by name (case ignored); string never fails."""
    t = F.lower(_col(column_type))
    return (
        F.when(t == "currency", currency_violation(c))
        .when(t == "numeric", numeric_violation(c, required))
        .when(t == "date", date_violation(c))
        .otherwise(F.lit(False))
    )


def type_message(column: Column, column_type: Column) -> Column:
    """The report message of a failed type check, or null for types that never fail."""
    t = F.lower(column_type)
    return (
        F.when(t == "currency", F.concat(F.lit("Invalid type for "), column, F.lit(" expected float.")))
        .when(t == "numeric", F.concat(F.lit("Invalid type for "), column, F.lit(" expected integer.")))
        .when(t == "date", F.concat(F.lit("Invalid format for "), column, F.lit(" expected MM/DD/YYYY.")))
    )


# ---- the same checks as Spark SQL text ----------------------------------------------------

def required_sql(x: str) -> str:
    return f"({x} IS NULL OR length({x}) = 0)"


def length_sql(x: str, limit: str) -> str:
    # Only text that is too long with its white space is worth stripping.
    return f"coalesce(length({x}) > {limit} AND length(regexp_replace({x}, {sql_str(P.STRIP)}, '')) > {limit}, false)"


def currency_sql(x: str) -> str:
    # A number stays one without its '-', so only other text is worth cleaning.
    return f"({x} IS NOT NULL AND NOT {x} RLIKE {sql_str(P.FLOAT)} AND NOT translate({x}, '-,', '') RLIKE {sql_str(P.FLOAT)})"


def numeric_sql(x: str, required: str) -> str:
    ok = f"({x} RLIKE {sql_str(P.INT)} AND try_cast({x} AS BIGINT) IS NOT NULL)"
    return f"(CASE WHEN {x} IS NULL THEN CAST({required} AS BOOLEAN) ELSE NOT coalesce({ok}, false) END)"


def date_sql(x: str) -> str:
    return f"({x} IS NOT NULL AND {parse_mdy_sql(x)} IS NULL)"


def type_sql(x: str, column_type: str, required: str) -> str:
    t = f"lower({column_type})"
    return (
        f"(CASE {t} WHEN 'currency' THEN {currency_sql(x)} WHEN 'numeric' THEN {numeric_sql(x, required)} "
        f"WHEN 'date' THEN {date_sql(x)} ELSE false END)"
    )
