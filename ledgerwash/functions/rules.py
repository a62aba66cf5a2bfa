"""The cleansing rules, as Spark column expressions.

Each rule maps one text column to its cleansed form and keeps null as null,
except ``empty_to_zero`` which fills it.  ``make_to_decimal`` turns text into a
double and reports the values it cannot read.  Rules are found by name, so a
ruleset's comma list of rule ids resolves to these functions.

``apply_chain`` runs a whole list of rules given as data (an array of names)
on one value, with ``aggregate``; that lets one plan serve every feed's
ruleset without building a plan per ruleset.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import patterns as P

TextRule = Callable[[Column], Column]


def remove_leading_space(c: Column) -> Column:
    return F.regexp_replace(c, P.LEADING_SPACE, "")


def remove_trailing_space(c: Column) -> Column:
    return F.regexp_replace(c, P.TRAILING_SPACE, "")


def change_upper_case(c: Column) -> Column:
    return F.upper(c)


def remove_leading_zero(c: Column) -> Column:
    return F.regexp_replace(c, "^0+", "")


def empty_to_zero(c: Column) -> Column:
    return F.coalesce(c, F.lit("0.00"))


def add_leading_zeros(c: Column) -> Column:
    # lpad alone would truncate values longer than ten characters.
    return F.when(F.length(c) >= 10, c).otherwise(F.lpad(c, 10, "0"))


def remove_whitespace_between(c: Column) -> Column:
    return F.trim(F.regexp_replace(c, P.ANY_SPACE_RUN, " "))


def replace_values(c: Column) -> Column:
    return F.regexp_replace(c, "-", "")


def parse_mdy(c: Column) -> Column:
    """Month/day/year text to a date; anything else, or an impossible date, is null."""
    return F.when(c.rlike(P.MDY), F.try_to_date(c, P.MDY_FORMAT))


def change_date_format(c: Column) -> Column:
    """The date as text in ISO form, as it is written out."""
    return F.date_format(parse_mdy(c), "yyyy-MM-dd")


def change_to_uppercase(c: Column) -> Column:
    return F.upper(c)


def change_to_lowercase(c: Column) -> Column:
    return F.lower(c)


def change_four_digit_currency_to_three(c: Column) -> Column:
    n = F.length(c)
    return (
        F.when(n > 3, F.concat(F.substring(c, 1, 2), F.substring(c, 4, 1)))
        .when(n < 3, F.concat(c, F.lit("Z")))
        .otherwise(c)
    )


def remove_special_characters(c: Column) -> Column:
    return F.regexp_replace(c, P.SPECIAL_RUN, " ")


def split_date_parts(c: Column) -> tuple[Column, Column, Column]:
    """Month, day and year tokens of a slash-separated date, untrimmed."""
    parts = F.split(c, "/")
    return F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)


def decimal_value(c: Column) -> Column:
    """The double read from text matching FLOAT; null otherwise."""
    return F.when(c.rlike(P.FLOAT), c.try_cast("double"))


def decimal_failed(c: Column) -> Column:
    """True for non-null text that ``make_to_decimal`` cannot read."""
    return c.isNotNull() & ~F.coalesce(c.rlike(P.FLOAT), F.lit(False))


def remove_matches(c: Column, pattern: str | Column) -> Column:
    """A user rule: delete every match of its regular expression."""
    return F.regexp_replace(c, pattern, "")


# Rules that change text into text, by name.
TEXT_RULES: dict[str, TextRule] = {
    "remove_leading_space": remove_leading_space,
    "remove_trailing_space": remove_trailing_space,
    "change_upper_case": change_upper_case,
    "remove_leading_zero": remove_leading_zero,
    "add_leading_zeros": add_leading_zeros,
    "remove_whitespace_between": remove_whitespace_between,
    "replace_values": replace_values,
    "change_to_uppercase": change_to_uppercase,
    "change_to_lowercase": change_to_lowercase,
    "change_four_digit_currency_to_three": change_four_digit_currency_to_three,
    "remove_special_characters": remove_special_characters,
}

# Every known rule name.
KNOWN_RULES = frozenset(
    [*TEXT_RULES, "remove_column", "empty_to_zero", "make_to_decimal", "change_date_format", "split_column_date"]
)

# Rules that still work on a column already made double, converting it to text.
DOUBLE_TO_TEXT_RULES = frozenset(["add_leading_zeros", "remove_whitespace_between"])

# Rules that need text and fail on a column already made double.
NEEDS_TEXT = frozenset(
    (set(TEXT_RULES) | {"split_column_date"}) - DOUBLE_TO_TEXT_RULES
)

# Value kinds tracked through a rule list.
TEXT, DOUBLE, REMOVED = 0, 1, 2


def next_kind(kind: int, rule: str) -> tuple[int, bool]:
    """The column kind after ``rule`` and whether the rule fails outright.

    A rule fails whatever the values are when its column was removed, when
    it is unknown, or when it needs text but the column is already double.
    """
    if kind == REMOVED or rule not in KNOWN_RULES:
        return kind, True
    if rule == "remove_column":
        return REMOVED, False
    if rule == "make_to_decimal":
        return DOUBLE, False
    if kind == DOUBLE:
        if rule in NEEDS_TEXT:
            return kind, True
        if rule in DOUBLE_TO_TEXT_RULES:
            return TEXT, False
    return kind, False


def double_as_text(d: Column) -> Column:
    """A double as the text a text rule would see."""
    return d.cast("string")


# ---- the same rules as Spark SQL text ----------------------------------------------------
# Composite expressions (a whole rule list, all checks of a record) are built as
# SQL text and parsed once, which is far cheaper than assembling them call by call.

def sql_str(s: str) -> str:
    """A Spark SQL string literal for ``s``."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """A column reference by exact name."""
    return "`" + name.replace("`", "``") + "`"


def sql_in(names) -> str:
    return ", ".join(sql_str(n) for n in sorted(names))


TEXT_RULE_SQL = {
    "remove_leading_space": lambda x: f"regexp_replace({x}, {sql_str(P.LEADING_SPACE)}, '')",
    "remove_trailing_space": lambda x: f"regexp_replace({x}, {sql_str(P.TRAILING_SPACE)}, '')",
    "change_upper_case": lambda x: f"upper({x})",
    "remove_leading_zero": lambda x: f"regexp_replace({x}, '^0+', '')",
    "add_leading_zeros": lambda x: f"CASE WHEN length({x}) >= 10 THEN {x} ELSE lpad({x}, 10, '0') END",
    "remove_whitespace_between": lambda x: f"trim(regexp_replace({x}, {sql_str(P.ANY_SPACE_RUN)}, ' '))",
    "replace_values": lambda x: f"replace({x}, '-', '')",
    "change_to_uppercase": lambda x: f"upper({x})",
    "change_to_lowercase": lambda x: f"lower({x})",
    "change_four_digit_currency_to_three": lambda x: (
        f"CASE WHEN length({x}) > 3 THEN concat(substring({x}, 1, 2), substring({x}, 4, 1)) "
        f"WHEN length({x}) < 3 THEN concat({x}, 'Z') ELSE {x} END"
    ),
    "remove_special_characters": lambda x: f"regexp_replace({x}, {sql_str(P.SPECIAL_RUN)}, ' ')",
}


def parse_mdy_sql(x: str) -> str:
    return f"CASE WHEN {x} RLIKE {sql_str(P.MDY)} THEN try_to_date({x}, {sql_str(P.MDY_FORMAT)}) END"


def change_date_format_sql(x: str) -> str:
    return f"date_format({parse_mdy_sql(x)}, 'yyyy-MM-dd')"


def empty_to_zero_sql(x: str) -> str:
    return f"coalesce({x}, '0.00')"


def decimal_value_sql(x: str) -> str:
    return f"CASE WHEN {x} RLIKE {sql_str(P.FLOAT)} THEN try_cast({x} AS DOUBLE) END"


def decimal_failed_sql(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT coalesce({x} RLIKE {sql_str(P.FLOAT)}, false))"


# Rules that leave every text that reads as a number readable.
NUMBER_KEEPING_RULES = frozenset([
    "remove_leading_space", "remove_trailing_space", "remove_whitespace_between", "replace_values",
    "change_upper_case", "change_to_uppercase", "change_to_lowercase", "empty_to_zero",
])


def surely_read_sql(x: str, steps: str) -> str:
    """SQL: whether no ``make_to_decimal`` in ``steps``, a rule list that ends with its last one, can fail on the text ``x``.

    That holds for null, and for a number that only such rules change before.  It is far cheaper to
    see than to run the list.  Steps that fail whatever the value are not looked at.
    """
    keeps = f"forall({steps}, st -> st.rule IN ({sql_in(NUMBER_KEEPING_RULES)}) OR st.idx = {steps}[size({steps}) - 1].idx)"
    return f"({x} IS NULL OR ({x} RLIKE {sql_str(P.FLOAT)} AND {keeps}))"


STEPS_TYPE = "array<struct<idx:int,rule:string>>"


def chain_sql(x: str, steps: str, parts: bool = False) -> str:
    """SQL folding the rule list ``steps`` (array of struct idx, rule) over text ``x``.

    The state holds the text ``s``, the double ``d``, the kind ``k`` (0 text,
    1 double, 2 removed) and ``fail``, the first step that failed.  A step
    fails whatever the value when its column was removed, its rule is unknown,
    or it needs text and the value is double; ``make_to_decimal`` fails on
    text it cannot read.  Values on which a rule fails become null.  With
    ``parts``, ``split_column_date`` also records the value's slash-separated
    parts in ``p`` (``sp`` tells that a split happened).
    """
    sf = (
        f"(acc.k = {REMOVED} OR NOT (st.rule IN ({sql_in(KNOWN_RULES)})) "
        f"OR (acc.k = {DOUBLE} AND st.rule IN ({sql_in(NEEDS_TEXT)})))"
    )
    t = f"(CASE WHEN acc.k = {DOUBLE} THEN CAST(acc.d AS STRING) ELSE acc.s END)"
    branches = " ".join(f"WHEN {sql_str(n)} THEN {fn(t)}" for n, fn in TEXT_RULE_SQL.items())
    text_case = (
        f"CASE st.rule {branches} WHEN 'empty_to_zero' THEN {empty_to_zero_sql(t)} "
        f"WHEN 'change_date_format' THEN {change_date_format_sql(t)} ELSE {t} END"
    )
    new_s = (
        "CASE WHEN q.sf THEN CAST(NULL AS STRING) WHEN st.rule IN ('remove_column', 'make_to_decimal') THEN CAST(NULL AS STRING) "
        f"WHEN acc.k = {DOUBLE} AND st.rule = 'empty_to_zero' THEN CAST(NULL AS STRING) ELSE {text_case} END"
    )
    new_d = (
        f"CASE WHEN q.sf THEN CAST(NULL AS DOUBLE) WHEN st.rule = 'make_to_decimal' AND acc.k = {DOUBLE} THEN acc.d "
        f"WHEN st.rule = 'make_to_decimal' THEN {decimal_value_sql('acc.s')} "
        f"WHEN acc.k = {DOUBLE} AND st.rule = 'empty_to_zero' THEN coalesce(acc.d, CAST(0 AS DOUBLE)) ELSE CAST(NULL AS DOUBLE) END"
    )
    new_k = (
        f"CASE WHEN q.sf THEN acc.k WHEN st.rule = 'remove_column' THEN {REMOVED} WHEN st.rule = 'make_to_decimal' THEN {DOUBLE} "
        f"WHEN acc.k = {DOUBLE} AND st.rule IN ({sql_in(DOUBLE_TO_TEXT_RULES)}) THEN {TEXT} ELSE acc.k END"
    )
    value_fail = f"(st.rule = 'make_to_decimal' AND acc.k = {TEXT} AND {decimal_failed_sql('acc.s')})"
    new_fail = f"CASE WHEN acc.fail IS NULL AND (q.sf OR {value_fail}) THEN st.idx ELSE acc.fail END"
    fields = f"'s', {new_s}, 'd', {new_d}, 'k', {new_k}, 'fail', {new_fail}"
    init = f"'s', {x}, 'd', CAST(NULL AS DOUBLE), 'k', {TEXT}, 'fail', CAST(NULL AS INT)"
    if parts:
        split_now = f"(NOT q.sf AND st.rule = 'split_column_date' AND acc.k = {TEXT})"
        fields += f", 'p', CASE WHEN {split_now} THEN split(acc.s, '/') ELSE acc.p END, 'sp', (acc.sp OR {split_now})"
        init += ", 'p', CAST(NULL AS ARRAY<STRING>), 'sp', false"
    # The fixed-failure test is computed once per step and shared by every field.
    step = f"transform(array(named_struct('sf', {sf})), q -> named_struct({fields}))[0]"
    return f"aggregate(coalesce({steps}, CAST(array() AS {STEPS_TYPE})), named_struct({init}), (acc, st) -> {step})"


def apply_chain(x: str, steps: str) -> Column:
    """Run the rule list column ``steps`` on the text SQL expression ``x``."""
    return F.expr(chain_sql(x, steps))
