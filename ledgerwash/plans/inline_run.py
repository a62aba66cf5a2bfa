"""Inline runs: check and cleanse general-ledger rows against one literal
configuration, with no catalog lookup, and render accepted files as TSV."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import ledger as L
from ..operators.catalog import RulesetSpec, literal_spec
from ..operators.sequence import exclusive_offsets
from ..sources.sinks import plain_double, tsv_field
from ..sources.tables import GL_COLUMNS

# The literal configuration: unique key, (column, type, length, required) checks, (column, rule) steps.
INLINE_KEY = ("companycode", "account", "ledger")
INLINE_CHECKS = (
    ("companycode", "string", 4, True),
    ("account", "string", 0, True),
    ("ccy1", "string", 3, False),
    ("ccy1amt", "currency", 0, False),
    ("fiscalyear", "numeric", 0, False),
)
INLINE_STEPS = (
    ("account", "remove_leading_space"),
    ("account", "remove_trailing_space"),
    ("ccy1", "remove_leading_space"),
    ("ccy1", "remove_trailing_space"),
    ("ccy1", "change_four_digit_currency_to_three"),
    ("ccy1amt", "replace_values"),
    ("ccy1amt", "make_to_decimal"),
    ("accountdescription", "remove_special_characters"),
    ("accountdescription", "remove_whitespace_between"),
)
INLINE_OUTPUT = ["companycode", "account", "ledger", "accountdescription", "fiscalyear", "ccy1", "ccy1amt"]


def inline_spec() -> RulesetSpec:
    return literal_spec(INLINE_KEY, INLINE_CHECKS, INLINE_STEPS)


def run_inline(gl: DataFrame, spec: RulesetSpec | None = None) -> DataFrame:
    """Cleansed rows of the files that pass every check and every rule."""
    spec = spec or inline_spec()
    verdict = L.file_verdicts(gl, spec).filter(F.size("errors") == 0).select(L.FILE)
    lay = L.layer_rules(L.with_default_currency(gl, spec), spec, list(GL_COLUMNS))
    clean_files = L.first_failure(lay).filter(F.col("fail_step").isNull()).select(L.FILE)
    ok = verdict.join(clean_files, L.FILE, "inner")
    return lay.df.join(ok, L.FILE, "left_semi").select(L.FILE, "line_no", *INLINE_OUTPUT)


def write_tsv(rows: DataFrame) -> DataFrame:
    """Output text lines per file: the header, then rows in line order."""
    text = F.concat_ws(
        "\t", *[tsv_field(plain_double(F.col(c)) if c == "ccy1amt" else F.col(c)) for c in INLINE_OUTPUT]
    )
    numbered = exclusive_offsets(rows.withColumn("_one", F.lit(1)), [L.FILE], "line_no", "_one", out="_before")
    body = numbered.select(
        F.col(L.FILE).alias("output_name"), (F.col("_before") + 2).cast("int").alias("line_no"), text.alias("text")
    )
    head = rows.select(L.FILE).distinct().select(
        F.col(L.FILE).alias("output_name"), F.lit(1).alias("line_no"), F.lit("\t".join(INLINE_OUTPUT)).alias("text")
    )
    return head.unionByName(body)
