"""Runs from a JSON configuration, which is checked before any data is read."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules as R
from ..operators import ledger as L
from ..operators.catalog import COLUMN_TYPES, RulesetSpec, literal_spec
from ..sources.tables import GL_COLUMNS

DEFAULT_CONFIG = json.dumps({
    "remove_duplicates": True,
    "validation_rules": [
        {"column": "fiscalyear", "type": "numeric", "length": 4, "required": True},
        {"column": "period", "type": "numeric", "length": 2},
    ],
    "transform_rules": [
        {"column": "account", "rules": ["remove_leading_space", "remove_trailing_space", "add_leading_zeros"]},
        {"column": "accountdescription", "rules": ["remove_special_characters", "remove_whitespace_between"]},
        {"column": "ccy1amt", "rules": ["empty_to_zero"]},
    ],
})

_SECTIONS = {"unique_column": list, "remove_duplicates": bool, "validation_rules": list, "transform_rules": list}
_CHECK = {"column": str, "type": str, "length": int, "required": bool}
_RULES = {"column": str, "rules": list}


def _typed(entry, fields: dict[str, type], what: str) -> dict:
    """``entry`` if it is an object with no other fields than these, each of its type."""
    if not isinstance(entry, dict):
        raise ValueError(f"{what} must be an object, not {entry!r}")
    for name, value in entry.items():
        if name not in fields:
            raise ValueError(f"{what} has an unknown field {name!r}")
        if not isinstance(value, fields[name]) or (fields[name] is int and isinstance(value, bool)):
            raise ValueError(f"{name} in {what} must be of type {fields[name].__name__}, not {value!r}")
    return entry


def read_config(text: str, columns=GL_COLUMNS) -> tuple[RulesetSpec, bool]:
    """The checks and rules of a configuration, and whether it removes duplicate rows.

    A ValueError names the first section, type, rule or column that isn't known.
    """
    config = _typed(json.loads(text), _SECTIONS, "the configuration")

    def known(value, values, what: str):
        if value not in values:
            raise ValueError(f"unknown {what} {value!r}")
        return value

    key = [known(name, columns, "column") for name in config.get("unique_column", [])]
    checks = []
    for entry in config.get("validation_rules", []):
        entry = _typed(entry, _CHECK, "a validation rule")
        kind = known(entry.get("type", "string").lower(), COLUMN_TYPES, "type")
        checks.append((known(entry.get("column"), columns, "column"), kind, entry.get("length", 0), entry.get("required", False)))
    steps = []
    for entry in config.get("transform_rules", []):
        entry = _typed(entry, _RULES, "a transform rule")
        column = known(entry.get("column"), columns, "column")
        steps += [(column, known(rule, R.KNOWN_RULES, "rule")) for rule in entry.get("rules", [])]
    return literal_spec(key, checks, steps), config.get("remove_duplicates", False)


def run_with_config(gl: DataFrame, config: str = DEFAULT_CONFIG) -> DataFrame:
    """Cleansed rows of the files that pass every check and rule of a JSON configuration.

    The unique check sees all rows.  Duplicates are found among the rows as they came, and the first of each
    stays.  Columns without rules are unchanged, removed columns are left out.
    """
    spec, remove_duplicates = read_config(config)
    passed = L.file_verdicts(gl, spec).where(F.size("errors") == 0).select(L.FILE)
    lay = L.layer_rules(gl, spec, list(GL_COLUMNS))
    accepted = passed.join(L.first_failure(lay).where("fail_step IS NULL").select(L.FILE), L.FILE)
    if remove_duplicates:
        lay = L.layer_rules(gl.groupBy(L.FILE, *GL_COLUMNS).agg(F.min("line_no").alias("line_no")), spec, list(GL_COLUMNS))
    keep = [name for name in GL_COLUMNS if lay.kinds.get(name) != R.REMOVED] + lay.added
    return lay.df.join(accepted, L.FILE, "left_semi").select(L.FILE, "line_no", *keep)
