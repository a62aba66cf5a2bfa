"""Reading routed extract files into header-bound records.

A file's lines are split into records at CRLF, CR or LF (bare-CR files hold
several records in one line); empty records are skipped and the first record
is the header.  Fields split on the feed's delimiter; a field wholly enclosed
in double quotes may hold delimiters and doubled quotes.  Cells in the
missing-value set read as null.

Columns bind by name per file: every record carries its file's header names,
so files with reordered or renamed headers never shift values, and files of
every layout run in one plan.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import patterns as P
from .files import distinct_files, distinct_lines, with_route
from .tables import FILE_KEY

#: Lines of one file that a task reads together.
BLOCK_LINES = 65_536

HAS_RECORD = r"line_text RLIKE '[^\\r\\n]'"


def delimiter_char(name: Column) -> Column:
    """The character a feed's delimiter name stands for (tab unless pipe or comma)."""
    expr = F.lit(P.DEFAULT_DELIMITER)
    for k, v in P.DELIMITERS.items():
        expr = F.when(name == k, F.lit(v)).otherwise(expr)
    return expr


def _field_pattern(delim: str) -> str:
    d = re.escape(delim) if delim != "\t" else r"\t"
    return d + r'("(?:[^"]++|"")*+"(?=' + d + r"|\z)|[^" + d + r"]*+)"


QUOTED = r'^"(?:[^"]++|"")*+"\z'


def unquote(f: Column) -> Column:
    inner = F.regexp_replace(f, r'^"|"\z', "")
    return F.when(f.rlike(QUOTED), F.regexp_replace(inner, '""', '"')).otherwise(f)


def raw_fields(text: Column, delim: Column) -> Column:
    """Fields of one record, quotes removed, missing values not yet applied.

    A record without a quote is only cut at its delimiters.
    """
    plain = quoted = F
    for ch in (P.DEFAULT_DELIMITER, *P.DELIMITERS.values()):
        plain = plain.when(delim == ch, F.split(text, re.escape(ch) if ch != "\t" else ch, -1))
        quoted = quoted.when(delim == ch, F.regexp_extract_all(F.concat(F.lit(ch), text), F.lit(_field_pattern(ch)), 1))
    return F.when(F.contains(text, F.lit('"')), F.transform(quoted, unquote)).otherwise(plain)


def as_cell(v: Column) -> Column:
    return F.when(~v.isin(*P.NA_VALUES), v)


def cells(text: Column, delim: Column) -> Column:
    return F.transform(raw_fields(text, delim), as_cell)


def split_records(text: Column) -> Column:
    several = F.contains(text, F.lit("\n")) | F.contains(text, F.lit("\r"))
    cut = F.filter(F.split(text, P.RECORD_BREAK, -1), lambda r: F.length(r) > 0)
    return F.when(several, cut).when(F.length(text) > 0, F.array(text)).when(text.isNotNull(), F.array().cast("array<string>"))


def file_extents(lines: DataFrame) -> DataFrame:
    """Every file with ``h_line``, the line that holds its first record (its header), and ``last_line``."""
    return lines.groupBy(*FILE_KEY).agg(
        F.min(F.when(F.expr(HAS_RECORD), F.col("line_no"))).alias("h_line"), F.max("line_no").alias("last_line")
    )


def with_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the names in the header of each file (see ``file_extents``); files without a record drop out.

    Only lines that stand early enough to be a header are looked at, mostly one for each file.
    """
    latest = file_extents(lines).agg(F.max("h_line")).scalar()
    record = F.regexp_extract("line_text", r"[^\r\n]+", 0)
    first = lines.where(HAS_RECORD).where(F.col("line_no") <= latest).groupBy(*FILE_KEY).agg(F.min_by(record, "line_no").alias("_first"))
    return files.join(first, list(FILE_KEY)).withColumn("header", raw_fields(F.col("_first"), F.col("delim"))).drop("_first")


def data_records(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Records after the header, each with its cells in ``fields`` and the columns of its file's row in ``files``.

    Lines are shuffled once, by file and block of lines, so that a large file is
    read by several tasks; the file's row goes to each of its blocks.
    """
    block = lambda c: f"{c} div {BLOCK_LINES}"
    own = lines.select(*FILE_KEY, "line_no", "line_text", F.expr(block("line_no")).alias("_block")).repartition(*FILE_KEY, "_block").distinct()
    parts = files.withColumn("_block", F.explode(F.expr(f"sequence({block('h_line')}, {block('last_line')})")))
    # The files' rows are the small side of each partition, whatever their number.
    placed = own.join(parts.drop("last_line").hint("shuffle_hash"), [*FILE_KEY, "_block"]).drop("_block")
    records = placed.select(*[c for c in placed.columns if c != "line_text"], F.posexplode(split_records(F.col("line_text"))).alias("sub", "_text"))
    records = records.where("line_no > h_line OR sub > 0").withColumn("fields", cells(F.col("_text"), F.col("delim")))
    return records.drop("h_line", "delim", "_text")


def routed_lines(lines: DataFrame, routes: DataFrame) -> DataFrame:
    """Distinct lines of the files to which exactly one feed applies, with its ``settings_id`` and delimiter character."""
    files = with_route(distinct_files(lines), routes).where("settings_id IS NOT NULL")
    files = files.select(*FILE_KEY, "settings_id", delimiter_char(F.col("column_delimiter")).alias("delim"))
    return distinct_lines(lines).join(files.hint("shuffle_hash"), list(FILE_KEY))


def numbered_records(d: DataFrame) -> DataFrame:
    """Data records with ``record_no`` counting from 1 in file order (header excluded).

    ``d`` holds distinct lines with ``settings_id`` and ``delim``; only lines of
    files with a feed are numbered.
    """
    from ..operators.sequence import exclusive_offsets

    d = d.filter(F.col("settings_id").isNotNull())
    d = d.withColumn("_recs", split_records(F.col("line_text"))).withColumn("_n", F.size("_recs"))
    d = exclusive_offsets(d, list(FILE_KEY), "line_no", "_n", out="_off")
    recs = d.select(*FILE_KEY, "settings_id", "delim", "line_no", "_off", F.posexplode("_recs").alias("sub", "text"))
    recs = recs.withColumn("record_no", (F.col("_off") + F.col("sub")).cast("int"))
    hdr = recs.filter(F.col("record_no") == 0).select(*FILE_KEY, raw_fields(F.col("text"), F.col("delim")).alias("header"))
    data = recs.filter(F.col("record_no") > 0).join(hdr.hint("merge"), list(FILE_KEY), "inner")
    return data.select(*FILE_KEY, "settings_id", "record_no", "header", cells(F.col("text"), F.col("delim")).alias("fields"))


def scan_cells(numbered: DataFrame) -> DataFrame:
    """Long form: one row per data record and header column (first of repeated names)."""
    pairs = numbered.select(
        *FILE_KEY, "record_no", "header", "fields", F.posexplode("header").alias("_p", "column_name")
    )
    first = F.array_position(F.col("header"), F.col("column_name")) == F.col("_p") + 1
    return pairs.filter(first).select(
        *FILE_KEY, "record_no", "column_name", F.get(F.col("fields"), F.col("_p").cast("int")).alias("value")
    )


INT_TEXT = r"^\s*[+-]?\d+\s*\z"


def scan_inferred(lines: DataFrame) -> DataFrame:
    """Tab-separated records with one type inferred per file and column.

    A column whose non-null values all read as 64-bit integers becomes an
    integer column, one whose values all read as numbers becomes a double
    column, anything else stays text, as a type-inferring reader would do.
    Values are rendered from the inferred type, so integer columns lose
    their leading zeros and padding.
    """
    from .sinks import plain_double

    d = distinct_lines(lines).withColumn("settings_id", F.lit(0).cast("bigint")).withColumn("delim", F.lit("\t"))
    cells = scan_cells(numbered_records(d))
    is_int = F.col("value").rlike(INT_TEXT) & F.col("value").try_cast("bigint").isNotNull()
    is_num = F.col("value").rlike(P.FLOAT) & F.col("value").try_cast("double").isNotNull()
    types = cells.groupBy(*FILE_KEY, "column_name").agg(
        F.count_if(F.col("value").isNotNull() & ~is_int).alias("_not_int"),
        F.count_if(F.col("value").isNotNull() & ~is_num).alias("_not_num"),
    ).select(
        *FILE_KEY, "column_name",
        F.when(F.col("_not_int") == 0, F.lit("bigint")).when(F.col("_not_num") == 0, F.lit("double"))
        .otherwise(F.lit("string")).alias("inferred_type"),
    )
    typed = cells.join(types, [*FILE_KEY, "column_name"], "inner")
    value = (
        F.when(F.col("inferred_type") == "bigint", F.col("value").try_cast("bigint").cast("string"))
        .when(F.col("inferred_type") == "double", plain_double(F.col("value").try_cast("double")))
        .otherwise(F.col("value"))
    )
    return typed.select(*FILE_KEY, "record_no", "column_name", "inferred_type", value.alias("value"))
