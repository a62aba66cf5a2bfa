"""Writing clean output and run logs.

Clean output is tab-separated UTF-8 text with a header.  Each accepted file or
request becomes one output directory named after its output name; its lines
are range-partitioned and sorted by position, so part files concatenated in
name order give the file in order and no single task has to hold a large file.
The run log is an append-only Parquet table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEEDS_QUOTES = r'[\t"\r\n]'


def tsv_field(c: Column) -> Column:
    """A text cell as written: null is empty; text with tab, quote, CR or LF is quoted."""
    quoted = F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(c.rlike(NEEDS_QUOTES), quoted).otherwise(c), F.lit(""))


def plain_double(d: Column) -> Column:
    """A double in plain notation with at least one digit after the point.

    Spark prints large and small doubles in scientific form (1.119347993E8);
    the digits and exponent are re-spelled with the point moved instead.
    """
    s = d.cast("string")
    sci = r"^(-?)(\d)\.(\d+)E(-?\d+)\z"
    sign = F.regexp_extract(s, sci, 1)
    digits = F.regexp_replace(F.concat(F.regexp_extract(s, sci, 2), F.regexp_extract(s, sci, 3)), "0+\\z", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    p = F.regexp_extract(s, sci, 4).try_cast("int") + 1
    n = F.length(digits)
    body = (
        F.when(p <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -p), digits))
        .when(p >= n, F.concat(digits, F.repeat(F.lit("0"), p - n), F.lit(".0")))
        .otherwise(F.concat(F.substring(digits, F.lit(1), p), F.lit("."), F.substring(digits, p + 1, n)))
    )
    return F.when(d.isNull(), F.lit(None).cast("string")).when(s.rlike(sci), F.concat(sign, body)).otherwise(s)


def plain_double_sql(d: str) -> str:
    """SQL text of ``plain_double`` for the double expression ``d``."""
    sci = r"'^(-?)(\\d)\\.(\\d+)E(-?\\d+)\\z'"
    digits = (
        f"transform(array(regexp_replace(concat(regexp_extract(s, {sci}, 2), regexp_extract(s, {sci}, 3)), '0+\\\\z', '')), "
        "g -> CASE WHEN g = '' THEN '0' ELSE g END)[0]"
    )
    body = (
        f"transform(array(named_struct('g', {digits}, 'p', try_cast(regexp_extract(s, {sci}, 4) AS INT) + 1)), x -> "
        "CASE WHEN x.p <= 0 THEN concat('0.', repeat('0', -x.p), x.g) "
        "WHEN x.p >= length(x.g) THEN concat(x.g, repeat('0', x.p - length(x.g)), '.0') "
        "ELSE concat(substring(x.g, 1, x.p), '.', substring(x.g, x.p + 1, length(x.g))) END)[0]"
    )
    return (
        f"transform(array(CAST({d} AS STRING)), s -> CASE WHEN s IS NULL THEN CAST(NULL AS STRING) "
        f"WHEN s RLIKE {sci} THEN concat(regexp_extract(s, {sci}, 1), {body}) ELSE s END)[0]"
    )


def write_text_outputs(lines: DataFrame, out_dir: str, name_cols=("output_name",), order_cols=("line_no",), mode: str = "errorifexists") -> None:
    """Write ``text`` rows as one directory per output (``name_cols``), in ``order_cols`` order.

    Outputs are dealt out by a hash of their name first: short ones, which cost more to
    open than to write, often have similar names and would else all fall to one task.
    """
    parts = max(1, lines.sparkSession.sparkContext.defaultParallelism)
    names, order = list(name_cols), list(order_cols)
    (
        lines.repartitionByRange(parts, F.xxhash64(*names), *names, *order)
        .sortWithinPartitions(*names, *order)
        .select(*names, "text")
        .write.mode(mode)
        .partitionBy(*names)
        .text(out_dir)
    )


def append_run_log(rows: DataFrame, log_path: str) -> None:
    """Append run-log rows; existing rows are never rewritten."""
    rows.write.mode("append").parquet(log_path)
