"""Decoding JSON payload requests into records.

A payload's ``filedata`` is a JSON object of column name to either a list of
values (record i is element i) or an object of index text to value (record i
is the entry keyed by the integer text i).  The records are the indexes that any
column holds, so a gap in the indexes makes no record.  Strings are kept as they
are, JSON numbers become their shortest decimal text without an exponent and JSON
null is null.  Of a repeated column name the last one counts.  Parsing goes
through Spark's variant type, so the work stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OBJECT = "map<string,variant>"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id: retried rows are identical copies, so a plain distinct
    removes them.  Rows are placed by request id, which later joins and counts need too."""
    return requests.repartition("request_id").distinct()


def _value_text(v: str) -> str:
    """SQL for the text of the variant ``v``.  A number with an exponent, d.ddE-n, is written out."""
    digits, power = "rtrim('0', replace(ltrim('-', split_part(t, 'E', 1)), '.', ''))", "CAST(split_part(t, 'E', 2) AS INT)"
    written = (
        f"transform(array(named_struct('d', {digits}, 'e', {power})), n -> if(t LIKE '-%', '-', '') || CASE "
        "WHEN n.e < 0 THEN '0.' || repeat('0', -n.e - 1) || n.d WHEN length(n.d) <= n.e + 1 THEN rpad(n.d, n.e + 1, '0') "
        "ELSE left(n.d, n.e + 1) || '.' || substr(n.d, n.e + 2) END)[0]"
    )
    # The text is made once; only what ends like a double is looked at more closely.
    double = f"(contains(t, 'E') OR endswith(t, '.0')) AND t RLIKE '[0-9](E-?[0-9]+|[.]0)$' AND schema_of_variant({v}) = 'DOUBLE'"
    plain = f"CASE WHEN contains(t, 'E') THEN {written} ELSE regexp_replace(t, '[.]0$', '') END"
    return f"transform(array(CAST({v} AS STRING)), t -> CASE WHEN {double} THEN {plain} ELSE t END)[0]"


def with_payload_shape(requests: DataFrame) -> DataFrame:
    """Add ``_cols`` (column names), ``_at`` (record indexes), ``_colvals`` (each column's
    values as text, one entry per record), ``n_records`` and ``valid``; the parsed
    payload is converted once per request."""
    r = requests.withColumn("_m", F.map_entries(F.from_json("filedata", OBJECT)))
    r = r.withColumn("_m", F.expr("filter(_m, (e, i) -> NOT exists(slice(_m, i + 2, size(_m)), f -> f.key = e.key))"))
    indexed = (
        "filter(map_entries(try_variant_get(e.value, '$', 'map<string,variant>')), "
        "f -> f.key RLIKE '^(0|[1-9][0-9]*)$' AND try_cast(f.key AS INT) IS NOT NULL)"
    )
    r = r.withColumn("_e", F.expr(
        "transform(_m, e -> named_struct('k', e.key, "
        f"'l', transform(try_variant_get(e.value, '$', 'array<variant>'), x -> {_value_text('x')}), "
        f"'o', transform({indexed}, f -> named_struct('i', try_cast(f.key AS INT), 'v', {_value_text('f.value')}))))"
    ))
    list_lens = F.expr("transform(filter(_e, c -> c.l IS NOT NULL), c -> size(c.l))")
    shaped = F.expr("forall(_e, c -> c.l IS NOT NULL OR c.o IS NOT NULL)")
    equal = F.coalesce(F.array_min(list_lens) == F.array_max(list_lens), F.lit(True))
    r = r.withColumn("valid", F.col("_m").isNotNull() & F.coalesce(shaped, F.lit(False)) & equal)
    r = r.withColumn("_at", F.expr(
        "CASE WHEN valid THEN sort_array(array_distinct(flatten(array_distinct(transform(_e, c -> CASE WHEN size(c.l) > 0 THEN sequence(0, size(c.l) - 1) "
        "WHEN c.o IS NOT NULL THEN transform(c.o, f -> f.i) ELSE CAST(array() AS array<int>) END))))) END"
    ))
    r = r.withColumn("n_records", F.expr("CASE WHEN valid THEN size(_at) ELSE 0 END"))
    # An object's entries and nulls for the records that it lacks, sorted by index.
    lacking = "transform(array_except(_at, transform(c.o, f -> f.i)), i -> named_struct('i', i, 'v', CAST(NULL AS STRING)))"
    r = r.withColumn("_colvals", F.expr(
        "CASE WHEN n_records > 0 THEN transform(_e, c -> CASE WHEN c.l IS NOT NULL THEN transform(_at, i -> get(c.l, i)) "
        f"ELSE transform(sort_array(concat(c.o, {lacking})), f -> f.v) END) END"
    ))
    return r.withColumn("_cols", F.expr("transform(_e, c -> c.k)")).drop("_m", "_e")


def payload_records(shaped: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per decoded record: ``record_no`` (its index), ``header`` = column names, ``fields`` = their texts.

    Records are built as an array per request and exploded, so each output
    row carries only its own fields, not the whole payload.  Invalid payloads have
    no indexes and so no records; a filter on ``valid`` would decode every payload a second time.
    """
    keep = keep if keep is not None else ["request_id"]
    recs = "inline(transform(_at, (i, p) -> named_struct('record_no', i, 'fields', transform(_colvals, a -> get(a, p)))))"
    return shaped.select(*keep, F.col("_cols").alias("header"), F.expr(recs))


def scan_json_columns(requests: DataFrame) -> DataFrame:
    recs = payload_records(with_payload_shape(distinct_requests(requests)), ["request_id"])
    return recs.select(
        "request_id",
        F.col("record_no").cast("int").alias("record_no"),
        F.inline(F.arrays_zip(F.col("header").alias("column_name"), F.col("fields").alias("value"))),
    )
