"""Payload runs: resolve codes, pick the most specific feed, decode, check, cleanse, name and log.

Requests are rows of a table, so one plan handles every request: joins
with the catalog resolve codes and feeds, the payload is decoded
into records with the same (header, fields) shape as file records, and the
file-run machinery does the rest, keyed by request id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import checks as V
from ..functions import patterns as P
from ..functions import rules as R
from ..functions.times import utc_stamp
from ..operators.catalog import first_per_key, ruleset_id_by_name
from ..operators.mapping import RECORD_SPEC, bind_records, feed_specs, materialize_spec, with_spec
from ..sources.payloads import distinct_requests, payload_records, scan_json_columns, with_payload_shape
from .file_run import decide, unit_facts

RUN_COLUMNS = ["request_id", "settings_id", "status", "message", "output_name", "rows_in"]


def with_codes(requests: DataFrame, types: DataFrame) -> DataFrame:
    """Each request id with what names its feed and the ids of its destination type code (null if unknown)."""
    codes = types.groupBy(F.col("dest_short").alias("type")).agg(F.min(F.struct("dest_file_id", "tool_id")).alias("_code"))
    r = requests.select("request_id", "client_id", "erp_id", "type", "sid", "cid").distinct().join(codes, "type", "left")
    return r.select("*", "_code.*").drop("_code")


def with_feed(coded: DataFrame, feeds: DataFrame) -> DataFrame:
    """Add the most specific prefix that a feed in the request's scope has, and that feed if it is the only one."""
    scope = ["client_id", "erp_id", "dest_file_id", "matched_prefix"]
    known = feeds.withColumn("matched_prefix", F.col("file_name_start")).groupBy(*scope).agg(
        F.count("*").alias("_feeds"), F.min("settings_id").alias("settings_id")
    )
    names = F.expr("array(type || '_' || sid || '_' || cid, type || '_' || sid, type)")
    tries = coded.select("request_id", "client_id", F.coalesce("erp_id", F.lit(1)).alias("erp_id"), "dest_file_id", F.posexplode(names).alias("_at", "matched_prefix"))
    found = F.struct("_at", "matched_prefix", F.when(F.col("_feeds") == 1, F.col("settings_id")).alias("settings_id"))
    best = tries.join(known, scope).groupBy("request_id").agg(F.min(found).alias("_best"))
    return coded.join(best, "request_id", "left").select("*", "_best.matched_prefix", "_best.settings_id").drop("_best")


def resolve_codes(requests: DataFrame, types: DataFrame) -> DataFrame:
    error = F.when(F.col("dest_file_id").isNull(), F.lit(P.INVALID_TYPE_MESSAGE)).alias("error")
    return with_codes(requests, types).select("request_id", "dest_file_id", "tool_id", error)


def resolve_feed_fallback(requests: DataFrame, types: DataFrame, feeds: DataFrame) -> DataFrame:
    return with_feed(with_codes(requests, types), feeds).select("request_id", "matched_prefix", "settings_id")


def output_name(requests: DataFrame, run_ts: dt.datetime | Column) -> DataFrame:
    return requests.select("request_id", payload_output_name(run_ts).alias("output_name")).distinct()


def payload_output_name(run_ts) -> Column:
    return F.concat(
        F.coalesce("type", F.lit("")), F.lit("_"), F.coalesce("sid", F.lit("")), F.lit("_"),
        F.coalesce("cid", F.lit("")), F.lit("_"), utc_stamp(run_ts), F.lit(".txt"),
    )


def request_verdicts(requests: DataFrame, types: DataFrame, feeds: DataFrame, spec: DataFrame, run_ts) -> DataFrame:
    """One verdict per request id, plus what logging and output need."""
    found = with_feed(with_codes(requests, types), feeds).select("request_id", "dest_file_id", "tool_id", F.col("settings_id").alias("_fb"))
    base = with_payload_shape(distinct_requests(requests)).join(found, "request_id", "left").withColumn("_type_id", F.col("dest_file_id"))
    base = base.join(spec.select(F.col("settings_id").alias("_fb"), F.lit(True).alias("_has_spec")), "_fb", "left")
    base = base.withColumn("configured", F.col("_type_id").isNotNull() & F.col("_fb").isNotNull() & F.coalesce("_has_spec", F.lit(False)))
    base = base.withColumn("settings_id", F.col("_fb"))

    ok = with_spec(base.filter("configured").withColumn("header", F.col("_cols")), spec)
    facts = unit_facts(bind_records(payload_records(ok, ["request_id", "src_idx", *RECORD_SPEC])), ["request_id"])
    v = base.drop("_colvals", "_at", "filedata").join(facts, "request_id", "left").join(
        spec.select("settings_id", "checks", "key_pos", "static_fail", "step_messages"), "settings_id", "left"
    )
    v = decide(v.withColumn("configured", F.col("configured") & F.col("valid")))
    no_feed = F.col("_fb").isNull() | ~F.coalesce("_has_spec", F.lit(False))
    status = (
        F.when(F.col("_type_id").isNull(), F.lit(400))
        .when(no_feed, F.lit(401))
        .when(~F.col("valid"), F.lit(400))
        .otherwise(F.col("status"))
    )
    message = (
        F.when(F.col("_type_id").isNull(), F.lit(P.INVALID_TYPE_MESSAGE))
        .when(no_feed, F.lit(P.NO_CONFIG_MESSAGE))
        .when(~F.col("valid"), F.lit(P.INVALID_PAYLOAD_MESSAGE))
        .otherwise(F.col("message"))
    )
    v = v.withColumn("status", status.cast("int")).withColumn("message", message)
    v = v.withColumn("settings_id", F.when(F.col("_type_id").isNotNull() & F.col("_has_spec").isNotNull(), F.col("_fb")))
    v = v.withColumn("log_name", payload_output_name(run_ts))
    v = v.withColumn("output_name", F.when(F.col("status") == 200, F.col("log_name")))
    return v.withColumn("rows_in", F.col("n_records").cast("bigint"))


def run_payloads(requests: DataFrame, types: DataFrame, feeds: DataFrame, column_maps: DataFrame, rulesets: DataFrame,
                 ruleset_columns: DataFrame, transform_rules: DataFrame, run_ts) -> DataFrame:
    spec = materialize_spec(feed_specs(feeds, column_maps, rulesets, ruleset_columns, transform_rules))
    return request_verdicts(requests, types, feeds, spec, run_ts).select(*RUN_COLUMNS)


def date_cells(requests: DataFrame, column: str = "date") -> DataFrame:
    return scan_json_columns(requests).filter(F.col("column_name") == column)


def change_date_format(requests: DataFrame) -> DataFrame:
    return date_cells(requests).select("request_id", "record_no", R.parse_mdy(F.col("value")).alias("value"))


def split_column_date(requests: DataFrame) -> DataFrame:
    c = date_cells(requests)
    m, d, y = R.split_date_parts(F.col("value"))
    return c.select("request_id", "record_no", F.col("value").alias("date"), m.alias("month"), d.alias("day"), y.alias("year"))


def check_date(requests: DataFrame, rulesets: DataFrame, ruleset_columns: DataFrame, ruleset: str) -> DataFrame:
    """Per request and date-typed column of the ruleset present in it: invalid date count."""
    rid = ruleset_id_by_name(rulesets, ruleset)
    dates = first_per_key(ruleset_columns.filter(F.col("ruleset_id") == rid)).filter(F.lower("column_type") == "date").select("column_name")
    cells = scan_json_columns(requests).join(dates, "column_name", "inner")
    per = cells.groupBy("request_id", "column_name").agg(F.count_if(V.date_violation(F.col("value"))).alias("violations"))
    # Payloads with the column but no records still list it.
    shaped = with_payload_shape(distinct_requests(requests))
    present = shaped.select("request_id", F.explode(F.when(F.col("valid"), F.col("_cols"))).alias("column_name")).join(dates, "column_name", "inner")
    out = present.join(per, ["request_id", "column_name"], "left")
    return out.select("request_id", "column_name", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")).withColumn(
        "fails", F.col("violations") > 0
    )


def accepted_records(requests: DataFrame, accepted: DataFrame, spec: DataFrame) -> DataFrame:
    """The records of accepted requests (request_id, settings_id and others) in their layout, with cleansed values."""
    shaped = with_payload_shape(distinct_requests(requests).join(accepted, "request_id", "inner"))
    shaped = with_spec(shaped.withColumn("header", F.col("_cols")), spec)
    return bind_records(payload_records(shaped, [*accepted.columns, "src_idx", *RECORD_SPEC]), outputs=True)


def payload_outputs(requests: DataFrame, verdicts: DataFrame, spec: DataFrame) -> DataFrame:
    """Output lines (output_name, pos, text) of accepted requests: header, then records in order."""
    from .file_run import output_cells, output_header

    ok = verdicts.filter(F.col("status") == 200).select("request_id", "settings_id", "output_name")
    bound = accepted_records(requests, ok, spec)
    body = bound.select(
        "request_id", "output_name", (F.col("record_no") + 1).cast("bigint").alias("pos"),
        F.array_join(output_cells(), "\t").alias("text"),
    )
    head = ok.join(spec, "settings_id", "inner").select(
        "request_id", "output_name", F.lit(0).cast("bigint").alias("pos"),
        F.array_join(output_header("layout", "chains"), "\t").alias("text"),
    )
    return head.unionByName(body)


def execute(requests: DataFrame, types: DataFrame, feeds: DataFrame, spec: DataFrame, out_dir: str, log_path: str,
            verdict_path: str, run_ts) -> DataFrame:
    """Run payloads with their side effects: store verdicts, write accepted outputs, log every processed request."""
    from ..sources.sinks import append_run_log, write_text_outputs
    from .run_log import request_log_rows

    keep = [*RUN_COLUMNS, "log_name", "stage", "client_id", "user_id", "dest_file_id", "tool_id"]
    request_verdicts(requests, types, feeds, spec, run_ts).select(*keep).write.mode("errorifexists").parquet(verdict_path)
    v = requests.sparkSession.read.parquet(verdict_path)
    write_text_outputs(payload_outputs(requests, v, spec), out_dir, name_cols=("request_id", "output_name"), order_cols=("pos",))
    append_run_log(request_log_rows(v, run_ts), log_path)
    return v.select(*RUN_COLUMNS)
