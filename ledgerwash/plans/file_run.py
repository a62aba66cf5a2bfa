"""File runs: discover, route, parse, map, validate, cleanse, write and log.

Pass one computes one verdict per file: a partial aggregate of per-record
facts (key tuples for the unique check, ids of broken checks, the first rule
step that failed), then a per-file fold.  Pass two re-reads only the accepted
files and writes their clean output.  Files of every feed and header layout
run in the same plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import patterns as P
from ..functions import rules as R
from ..functions.times import utc_stamp
from ..operators.mapping import ABSENT, bind_records, feed_specs, json_text, materialize_spec, with_spec
from ..sources import delimited as D
from ..sources.files import feed_routes, with_route
from ..sources.sinks import append_run_log, plain_double_sql, tsv_field, write_text_outputs
from ..sources.tables import FILE_KEY

RUN_COLUMNS = [*FILE_KEY, "settings_id", "status", "message", "rows_in", "rows_out"]


def routed_files(lines: DataFrame, routes: DataFrame) -> DataFrame:
    """Every file with its extent and, when one feed with a mapping applies (``configured``), its feed and delimiter."""
    files = with_route(D.file_extents(lines), routes)
    return files.select(
        *FILE_KEY, "h_line", "last_line", F.col("mapped").alias("configured"),
        F.when(F.col("mapped"), F.col("settings_id")).alias("settings_id"),
        D.delimiter_char(F.when(F.col("mapped"), F.col("column_delimiter"))).alias("delim"),
    )


def error_entries(checks: Column, failing: Column, unique_fails: Column) -> Column:
    dup = F.array(F.struct(F.lit(P.DUPLICATE_KEY).alias("key"), F.lit(P.DUPLICATE_MESSAGE).alias("message")))
    rest = F.transform(
        F.filter(checks, lambda c: F.array_contains(failing, c["ci"]) | (c["kind"] == ABSENT)),
        lambda c: F.struct(c["key"].alias("key"), c["msg"].alias("message")),
    )
    return F.concat(F.when(unique_fails, dup).otherwise(F.array().cast("array<struct<key:string,message:string>>")), rest)


def errors_json(errors: Column) -> Column:
    """The error list as a JSON array of one-entry objects, in report order."""
    one = F.transform(errors, lambda e: F.concat(F.lit("{"), json_text(e["key"]), F.lit(": "), json_text(e["message"]), F.lit("}")))
    return F.concat(F.lit("["), F.array_join(one, ", "), F.lit("]"))


def unit_facts(bound: DataFrame, unit: list[str]) -> DataFrame:
    """Per unit (file or request): rows, distinct keys, failing check ids and first failing rule step.

    One partial aggregate over (unit, fact) rows, then a fold per unit; the
    unique check needs the key tuples, every other fact is tiny.
    """
    empty = F.array().cast("array<int>")
    facts = F.concat(
        F.array(F.struct(F.lit(0).alias("tag"), F.col("key").alias("key"), F.col("dyn_fail").alias("fail"), F.lit(None).cast("int").alias("ci"))),
        F.transform(F.coalesce("viol", empty), lambda ci: F.struct(
            F.lit(1).alias("tag"), F.lit(None).cast("array<string>").alias("key"), F.lit(None).cast("int").alias("fail"), ci.alias("ci"))),
    )
    ex = bound.select(*unit, F.explode(facts).alias("f")).select(*unit, "f.*")
    g = ex.groupBy(*unit, "tag", "key", "ci").agg(F.count(F.lit(1)).alias("n"), F.min("fail").alias("fail"))
    return g.groupBy(*unit).agg(
        F.sum(F.when(F.col("tag") == 0, F.col("n"))).cast("bigint").alias("rows"),
        F.count_if(F.col("tag") == 0).alias("distinct_keys"),
        F.collect_set(F.when(F.col("tag") == 1, F.col("ci"))).alias("failing"),
        F.min("fail").alias("dyn_fail"),
    )


def decide(v: DataFrame) -> DataFrame:
    """Status and message from a unit's facts and its feed spec."""
    rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    uniq = F.col("key_pos").isNotNull() & (rows > F.coalesce("distinct_keys", F.lit(0)))
    errs = error_entries(F.coalesce("checks", F.array().cast("array<struct<ci:int,pos:int,kind:string,n:int,req:boolean,key:string,msg:string>>")),
                         F.coalesce("failing", F.array().cast("array<int>")), uniq)
    v = v.withColumn("errors", errs).withColumn("fail_step", F.least("static_fail", "dyn_fail"))
    status = (
        F.when(~F.col("configured"), F.lit(401))
        .when(F.size("errors") > 0, F.lit(400))
        .when(F.col("fail_step").isNotNull(), F.lit(400))
        .otherwise(F.lit(200))
    )
    message = (
        F.when(~F.col("configured"), F.lit(P.NO_CONFIG_MESSAGE))
        .when(F.size("errors") > 0, errors_json(F.col("errors")))
        .when(F.col("fail_step").isNotNull(), F.col("step_messages")[F.col("fail_step")])
        .otherwise(F.lit(P.SUCCESS_MESSAGE))
    )
    v = v.withColumn("status", status.cast("int")).withColumn("message", message)
    v = v.withColumn("stage", F.when(F.col("status") == 400, F.when(F.size("errors") > 0, F.lit("validation")).otherwise(F.lit("rules"))))
    v = v.withColumn("rows_in", rows).withColumn("rows_out", F.when(F.col("status") == 200, rows).otherwise(F.lit(0)).cast("bigint"))
    return v.withColumn("settings_id", F.when(F.col("configured"), F.col("settings_id")))


def file_verdicts(lines: DataFrame, feeds: DataFrame, clients: DataFrame, spec: DataFrame) -> DataFrame:
    """One verdict per file, with the stage that rejected it."""
    files = routed_files(lines, feed_routes(feeds, clients, spec))
    units = with_spec(D.with_headers(files, lines), spec)
    facts = unit_facts(bind_records(D.data_records(lines, units)), list(FILE_KEY))
    v = files.drop("h_line", "last_line", "delim").join(facts, list(FILE_KEY), "left").join(
        spec.select("settings_id", "checks", "key_pos", "static_fail", "step_messages"), "settings_id", "left"
    )
    return decide(v)


def run_files(lines: DataFrame, feeds: DataFrame, clients: DataFrame, column_maps: DataFrame, rulesets: DataFrame,
              ruleset_columns: DataFrame, transform_rules: DataFrame) -> DataFrame:
    spec = materialize_spec(feed_specs(feeds, column_maps, rulesets, ruleset_columns, transform_rules))
    return file_verdicts(lines, feeds, clients, spec).select(*RUN_COLUMNS)


SPLIT_NAMES = ("month", "day", "year")


def _split_sql(outs: str) -> str:
    """Parts of the last date split in a record's rule results, or null."""
    return f"try_element_at(filter(transform({outs}, o -> CASE WHEN o.sp THEN o.p END), x -> x IS NOT NULL), -1)"


def _static_split_sql(chains: str) -> str:
    """Whether a feed's rule lists split a date (value-independent).  Only lists with the rule for it are followed."""
    splits = "exists(ch, s -> s.rule = 'split_column_date')"
    return f"exists(filter({chains}, ch -> {splits}), ch -> {R.chain_sql('CAST(NULL AS STRING)', 'ch', parts=True)}.sp)"


def output_cells(outs: str = "outs", layout: str = "layout", chains: str = "chains") -> Column:
    """Cleansed values as output text; removed columns are dropped.  A date split
    fills existing month, day and year columns, or appends them."""
    parts = _split_sql(outs)
    names = ", ".join(f"'{n}'" for n in SPLIT_NAMES)
    cells = (
        f"transform(filter(zip_with({layout}, {outs}, (l, o) -> named_struct('l', l, 'o', o)), z -> z.o.k != {R.REMOVED}), "
        f"z -> CASE WHEN array_position(array({names}), z.l.dest) > 0 AND {_static_split_sql(chains)} "
        f"THEN get({parts}, CAST(array_position(array({names}), z.l.dest) - 1 AS INT)) "
        f"ELSE (CASE WHEN z.o.k = {R.DOUBLE} THEN {plain_double_sql('z.o.d')} ELSE z.o.s END) END)"
    )
    extra = (
        f"CASE WHEN {_static_split_sql(chains)} THEN transform(filter(array({names}), n -> NOT array_contains("
        f"transform({layout}, l -> l.dest), n)), n -> get({parts}, CAST(array_position(array({names}), n) - 1 AS INT))) "
        f"ELSE CAST(array() AS ARRAY<STRING>) END"
    )
    return F.transform(F.expr(f"concat({cells}, {extra})"), tsv_field)


def output_header(layout: str, chains: str) -> Column:
    kinds = F.expr(f"zip_with({layout}, {chains}, (l, ch) -> named_struct('dest', l.dest, 'k', {R.chain_sql('CAST(NULL AS STRING)', 'ch')}.k))")
    names = ", ".join(f"'{n}'" for n in SPLIT_NAMES)
    base = F.transform(F.filter(kinds, lambda x: x["k"] != R.REMOVED), lambda x: x["dest"])
    extra = F.expr(
        f"CASE WHEN {_static_split_sql(chains)} THEN filter(array({names}), n -> NOT array_contains(transform({layout}, l -> l.dest), n)) "
        f"ELSE CAST(array() AS ARRAY<STRING>) END"
    )
    return F.transform(F.concat(base, extra), tsv_field)


def accepted_records(lines: DataFrame, accepted: DataFrame, feeds: DataFrame, spec: DataFrame) -> DataFrame:
    """The records of accepted files (their key and settings_id) in their layout, with cleansed values."""
    d = feeds.select("settings_id", D.delimiter_char(F.col("column_delimiter")).alias("delim"))
    files = D.file_extents(lines).join(accepted, list(FILE_KEY)).join(d, "settings_id")
    return bind_records(D.data_records(lines, with_spec(D.with_headers(files, lines), spec)), outputs=True)


def file_outputs(lines: DataFrame, verdicts: DataFrame, feeds: DataFrame, spec: DataFrame) -> DataFrame:
    """Output lines (folder, arrived_at, output_name, pos, text) of accepted files; output name = input file name.

    Files of one name in two folders, or uploaded twice, are outputs of their own.
    """
    ok = verdicts.filter(F.col("status") == 200).select(*FILE_KEY, "settings_id")
    bound = accepted_records(lines, ok, feeds, spec)
    body = bound.select(
        "folder", "arrived_at", F.col("file_name").alias("output_name"),
        (F.col("line_no") + 1).cast("bigint").alias("pos"), F.col("sub").cast("bigint").alias("sub"),
        F.array_join(output_cells(), "\t").alias("text"),
    )
    head = ok.join(spec, "settings_id", "inner").select(
        "folder", "arrived_at", F.col("file_name").alias("output_name"), F.lit(0).cast("bigint").alias("pos"), F.lit(0).cast("bigint").alias("sub"),
        F.array_join(output_header("layout", "chains"), "\t").alias("text"),
    )
    return head.unionByName(body)


def run_log_rows(verdicts: DataFrame, feeds: DataFrame, run_ts: dt.datetime, exec_type: str, user_id: int,
                 exec_method: str = "File", name_col: str = "file_name") -> DataFrame:
    """Run-log rows for units that were processed (status 200 or 400)."""
    f = feeds.select("settings_id", F.col("client_id").alias("_feed_client"), "dest_file_id", "tool_id")
    # A request names its client; a file's client is its feed's.
    client = F.coalesce(*[F.col(c) for c in ("client_id", "_feed_client") if c in (*verdicts.columns, "_feed_client")])
    keys = [c for c in (*FILE_KEY, "request_id") if c in verdicts.columns]
    ts_col = [run_ts.alias("_ts")] if isinstance(run_ts, Column) else []
    v = verdicts.filter(F.col("status").isin(200, 400)).select(*keys, "settings_id", "status", "message", F.col(name_col).alias("_name"), *ts_col,
                                                          *[c for c in ("client_id",) if c in verdicts.columns])
    if ts_col:
        run_ts = F.col("_ts")
    v = v.join(f, "settings_id", "left")
    name_col = "_name"
    return v.select(
        *keys,
        utc_stamp(run_ts).alias("p_timestamp"),
        F.lit(exec_method).alias("exec_method"),
        F.lit(exec_type).alias("exec_type"),
        client.alias("client_id"), "dest_file_id", "tool_id", "settings_id",
        F.col(name_col).alias("rec_file_name"),
        F.lit("").alias("rec_file_checksum"),
        F.col(name_col).alias("trans_file_name"),
        F.lit("").alias("trans_file_checksum"),
        "status",
        F.col("message").alias("response"),
        F.lit(user_id).cast("bigint").alias("user_id"),
    )


def failure_notices(verdicts: DataFrame, feeds: DataFrame, clients: DataFrame) -> DataFrame:
    """Rejected files with the client to notify: Warning for validation, Failed for rules."""
    f = feeds.select("settings_id", "client_id")
    c = clients.select("client_id", "client_name", "client_email")
    v = verdicts.filter(F.col("status") == 400).join(f, "settings_id", "inner").join(c, "client_id", "inner")
    level = F.when(F.col("stage") == "validation", F.lit("Warning")).otherwise(F.lit("Failed"))
    return v.select(*FILE_KEY, "client_name", "client_email", level.alias("level"), "message")


def numbered_outputs(out: DataFrame) -> DataFrame:
    """Output lines with line numbers from 1 per output, header first."""
    from ..operators.sequence import exclusive_offsets

    keys = [c for c in ("folder", "arrived_at", "request_id", "output_name") if c in out.columns]
    order = ["pos", "sub"] if "sub" in out.columns else ["pos"]
    n = exclusive_offsets(out.withColumn("_one", F.lit(1)), keys, order, "_one", out="_before")
    return n.select(*keys, (F.col("_before") + 1).cast("int").alias("line_no"), "text")


def write_file_outputs(out: DataFrame, out_dir: str, mode: str = "errorifexists") -> None:
    """Write one directory of text for each accepted file."""
    write_text_outputs(out, out_dir, name_cols=("folder", "arrived_at", "output_name"), order_cols=("pos", "sub"), mode=mode)


def execute(lines: DataFrame, feeds: DataFrame, clients: DataFrame, spec: DataFrame, out_dir: str, log_path: str,
            verdict_path: str, run_ts: dt.datetime, exec_type: str, user_id: int) -> DataFrame:
    """Run files with their side effects: store verdicts, write accepted outputs, append the run log.

    Verdicts are written first and read back, so the second pass (outputs)
    and the log use the stored verdicts instead of recomputing them, and a
    lost executor cannot change a verdict between the two passes.
    """
    file_verdicts(lines, feeds, clients, spec).write.mode("errorifexists").parquet(verdict_path)
    v = lines.sparkSession.read.parquet(verdict_path)
    write_file_outputs(file_outputs(lines, v, feeds, spec), out_dir)
    append_run_log(run_log_rows(v, feeds, run_ts, exec_type, user_id), log_path)
    return v.select(*RUN_COLUMNS)
