"""Ready-to-run jobs: each takes a session and the dataset folder and returns a DataFrame.

These wire the tables of one dataset folder into the operators with the
default parameters a daily run uses.  Parameters are keyword arguments so a
caller can pick another ruleset, date, term or run time.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import rules as R
from .operators import catalog as C
from .operators import ledger as L
from .operators import mapping as M
from .operators import reconcile as X
from .operators import reports as RP
from .plans import backtest as BT
from .plans import configured_run as CR
from .plans import feed_suggestions as FS
from .plans import file_run as FR
from .plans import inline_run as IR
from .plans import payload_run as PR
from .plans import rate_table as RT
from .plans import rejected_cells as RC
from .plans import run_log as RL
from .plans import schedule_run as SR
from .session import run_folder, shared_dir
from .sources import delimited as D
from .sources import files as SF
from .sources import payloads as SP
from .sources.tables import FILE_KEY, Tables
from .streaming import deliveries as SD
from .streaming import ingest as ST

GL_RULESET = "GLBALS standard"
FX_RULESET = "FXRATE standard"
AS_OF = dt.date(2020, 6, 30)
RUN_TS = dt.datetime(2020, 7, 1, 6, 0, 0)
PROJECT = "ledger-etl"


def _spec(t: Tables, name: str) -> C.RulesetSpec:
    return C.load_spec(t.rulesets, t.ruleset_columns, t.transform_rules, name)


# ---- general-ledger checks and rules -------------------------------------------------

def check_unique(spark: SparkSession, root: str, ruleset: str = GL_RULESET) -> DataFrame:
    t = Tables(spark, root)
    return L.check_unique(t.gl_balances, _spec(t, ruleset))


def check_required(spark: SparkSession, root: str, ruleset: str = GL_RULESET) -> DataFrame:
    t = Tables(spark, root)
    return L.check_required(t.gl_balances, _spec(t, ruleset))


def check_length(spark: SparkSession, root: str, ruleset: str = GL_RULESET) -> DataFrame:
    t = Tables(spark, root)
    return L.check_length(t.gl_balances, _spec(t, ruleset))


def check_currency(spark: SparkSession, root: str, ruleset: str = GL_RULESET) -> DataFrame:
    t = Tables(spark, root)
    return L.check_currency(t.gl_balances, _spec(t, ruleset))


def check_numeric(spark: SparkSession, root: str, ruleset: str = GL_RULESET) -> DataFrame:
    t = Tables(spark, root)
    return L.check_numeric(t.gl_balances, _spec(t, ruleset))


def default_currency(spark: SparkSession, root: str, ruleset: str = GL_RULESET) -> DataFrame:
    t = Tables(spark, root)
    return L.default_currency(t.gl_balances, _spec(t, ruleset))


def validation_report(spark: SparkSession, root: str, ruleset: str = GL_RULESET) -> DataFrame:
    t = Tables(spark, root)
    return L.validation_report(t.gl_balances, _spec(t, ruleset))


def gate_files(spark: SparkSession, root: str, ruleset: str = GL_RULESET) -> DataFrame:
    t = Tables(spark, root)
    return L.gate_files(t.gl_balances, _spec(t, ruleset))


def apply_rules(spark: SparkSession, root: str, ruleset: str = GL_RULESET) -> DataFrame:
    t = Tables(spark, root)
    return L.apply_rules(t.gl_balances, _spec(t, ruleset))


def rule_failures(spark: SparkSession, root: str, ruleset: str = GL_RULESET) -> DataFrame:
    t = Tables(spark, root)
    return L.rule_failures(t.gl_balances, _spec(t, ruleset))


def rejection_summary(spark: SparkSession, root: str, ruleset: str = GL_RULESET) -> DataFrame:
    t = Tables(spark, root)
    v = L.file_verdicts(t.gl_balances, _spec(t, ruleset))
    e = v.select("rows", F.explode("errors").alias("e"))
    return e.groupBy(F.col("e.key").alias("key")).agg(
        F.first("e.message").alias("message"),
        F.count(F.lit(1)).alias("files"),
        F.sum("rows").cast("bigint").alias("rows_in_files"),
    )


def remove_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return L.remove_duplicates(Tables(spark, root).gl_balances)


def remove_leading_space(spark: SparkSession, root: str) -> DataFrame:
    return L.rule_on_column(Tables(spark, root).gl_balances, "accountdescription", R.remove_leading_space)


def remove_trailing_space(spark: SparkSession, root: str) -> DataFrame:
    return L.rule_on_column(Tables(spark, root).gl_balances, "account", R.remove_trailing_space)


def change_upper_case(spark: SparkSession, root: str) -> DataFrame:
    return L.rule_on_column(Tables(spark, root).gl_balances, "accountdescription", R.change_upper_case)


def remove_leading_zero(spark: SparkSession, root: str) -> DataFrame:
    return L.rule_on_column(Tables(spark, root).gl_balances, "period", R.remove_leading_zero)


def remove_column(spark: SparkSession, root: str) -> DataFrame:
    return L.remove_column(Tables(spark, root).gl_balances, "costcenter")


def empty_to_zero(spark: SparkSession, root: str) -> DataFrame:
    return L.rule_on_column(Tables(spark, root).gl_balances, "ccy1amt", R.empty_to_zero)


def make_to_decimal(spark: SparkSession, root: str) -> DataFrame:
    return L.make_to_decimal(Tables(spark, root).gl_balances, "ccy2amt")


def add_leading_zeros(spark: SparkSession, root: str) -> DataFrame:
    return L.rule_on_column(Tables(spark, root).gl_balances, "account", R.add_leading_zeros)


def remove_whitespace_between(spark: SparkSession, root: str) -> DataFrame:
    return L.rule_on_column(Tables(spark, root).gl_balances, "accountdescription", R.remove_whitespace_between)


def replace_values(spark: SparkSession, root: str) -> DataFrame:
    return L.rule_on_column(Tables(spark, root).gl_balances, "ccy1amt", R.replace_values)


def change_to_uppercase(spark: SparkSession, root: str) -> DataFrame:
    return L.rule_on_column(Tables(spark, root).gl_balances, "ledger", R.change_to_uppercase)


def change_to_lowercase(spark: SparkSession, root: str) -> DataFrame:
    return L.rule_on_column(Tables(spark, root).gl_balances, "profitcenter", R.change_to_lowercase)


def change_four_digit_currency_to_three(spark: SparkSession, root: str) -> DataFrame:
    return L.rule_on_column(Tables(spark, root).gl_balances, "ccy1", R.change_four_digit_currency_to_three)


def remove_special_characters(spark: SparkSession, root: str) -> DataFrame:
    return L.rule_on_column(Tables(spark, root).gl_balances, "accountdescription", R.remove_special_characters)


def regex_rule(spark: SparkSession, root: str, rule: str = "digits_only") -> DataFrame:
    t = Tables(spark, root)
    row = t.transform_rules.filter((F.col("rule_name") == rule) & F.col("regexp").isNotNull()).orderBy("rule_id").first()
    if row is None:
        raise KeyError(f"no pattern rule named {rule!r}")
    return L.regex_rule(t.gl_balances, row["regexp"], "account")


# ---- catalog --------------------------------------------------------------------------

def first_per_key(spark: SparkSession, root: str) -> DataFrame:
    return C.first_per_key(Tables(spark, root).ruleset_columns).drop("ordinal")


def feed_config_errors(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.feed_config_errors(t.feeds, t.erp_clients, t.column_maps, t.rulesets, t.ruleset_columns, t.transform_rules)


def expand_rule_lists(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.expand_rule_lists(t.ruleset_columns, t.transform_rules)


def enrich_with_names(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return RP.enrich_with_names(t.feeds, t.erp_clients, t.dest_types, t.rulesets)


def active_feeds(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return RP.active_feeds(t.schedules, t.feeds, as_of)


def linked_entities(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return RP.linked_entities(t.feeds, t.erp_clients)


def search_joined(spark: SparkSession, root: str, term: str = "gl") -> DataFrame:
    t = Tables(spark, root)
    return RP.search_joined(t.feeds, t.erp_clients, t.dest_types, term)


def search_columns(spark: SparkSession, root: str, term: str = "metals") -> DataFrame:
    return RP.search_columns(Tables(spark, root).erp_clients, term)


def filter_by_keys(spark: SparkSession, root: str, client_id: int = 4, tool_id: int = 1, dest_file_id: int = 2) -> DataFrame:
    return RP.filter_by_keys(Tables(spark, root).feeds, client_id, tool_id, dest_file_id)


def configured_options(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return RP.configured_options(t.feeds, t.dest_types)


def prefix_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return X.prefix_conflicts(Tables(spark, root).feeds)


def unreferenced_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return X.unreferenced_rows(t.dest_types, t.rulesets)


def name_collisions(spark: SparkSession, root: str) -> DataFrame:
    return X.name_collisions(Tables(spark, root).erp_clients)


def diff_assignments(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return X.diff_assignments(t.schedules, t.feeds)


def replace_by_key(spark: SparkSession, root: str, target: str = "GLBALS lenient", source: str = "GLBALS standard") -> DataFrame:
    t = Tables(spark, root)
    tid = C.ruleset_id_by_name(t.rulesets, target)
    sid = C.ruleset_id_by_name(t.rulesets, source)
    return X.replace_by_key(t.ruleset_columns, tid, X.copy_ruleset(t.ruleset_columns, sid))


def blank_columns(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.blank_columns(t.feeds, t.column_maps)


# ---- run log ---------------------------------------------------------------------------

def runs_by_type(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return RP.runs_by_type(t.etl_runs, t.dest_types)


def runs_by_client(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return RP.runs_by_client(t.etl_runs, t.erp_clients)


def runs_by_status(spark: SparkSession, root: str) -> DataFrame:
    return RP.runs_by_status(Tables(spark, root).etl_runs)


def runs_by_exec_type(spark: SparkSession, root: str) -> DataFrame:
    return RP.runs_by_exec_type(Tables(spark, root).etl_runs)


def mis_dashboard(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return RP.mis_dashboard(t.etl_runs, t.dest_types, t.erp_clients)


def run_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return RP.run_totals(t.erp_clients, t.dest_types, t.schedules, t.etl_runs)


def feed_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    return RP.feed_failure_rates(Tables(spark, root).etl_runs)


def failure_reasons(spark: SparkSession, root: str) -> DataFrame:
    return RP.failure_reasons(Tables(spark, root).etl_runs)


def sorted_page(spark: SparkSession, root: str, page: str = "2", size: int = 20) -> DataFrame:
    return RP.sorted_page(Tables(spark, root).etl_runs, page, size)


def latest_row(spark: SparkSession, root: str) -> DataFrame:
    return RP.latest_row(Tables(spark, root).etl_runs)


def run_events(spark: SparkSession, root: str, project: str = PROJECT) -> DataFrame:
    t = Tables(spark, root)
    return RP.run_events(t.etl_runs, t.erp_clients, t.dest_types, project)


# ---- extract files ---------------------------------------------------------------------

def parse_file_name(spark: SparkSession, root: str) -> DataFrame:
    return SF.parse_file_name(Tables(spark, root).extract_lines)


def discover_files(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return SF.discover_files(SF.distinct_files(t.extract_lines), t.feeds, t.erp_clients)


def route_files(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return SF.route_files(SF.distinct_files(t.extract_lines), t.feeds, t.erp_clients)


def discover_headers(spark: SparkSession, root: str) -> DataFrame:
    return SF.discover_headers(Tables(spark, root).extract_lines)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return SF.late_arrivals(Tables(spark, root).extract_lines)


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    return SF.redelivered_files(Tables(spark, root).extract_lines)


def _routed_lines(t: Tables) -> DataFrame:
    """Distinct lines of files routed to exactly one feed, with the feed's delimiter."""
    return D.routed_lines(t.extract_lines, SF.feed_routes(t.feeds, t.erp_clients))


def scan_delimited(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return D.scan_cells(D.numbered_records(_routed_lines(t)))


def _file_headers(t: Tables) -> DataFrame:
    files = SF.with_route(D.file_extents(t.extract_lines), SF.feed_routes(t.feeds, t.erp_clients)).where("settings_id IS NOT NULL")
    return D.with_headers(files.withColumn("delim", D.delimiter_char(F.col("column_delimiter"))), t.extract_lines)


def header_layouts(spark: SparkSession, root: str) -> DataFrame:
    h = _file_headers(Tables(spark, root))
    return h.groupBy("settings_id", F.array_join("header", "|").alias("header")).agg(
        F.count(F.lit(1)).alias("files"), F.min("arrived_at").alias("first_seen")
    )


def fill_missing_source(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.fill_missing_source(_file_headers(t), t.column_maps)


def map_columns(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.map_columns(D.numbered_records(_routed_lines(t)), t.column_maps)


def conform_layout(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.conform_layout(D.numbered_records(_routed_lines(t)), t.column_maps)


def check_string(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    routed = SF.route_files(SF.distinct_files(t.extract_lines), t.feeds, t.erp_clients).filter(F.col("settings_id").isNotNull())
    return M.check_string(routed.select(*FILE_KEY, "settings_id"), t.feeds, t.column_maps, t.ruleset_columns)


def run_files(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return FR.run_files(t.extract_lines, t.feeds, t.erp_clients, t.column_maps, t.rulesets, t.ruleset_columns, t.transform_rules)


def _file_verdicts(t: Tables) -> DataFrame:
    spec = M.materialize_spec(M.feed_specs(t.feeds, t.column_maps, t.rulesets, t.ruleset_columns, t.transform_rules))
    return FR.file_verdicts(t.extract_lines, t.feeds, t.erp_clients, spec)


def file_outputs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    spec = M.materialize_spec(M.feed_specs(t.feeds, t.column_maps, t.rulesets, t.ruleset_columns, t.transform_rules))
    v = FR.file_verdicts(t.extract_lines, t.feeds, t.erp_clients, spec)
    return FR.numbered_outputs(FR.file_outputs(t.extract_lines, v, t.feeds, spec))


def split_column_date_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Written output of accepted rate files whose ruleset splits a date into month, day and year."""
    t = Tables(spark, root)
    spec = M.materialize_spec(M.feed_specs(t.rate_feeds, t.rate_maps, t.rulesets, t.ruleset_columns, t.transform_rules))
    steps = C.expand_rule_lists(t.ruleset_columns, t.transform_rules).where("rule_name = 'split_column_date'")
    splitting = t.rate_feeds.join(t.ruleset_columns.join(steps, "rule_schema_id", "left_semi"), "ruleset_id", "left_semi")
    v = FR.file_verdicts(t.rate_lines, t.rate_feeds, t.erp_clients, spec).join(splitting, "settings_id", "left_semi")
    out = FR.numbered_outputs(FR.file_outputs(t.rate_lines, v, t.rate_feeds, spec))
    return out.select("folder", F.col("output_name").alias("file_name"), "arrived_at", "line_no", "text")


def run_log(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS, exec_type: str = "Manual", user_id: int = 1) -> DataFrame:
    t = Tables(spark, root)
    return FR.run_log_rows(_file_verdicts(t), t.feeds, run_ts, exec_type, user_id)


def failure_notices(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return FR.failure_notices(_file_verdicts(t), t.feeds, t.erp_clients)


def suggest_feeds(spark: SparkSession, root: str) -> DataFrame:
    """For files that no single feed claims, the feeds that fit their headers best."""
    t = Tables(spark, root)
    return FS.suggest_feeds(t.extract_lines, t.feeds, t.erp_clients, t.column_maps)


def rejected_cells(spark: SparkSession, root: str) -> DataFrame:
    """The records and cells that made files fail."""
    t = Tables(spark, root)
    spec = M.materialize_spec(M.feed_specs(t.feeds, t.column_maps, t.rulesets, t.ruleset_columns, t.transform_rules))
    return RC.rejected_cells(t.extract_lines, t.feeds, t.erp_clients, spec)


# ---- payloads --------------------------------------------------------------------------


def scan_json_columns(spark: SparkSession, root: str) -> DataFrame:
    return SP.scan_json_columns(Tables(spark, root).api_requests)


def change_date_format(spark: SparkSession, root: str) -> DataFrame:
    return PR.change_date_format(Tables(spark, root).api_requests)


def split_column_date(spark: SparkSession, root: str) -> DataFrame:
    return PR.split_column_date(Tables(spark, root).api_requests)


def check_date(spark: SparkSession, root: str, ruleset: str = FX_RULESET) -> DataFrame:
    t = Tables(spark, root)
    return PR.check_date(t.api_requests, t.rulesets, t.ruleset_columns, ruleset)


def resolve_codes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return PR.resolve_codes(t.api_requests, t.dest_types)


def resolve_feed_fallback(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return PR.resolve_feed_fallback(t.api_requests, t.dest_types, t.feeds)


def output_name(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    return PR.output_name(Tables(spark, root).api_requests, run_ts)


def run_payloads(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    t = Tables(spark, root)
    return PR.run_payloads(t.api_requests, t.dest_types, t.feeds, t.column_maps, t.rulesets, t.ruleset_columns, t.transform_rules, run_ts)


def payload_outputs(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    t = Tables(spark, root)
    spec = M.materialize_spec(M.feed_specs(t.feeds, t.column_maps, t.rulesets, t.ruleset_columns, t.transform_rules))
    v = PR.request_verdicts(t.api_requests, t.dest_types, t.feeds, spec, run_ts)
    return FR.numbered_outputs(PR.payload_outputs(t.api_requests, v, spec))


# ---- inline and scheduled runs ---------------------------------------------------------

def run_inline(spark: SparkSession, root: str) -> DataFrame:
    return IR.run_inline(Tables(spark, root).gl_balances)


def write_tsv(spark: SparkSession, root: str) -> DataFrame:
    return IR.write_tsv(IR.run_inline(Tables(spark, root).gl_balances))


def run_with_config(spark: SparkSession, root: str, config: str = CR.DEFAULT_CONFIG) -> DataFrame:
    """Rows of the general-ledger files that pass a JSON run configuration."""
    return CR.run_with_config(Tables(spark, root).gl_balances, config)


def ruleset_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What would change for past files if the lenient rulesets replaced the standard ones."""
    t = Tables(spark, root)
    pairs = BT.partner_rulesets(t.rulesets)
    return BT.ruleset_backtest(t.extract_lines, t.feeds, t.erp_clients, t.column_maps, t.rulesets, t.ruleset_columns, t.transform_rules, pairs)


def current_rates(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The current exchange rates after adding all deliveries to the table stored in ``store`` (default: a new one)."""
    t = Tables(spark, root)
    specs = lambda feeds, maps: M.materialize_spec(M.feed_specs(feeds, maps, t.rulesets, t.ruleset_columns, t.transform_rules))
    spec = specs(t.feeds, t.column_maps)
    rates = RT.file_rates(t.extract_lines, t.feeds, t.dest_types, t.erp_clients, spec)
    rates = rates.unionByName(RT.file_rates(t.rate_lines, t.rate_feeds, t.dest_types, t.erp_clients, specs(t.rate_feeds, t.rate_maps)))
    rates = rates.unionByName(RT.payload_rates(t.api_requests, t.dest_types, t.feeds, spec, F.lit(RUN_TS)))
    return RT.update_rates(rates, store or run_folder(spark, "rates"))


LOG_TS = dt.datetime(2021, 1, 1)


def update_run_log(spark: SparkSession, root: str, run_ts: dt.datetime = LOG_TS, exec_type: str = "Manual", user_id: int = 1, log: str | None = None) -> DataFrame:
    """The run log after a run of all files and payload requests, appended in the folder ``log`` (default: a new one)."""
    t = Tables(spark, root)
    stamp = F.lit(run_ts.replace(tzinfo=dt.timezone.utc))
    spec = M.materialize_spec(M.feed_specs(t.feeds, t.column_maps, t.rulesets, t.ruleset_columns, t.transform_rules))
    files = FR.run_log_rows(FR.file_verdicts(t.extract_lines, t.feeds, t.erp_clients, spec), t.feeds, stamp, exec_type, user_id)
    requests = RL.request_log_rows(PR.request_verdicts(t.api_requests, t.dest_types, t.feeds, spec, stamp), stamp)
    rows = files.drop(*FILE_KEY).unionByName(requests.drop("request_id")).withColumn("entry_date", stamp)
    return RL.append_run(rows, t.etl_runs, log or run_folder(spark, "run-log"), run_ts.strftime("%Y%m%d%H%M%S"))


def scheduled_runs(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return SR.scheduled_runs(_file_verdicts(t), t.schedules, t.feeds, as_of)


def scan_inferred(spark: SparkSession, root: str) -> DataFrame:
    return D.scan_inferred(Tables(spark, root).extract_lines)


# ---- streams ---------------------------------------------------------------------------


def _progress(spark: SparkSession, job: str, root: str) -> str:
    """The folder in which a job keeps its progress on a dataset, so that the next call goes on from there."""
    return shared_dir(spark, job, hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16])


def _catalog(t: Tables) -> dict[str, DataFrame]:
    return {n: getattr(t, n) for n in ("feeds", "erp_clients", "dest_types", "column_maps", "rulesets", "ruleset_columns", "transform_rules")}


def ingest_new_files(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS, state_dir: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    stream = ST.stream_table(spark, root, "extract_lines.parquet", t.extract_lines.schema, max_bytes=ST.BATCH_BYTES)
    return ST.ingest_new_files(stream, _catalog(t), state_dir or _progress(spark, "ingest_new_files", root), run_ts)


def ingest_payload_stream(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    stream = ST.stream_table(spark, root, "api_requests.parquet", t.api_requests.schema, max_bytes=ST.BATCH_BYTES)
    return ST.ingest_payload_stream(stream, _catalog(t), state_dir or _progress(spark, "ingest_payload_stream", root))


def stream_deliveries(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Every file and request whose clean text was delivered."""
    t = Tables(spark, root)
    streams = [ST.stream_table(spark, root, f"{name}.parquet", getattr(t, name).schema, max_bytes=ST.BATCH_BYTES) for name in ("extract_lines", "api_requests")]
    return SD.stream_deliveries(*streams, _catalog(t), state_dir or _progress(spark, "stream_deliveries", root))


def runs_stream_counts(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    stream = ST.stream_table(spark, root, "etl_runs.parquet", t.etl_runs.schema, max_bytes=ST.BATCH_BYTES)
    return ST.runs_stream_counts(stream, state_dir or _progress(spark, "runs_stream_counts", root))
