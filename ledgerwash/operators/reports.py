"""Catalog listings, searches and run-log reports.

The run log grows with every processed file; everything else here is
catalog-sized.  Reports aggregate the log with partial aggregation before the
shuffle and only then join the small dimension tables, so a run-log scan is the
only full pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import patterns as P
from ..functions.times import stamp_micros, utc_date, utc_month

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()


def ascii_fold(c: Column) -> Column:
    """Lower-case ASCII letters only; other characters stay as they are."""
    return F.translate(c, UPPER, LOWER)


def contains_folded(c: Column, term: str) -> Column:
    """``c`` holds ``term`` as a literal substring, ASCII case ignored; null never matches."""
    return F.coalesce(F.instr(ascii_fold(c), ascii_fold(F.lit(term))) > 0, F.lit(False))


def enrich_with_names(feeds: DataFrame, clients: DataFrame, types: DataFrame, rulesets: DataFrame) -> DataFrame:
    return (
        feeds.join(clients.select("client_id", "client_name"), "client_id", "inner")
        .join(types.select("dest_file_id", "dest_file_name"), "dest_file_id", "inner")
        .join(rulesets.select("ruleset_id", "ruleset_name"), "ruleset_id", "inner")
        .select("settings_id", "client_name", "dest_file_name", "ruleset_name", "file_name_start")
    )


def due_schedules(schedules: DataFrame, as_of: dt.date) -> DataFrame:
    """Schedules active exactly 'Y' whose start date is on or before ``as_of``."""
    return schedules.filter(
        (F.col("active") == "Y") & F.col("date_from").isNotNull() & (utc_date("date_from") <= F.lit(as_of))
    ).withColumn("settings_id", F.trim(F.col("file_name_start")).try_cast("bigint"))


def active_feeds(schedules: DataFrame, feeds: DataFrame, as_of: dt.date) -> DataFrame:
    due = due_schedules(schedules, as_of)
    return due.join(feeds.select("settings_id"), "settings_id", "inner").select(
        "scheduler_id", "settings_id", "client_id"
    )


def linked_entities(feeds: DataFrame, clients: DataFrame) -> DataFrame:
    known = feeds.join(clients.select("client_id"), "client_id", "left_semi")
    links = known.select(
        "client_id",
        F.inline(
            F.array(
                F.struct(F.lit("erp").alias("kind"), F.col("erp_id").alias("ref_id")),
                F.struct(F.lit("tool").alias("kind"), F.col("tool_id").alias("ref_id")),
            )
        ),
    )
    return links.distinct()


def search_joined(feeds: DataFrame, clients: DataFrame, types: DataFrame, term: str) -> DataFrame:
    j = feeds.join(clients.select("client_id", "client_name", "client_short"), "client_id", "left").join(
        types.select("dest_file_id", "dest_file_name"), "dest_file_id", "left"
    )
    hit = (
        contains_folded(F.col("file_name_start"), term)
        | contains_folded(F.col("client_name"), term)
        | contains_folded(F.col("client_short"), term)
        | contains_folded(F.col("dest_file_name"), term)
    )
    return j.filter(hit).select("settings_id", "client_name", "dest_file_name", "file_name_start")


def search_columns(clients: DataFrame, term: str) -> DataFrame:
    hit = (
        contains_folded(F.col("client_name"), term)
        | contains_folded(F.col("client_short"), term)
        | contains_folded(F.col("client_email"), term)
    )
    return clients.filter(hit).select("client_id", "client_name", "client_short")


def filter_by_keys(feeds: DataFrame, client_id: int, tool_id: int, dest_file_id: int) -> DataFrame:
    return feeds.filter(
        (F.col("client_id") == client_id) & (F.col("tool_id") == tool_id) & (F.col("dest_file_id") == dest_file_id)
    ).select("settings_id", "erp_id", "file_name_start", "column_delimiter")


def configured_options(feeds: DataFrame, types: DataFrame) -> DataFrame:
    return (
        feeds.select("client_id", "erp_id", "dest_file_id")
        .distinct()
        .join(types.select("dest_file_id", "dest_short"), "dest_file_id", "inner")
        .select("client_id", "erp_id", "dest_file_id", "dest_short")
    )


def runs_by_type(runs: DataFrame, types: DataFrame) -> DataFrame:
    per = runs.groupBy("dest_file_id").agg(F.count(F.lit(1)).alias("runs"))
    return (
        per.join(types.select("dest_file_id", "dest_short"), "dest_file_id", "inner")
        .groupBy("dest_short")
        .agg(F.sum("runs").cast("bigint").alias("runs"))
    )


def runs_by_client(runs: DataFrame, clients: DataFrame) -> DataFrame:
    per = runs.groupBy("client_id").agg(F.count(F.lit(1)).alias("runs"))
    return (
        per.join(clients.select("client_id", "client_short"), "client_id", "inner")
        .groupBy("client_short")
        .agg(F.sum("runs").cast("bigint").alias("runs"))
    )


def status_label(status: Column) -> Column:
    return F.when(status == 200, F.lit("Success")).otherwise(F.lit("Fail"))


def runs_by_status(runs: DataFrame) -> DataFrame:
    per = runs.groupBy("status").agg(F.count(F.lit(1)).alias("runs"))
    return per.select("status", status_label(F.col("status")).alias("label"), "runs")


def runs_by_exec_type(runs: DataFrame) -> DataFrame:
    return runs.groupBy("exec_type").agg(F.count(F.lit(1)).alias("runs"))


def mis_dashboard(runs: DataFrame, types: DataFrame, clients: DataFrame) -> DataFrame:
    """All four dashboard charts from one scan: grouping sets over the log."""
    sets = runs.groupingSets(
        [["dest_file_id"], ["client_id"], ["status"], ["exec_type"]],
        "dest_file_id", "client_id", "status", "exec_type",
    ).agg(F.count(F.lit(1)).alias("runs"), F.grouping_id().alias("gid"))
    # grouping_id bits (dest_file_id, client_id, status, exec_type): 0 marks the grouped column.
    t = types.select("dest_file_id", "dest_short")
    c = clients.select("client_id", "client_short")
    j = sets.join(t, "dest_file_id", "left").join(c, "client_id", "left")
    chart = (
        F.when(F.col("gid") == 0b0111, F.lit("type"))
        .when(F.col("gid") == 0b1011, F.lit("client"))
        .when(F.col("gid") == 0b1101, F.lit("status"))
        .when(F.col("gid") == 0b1110, F.lit("exec_type"))
    )
    label = (
        F.when(F.col("gid") == 0b0111, F.col("dest_short"))
        .when(F.col("gid") == 0b1011, F.col("client_short"))
        .when(F.col("gid") == 0b1101, status_label(F.col("status")))
        .when(F.col("gid") == 0b1110, F.col("exec_type"))
    )
    out = j.select(
        chart.alias("chart"),
        label.alias("label"),
        F.when(F.col("gid") == 0b1101, F.col("status")).cast("int").alias("status"),
        F.col("runs").cast("bigint").alias("runs"),
    )
    # Unknown types and clients have no label and are left out.
    out = out.filter(F.col("label").isNotNull() | (F.col("chart") == "exec_type"))
    return out.groupBy("chart", "label", "status").agg(F.sum("runs").cast("bigint").alias("runs"))


def run_totals(clients: DataFrame, types: DataFrame, schedules: DataFrame, runs: DataFrame) -> DataFrame:
    """One row of home-page totals, from a single aggregate over a union of counters."""
    parts = (
        clients.select(F.lit("clients").alias("k"), F.lit(1).alias("n"))
        .unionByName(types.select(F.lit("dest_types").alias("k"), F.lit(1).alias("n")))
        .unionByName(schedules.select(F.lit("schedules").alias("k"), F.lit(1).alias("n")))
        .unionByName(
            runs.select(
                F.when(F.col("status") == 200, F.lit("runs_ok"))
                .when(F.col("status") == 400, F.lit("runs_failed"))
                .alias("k"),
                F.lit(1).alias("n"),
            )
        )
    )
    names = ["clients", "dest_types", "schedules", "runs_ok", "runs_failed"]
    return parts.agg(*[F.coalesce(F.sum(F.when(F.col("k") == n, F.col("n"))), F.lit(0)).cast("bigint").alias(n) for n in names])


def feed_failure_rates(runs: DataFrame) -> DataFrame:
    per = (
        runs.filter(F.col("settings_id").isNotNull())
        .groupBy("settings_id", utc_month("entry_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("runs"), F.count_if(F.col("status") != 200).alias("failed"))
    )
    return per.withColumn("fail_share", F.col("failed") / F.col("runs"))


def page_number(page: str, pages: int) -> int:
    """The page shown for a requested page text: not an integer gives 1, out of range the last."""
    try:
        p = int(str(page).strip())
    except ValueError:
        return 1
    if p < 1 or p > pages:
        return pages
    return p


_QUOTED = r"""(?:'([^'\\]*+(?:\\.[^'\\]*+)*+)'|"([^"\\]*+(?:\\.[^"\\]*+)*+)")"""
#: One {key: message} object of a response that lists failed checks.
_FAILED_CHECK = rf"\{{\s*{_QUOTED}\s*:\s*{_QUOTED}\s*\}}"


def failure_reasons(runs: DataFrame) -> DataFrame:
    """Which checks and rules made runs fail, per month and destination type: month, dest_file_id, reason, runs, share.

    A response that lists failed checks gives one reason for each distinct check, a
    failed rule gives the rule and its column, any other response is its own reason.
    """
    r, check = F.col("response"), F.lit(_FAILED_CHECK)
    keys = F.zip_with(F.regexp_extract_all(r, check, F.lit(1)), F.regexp_extract_all(r, check, F.lit(2)), lambda a, b: F.concat(a, b))
    reasons = (
        F.when(r.rlike(rf"^\s*\[\s*{_FAILED_CHECK}(?:\s*,\s*{_FAILED_CHECK})*+\s*\]\s*$"), F.array_distinct(keys))
        .when(r.rlike(P.FAILED_RULE), F.array(F.regexp_replace(r, P.FAILED_RULE, "$1 on $2")))
        .otherwise(F.array(r))
    )
    failed = runs.where("status <> 200").select(F.trunc(utc_date("entry_date"), "month").alias("month"), "dest_file_id", reasons.alias("reasons"))
    # A null entry in each list counts the runs themselves.
    marked = failed.select("month", "dest_file_id", F.explode(F.expr("concat(array(named_struct('all', true, 'reason', CAST(NULL AS STRING))), transform(reasons, x -> named_struct('all', false, 'reason', x)))")).alias("r"))
    counts = marked.groupBy("month", "dest_file_id", "r.all", "r.reason").agg(F.count(F.lit(1)).alias("runs"))
    whole = F.max(F.when(F.col("all"), F.col("runs"))).over(Window.partitionBy("month", "dest_file_id"))
    return counts.withColumn("share", F.col("runs") / whole).where("NOT all").select("month", "dest_file_id", "reason", "runs", "share")


def sorted_page(runs: DataFrame, page: str, size: int = 20) -> DataFrame:
    """One page of the log, newest id first.  The sort is a top-k per task, not a full sort."""
    total = runs.count()
    if total == 0:
        return runs.select(F.lit(1).alias("position"), "etl_id", "status", "rec_file_name").limit(0)
    pages = -(-total // size)
    p = page_number(page, pages)
    chosen = runs.select("etl_id", "status", "rec_file_name").orderBy(F.desc("etl_id")).offset((p - 1) * size).limit(size)
    # Ids are unique, so a rank over the page's own rows gives its positions.
    ranked = chosen.withColumn("_one", F.lit(1))
    from pyspark.sql import Window

    w = Window.partitionBy("_one").orderBy(F.desc("etl_id"))
    return ranked.select(F.row_number().over(w).cast("int").alias("position"), "etl_id", "status", "rec_file_name")


def latest_row(runs: DataFrame) -> DataFrame:
    best = F.max_by(F.struct("etl_id", "status", "entry_date"), "etl_id").alias("b")
    return runs.groupBy("client_id").agg(best).select("client_id", "b.etl_id", "b.status", "b.entry_date")


def run_events(runs: DataFrame, clients: DataFrame, types: DataFrame, project: str) -> DataFrame:
    """One JSON event per run for the log collector."""
    j = runs.join(clients.select("client_id", F.col("client_short")), "client_id", "left").join(
        types.select("dest_file_id", "dest_short"), "dest_file_id", "left"
    )
    pid = (stamp_micros(F.col("p_timestamp")) / 1_000_000).cast("bigint")
    event = F.to_json(
        F.struct(
            F.lit(project).alias("project"),
            F.col("exec_method").alias("exec_method"),
            F.col("exec_type").alias("exec_type"),
            F.col("settings_id").alias("settings_id"),
            F.col("user_id").alias("user_id"),
            F.lit("ETL Process").alias("activity"),
            F.col("dest_short").alias("dest_file"),
            F.col("tool_id").alias("dest_tool"),
            F.col("client_short").alias("client_id"),
            pid.alias("pid"),
            F.col("p_timestamp").alias("p_timestamp"),
            F.col("response").alias("message"),
            F.col("rec_file_name").alias("rec_file_name"),
            F.col("trans_file_name").alias("trans_file_name"),
            F.col("status").alias("status"),
        ),
        {"ignoreNullFields": "false"},
    )
    return j.select("etl_id", event.alias("event"))


# ---- reference SQL (DuckDB) for the default parameters, used as test oracles ----------

RUNS_BY_TYPE_SQL = """
SELECT t.dest_short, count(*) AS runs
FROM etl_runs r JOIN dest_types t ON r.dest_file_id = t.dest_file_id
GROUP BY t.dest_short
"""

RUNS_BY_CLIENT_SQL = """
SELECT c.client_short, count(*) AS runs
FROM etl_runs r JOIN erp_clients c ON r.client_id = c.client_id
GROUP BY c.client_short
"""

RUNS_BY_STATUS_SQL = """
SELECT status, CASE WHEN status = 200 THEN 'Success' ELSE 'Fail' END AS label, count(*) AS runs
FROM etl_runs GROUP BY status
"""

RUNS_BY_EXEC_TYPE_SQL = "SELECT exec_type, count(*) AS runs FROM etl_runs GROUP BY exec_type"

RUN_TOTALS_SQL = """
SELECT (SELECT count(*) FROM erp_clients) AS clients,
       (SELECT count(*) FROM dest_types) AS dest_types,
       (SELECT count(*) FROM schedules) AS schedules,
       (SELECT count(*) FROM etl_runs WHERE status = 200) AS runs_ok,
       (SELECT count(*) FROM etl_runs WHERE status = 400) AS runs_failed
"""

FEED_FAILURE_RATES_SQL = """
SELECT settings_id,
       CAST(date_trunc('month', CAST(entry_date AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
       count(*) AS runs,
       count(*) FILTER (WHERE status <> 200) AS failed,
       CAST(count(*) FILTER (WHERE status <> 200) AS DOUBLE) / count(*) AS fail_share
FROM etl_runs WHERE settings_id IS NOT NULL
GROUP BY 1, 2
"""

LATEST_ROW_SQL = """
SELECT client_id, max(etl_id) AS etl_id, arg_max(status, etl_id) AS status, arg_max(entry_date, etl_id) AS entry_date
FROM etl_runs GROUP BY client_id
"""

MIS_DASHBOARD_SQL = """
SELECT 'type' AS chart, t.dest_short AS label, CAST(NULL AS INTEGER) AS status, count(*) AS runs
FROM etl_runs r JOIN dest_types t USING (dest_file_id) GROUP BY t.dest_short
UNION ALL
SELECT 'client', c.client_short, NULL, count(*) FROM etl_runs r JOIN erp_clients c USING (client_id) GROUP BY c.client_short
UNION ALL
SELECT 'status', CASE WHEN status = 200 THEN 'Success' ELSE 'Fail' END, status, count(*) FROM etl_runs GROUP BY status
UNION ALL
SELECT 'exec_type', exec_type, NULL, count(*) FROM etl_runs GROUP BY exec_type
"""

ENRICH_WITH_NAMES_SQL = """
SELECT f.settings_id, c.client_name, t.dest_file_name, r.ruleset_name, f.file_name_start
FROM feeds f JOIN erp_clients c USING (client_id) JOIN dest_types t USING (dest_file_id) JOIN rulesets r USING (ruleset_id)
"""

ACTIVE_FEEDS_SQL = """
SELECT s.scheduler_id, f.settings_id, s.client_id
FROM schedules s JOIN feeds f ON f.settings_id = TRY_CAST(trim(s.file_name_start) AS BIGINT)
WHERE s.active = 'Y' AND s.date_from IS NOT NULL
  AND regexp_full_match(trim(s.file_name_start), '[+-]?[0-9]+')
  AND CAST(s.date_from AT TIME ZONE 'UTC' AS DATE) <= DATE '2020-06-30'
"""

LINKED_ENTITIES_SQL = """
SELECT DISTINCT client_id, 'erp' AS kind, erp_id AS ref_id FROM feeds WHERE client_id IN (SELECT client_id FROM erp_clients)
UNION
SELECT DISTINCT client_id, 'tool', tool_id FROM feeds WHERE client_id IN (SELECT client_id FROM erp_clients)
"""

_FOLD = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SEARCH_JOINED_SQL = f"""
SELECT f.settings_id, c.client_name, t.dest_file_name, f.file_name_start
FROM feeds f LEFT JOIN erp_clients c USING (client_id) LEFT JOIN dest_types t USING (dest_file_id)
WHERE coalesce(contains({_FOLD.format('f.file_name_start')}, 'gl'), false)
   OR coalesce(contains({_FOLD.format('c.client_name')}, 'gl'), false)
   OR coalesce(contains({_FOLD.format('c.client_short')}, 'gl'), false)
   OR coalesce(contains({_FOLD.format('t.dest_file_name')}, 'gl'), false)
"""

SEARCH_COLUMNS_SQL = f"""
SELECT client_id, client_name, client_short FROM erp_clients
WHERE coalesce(contains({_FOLD.format('client_name')}, 'metals'), false)
   OR coalesce(contains({_FOLD.format('client_short')}, 'metals'), false)
   OR coalesce(contains({_FOLD.format('client_email')}, 'metals'), false)
"""

FILTER_BY_KEYS_SQL = """
SELECT settings_id, erp_id, file_name_start, column_delimiter FROM feeds
WHERE client_id = 4 AND tool_id = 1 AND dest_file_id = 2
"""

CONFIGURED_OPTIONS_SQL = """
SELECT DISTINCT f.client_id, f.erp_id, f.dest_file_id, t.dest_short
FROM feeds f JOIN dest_types t USING (dest_file_id)
"""

SORTED_PAGE_SQL = """
WITH c AS (SELECT count(*) AS n, CAST(ceil(count(*) / 20.0) AS BIGINT) AS pages FROM etl_runs),
     p AS (SELECT CASE WHEN 2 < 1 OR 2 > pages THEN pages ELSE 2 END AS pg FROM c),
     r AS (SELECT etl_id, status, rec_file_name, row_number() OVER (ORDER BY etl_id DESC) AS rn FROM etl_runs)
SELECT CAST(rn - (pg - 1) * 20 AS INTEGER) AS position, etl_id, status, rec_file_name
FROM r, p WHERE rn > (pg - 1) * 20 AND rn <= pg * 20
"""

FAILURE_REASONS_SQL = """
WITH failed AS (
  SELECT CAST(date_trunc('month', entry_date) AS DATE) AS month, dest_file_id, CASE
    WHEN starts_with(response, '[{') THEN list_distinct(regexp_extract_all(response, '\\{.([^''"]*).: ', 1))
    WHEN starts_with(response, 'Unable to apply the rule ') THEN [replace(replace(response, 'Unable to apply the rule ', ''), ' on column ', ' on ')]
    ELSE [response] END AS reasons
  FROM etl_runs WHERE status <> 200),
totals AS (SELECT month, dest_file_id, count(*) AS n FROM failed GROUP BY ALL)
SELECT month, dest_file_id, reason, count(*) AS runs, count(*) / any_value(n) AS share
FROM (SELECT month, dest_file_id, unnest(reasons) AS reason FROM failed) JOIN totals USING (month, dest_file_id)
GROUP BY ALL
"""
