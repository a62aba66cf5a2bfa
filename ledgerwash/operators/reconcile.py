"""Catalog consistency: overlapping prefixes, unreferenced rows, name clashes,
assignment differences and by-key snapshot refreshes.

These read catalog tables only, which have a fixed size, so pairwise results
(conflicts, collisions) are bounded by the catalog and come from equi-joins on
the shared scope, never from a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import versions_path


def prefix_conflicts(feeds: DataFrame) -> DataFrame:
    a = feeds.select(
        "client_id", "tool_id", "dest_file_id", F.col("settings_id").alias("settings_a"), F.col("file_name_start").alias("prefix_a")
    )
    b = feeds.select(
        "client_id", "tool_id", "dest_file_id", F.col("settings_id").alias("settings_b"), F.col("file_name_start").alias("prefix_b")
    )
    j = a.join(b, ["client_id", "tool_id", "dest_file_id"], "inner")
    overlap = F.startswith("prefix_a", "prefix_b") | F.startswith("prefix_b", "prefix_a")
    return j.filter((F.col("settings_a") < F.col("settings_b")) & overlap).select("settings_a", "settings_b", "prefix_a", "prefix_b")


def unreferenced_rows(types: DataFrame, rulesets: DataFrame) -> DataFrame:
    refs = rulesets.groupBy("dest_file_id").agg(F.count(F.lit(1)).alias("rulesets"))
    return (
        types.select("dest_file_id")
        .join(refs, "dest_file_id", "left")
        .select("dest_file_id", F.coalesce("rulesets", F.lit(0)).cast("bigint").alias("rulesets"))
        .withColumn("deletable", F.col("rulesets") == 0)
    )


def name_collisions(clients: DataFrame) -> DataFrame:
    a = clients.select("client_id", "client_name").filter(F.col("client_name").isNotNull())
    b = a.select(F.col("client_id").alias("other_id"), "client_name")
    return a.join(b, "client_name", "inner").filter(F.col("client_id") != F.col("other_id")).select(
        "client_id", "other_id", "client_name"
    )


def diff_assignments(schedules: DataFrame, feeds: DataFrame) -> DataFrame:
    wanted = schedules.select("client_id", "dest_file_id").distinct()
    current = feeds.select("client_id", "dest_file_id").distinct()
    add = wanted.subtract(current).withColumn("change", F.lit("add"))
    remove = current.subtract(wanted).withColumn("change", F.lit("remove"))
    return add.unionByName(remove)


SNAPSHOT_COLUMNS = ["ruleset_id", "column_name", "column_type", "column_length", "required", "rules", "ordinal"]


def replace_by_key(ruleset_columns: DataFrame, target_id: int, snapshot: DataFrame) -> DataFrame:
    """All rows of other rulesets plus ``snapshot`` as the new rows of ``target_id``."""
    keep = ruleset_columns.filter(F.col("ruleset_id") != target_id).select(*SNAPSHOT_COLUMNS)
    new = snapshot.withColumn("ruleset_id", F.lit(target_id).cast("bigint")).select(*SNAPSHOT_COLUMNS)
    return keep.unionByName(new)


def copy_ruleset(ruleset_columns: DataFrame, source_id: int) -> DataFrame:
    return ruleset_columns.filter(F.col("ruleset_id") == source_id)


def store_snapshot(df: DataFrame, root: str, name: str, version: int) -> str:
    """Write a refreshed catalog table as a new version of table ``name`` in the dataset ``root``; return its folder.

    ``load`` reads the newest complete version, so readers see either all of
    the refresh or, while it is being written and if it fails, the rows before.
    Old versions stay in place.
    """
    path = f"{versions_path(root, name)}/v={version}"
    df.write.mode("errorifexists").parquet(path)
    return path


# ---- reference SQL (DuckDB), used as test oracles --------------------------------------

PREFIX_CONFLICTS_SQL = """
SELECT a.settings_id AS settings_a, b.settings_id AS settings_b, a.file_name_start AS prefix_a, b.file_name_start AS prefix_b
FROM feeds a JOIN feeds b ON a.client_id = b.client_id AND a.tool_id = b.tool_id AND a.dest_file_id = b.dest_file_id
WHERE a.settings_id < b.settings_id
  AND (starts_with(a.file_name_start, b.file_name_start) OR starts_with(b.file_name_start, a.file_name_start))
"""

UNREFERENCED_ROWS_SQL = """
SELECT t.dest_file_id, count(r.ruleset_id) AS rulesets, count(r.ruleset_id) = 0 AS deletable
FROM dest_types t LEFT JOIN rulesets r ON r.dest_file_id = t.dest_file_id
GROUP BY t.dest_file_id
"""

NAME_COLLISIONS_SQL = """
SELECT a.client_id, b.client_id AS other_id, a.client_name
FROM erp_clients a JOIN erp_clients b ON a.client_name = b.client_name AND a.client_id <> b.client_id
"""

DIFF_ASSIGNMENTS_SQL = """
(SELECT client_id, dest_file_id, 'add' AS change FROM
   (SELECT client_id, dest_file_id FROM schedules EXCEPT SELECT client_id, dest_file_id FROM feeds))
UNION ALL
(SELECT client_id, dest_file_id, 'remove' FROM
   (SELECT client_id, dest_file_id FROM feeds EXCEPT SELECT client_id, dest_file_id FROM schedules))
"""

REPLACE_BY_KEY_SQL = """
WITH t AS (SELECT min(ruleset_id) AS id FROM rulesets WHERE ruleset_name = 'GLBALS lenient'),
     s AS (SELECT min(ruleset_id) AS id FROM rulesets WHERE ruleset_name = 'GLBALS standard')
SELECT ruleset_id, column_name, column_type, column_length, required, rules, ordinal
FROM ruleset_columns WHERE ruleset_id <> (SELECT id FROM t)
UNION ALL
SELECT (SELECT id FROM t), column_name, column_type, column_length, required, rules, ordinal
FROM ruleset_columns WHERE ruleset_id = (SELECT id FROM s)
"""
