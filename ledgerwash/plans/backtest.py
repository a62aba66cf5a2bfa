"""Judging past files under proposed rulesets before these replace the current ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.mapping import RECORD_SPEC, bind_records, feed_specs, materialize_spec, with_spec
from ..sources import delimited as D
from ..sources.files import feed_routes
from ..sources.tables import FILE_KEY
from .file_run import decide, routed_files, unit_facts


def partner_rulesets(rulesets: DataFrame, current: str = " standard", proposed: str = " lenient") -> DataFrame:
    """Pairs of rulesets (current, proposed) whose names differ in their ending only.

    Of several proposed rulesets with one name, the one with the lowest id is taken.
    """
    stem = lambda end: F.expr(f"left(ruleset_name, length(ruleset_name) - {len(end)})").alias("stem")
    old = rulesets.where(F.col("ruleset_name").endswith(current)).select(F.col("ruleset_id").alias("current"), stem(current))
    new = rulesets.where(F.col("ruleset_name").endswith(proposed)).groupBy(stem(proposed)).agg(F.min("ruleset_id").alias("proposed"))
    return old.join(new, "stem").select("current", "proposed")


def ruleset_backtest(lines: DataFrame, feeds: DataFrame, clients: DataFrame, column_maps: DataFrame, rulesets: DataFrame,
                     ruleset_columns: DataFrame, transform_rules: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each file of a feed with a current ruleset of ``pairs``, its status under both and the errors that differ.

    Files are parsed once: every record is bound to its feed's layout under both
    rulesets, the proposed one under the feed's negative number.
    """
    other = lambda c: -1 - F.col(c)
    own = feeds.join(pairs.withColumnRenamed("current", "ruleset_id"), "ruleset_id")
    trial = own.withColumn("settings_id", other("settings_id")).withColumn("ruleset_id", F.col("proposed"))
    maps = column_maps.unionByName(column_maps.withColumn("settings_id", other("settings_id")))
    spec = materialize_spec(feed_specs(own.unionByName(trial), maps, rulesets, ruleset_columns, transform_rules))

    files = routed_files(lines, feed_routes(feeds, clients, spec)).where("configured")
    units = with_spec(D.with_headers(files, lines), spec).drop(*RECORD_SPEC)
    both = F.explode(F.array("settings_id", other("settings_id")))
    unit = [*FILE_KEY, "settings_id"]
    records = D.data_records(lines, units).withColumn("settings_id", both).join(spec, "settings_id")
    facts = unit_facts(bind_records(records), unit)
    judged = files.withColumn("settings_id", both).join(facts, unit, "left")
    judged = decide(judged.join(spec.select("settings_id", "checks", "key_pos", "static_fail", "step_messages"), "settings_id"))

    verdict = F.struct("settings_id", "status", F.col("errors.key").alias("keys"))
    sides = judged.groupBy(*FILE_KEY).agg(F.max(F.when(F.col("settings_id") >= 0, verdict)).alias("old"), F.max(F.when(F.col("settings_id") < 0, verdict)).alias("new"))
    return sides.select(
        *FILE_KEY, F.col("old.settings_id").alias("settings_id"), F.col("old.status").alias("current_status"), F.col("new.status").alias("proposed_status"),
        F.array_except("old.keys", "new.keys").alias("cleared"), F.array_except("new.keys", "old.keys").alias("added"),
    )
