"""The table of current exchange rates, kept from every accepted delivery of rates.

A rate is known by client, day, currencies and rate type.  Several deliveries may
hold the same rate; the latest one wins, whatever order they are processed in, so
deliveries can be added again or late without changing the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules as R
from ..operators.reconcile import store_snapshot
from ..sources.sinks import plain_double_sql
from ..sources.tables import newest_version, versions_path
from . import file_run as FR
from . import payload_run as PR

RATE_TYPE = "FXRATE"
RATE_KEY = ("client_id", "rate_date", "fromcurrency", "tocurrency", "typeid")
RATE_COLUMNS = [*RATE_KEY, "exchangerate", "delivered_at", "source"]
TABLE = "current_rates"


def rate_feeds(feeds: DataFrame, types: DataFrame) -> DataFrame:
    """The feeds that deliver exchange rates: settings_id and client_id."""
    return feeds.join(types.where(F.col("dest_short") == RATE_TYPE), "dest_file_id", "left_semi").select("settings_id", "client_id")


def _rates(records: DataFrame, feeds: DataFrame, delivered_at: str, source: str, place: str) -> DataFrame:
    """One row per record with a readable day and rate.

    Both are read from the raw cells; currencies and type are the cleansed values.
    """
    at = "CAST(array_position(transform(layout, l -> l.dest), '{0}') - 1 AS INT)"
    raw = lambda name: f"CASE WHEN {at.format(name)} >= 0 THEN get(cells, {at.format(name)}) END"
    clean = lambda name: f"transform(array(CASE WHEN {at.format(name)} >= 0 THEN get(outs, {at.format(name)}) END), o -> CASE WHEN o.k = {R.DOUBLE} THEN {plain_double_sql('o.d')} ELSE o.s END)[0]"
    read = F.struct(
        "client_id",
        R.parse_mdy(F.expr(raw("date"))).alias("rate_date"),
        *[F.expr(clean(name)).alias(name) for name in ("fromcurrency", "tocurrency", "typeid")],
        R.decimal_value(F.expr(raw("exchangerate"))).alias("exchangerate"),
        F.expr(delivered_at).alias("delivered_at"), F.expr(source).alias("source"), F.expr(place).alias("place"),
    )
    # Filtered as an array: a filter on the columns would be moved below the parsing and parse each line again for every use.
    readable = F.filter(F.array(read), lambda x: x["rate_date"].isNotNull() & x["exchangerate"].isNotNull())
    return records.join(feeds, "settings_id").select(F.inline(readable))


def file_rates(lines: DataFrame, feeds: DataFrame, types: DataFrame, clients: DataFrame, spec: DataFrame) -> DataFrame:
    """The rates of accepted files."""
    own = rate_feeds(feeds, types)
    spec = spec.join(own, "settings_id", "left_semi")
    accepted = FR.file_verdicts(lines, feeds, clients, spec).where("status = 200").select(*FR.FILE_KEY, "settings_id")
    return _rates(FR.accepted_records(lines, accepted, feeds, spec), own, "arrived_at", "file_name", "struct(line_no, sub)")


def payload_rates(requests: DataFrame, types: DataFrame, feeds: DataFrame, spec: DataFrame, run_ts) -> DataFrame:
    """The rates of accepted payload requests."""
    own = rate_feeds(feeds, types)
    spec = spec.join(own, "settings_id", "left_semi")
    accepted = PR.request_verdicts(requests, types, feeds, spec, run_ts).where("status = 200").selectExpr("request_id", "settings_id", "received_at AS delivered_at")
    return _rates(PR.accepted_records(requests, accepted, spec), own, "delivered_at", "CAST(request_id AS STRING)", "struct(record_no AS line_no, 0 AS sub)")


def latest(rates: DataFrame) -> DataFrame:
    """One row per rate: from its latest delivery, of equally late ones the greater source, and there the last record."""
    last = F.expr("max_by(struct(exchangerate, delivered_at, source), struct(delivered_at, source, place))")
    return rates.groupBy(*RATE_KEY).agg(last.alias("last")).select(*RATE_KEY, "last.*")


def stored_rates(spark: SparkSession, store: str) -> DataFrame | None:
    """The stored table, or None before the first rates."""
    version = newest_version(spark, store, TABLE)
    return None if version is None else spark.read.parquet(f"{versions_path(store, TABLE)}/v={version}")


def update_rates(rates: DataFrame, store: str) -> DataFrame:
    """Merge delivered rates into the table stored in the folder ``store`` and return it.

    A new version is written only if a rate is new or changes, so a repeated run
    leaves the table as it is, and readers always see a complete version.
    """
    spark = rates.sparkSession
    new, old = latest(rates), stored_rates(spark, store)
    if old is not None:
        # Records of one delivery are merged already; a repeated delivery replaces its own rates.
        both = old.withColumn("place", F.lit(0)).unionByName(new.withColumn("place", F.lit(1)))
        new = latest(both)
        if new.exceptAll(old).isEmpty():
            return old
    store_snapshot(new.select(*RATE_COLUMNS), store, TABLE, (newest_version(spark, store, TABLE) or 0) + 1)
    return stored_rates(spark, store)
