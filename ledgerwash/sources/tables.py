"""Loading the extract, payload, catalog and run-log tables.

Tables are Parquet datasets named ``<root>/<table>.parquet``.  The catalog
tables (clients, types, rules, rulesets, feeds, mappings, schedules) have a
fixed size that does not grow with the extracts, which is what makes it safe
to broadcast them into joins with the growing tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

GROWING = ("extract_lines", "gl_balances", "api_requests", "etl_runs")
CATALOG = (
    "erp_clients",
    "dest_types",
    "transform_rules",
    "rulesets",
    "ruleset_columns",
    "feeds",
    "column_maps",
    "schedules",
)

# The 23 cell columns of a general-ledger extract, in file order.
GL_COLUMNS = (
    "companycode", "account", "profitcenter", "tradingpartner", "businessarea", "costcenter",
    "ledger", "accountdescription", "fiscalyear", "period", "ccy1", "ccy1amt", "ccy2", "ccy2amt",
    "ccy3", "ccy3amt", "ccy1amtnetdebits", "ccy2amtnetdebits", "ccy3amtnetdebits",
    "ccy1amtnetcredits", "ccy2amtnetcredits", "ccy3amtnetcredits", "transactioncount",
)

FILE_KEY = ("folder", "file_name", "arrived_at")


def versions_path(root: str, name: str) -> str:
    """Where refreshed versions of a catalog table lie, one folder ``v=<number>`` each."""
    return f"{root.rstrip('/')}/{name}.versions"


def newest_version(spark: SparkSession, root: str, name: str) -> int | None:
    """The number of a table's newest complete version, or None without one."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{versions_path(root, name)}/v=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(marks)
    return max((int(x.getPath().getParent().getName()[2:]) for x in found or []), default=None)


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the dataset rooted at ``root``; of a refreshed catalog table, the newest complete version."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    if name in CATALOG and (version := newest_version(spark, root, name)) is not None:
        path = f"{versions_path(root, name)}/v={version}"
    return spark.read.parquet(path)


class Tables:
    """Lazy accessor: ``Tables(spark, root).feeds`` reads ``feeds.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load(self.spark, self.root, name)
