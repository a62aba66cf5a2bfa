"""Finding each file's feed, and reading one file in several blocks."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerwash.operators import mapping as M
from ledgerwash.plans import file_run as FR
from ledgerwash.sources import delimited as D
from ledgerwash.sources import files as SF
from ledgerwash.sources.tables import Tables

from .compare import spark_rows

T0 = dt.datetime(2020, 1, 1)


def test_feeds_match_by_folder_prefix_and_extension(spark):
    feeds = spark.createDataFrame(
        [(1, 1, "GL", "txt", "tab"), (2, 1, "GL_SAP", "txt", "pipe"), (3, 1, "GL", "csv", "comma"), (4, 2, "GL", "txt", "tab"), (5, 9, "GL", "txt", "tab"), (6, 1, "", "dat", "tab")],
        "settings_id bigint, client_id bigint, file_name_start string, file_name_format string, column_delimiter string",
    )
    clients = spark.createDataFrame([(1, "A"), (2, "B")], "client_id bigint, client_short string")
    names = [("A", "GL_SAP_1.txt"), ("A", "GL_X.txt"), ("A", "GL_X.csv"), ("A", "gl_x.txt"), ("A", "GL"), ("A", "G.dat"), ("B", "GL_SAP_1.txt"), ("C", "GL_X.txt")]
    files = spark.createDataFrame([(f"inbound/{f}", n, T0) for f, n in names], "folder string, file_name string, arrived_at timestamp")
    got = {(r.folder[8:], r.file_name): (r.matches, r.settings_id, r.status) for r in SF.route_files(files, feeds, clients).collect()}
    assert got == {
        ("A", "GL_SAP_1.txt"): (2, None, 401), ("A", "GL_X.txt"): (1, 1, None), ("A", "GL_X.csv"): (1, 3, None), ("A", "gl_x.txt"): (0, None, 401),
        ("A", "GL"): (0, None, 401), ("A", "G.dat"): (1, 6, None), ("B", "GL_SAP_1.txt"): (1, 4, None), ("C", "GL_X.txt"): (0, None, 401),
    }


def test_one_file_is_read_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(D, "BLOCK_LINES", 3)
    text = ["", "\r", "a\tb", *[f"{i}\tx" for i in range(3, 20)], "20\tx\r21\tx"]
    lines = spark.createDataFrame([("f", "n", T0, i, t) for i, t in enumerate(text)] * 2, "folder string, file_name string, arrived_at timestamp, line_no int, line_text string")
    files = D.with_headers(D.file_extents(lines).withColumn("delim", F.lit("\t")), lines)
    records = D.data_records(lines, files).orderBy("line_no", "sub").collect()
    assert [r.fields for r in records] == [[str(i), "x"] for i in range(3, 22)]
    assert all(r.header == ["a", "b"] for r in records)


def test_lines_of_a_file_go_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(D, "BLOCK_LINES", 1000)
    lines = spark.range(20_000).select(F.lit("f").alias("folder"), F.lit("n").alias("file_name"), F.lit(T0).alias("arrived_at"), F.col("id").cast("int").alias("line_no"), F.lit("a\tb").alias("line_text"))
    files = D.with_headers(D.file_extents(lines).withColumn("delim", F.lit("\t")), lines)
    # Adaptive execution would merge partitions as small as these again.
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        assert D.data_records(lines, files).select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.unset(merging)


def test_large_catalogs_are_joined_as_tables(spark, sf001, monkeypatch):
    t = Tables(spark, sf001.replace("sf0.01", "sf0.001"))
    args = (t.extract_lines, t.feeds, t.erp_clients, t.column_maps, t.rulesets, t.ruleset_columns, t.transform_rules)
    expected = spark_rows(FR.run_files(*args))
    monkeypatch.setattr(M, "LOCAL_SPECS", 0)
    assert spark_rows(FR.run_files(*args)) == expected
