"""Streaming jobs: same results as the batch jobs, whatever the batch sizes,
across a stop and restart, with no repeated work."""

import os
import tempfile

from pyspark.sql import functions as F

from ledgerwash import jobs
from ledgerwash.sources.tables import Tables
from ledgerwash.streaming import ingest as ST
from ledgerwash.streaming.progress import earlier, write_batch


def _chunks(df, order_col, folder, parts):
    """Write ``df`` as ``parts`` Parquet files in ``order_col`` order; rows with equal
    ``order_col`` land in the same chunk."""
    top = df.agg(F.max(order_col)).first()[0]
    lo = df.agg(F.min(order_col)).first()[0]
    if hasattr(top, "timestamp"):
        pos = (F.unix_micros(order_col) - int(lo.timestamp() * 1e6)) / max(1.0, (top - lo).total_seconds() * 1e6 + 1)
    else:
        pos = (F.col(order_col) - lo) / (top - lo + 1)
    ranked = df.withColumn("_k", (F.floor(pos * parts) + 1).cast("int"))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_k") == i).drop("_k", "_o").coalesce(1).write.parquet(os.path.join(folder, f"part{i:02d}"))
    return [os.path.join(folder, f"part{i:02d}") for i in range(1, parts + 1)]


def _stage(spark, chunk_dirs, upto, dest):
    """Make the first ``upto`` chunks visible in ``dest`` (one Parquet file each)."""
    os.makedirs(dest, exist_ok=True)
    for i, d in enumerate(chunk_dirs[:upto]):
        src = [f for f in os.listdir(d) if f.endswith(".parquet")][0]
        target = os.path.join(dest, f"chunk{i:02d}.parquet")
        if not os.path.exists(target):
            with open(os.path.join(d, src), "rb") as a, open(target, "wb") as b:
                b.write(a.read())


def _catalog(t):
    return {n: getattr(t, n) for n in ("feeds", "erp_clients", "dest_types", "column_maps", "rulesets", "ruleset_columns", "transform_rules")}


def test_ingest_new_files_restart_matches_batch(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    t = Tables(spark, root)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Files arrive whole: order by arrival, keeping each file's lines together.
    lines = t.extract_lines
    chunks = _chunks(lines.withColumn("_o", F.dense_rank().over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("arrived_at", "folder", "file_name"))), "_o", os.path.join(work, "src"), 3)
    src = os.path.join(work, "incoming")
    state = os.path.join(work, "state")
    _stage(spark, chunks, 2, src)
    first = ST.ingest_new_files(ST.stream_table(spark, src, "*.parquet", lines.schema), _catalog(t), state, jobs.RUN_TS)
    n_first = first.count()
    _stage(spark, chunks, 3, src)
    final = ST.ingest_new_files(ST.stream_table(spark, src, "*.parquet", lines.schema), _catalog(t), state, jobs.RUN_TS)
    want = sorted(map(tuple, jobs.run_files(spark, root).collect()))
    got = sorted(map(tuple, final.select(*jobs.FR.RUN_COLUMNS).collect()))
    assert 0 < n_first < len(want)
    assert got == want
    log = spark.read.parquet(os.path.join(state, "run_log"))
    assert log.count() == final.filter(F.col("status").isin(200, 400)).count()
    assert log.select("folder", "file_name", "arrived_at").distinct().count() == log.count()


def test_ingest_payload_stream_dedupes_retries(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    t = Tables(spark, root)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    reqs = t.api_requests
    # Retried requests: every fifth request arrives again in a later chunk.
    retries = reqs.filter(F.col("request_id") % 5 == 0).withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 400 DAYS"))
    chunks = _chunks(reqs.unionByName(retries), "received_at", os.path.join(work, "src"), 3)
    src, state = os.path.join(work, "incoming"), os.path.join(work, "state")
    _stage(spark, chunks, 1, src)
    ST.ingest_payload_stream(ST.stream_table(spark, src, "*.parquet", reqs.schema), _catalog(t), state)
    _stage(spark, chunks, 3, src)
    final = ST.ingest_payload_stream(ST.stream_table(spark, src, "*.parquet", reqs.schema), _catalog(t), state)
    cols = ["request_id", "settings_id", "status", "message", "rows_in"]
    want = sorted(map(tuple, jobs.run_payloads(spark, root).select(*cols).collect()))
    got = sorted(map(tuple, final.select(*cols).collect()))
    assert got == want
    assert final.count() == final.select("request_id").distinct().count()


def test_runs_stream_counts_include_late_rows(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    t = Tables(spark, root)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Stream by id, so rows entered late arrive after later days were already counted.
    chunks = _chunks(t.etl_runs, "etl_id", os.path.join(work, "src"), 4)
    src, state = os.path.join(work, "incoming"), os.path.join(work, "state")
    _stage(spark, chunks, 2, src)
    ST.runs_stream_counts(ST.stream_table(spark, src, "*.parquet", t.etl_runs.schema), state)
    _stage(spark, chunks, 4, src)
    final = ST.runs_stream_counts(ST.stream_table(spark, src, "*.parquet", t.etl_runs.schema), state)
    want = t.etl_runs.groupBy("dest_file_id", F.to_date("entry_date").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("status") != 200).alias("failed"))
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, want.collect()))


def test_replayed_batch_rewrites_its_own_output(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "results")
    a = spark.createDataFrame([(1, "x")], "request_id bigint, v string")
    write_batch(a, table, 0)
    write_batch(spark.createDataFrame([(2, "y")], "request_id bigint, v string"), table, 1)
    write_batch(spark.createDataFrame([(2, "y")], "request_id bigint, v string"), table, 1)
    assert spark.read.parquet(table).count() == 2
    assert [r[0] for r in earlier(spark, table, 1, ["request_id"]).collect()] == [1]
    assert earlier(spark, table + "_missing", 0, ["request_id"]) is None


def test_files_cut_over_part_files_and_a_second_call(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    t = Tables(spark, root)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Three part files, each with some lines of every extract file.
    t.extract_lines.repartition(3, "line_no").write.parquet(f"{work}/extract_lines.parquet")
    for name in _catalog(t):
        getattr(t, name).write.parquet(f"{work}/{name}.parquet")
    want = sorted(map(tuple, jobs.run_files(spark, root).collect()))
    for _ in range(2):
        got = jobs.ingest_new_files(spark, work, state_dir=f"{work}/state")
        assert sorted(map(tuple, got.select(*jobs.FR.RUN_COLUMNS).collect())) == want
    assert spark.read.parquet(f"{work}/state/results").select("batch_id").distinct().count() == 1


def test_run_log_of_requests_names_their_client(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    t = Tables(spark, root)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ST.ingest_payload_stream(ST.stream_table(spark, root, "api_requests.parquet", t.api_requests.schema), _catalog(t), work)
    assert spark.read.parquet(f"{work}/run_log").where("client_id is null").count() == 0
