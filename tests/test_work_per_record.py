"""Lines and payloads are decoded once, however many columns are taken from them, and streams take many small files at once."""

import tempfile

from pyspark.sql import functions as F

from ledgerwash import jobs
from ledgerwash.operators.mapping import RECORD_SPEC, bind_records
from ledgerwash.sources.payloads import payload_records, with_payload_shape
from ledgerwash.streaming import ingest as ST


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_fields_are_split_outside_the_loop_over_columns(spark):
    kinds = ("array<struct<dest:string,src:string>>", "array<struct<ci:int,pos:int,kind:string,n:int,req:boolean,key:string,msg:string>>", "boolean",
             "array<int>", "array<array<struct<idx:int,rule:string>>>", "array<array<struct<idx:int,rule:string>>>")
    spec = ", ".join(f"{name} {kind}" for name, kind in zip(RECORD_SPEC, kinds))
    rows = [("a,b,c", [3, 0, 1], [("x", "x"), ("y", "y"), ("z", "z")], [], False, [0, 2], [[], [], []], [[], [], []])]
    lines = spark.sparkContext.parallelize(rows, 1).toDF(f"text string, src_idx array<int>, {spec}")
    bound = bind_records(lines.withColumn("fields", F.split("text", ",")))
    assert bound.select("cells", "key").first() == (["c", None, "a"], ["c", "a"])
    for column, loop in (("cells", "transform(src_idx"), ("key", "transform(key_pos")):
        line = next(x for x in _plan(bound.select(column)).splitlines() if loop in x)
        assert "split(text" not in line.split(loop)[1]


def test_payloads_are_parsed_once(spark):
    # Payloads made up for the test: one valid, one without records, one broken.
    requests = spark.sparkContext.parallelize([(1, '{"a": ["x", "y"]}'), (2, '{"a": []}'), (3, '{"a": 5}'), (4, "no")], 1).toDF("request_id bigint, filedata string")
    records = payload_records(with_payload_shape(requests))
    assert sorted(map(tuple, records.select("request_id", "record_no", "fields").collect())) == [(1, 0, ["x"]), (1, 1, ["y"])]
    assert _plan(records).count("from_json(") == 1


def test_small_files_share_a_micro_batch(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    runs = spark.sql("SELECT id AS etl_id, id % 2 AS dest_file_id, TIMESTAMP'2020-01-01 00:00:00' AS entry_date, IF(id < 3, 400, 200) AS status FROM range(12)")
    runs.repartition(6, "etl_id").write.parquet(f"{work}/etl_runs.parquet")
    for _ in range(2):
        counts = jobs.runs_stream_counts(spark, work, f"{work}/state")
        assert sorted((x.dest_file_id, x.runs, x.failed) for x in counts.collect()) == [(0, 6, 2), (1, 6, 1)]
    assert spark.read.parquet(f"{work}/state/batch_counts").select("batch_id").distinct().count() == 1
    single = ST.runs_stream_counts(ST.stream_table(spark, work, "etl_runs.parquet", runs.schema), f"{work}/single")
    assert single.exceptAll(counts).isEmpty() and counts.exceptAll(single).isEmpty()
