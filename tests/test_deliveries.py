"""Deliveries of two streams: each accepted file and request once, across stops at any point."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerwash import jobs
from ledgerwash.sources.tables import Tables
from ledgerwash.streaming import deliveries
from ledgerwash.streaming import ingest as ST

from .test_streaming import _catalog


@pytest.fixture(scope="module")
def expected(spark):
    """From the batch outputs: lines and bytes of each accepted file's and request's text."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    t = Tables(spark, root)
    size = (F.count("*").alias("lines"), F.sum(F.octet_length("text") + 1).alias("bytes"))
    files = jobs.file_outputs(spark, root).groupBy(F.expr("'file'"), F.expr("concat(folder, '/', output_name)"), "arrived_at", "output_name").agg(*size)
    requests = jobs.payload_outputs(spark, root).groupBy("request_id").agg(*size).join(jobs.ingest_payload_stream(spark, root, tempfile.mkdtemp(prefix="run-", dir="/tmp")).select("request_id", "output_name"), "request_id")
    first = t.api_requests.groupBy("request_id").agg(F.min("received_at").alias("at"))
    requests = requests.join(first, "request_id").selectExpr("'payload'", "CAST(request_id AS STRING)", "at", "output_name", "lines", "bytes")
    return sorted(map(tuple, files.union(requests).collect()))


def test_stops_change_nothing(spark, expected, monkeypatch):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    t = Tables(spark, root)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {"lines": t.extract_lines, "requests": t.api_requests}

    def run():
        streams = [ST.stream_table(spark, f"{work}/{name}", "part*", table.schema) for name, table in tables.items()]
        return sorted(map(tuple, deliveries.stream_deliveries(*streams, _catalog(t), f"{work}/state").collect()))

    def arrive(part):
        # Lines are dealt out by number, so each file arrives in two parts.
        tables["lines"].where(F.col("line_no") % 2 == part).coalesce(1).write.parquet(f"{work}/lines/part{part}")
        tables["requests"].where(F.col("request_id") % 2 == part).coalesce(1).write.parquet(f"{work}/requests/part{part}")

    arrive(0)
    run()
    arrive(1)
    write = deliveries.write_batch

    def stop(rows, table, number):
        if table.endswith("record"):
            raise KeyboardInterrupt("stopped before the record was written")
        write(rows, table, number)

    monkeypatch.setattr(deliveries, "write_batch", stop)
    with pytest.raises(KeyboardInterrupt):
        run()
    monkeypatch.setattr(deliveries, "write_batch", write)
    assert expected and run() == expected
    assert run() == expected
    record = spark.read.parquet(f"{work}/state/record")
    assert record.groupBy("source", "source_id", "arrived_at", "run").count().where("count > 1").isEmpty()
    newest = deliveries._current(record.drop("batch_id")).where("status = 200").select("run", "source", "source_id")
    written = spark.read.text(f"{work}/state/outputs").selectExpr("batch_id AS run", "source", "CAST(source_id AS STRING) AS source_id").distinct()
    assert newest.exceptAll(written).isEmpty()
