"""Incremental ingestion with Structured Streaming.

* ``ingest_new_files`` reads extract lines as a stream, runs each new file once
  with the same verdicts as a batch file run, writes outputs and run-log rows,
  and survives stops and restarts through the stream checkpoint plus
  batch-keyed results.
* ``ingest_payload_stream`` does the same for payload requests, once per
  request id, with each request's own arrival time as its run time.
* ``runs_stream_counts`` keeps run counts per destination type and day as
  run-log rows stream in; each micro-batch stores the counts of its own rows, so
  every late row still counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import utc_date
from ..operators.mapping import feed_specs, materialize_spec
from ..plans import file_run as FR
from ..plans import payload_run as PR
from ..sources.tables import FILE_KEY
from .progress import earlier, next_batch, read_all, write_batch

FILE_RESULT = (
    "folder string, file_name string, arrived_at timestamp, settings_id bigint, status int, "
    "message string, rows_in bigint, rows_out bigint"
)
PAYLOAD_RESULT = "request_id bigint, settings_id bigint, status int, message string, output_name string, rows_in bigint"
COUNT_RESULT = "dest_file_id bigint, day date, runs bigint, failed bigint"


#: Input that a job's micro-batches take at once.  Each has a fixed cost, so their number must follow the bytes, not the files.
BATCH_BYTES = 1 << 30


def stream_table(spark: SparkSession, folder: str, file_glob: str, schema, max_files: int = 1, max_bytes: int | None = None) -> DataFrame:
    """A stream over the Parquet files, or folders of part files, in ``folder`` whose names match ``file_glob``.

    A micro-batch takes up to ``max_files`` files or, if given, files of up to ``max_bytes`` in all, but always one.
    """
    limit = ("maxBytesPerTrigger", max_bytes) if max_bytes else ("maxFilesPerTrigger", max_files)
    # The final star makes the path a pattern, which matches a single file as well as a folder of them.
    return spark.readStream.schema(schema).option(*limit).parquet(f"{folder.rstrip('/')}/{file_glob}*")


def drain(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def ingest_new_files(stream: DataFrame, catalog: dict[str, DataFrame], state_dir: str, run_ts, exec_type: str = "Scheduler",
                     user_id: int = 1) -> DataFrame:
    """Drain the line stream; return every file's verdict (each file once).

    Micro-batches only store their lines, so a file may be spread over several.  The
    files without a verdict are then judged together.  Their verdicts are written last: a run that stops
    before that is repeated by the next one, under the same number.
    """
    spark = stream.sparkSession
    arrived, results, outputs, runlog = (f"{state_dir}/{x}" for x in ("lines", "results", "outputs", "run_log"))
    spec = materialize_spec(
        feed_specs(catalog["feeds"], catalog["column_maps"], catalog["rulesets"], catalog["ruleset_columns"], catalog["transform_rules"])
    )

    drain(stream, lambda batch, batch_id: write_batch(batch, arrived, batch_id), f"{state_dir}/checkpoint")
    lines = read_all(spark, arrived, stream.schema)
    number = next_batch(spark, results)
    if number:
        lines = lines.join(spark.read.parquet(results).select(*FILE_KEY), list(FILE_KEY), "left_anti")
    if not lines.isEmpty():
        verdicts = FR.file_verdicts(lines, catalog["feeds"], catalog["erp_clients"], spec).persist()
        # Sorting looks at the text before it moves it; kept, the text is made once.
        text = FR.file_outputs(lines, verdicts, catalog["feeds"], spec).persist()
        FR.write_file_outputs(text, f"{outputs}/batch_id={number}", mode="overwrite")
        text.unpersist()
        write_batch(FR.run_log_rows(verdicts, catalog["feeds"], run_ts, exec_type, user_id), runlog, number)
        write_batch(verdicts.select(*FR.RUN_COLUMNS), results, number)
        verdicts.unpersist()
    return read_all(spark, results, FILE_RESULT)


def ingest_payload_stream(stream: DataFrame, catalog: dict[str, DataFrame], state_dir: str) -> DataFrame:
    """Drain the request stream; return one verdict per request id."""
    spark = stream.sparkSession
    results, runlog = f"{state_dir}/results", f"{state_dir}/run_log"
    spec = materialize_spec(
        feed_specs(catalog["feeds"], catalog["column_maps"], catalog["rulesets"], catalog["ruleset_columns"], catalog["transform_rules"])
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        done = earlier(spark, results, batch_id, ["request_id"])
        reqs = batch if done is None else batch.join(done, "request_id", "left_anti")
        first = reqs.groupBy("request_id").agg(F.min("received_at").alias("_first"))
        reqs = reqs.join(first, "request_id", "inner").filter(F.col("received_at") == F.col("_first")).drop("_first")
        v = PR.request_verdicts(reqs, catalog["dest_types"], catalog["feeds"], spec, F.col("received_at")).persist()
        write_batch(v.select(*PR.RUN_COLUMNS), results, batch_id)
        write_batch(FR.run_log_rows(v, catalog["feeds"], F.col("received_at"), "API", 1, exec_method="API", name_col="log_name"), runlog, batch_id)
        v.unpersist()

    drain(stream, handle, f"{state_dir}/checkpoint")
    return read_all(spark, results, PAYLOAD_RESULT)


def runs_stream_counts(stream: DataFrame, state_dir: str) -> DataFrame:
    """Drain the run-log stream; return the counts per (type, day) over all rows so far.

    Each micro-batch adds the counts of its own rows, which are summed up here, so a
    batch costs as much as its rows, however many came before.
    """
    spark = stream.sparkSession
    table = f"{state_dir}/batch_counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("dest_file_id", utc_date("entry_date").alias("day")).agg(
            F.count(F.lit(1)).alias("runs"), F.count_if(F.col("status") != 200).alias("failed")
        )
        write_batch(counts, table, batch_id)

    drain(stream, handle, f"{state_dir}/batch_checkpoint")
    return read_all(spark, table, COUNT_RESULT).groupBy("dest_file_id", "day").agg(F.sum("runs").alias("runs"), F.sum("failed").alias("failed"))
