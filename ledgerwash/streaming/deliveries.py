"""Deliveries of clean text from two streams, extract files and payload requests, in one record.

Micro-batches only store what arrives, so the lines of a file may come in several
parts.  What has no entry in the record is then judged, its clean text is written, and its entries are
added last.  A run that stops before that is repeated by the next one under the same number, which
replaces the text written so far: nothing is lost and nothing is delivered twice.  A file of which a run saw only
a part is judged again once more lines arrived; its newest entry counts, and names the run whose text is valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.mapping import feed_specs, materialize_spec
from ..plans import file_run as FR
from ..plans import payload_run as PR
from ..sources.sinks import write_text_outputs
from ..sources.tables import FILE_KEY
from .ingest import drain
from .progress import next_batch, read_all, write_batch

UNIT = ["source", "source_id", "arrived_at"]
RECORD = "source string, source_id string, arrived_at timestamp, output_name string, status int, seen bigint, lines bigint, bytes bigint, run int"
_FILE_ID = "concat(folder, '/', file_name)"


def _first_rows(requests: DataFrame) -> DataFrame:
    """Each request as it came first; its retries are left out."""
    first = requests.groupBy("request_id").agg(F.min("received_at").alias("received_at"))
    return requests.join(first, ["request_id", "received_at"], "left_semi")


def _current(record: DataFrame) -> DataFrame:
    """The newest entry of each file and request."""
    values = [c for c in record.columns if c not in UNIT]
    return record.groupBy(*UNIT).agg(F.max_by(F.struct(*values), "run").alias("now")).select(*UNIT, "now.*")


def _file_text(lines: DataFrame, files: DataFrame, catalog: dict[str, DataFrame], spec: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The judged files, and the output lines of the accepted ones."""
    verdicts = FR.file_verdicts(lines, catalog["feeds"], catalog["erp_clients"], spec).select(*FILE_KEY, "settings_id", "status").persist()
    text = FR.file_outputs(lines, verdicts, catalog["feeds"], spec)
    unit = ("'file' AS source", "{0} AS source_id", "arrived_at")
    judged = verdicts.join(files, list(FILE_KEY)).selectExpr(*(x.format(_FILE_ID) for x in unit), "file_name AS output_name", "status", "seen")
    return judged, text.selectExpr(*(x.format("concat(folder, '/', output_name)") for x in unit), "output_name", "pos", "sub", "text")


def _request_text(requests: DataFrame, catalog: dict[str, DataFrame], spec: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The judged requests, and the output lines of the accepted ones."""
    verdicts = PR.request_verdicts(requests, catalog["dest_types"], catalog["feeds"], spec, F.col("received_at"))
    verdicts = verdicts.select("request_id", "received_at", "settings_id", "status", "output_name").persist()
    unit = ("'payload' AS source", "CAST(request_id AS STRING) AS source_id", "received_at AS arrived_at")
    text = PR.payload_outputs(requests, verdicts, spec).join(verdicts.select("request_id", "received_at"), "request_id")
    return verdicts.selectExpr(*unit, "output_name", "status", "CAST(NULL AS BIGINT) AS seen"), text.selectExpr(*unit, "output_name", "pos", "0L AS sub", "text")


def stream_deliveries(lines: DataFrame, requests: DataFrame, catalog: dict[str, DataFrame], state_dir: str) -> DataFrame:
    """Drain both streams, deliver what is new and return all deliveries so far.

    ``state_dir`` keeps the streams' progress, the record and the clean text, one folder per
    delivery under ``outputs``.  The result has a row for each accepted file and request, with the lines
    and the UTF-8 bytes of its text, each line ended by one line feed.
    """
    spark = lines.sparkSession
    arrived, record, outputs = (f"{state_dir}/{x}" for x in ("arrived", "record", "outputs"))
    spec = materialize_spec(feed_specs(*(catalog[x] for x in ("feeds", "column_maps", "rulesets", "ruleset_columns", "transform_rules"))))

    for stream, name in ((lines, "lines"), (requests, "requests")):
        drain(stream, lambda batch, number, name=name: write_batch(batch, f"{arrived}/{name}", number), f"{state_dir}/checkpoint/{name}")
    done = _current(read_all(spark, record, RECORD))
    all_lines = read_all(spark, f"{arrived}/lines", lines.schema)
    seen = all_lines.groupBy(*FILE_KEY).agg(F.count_distinct("line_no").alias("seen")).selectExpr("*", f"{_FILE_ID} AS source_id")
    files = done.where("source = 'file'").selectExpr("source_id", "arrived_at", "seen AS before")
    new_files = seen.join(files, ["source_id", "arrived_at"], "left").where("before IS NULL OR seen > before").select(*FILE_KEY, "seen").persist()
    new_lines = all_lines.join(new_files, list(FILE_KEY), "left_semi")
    known = done.where("source = 'payload'").selectExpr("CAST(source_id AS BIGINT) AS request_id")
    new_requests = _first_rows(read_all(spark, f"{arrived}/requests", requests.schema)).join(known, "request_id", "left_anti")

    if not (new_lines.isEmpty() and new_requests.isEmpty()):
        number = next_batch(spark, record)
        judged, text = zip(_file_text(new_lines, new_files, catalog, spec), _request_text(new_requests.select(requests.columns), catalog, spec))
        text = text[0].unionByName(text[1]).persist()
        write_text_outputs(text, f"{outputs}/batch_id={number}", name_cols=(*UNIT, "output_name"), order_cols=("pos", "sub"), mode="overwrite")
        sizes = text.groupBy(*UNIT).agg(F.count("*").alias("lines"), F.sum(F.octet_length("text") + 1).cast("bigint").alias("bytes"))
        write_batch(judged[0].unionByName(judged[1]).join(sizes, UNIT, "left").withColumn("run", F.lit(number)), record, number)
        text.unpersist()
    new_files.unpersist()
    return _current(read_all(spark, record, RECORD)).where("status = 200").select(*UNIT, "output_name", "lines", "bytes")
