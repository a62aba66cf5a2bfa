"""URL rules looked up in a sorted digest array.

A rule is a host, which also covers its subdomains, and the beginning of a path.  The rules' 64-bit
xxhash digests lie in a sorted array in one file, followed by the rules' full strings.  Every
executor maps the file into memory, so its Python workers share one copy.  A URL's possible rules are
probed by binary search for a whole batch at once, and the stored string confirms each hit.
"""

from __future__ import annotations

import os
import re
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_URL = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z in lower case, and path; both empty without ``://``."""
    found = _URL.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


def publish(spark: SparkSession, rules: DataFrame) -> tuple[str, list[int]]:
    """Write the digest file and hand it to all executors; gives its name and the distinct lengths of the rules' paths.

    The rules stream through the driver in digest order, so the list may be larger than its memory.
    Of rules with the same host and path, the one that blocks counts.
    """
    listed = rules.selectExpr("lower(host) as host", "path", "verdict").where("host is not null and path is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    keyed = listed.selectExpr("concat(host, path) as rule", "length(host) as cut", "verdict").withColumn("key", F.xxhash64("rule"))
    folder = tempfile.mkdtemp(prefix="url-rules-")
    path = os.path.join(folder, os.path.basename(folder))
    count = 0
    with open(path + ".keys", "wb") as keys, open(path + ".ends", "wb") as ends, open(path + ".text", "wb") as text:
        for row in keyed.orderBy("key", "rule", "cut").toLocalIterator():
            text.write(f"{row.cut} {row.verdict} {row.rule}".encode())
            keys.write(np.int64(row.key).tobytes())
            ends.write(np.int64(text.tell()).tobytes())
            count += 1
    with open(path, "wb") as whole:
        whole.write(np.int64(count).tobytes())
        for kind in (".keys", ".ends", ".text"):
            with open(path + kind, "rb") as part:
                while block := part.read(1 << 24):
                    whole.write(block)
    spark.sparkContext.addFile(path)
    return os.path.basename(path), sorted(x[0] for x in listed.selectExpr("length(path)").distinct().toLocalIterator())


class DigestArray:
    """The published file, mapped into memory."""

    def __init__(self, path: str) -> None:
        data = np.memmap(path, np.uint8, "r")
        count = int(data[:8].view(np.int64)[0])
        self.keys, self.ends = data[8 : 8 + 8 * count].view(np.int64), data[8 + 8 * count : 8 + 16 * count].view(np.int64)
        self.text = data[8 + 16 * count :]

    def find(self, hosts: list[str], paths: list[str]) -> list[str | None]:
        """The verdict of the rule for each pair of host and path prefix, if there is one."""
        wanted = [h + p for h, p in zip(hosts, paths)]
        keys = np.fromiter((xxhash.xxh64_intdigest(x, 42) for x in wanted), np.uint64, len(wanted)).view(np.int64)
        at, end = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, side="right")
        out: list[str | None] = [None] * len(wanted)
        for i in np.flatnonzero(at < end).tolist():
            for k in range(at[i], end[i]):  # several only if digests collide or hosts and paths join up alike
                cut, verdict, rule = self.text[self.ends[k - 1] if k else 0 : self.ends[k]].tobytes().decode().split(" ", 2)
                if rule == wanted[i] and int(cut) == len(hosts[i]):
                    out[i] = verdict
        return out


def _verdicts(name: str, lengths: list[int], otherwise: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = DigestArray(SparkFiles.get(name))
        for batch in batches:
            pairs = [split_url(x) for x in batch.column("url").to_pylist()]
            rows, hosts, paths = [], [], []
            for row, (host, path) in enumerate(pairs):
                labels = host.split(".")
                for k in range(len(labels)):
                    for length in lengths:
                        if length <= len(path):
                            rows.append(row)
                            hosts.append(".".join(labels[k:]))
                            paths.append(path[:length])
            best: dict[int, tuple[int, int, str, str]] = {}
            for row, host, path, verdict in zip(rows, hosts, paths, rules.find(hosts, paths)):
                if verdict:
                    best[row] = max(best.get(row, (0, 0, "", "")), (len(host) + len(path), len(host), host + path, verdict))
            found = [best.get(row, (0, 0, None, otherwise)) for row in range(len(pairs))]
            columns = [[h for h, _ in pairs], [p for _, p in pairs], [x[2] for x in found], [x[3] for x in found]]
            yield pa.record_batch([batch.column("page_id"), *[pa.array(x, pa.string()) for x in columns]], names=["page_id", "host", "path", "rule", "verdict"])

    return run


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Each page's host, path, the longest rule that fits it, and that rule's verdict.

    ``pages`` needs page_id and url, ``rules`` host, path and verdict; other columns are ignored.  A
    page that no rule fits, such as one with a null or odd URL, gets ``otherwise``.  Repeated rows
    give repeated results.
    """
    name, lengths = publish(pages.sparkSession, rules)
    return pages.select(F.col("page_id").cast("long"), "url").mapInArrow(_verdicts(name, lengths, otherwise), "page_id long, host string, path string, rule string, verdict string")
