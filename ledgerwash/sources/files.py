"""Uploaded extract files: listing, names, headers, arrival and copies.

Files arrive as physical lines in ``extract_lines``; a file is one distinct
(folder, file_name, arrived_at), and rows equal in those plus ``line_no`` are
copies of one line.  Everything here works on per-file aggregates computed
with partial aggregation, so no file's lines are gathered into one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import stamp_micros
from .tables import FILE_KEY



def distinct_lines(lines: DataFrame) -> DataFrame:
    """Drop copies of a line: rows equal in the file key and line number are
    identical, so a plain distinct (a hash aggregate on the row) removes them."""
    return lines.select(*FILE_KEY, "line_no", "line_text").distinct()


def distinct_files(lines: DataFrame) -> DataFrame:
    return lines.select(*FILE_KEY).distinct()


def name_tokens(file_name: Column) -> Column:
    """The name without its last extension, split on '_'."""
    stem = F.regexp_replace(file_name, r"\.[^.]*\z", "")
    return F.split(stem, "_", -1)


def parse_file_name(names: DataFrame) -> DataFrame:
    """Type, system, config and stamp tokens of each distinct file name."""
    t = name_tokens(F.col("file_name"))
    return names.select("file_name").distinct().select(
        "file_name",
        F.get(t, 0).alias("file_type"),
        F.get(t, 1).alias("system"),
        F.get(t, 2).alias("config"),
        F.get(t, 3).alias("stamp"),
    )


def name_time(file_name: Column) -> Column:
    """Epoch microseconds of the name's stamp token read as UTC, or null if it is not a valid yyyyMMddHHmmss."""
    return stamp_micros(F.get(name_tokens(file_name), 3))


def late_arrivals(lines: DataFrame, min_hours: float = 24.0) -> DataFrame:
    files = distinct_files(lines).withColumn("_t", name_time(F.col("file_name")))
    lag = (F.unix_micros("arrived_at") - F.col("_t")) / F.lit(3_600_000_000.0)
    return (
        files.filter(F.col("_t").isNotNull())
        .withColumn("lag_hours", lag.cast("double"))
        .filter(F.col("lag_hours") > min_hours)
        .select(*FILE_KEY, "lag_hours")
    )


def feed_routes(feeds: DataFrame, clients: DataFrame, mapped: DataFrame | None = None) -> DataFrame:
    """Per feed of a known client, the folder, name prefix and extension of its files.

    ``mapped`` tells whether the feed is among the feeds of ``mapped`` (without them, always true).
    """
    r = feeds.join(clients, "client_id").select(
        F.concat(F.lit("inbound/"), F.col("client_short")).alias("folder"), F.col("file_name_start").alias("prefix"),
        F.col("file_name_format").alias("extension"), "settings_id", "column_delimiter",
    )
    if mapped is None:
        return r.withColumn("mapped", F.lit(True))
    r = r.join(mapped.select("settings_id", F.lit(True).alias("mapped")).distinct(), "settings_id", "left")
    return r.withColumn("mapped", F.coalesce("mapped", F.lit(False)))


def with_feeds(files: DataFrame, routes: DataFrame) -> DataFrame:
    """Every file with each feed that its folder and name match; other rows have a null ``settings_id``.

    Feeds are found by equality: a name is cut to each length that a prefix of its
    folder's feeds has, so neither files nor feeds are compared one by one.
    """
    lengths = routes.groupBy("folder").agg(F.collect_set(F.length("prefix")).alias("_lengths"))
    cut = files.join(lengths, "folder", "left").withColumn("_length", F.explode_outer(F.expr("filter(_lengths, n -> n <= length(file_name))")))
    cut = cut.withColumn("prefix", F.expr("left(file_name, _length)")).drop("_lengths", "_length")
    found = cut.join(routes, ["folder", "prefix"], "left")
    fits = F.col("file_name").endswith(F.concat(F.lit("."), F.col("extension")))
    return found.withColumn("settings_id", F.when(fits, F.col("settings_id"))).drop("prefix", "extension")


def with_route(files: DataFrame, routes: DataFrame) -> DataFrame:
    """Every file with its number of feeds and, when exactly one applies, that feed, its delimiter and whether it is mapped."""
    own = [c for c in files.columns if c not in FILE_KEY]
    only = lambda c: F.min(F.when(F.col("settings_id").isNotNull(), F.col(c))).alias(c)
    r = with_feeds(files, routes).groupBy(*FILE_KEY, *own).agg(
        F.count("settings_id").alias("matches"), *[only(c) for c in ("settings_id", "column_delimiter", "mapped")]
    )
    one = F.col("matches") == 1
    return r.select(
        *FILE_KEY, *own, "matches", F.when(one, F.col("settings_id")).alias("settings_id"),
        F.when(one, F.col("column_delimiter")).alias("column_delimiter"), (one & F.col("mapped")).alias("mapped"),
    )


def discover_files(files: DataFrame, feeds: DataFrame, clients: DataFrame) -> DataFrame:
    """(feed, file) pairs where the file is in the feed's folder and matches its prefix and extension."""
    return with_feeds(files, feed_routes(feeds, clients)).where("settings_id IS NOT NULL").select("settings_id", *FILE_KEY)


def route_files(files: DataFrame, feeds: DataFrame, clients: DataFrame) -> DataFrame:
    """Every file with its number of candidate feeds and the feed when exactly one applies."""
    status = F.when(F.col("matches") != 1, F.lit(401)).cast("int").alias("status")
    return with_route(files, feed_routes(feeds, clients)).select(*FILE_KEY, "matches", "settings_id", status)


def first_lines(lines: DataFrame) -> DataFrame:
    """Per file, the text of its lowest-numbered line."""
    return lines.groupBy(*FILE_KEY).agg(F.min_by("line_text", "line_no").alias("first_line"))


def discover_headers(lines: DataFrame) -> DataFrame:
    """Header names of every file, split on tab whatever the file's delimiter."""
    h = first_lines(lines).withColumn("_h", F.regexp_extract("first_line", r"^[^\r\n]*", 0))
    return h.select(*FILE_KEY, F.posexplode(F.split("_h", "\t", -1)).alias("_p", "column_name")).select(
        *FILE_KEY, (F.col("_p") + 1).cast("int").alias("position"), "column_name"
    )


def positioned_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with ``pos``, their 0-based position in line order within the file."""
    from ..operators.sequence import exclusive_offsets

    d = distinct_lines(lines).withColumn("_one", F.lit(1))
    return exclusive_offsets(d, list(FILE_KEY), "line_no", "_one", out="pos").drop("_one")


def content_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: line count, text size and two order-aware 64-bit content hashes."""
    return lines.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.length("line_text").cast("bigint")).alias("_len"),
        F.bit_xor(F.xxhash64("pos", "line_text")).alias("_h1"),
        F.bit_xor(F.xxhash64("line_text", F.col("pos") * 7919)).alias("_h2"),
    )


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files whose content repeats an earlier file of the same folder.

    Content is the sequence of a file's distinct lines in line order.  Files
    are grouped by a content fingerprint; each non-original is then confirmed
    against its original position by position, so equal fingerprints alone
    never report a copy.
    """
    d = positioned_lines(lines).select(*FILE_KEY, "pos", "line_text")
    fp = content_fingerprints(d)
    grp = ["folder", "_n", "_len", "_h1", "_h2"]
    first = fp.groupBy(*grp).agg(F.min(F.struct("arrived_at", "file_name")).alias("o"), F.count(F.lit(1)).alias("_g"))
    pairs = (
        fp.join(first.filter(F.col("_g") > 1), grp, "inner")
        .filter((F.col("arrived_at") != F.col("o.arrived_at")) | (F.col("file_name") != F.col("o.file_name")))
        .select(
            *FILE_KEY,
            F.col("o.file_name").alias("original_file_name"),
            F.col("o.arrived_at").alias("original_arrived_at"),
            "_n",
        )
    )
    # Only copies and their originals take part in the line-by-line check.
    originals = pairs.select(
        "folder", F.col("original_file_name").alias("file_name"), F.col("original_arrived_at").alias("arrived_at")
    ).distinct()
    mine = pairs.join(d, list(FILE_KEY), "inner")
    theirs = d.join(originals, list(FILE_KEY), "left_semi").select(
        "folder",
        F.col("file_name").alias("original_file_name"),
        F.col("arrived_at").alias("original_arrived_at"),
        "pos",
        F.col("line_text").alias("_orig_text"),
    )
    same = mine.join(theirs, ["folder", "original_file_name", "original_arrived_at", "pos"], "inner").filter(
        F.col("line_text") == F.col("_orig_text")
    )
    confirmed = same.groupBy(*FILE_KEY, "original_file_name", "original_arrived_at", "_n").agg(
        F.count(F.lit(1)).alias("_same")
    )
    return confirmed.filter(F.col("_same") == F.col("_n")).select(
        *FILE_KEY, "original_file_name", "original_arrived_at"
    )


# ---- reference SQL (DuckDB), used as test oracles --------------------------------------

PARSE_FILE_NAME_SQL = """
WITH n AS (SELECT DISTINCT file_name FROM extract_lines),
s AS (SELECT file_name, string_split(regexp_replace(file_name, '\\.[^.]*$', ''), '_') AS t FROM n)
SELECT file_name, t[1] AS file_type, t[2] AS system, t[3] AS config, t[4] AS stamp FROM s
"""

LATE_ARRIVALS_SQL = """
WITH f AS (SELECT DISTINCT folder, file_name, arrived_at FROM extract_lines),
s AS (SELECT *, string_split(regexp_replace(file_name, '\\.[^.]*$', ''), '_')[4] AS stamp FROM f),
t AS (SELECT *, CASE WHEN regexp_full_match(stamp, '[0-9]{14}') THEN try_strptime(stamp, '%Y%m%d%H%M%S') END AS name_time FROM s)
SELECT folder, file_name, arrived_at,
       (epoch_us(arrived_at) - epoch_us(name_time)) / 3600000000.0 AS lag_hours
FROM t WHERE name_time IS NOT NULL AND (epoch_us(arrived_at) - epoch_us(name_time)) / 3600000000.0 > 24
"""

DISCOVER_FILES_SQL = """
WITH f AS (SELECT DISTINCT folder, file_name, arrived_at FROM extract_lines),
s AS (SELECT fd.settings_id, 'inbound/' || c.client_short AS folder, fd.file_name_start, fd.file_name_format
      FROM feeds fd JOIN erp_clients c USING (client_id))
SELECT s.settings_id, f.folder, f.file_name, f.arrived_at
FROM f JOIN s ON f.folder = s.folder
WHERE starts_with(f.file_name, s.file_name_start) AND suffix(f.file_name, '.' || s.file_name_format)
"""

ROUTE_FILES_SQL = """
WITH f AS (SELECT DISTINCT folder, file_name, arrived_at FROM extract_lines),
s AS (SELECT fd.settings_id, 'inbound/' || c.client_short AS folder, fd.file_name_start, fd.file_name_format
      FROM feeds fd JOIN erp_clients c USING (client_id)),
m AS (SELECT f.folder, f.file_name, f.arrived_at, count(*) AS matches, min(s.settings_id) AS sid
      FROM f JOIN s ON f.folder = s.folder
      WHERE starts_with(f.file_name, s.file_name_start) AND suffix(f.file_name, '.' || s.file_name_format)
      GROUP BY ALL)
SELECT f.folder, f.file_name, f.arrived_at, coalesce(m.matches, 0) AS matches,
       CASE WHEN m.matches = 1 THEN m.sid END AS settings_id,
       CAST(CASE WHEN m.matches = 1 THEN NULL ELSE 401 END AS INTEGER) AS status
FROM f LEFT JOIN m USING (folder, file_name, arrived_at)
"""

DISCOVER_HEADERS_SQL = """
WITH h AS (SELECT folder, file_name, arrived_at, regexp_extract(min_by(line_text, line_no), '^[^\\r\\n]*') AS t
           FROM extract_lines GROUP BY ALL),
p AS (SELECT folder, file_name, arrived_at, string_split(t, chr(9)) AS names FROM h)
SELECT folder, file_name, arrived_at, CAST(generate_subscripts(names, 1) AS INTEGER) AS position, unnest(names) AS column_name FROM p
"""

REDELIVERED_FILES_SQL = """
WITH d AS (SELECT DISTINCT folder, file_name, arrived_at, line_no, line_text FROM extract_lines),
c AS (SELECT folder, file_name, arrived_at, string_agg(line_text, chr(1) ORDER BY line_no) AS content,
             count(*) AS n FROM d GROUP BY ALL),
o AS (SELECT *, min((arrived_at, file_name)) OVER (PARTITION BY folder, content, n) AS first,
             count(*) OVER (PARTITION BY folder, content, n) AS g FROM c)
SELECT folder, file_name, arrived_at, first[2] AS original_file_name, first[1] AS original_arrived_at
FROM o WHERE g > 1 AND (arrived_at, file_name) <> first
"""
