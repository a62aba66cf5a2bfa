"""Which feed an unclaimed file was probably meant for, judged by the names in its header."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import patterns as P
from ..sources import delimited as D
from ..sources.files import feed_routes, with_route
from ..sources.tables import FILE_KEY


def suggest_feeds(lines: DataFrame, feeds: DataFrame, clients: DataFrame, column_maps: DataFrame) -> DataFrame:
    """For every file without exactly one feed, the feeds whose mapping fits its header best.

    A file that several feeds match is compared with these, any other with all feeds of its
    folder's client.  The best feeds share a name with the header and have the fewest names that only
    one side has; equally good ones all appear.  A file without such a feed has one row with a null feed.
    """
    routes = feed_routes(feeds, clients).drop("mapped")
    files = with_route(D.file_extents(lines), feed_routes(feeds, clients)).where("matches != 1").select(*FILE_KEY, "matches")
    candidates = files.join(routes, "folder").where("matches = 0 OR (startswith(file_name, prefix) AND endswith(file_name, '.' || extension))")
    candidates = candidates.select(*FILE_KEY, "settings_id", D.delimiter_char(F.col("column_delimiter")).alias("delim"))

    mapped = column_maps.where(F.col("source_column") != P.BLANK_SOURCE).groupBy("settings_id").agg(F.collect_set("source_column").alias("sources"))
    fits = D.with_headers(candidates, lines).join(mapped, "settings_id").select(
        *FILE_KEY, "settings_id", F.size(F.array_intersect("sources", "header")).alias("matched"),
        F.array_sort(F.array_except("sources", "header")).alias("missing"), F.array_sort(F.array_except("header", "sources")).alias("unused"),
    ).where("matched > 0")
    rank = F.rank().over(Window.partitionBy(*FILE_KEY).orderBy(F.size("missing") + F.size("unused")))
    best = fits.withColumn("_rank", rank).where("_rank = 1").drop("_rank")

    none = F.array().cast("array<string>")
    return files.select(*FILE_KEY).join(best, list(FILE_KEY), "left").select(
        *FILE_KEY, "settings_id", F.coalesce("matched", F.lit(0)).alias("matched"),
        F.coalesce("missing", none).alias("missing"), F.coalesce("unused", none).alias("unused"),
    )
