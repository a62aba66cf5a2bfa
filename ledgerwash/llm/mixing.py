"""Mixing sources to target weights by Sainte-Laguë apportionment of equal-token blocks.

Every source gets whole blocks of words by the highest quotients target / (2 k + 1).
A source's blocks are apportioned to its shards in the same way.  In a shard, the
documents stand in a seeded order on a circle, and the blocks follow one another from
a seeded start; a second lap repeats documents.  All of it is DataFrame work
on one small row per document, and a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwash.llm.tables import stored

WORDS = r"[^\x20\x09-\x0D]+"


def targets(sizes: DataFrame, total: float, repeats: float) -> DataFrame:
    """Add ``target``: ``total`` words shared by weight, at most ``repeats`` times a source's size, the excess reshared.

    ``sizes`` has a row for each source: source_no, source_size and weight (over 0).  The targets are
    min(cap, weight * level) with the one level at which they add up to ``total``; the level is
    the largest of those that result when the sources with the smallest caps for their weight are full.
    """
    capped = sizes.withColumn("cap", F.col("source_size") * F.lit(float(repeats)))
    order = "over (order by cap / weight, source_no rows between"
    levels = capped.selectExpr("*", f"({float(total)!r}D - coalesce(sum(cap) {order} unbounded preceding and 1 preceding), 0)) / sum(weight) {order} current row and unbounded following) as level")
    return levels.selectExpr("source_no", "source_size", "least(cap, weight * max(level) over (order by 1 rows between unbounded preceding and unbounded following)) as target")


def apportion(rows: DataFrame, group: str, key: str, weight: str, seats: str) -> DataFrame:
    """Give each group's ``seats`` to its rows by the highest quotients weight / (2 k + 1); adds ``got``.

    A row surely gets the seats that it has at a divisor too large for all seats, and none
    beyond those at one too small; only the few between are ranked.  Groups without weight get nothing.
    """
    by = f"over (partition by {group})"
    share = f"if({weight} > 0, {weight} / sum({weight}) {by}, 0D)"
    sized = rows.selectExpr("*", f"{share} as share", f"count(1) {by} as n")
    sized = sized.selectExpr("*", f"cast(floor(share * greatest({seats} - n / 2D, 0D) + 0.5) as long) as sure", f"if(share > 0, cast(floor(share * ({seats} + n / 2D) + 0.5) as long) + 1, 0L) as most")
    sized = sized.selectExpr("*", f"{seats} - sum(sure) {by} as open")
    few = sized.where("most > sure").selectExpr(group, key, "open", "share", "explode(sequence(sure, most - 1)) as k")
    ranked = few.selectExpr("*", f"row_number() over (partition by {group} order by share / (2 * k + 1) desc, {key}, k) as place")
    won = ranked.where("place <= open").groupBy(group, key).agg(F.count("*").alias("extra"))
    return sized.join(won, [group, key], "left").select(*rows.columns, F.expr("sure + coalesce(extra, 0)").alias("got"))


def mix(documents: DataFrame, weights: list[float], share: float = 1.5, repeats: int = 2, block: int = 64, shard_rows: int = 2000, seed: int = 7) -> DataFrame:
    """How many words of each document the mix takes.

    ``documents`` needs doc_id, text and source; other columns are ignored.  Sources in the order of
    their code points, null last, get ``weights`` in turn, and together ``share`` times all words.
    ``repeats`` is how often a word can be taken.  A null or empty text has size 0 and
    is never taken.  Repeated rows are rows of their own.

    The result has a row for each input row: doc_id, source, size, source_size, target (both of the source),
    taken, and what to take: ``laps`` whole copies, then ``head`` words from
    the document's start and ``middle`` words from word ``skip`` on.
    """
    sizes = stored(documents.select(F.col("doc_id").cast("long"), "source", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    listed = ", ".join(f"{float(x)!r}D" for x in weights)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    sources = stored(sources.selectExpr("source", "source_size", "rows", "cast(row_number() over (order by source asc nulls last) as int) as source_no").selectExpr("*", f"element_at(array({listed}), (source_no - 1) % {len(weights)} + 1) as weight"), "mix-sources")
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]

    quota = targets(sources, share * total, repeats).selectExpr("*", "1 as mix", f"{round(share * total / block)}L as blocks")
    quota = apportion(quota, "mix", "source_no", "target", "blocks").select("source_no", "target", F.col("got").alias("source_blocks"))
    # A source has shards by its own rows: large ones stay bounded, and none is so small that whole blocks misfit it.
    sources = stored(sources.join(quota, "source_no").selectExpr("source", "source_no", "source_size", "target", "source_blocks", f"cast(ceil(rows / {shard_rows}) as long) as shards"), "mix-quotas")

    dealt = sizes.join(sources.selectExpr("source as s", "shards"), F.col("source").eqNullSafe(F.col("s")))
    dealt = dealt.withColumn("place", F.xxhash64("doc_id", F.lit(seed))).selectExpr("doc_id", "source", "size", "place", "pmod(place, shards) as shard")
    cells = dealt.groupBy("source", "shard").agg(F.sum("size").cast("double").alias("words"))
    cells = cells.join(sources, cells.source.eqNullSafe(sources.source)).select(cells.source, "source_no", "shard", "source_size", "target", "words", "source_blocks")
    cells = apportion(cells, "source_no", "shard", "words", "source_blocks")
    # Laps round the shard's circle of words, and the seeded stretch that the last lap takes.
    cells = cells.selectExpr("source", "shard", "source_size", "target", "cast(words as long) as words", f"least(got * {block}, {repeats} * cast(words as long)) as wanted", f"pmod(xxhash64(source_no, shard, {seed}), greatest(cast(words as long), 1L)) as from")
    cells = stored(cells.selectExpr("source as s", "shard as h", "source_size", "target", "words", "from", "coalesce(wanted div nullif(words, 0), 0) as laps", "coalesce(wanted % nullif(words, 0), 0) as part"), "mix-cells")

    placed = dealt.selectExpr("*", "sum(size) over (partition by source, shard order by place, doc_id, size rows unbounded preceding) - size as at")
    joined = placed.join(cells, placed.source.eqNullSafe(cells.s) & (placed.shard == cells.h))
    taken = joined.selectExpr(
        "doc_id", "source", "size", "source_size", "target", "laps",
        "greatest(least(at + size, from + part - words) - at, 0) as head",
        "greatest(from - at, 0) as skip",
        "greatest(least(at + size, from + part) - greatest(at, from), 0) as middle",
    )
    return taken.selectExpr("doc_id", "source", "size", "source_size", "target", "laps * size + head + middle as taken", "laps", "head", "skip", "middle")


def mixed_documents(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents that the mix takes, with all their columns: a row for each copy.

    A document of which the last lap takes only a part comes with the words of that part, joined by
    single spaces.  Of several rows with one doc_id, the plan's smallest decision counts for each.
    """
    parts = plan.where("taken > 0").groupBy("doc_id").agg(F.min(F.struct("laps", "head", "skip", "middle", "size")).alias("part"))
    copies = F.expr(f"""concat(array_repeat(document.text, cast(part.laps as int)), case
        when part.head + part.middle = 0 then array()
        when part.head + part.middle >= part.size then array(document.text)
        else transform(array(regexp_extract_all(document.text, r'{WORDS}', 0)), w -> array_join(concat(
            slice(w, 1, cast(part.head as int)), slice(w, cast(part.skip as int) + 1, cast(part.middle as int))), ' ')) end)""")
    # The document's own columns stay in a struct, so that none can clash with the plan's.
    own = documents.select("doc_id", F.struct("*").alias("document"))
    rows = own.join(parts, "doc_id").select("document", F.explode(copies).alias("text"))
    return rows.select(*[F.col("text") if c == "text" else F.col("document").getField(c).alias(c) for c in documents.columns])
