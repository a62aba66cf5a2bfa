"""Benchmark passages in training documents, found by spaced-seed hashing.

A seed is a fixed mask over eight consecutive words that ignores two of them.  Equal hashes
under a mask in a document and a benchmark item are a hit, even where
an ignored word was replaced.  Each hit lines the item up with the document; a passage counts if
``WINDOW`` words in a row agree but for ``CHANGED`` at most.  The two masks together hit
every such window, wherever its changed words stand.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwash.llm.tables import stored

MASKS = ((0, 1, 2, 3, 6, 7), (0, 1, 3, 5, 6, 7))
SPAN = 8
WINDOW, CHANGED = 13, 2
#: The masks miss some items of up to this many words; these are found by unchanged runs of words.
RUNS = 9
#: Anything but digits, letters and non-ASCII characters separates words.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Seeds that are sent to every executor, about 100 MB; more are joined by a shuffle.
SENT = 2_000_000


def _words(text: str) -> str:
    return f"filter(split(lower({text}), r'{GAP}'), x -> x <> '')"


def _seeds(rows: DataFrame, key: str) -> DataFrame:
    """The hash under each mask at each place of each text: key, at, seed."""
    hashed = rows.selectExpr(key, f"transform({_words('text')}, x -> xxhash64(x)) as w").where(f"size(w) >= {SPAN}")
    hashes = ", ".join(f"xxhash64({m}, {', '.join(f'w[i + {k}]' for k in mask)})" for m, mask in enumerate(MASKS))
    placed = hashed.selectExpr(key, f"posexplode(transform(sequence(0, size(w) - {SPAN}), i -> array({hashes}))) as (at, seeds)")
    return placed.select(key, "at", F.explode("seeds").alias("seed"))


def _runs(items: DataFrame) -> DataFrame:
    """What short items are found by, unchanged runs of words: item_id, item_at, length, seed.

    Items that may have a changed word have two runs, one of which it leaves alone; shorter ones are one run.
    """
    words = items.selectExpr("item_id", f"transform({_words('text')}, x -> xxhash64(x)) as w").where(f"size(w) between 1 and {RUNS}")
    half = f"if(size(w) * {CHANGED} < {WINDOW}, size(w), size(w) div 2)"
    placed = words.selectExpr("item_id", "w", f"explode(array_distinct(array(0, {half} % size(w)))) as item_at", f"{half} as half")
    return placed.selectExpr("item_id", "item_at", "slice(w, item_at + 1, if(item_at = 0, half, size(w))) as run").selectExpr("item_id", "item_at", "size(run) as length", "xxhash64(run) as seed")


def _short_hits(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Where documents hold a run of a short item."""
    runs = stored(_runs(items).distinct(), "benchmark-runs")
    lengths = [r.length for r in runs.select("length").distinct().collect()]  # RUNS at most
    hashed = documents.selectExpr("doc_id", f"transform({_words('text')}, x -> xxhash64(x)) as w")
    placed = [hashed.where(f"size(w) >= {k}").selectExpr("doc_id", f"{k} as length", f"posexplode(transform(sequence(0, size(w) - {k}), i -> xxhash64(slice(w, i + 1, {k})))) as (at, seed)") for k in lengths]
    return reduce(DataFrame.union, placed, hashed.selectExpr("doc_id", "0 as length", "0 as at", "0L as seed").limit(0)).join(runs, ["length", "seed"]).selectExpr("doc_id", "item_id", "at - item_at as start")


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items of which a document holds a passage.

    ``documents`` needs doc_id and text, ``benchmark`` item_id and text; other columns are ignored.
    Case and punctuation don't matter.  An item of under 13 words must occur whole, with one
    changed word if it has seven or more.  Null texts are empty, and items without words are never found.
    Repeated documents count once.  The result has a row for each pair of document and item: doc_id,
    item_id, start (the first word of the lined-up item, from 0; negative if the passage
    begins inside the item), n_equal (its words that agree there) and n_words (of the item).
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").dropDuplicates()
    wanted = stored(_seeds(items, "item_id").withColumnRenamed("at", "item_at").distinct(), "benchmark-seeds")
    if wanted.count() <= SENT:
        wanted = F.broadcast(wanted)
    hits = _seeds(documents, "doc_id").join(wanted, "seed").selectExpr("doc_id", "item_id", "at - item_at as start")
    hits = hits.union(_short_hits(documents, items)).distinct()
    hits = stored(hits, "benchmark-hits")

    held = hits.select("doc_id").distinct()
    texts = documents.join(held, "doc_id").selectExpr("doc_id", f"{_words('text')} as w")
    lined = hits.join(items.selectExpr("item_id", f"{_words('text')} as item"), "item_id")
    # The item's words that agree come from the documents' side before texts and hits multiply.
    lined = lined.groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "start", "item")).alias("found"))
    equal = texts.join(lined, "doc_id").selectExpr("doc_id", "explode(transform(found, f -> struct(f.item_id, f.start, transform(f.item, (x, i) -> if(f.start + i >= 0 and get(w, f.start + i) <=> x, 1, 0)) as same))) as f")
    equal = equal.selectExpr("doc_id", "f.*", f"least({WINDOW}, size(f.same)) as span")
    passes = f"exists(sequence(1, size(same) - span + 1), i -> aggregate(slice(same, i, span), 0, (a, x) -> a + x) >= span - span * {CHANGED} div {WINDOW})"
    passages = equal.where(passes).selectExpr("doc_id", "item_id", "struct(aggregate(same, 0, (a, x) -> a + x) as n_equal, -start as before, size(same) as n_words) as best")
    return passages.groupBy("doc_id", "item_id").agg(F.max("best").alias("best")).selectExpr("doc_id", "item_id", "cast(-best.before as long) as start", "cast(best.n_equal as long) as n_equal", "cast(best.n_words as long) as n_words")
