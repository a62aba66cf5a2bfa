"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

The documents' n-gram sets are the rows of a sparse incidence matrix.  Its
product with its own transpose holds the overlap of every two documents; this
module computes only the blocks and entries that can reach the threshold:

* A matrix column (an n-gram) is used for a document only while the n-grams that
  follow in a fixed order would still suffice for the threshold.  The order puts
  rare n-grams first, by a fixed-size table of counts over all documents, so
  passages that many documents share are hardly ever used.
* Each column is a block.  Every document of a block is first compared with one
  other only.  Documents then known to be connected need no further comparison; the
  rest are paired if their sizes allow the threshold.
* Pairs that differ in too many bits of a fixed-size digest can't reach the threshold and go.  The others get
  their exact overlap count, which decides.  What a long block's members leave unconnected is multiplied in
  tiles of bounded size that give links only, never a row for each pair.

No pair that reaches the threshold between two unconnected groups is left out, so
the groups are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwash.llm.components import components
from ledgerwash.llm.shingles import mix, shingle_sets, slices
from ledgerwash.llm.tables import discard, release_shuffles, stored

COUNTERS = 1 << 20
CHUNKS = 64
#: Each bit in which two documents differ stands for an n-gram that one of them lacks, which rules most pairs out.
BITS = 2048
#: How often each member of a long block is compared with another one before all are compared.
HUBS = 1
#: The longest block whose pairs become rows; longer ones are multiplied in tiles.
SHORT = 32
#: Documents on each side of one matrix product.
TILE = 1024

_FACTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("node", T.LongType()), T.StructField("n", T.IntegerType()), T.StructField("bits", T.ArrayType(T.LongType())), T.StructField("chunk", T.IntegerType()), T.StructField("counts", T.BinaryType())])
_ENTRIES = T.StructType([T.StructField("gram", T.LongType()), T.StructField("node", T.LongType()), T.StructField("n", T.IntegerType()), T.StructField("at", T.IntegerType())])


def _node(grams: np.ndarray) -> int:
    """A key for a set of n-grams: equal sets have equal keys."""
    with np.errstate(over="ignore"):
        return int(mix(np.array([np.sum(mix(grams ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64) + np.uint64(len(grams))])).view(np.int64)[0])


def _bits(sets: list[np.ndarray]) -> pa.ListArray:
    """For each set, BITS bits that tell which n-grams it may hold, as 64-bit values."""
    marks = np.zeros((len(sets), BITS), bool)
    marks[np.repeat(np.arange(len(sets)), list(map(len, sets))), (np.concatenate(sets) >> np.uint64(40)).astype(np.int64) % BITS] = True
    values = np.packbits(marks, axis=1).view("<i8").ravel()
    return pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * (BITS // 64), pa.int32()), pa.array(values))


def _facts(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document, then this task's n-gram counts."""
        schema = pa.schema([("doc_id", pa.int64()), ("node", pa.int64()), ("n", pa.int32()), ("bits", pa.list_(pa.int64())), ("chunk", pa.int32()), ("counts", pa.binary())])
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part.column("text"), width)
                counts += np.bincount((np.concatenate(sets) & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
                k = len(sets)
                yield pa.record_batch([part.column("doc_id"), pa.array([_node(x) for x in sets], pa.int64()), pa.array([len(x) for x in sets], pa.int32()), _bits(sets), pa.nulls(k, pa.int32()), pa.nulls(k, pa.binary())], schema=schema)
        if counts.any():
            own = [x.astype("<i8").tobytes() for x in counts.reshape(CHUNKS, -1)]
            yield pa.record_batch([pa.nulls(CHUNKS, pa.int64()), pa.nulls(CHUNKS, pa.int64()), pa.nulls(CHUNKS, pa.int32()), pa.nulls(CHUNKS, pa.list_(pa.int64())), pa.array(range(CHUNKS), pa.int32()), pa.array(own, pa.binary())], schema=schema)

    return run


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each chunk of counters in this task."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            sums[chunk] = sums.get(chunk, 0) + np.frombuffer(counts.as_buffer(), "<i8")
    yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], names=["chunk", "counts"])


def _levels(facts: DataFrame) -> np.ndarray:
    """How far each counter stands out from the others, 0 for most: COUNTERS bytes, however large the corpus."""
    counts = np.zeros((CHUNKS, COUNTERS // CHUNKS))
    rows = facts.where("chunk is not null").select("chunk", "counts").repartition(CHUNKS, "chunk").mapInArrow(_summed, "chunk int, counts binary")
    for row in rows.toLocalIterator():
        counts[row.chunk] = np.frombuffer(row.counts, "<i8")
    counts = counts.ravel()
    usual = np.median(counts)
    return np.clip(4 * np.log2(np.maximum(1, (counts - usual) / (3 * np.sqrt(usual) + 1))), 0, 255).astype(np.uint8)


def _entries(width: int, percent: int, levels):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's n-grams that can be the first, in the common order, that it shares with a similar one."""
        for batch in batches:
            for part in slices(batch):
                grams, nodes, sizes, places = [], [], [], []
                for x in shingle_sets(part.column("text"), width):
                    if len(x):
                        used = len(x) - -(-percent * len(x) // 100) + 1
                        order = np.argsort(levels.value[(x & np.uint64(COUNTERS - 1)).astype(np.int64)], kind="stable")[:used]
                        grams.append(x[order])
                        nodes.append(np.full(used, _node(x)))
                        sizes.append(np.full(used, len(x), np.int32))
                        places.append(np.arange(used, dtype=np.int32))
                if grams:
                    yield pa.record_batch([pa.array(np.concatenate(grams).view(np.int64)), pa.array(np.concatenate(nodes)), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(places))], names=["gram", "node", "n", "at"])

    return run


def _own_texts(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows without other texts under the same doc_id, which are other nodes'."""
        for batch in batches:
            for part in slices(batch):
                nodes = [_node(x) for x in shingle_sets(part.column("text"), width)]
                yield part.filter(pa.array([a == b for a, b in zip(nodes, part.column("node").to_pylist())], pa.bool_()))

    return run


def _reached(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The pairs whose texts' exact overlap reaches the threshold."""
        for batch in batches:
            for part in slices(batch, "y"):
                own, which = np.unique(part.column("a").to_numpy(), return_index=True)
                sets = dict(zip(own.tolist(), shingle_sets(part.column("x").take(pa.array(which)), width)))
                found = []
                for a, y in zip(part.column("a").to_pylist(), shingle_sets(part.column("y"), width)):
                    both = len(np.intersect1d(sets[a], y, assume_unique=True))
                    found.append(100 * both >= percent * (len(sets[a]) + len(y) - both))
                yield pa.record_batch([part.column("a"), part.column("b")], names=["a", "b"]).filter(pa.array(found, pa.bool_()))

    return run


def _possible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that differ in few enough bits to reach the threshold."""
    both = pairs.join(nodes.selectExpr("node as a", "n as n_a", "bits as x"), "a").join(nodes.selectExpr("node as b", "n as n_b", "bits as y"), "b")
    apart = "aggregate(zip_with(x, y, (p, q) -> bit_count(p ^ q)), 0, (sum, k) -> sum + k)"
    return both.where(f"{100 + percent} * {apart} <= {100 - percent} * (n_a + n_b)").select(pairs.columns)


def _linked(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose exact overlap reaches the threshold.

    Texts are joined, not n-gram sets, which are several times as large.
    """
    both = pairs.join(texts.toDF("b", "y"), "b").join(texts.toDF("a", "x"), "a")
    return both.select("a", "b", "x", "y").mapInArrow(_reached(width, percent), "a long, b long")


def _product(width: int, percent: int):
    def run(tile: pa.Table) -> pa.Table:
        """Links that connect what the tile's overlap counts and the labels connect, one less than documents at most."""
        label, node = tile.column("label").to_numpy(), tile.column("node").to_numpy()
        found: list[tuple[int, int]] = []
        if len(label) > 1 and (label != label[0]).any():
            sets = shingle_sets(tile.column("text").combine_chunks(), width)
            sizes = np.array(list(map(len, sets)))
            rows = np.repeat(np.arange(len(sizes)), sizes)
            _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[column]
            overlap = np.zeros((len(sizes), len(sizes)), np.float32)
            for at in range(0, int(column.max()) + 1, 4096):
                part = np.zeros((len(sizes), 4096), np.float32)
                own = (column >= at) & (column < at + 4096)
                part[rows[own], column[own] - at] = 1
                overlap += part @ part.T
            near = 100 * overlap >= percent * (sizes[:, None] + sizes - overlap)
            near |= label[:, None] == label
            left = np.ones(len(sizes), bool)
            while left.any():
                reached = [int(left.argmax())]
                left[reached] = False
                while len(reached):
                    new = np.flatnonzero(near[reached].any(axis=0) & left)
                    before = np.array(reached)[near[reached][:, new].argmax(axis=0)]
                    found += zip(node[before].tolist(), node[new].tolist())
                    left[new] = False
                    reached = new
        return pa.table([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return run


def _linked_in_tiles(blocks: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between the labels of each long block, from matrix products of at most TILE by TILE documents."""
    least = blocks.groupBy("gram").agg(F.min("n").alias("least"))
    able = f"{100 + percent} * (n - at) >= {percent} * (n + greatest(least, {percent} * n div 100))"
    rows = blocks.join(least, "gram").where(able).selectExpr("gram", "node", "label", "(row_number() over (partition by gram order by label, node) - 1) div {0} as own".format(TILE), "(count(1) over (partition by gram) - 1) div {0} as last".format(TILE))
    rows = rows.selectExpr("gram", "node", "label", "own", "explode(sequence(0L, last)) as with")
    rows = rows.selectExpr("gram", "node", "label", "least(own, with) as low", "greatest(own, with) as high")
    return rows.join(texts, "node").groupBy("gram", "low", "high").applyInArrow(_product(width, percent), "a long, b long")


def _named(rows: DataFrame, labels: DataFrame, key: str, label: str) -> DataFrame:
    """The rows with the label of the node in ``key``; a node without links is its own."""
    return rows.join(labels.toDF(key, label), key, "left").withColumn(label, F.coalesce(label, key))


def _apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs that links don't connect yet."""
    return _named(_named(pairs, labels, "a", "label_a"), labels, "b", "label_b").where("label_a <> label_b").select("a", "b")


def _open(blocks: DataFrame, labels: DataFrame) -> DataFrame:
    """The blocks whose members links don't all connect yet."""
    named = _named(blocks, labels, "node", "label")
    apart = named.groupBy("gram").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high").select("gram")
    return stored(named.join(apart, "gram"), "ngram-open")


def ngram_groups(documents: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents connected by n-gram similarity of at least ``percent``.

    ``documents`` needs doc_id and text; other columns are ignored.  The result
    has a row for each input row: doc_id, n_shingles (distinct n-grams) and
    component_id, the smallest doc_id of the group.  Documents with fewer words than
    ``width`` have their whole word sequence as one n-gram.  Documents without words or
    text have none and stay alone.  Letters A-Z equal a-z.  Repeated rows are kept.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    facts = stored(texts.mapInArrow(_facts(width), _FACTS), "ngram-facts")
    own = facts.where("chunk is null").select("doc_id", "node", "n")
    levels = spark.sparkContext.broadcast(_levels(facts))

    # Equal sets meet in each block as equal nodes, and one of them stays.  Blocks of one node go.
    reach = f"{percent} * (n + m) <= {100 + percent} * least(n - at, m - other)"
    block = "over (partition by gram order by node)"
    entries = texts.select("text").mapInArrow(_entries(width, percent, levels), _ENTRIES)
    entries = entries.selectExpr("*", f"lag(node) {block} as before", "max(node) over (partition by gram) as last", "min(node) over (partition by gram) as first")
    entries = entries.where("first <> last and (before is null or before <> node)").select("gram", "node", "n", "at")
    blocks = stored(entries.selectExpr("*", "count(1) over (partition by gram) as size", f"first(node) {block} as hub", f"first(n) {block} as m", f"first(at) {block} as other"), "ngram-blocks")
    release_shuffles(spark)

    # First compare each member with one other, that of most of its blocks, which connects most groups of copies.
    nodes = stored(facts.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("bits").alias("bits")), "ngram-nodes")
    stars = blocks.where(f"hub <> node and {reach}").groupBy(F.col("hub").alias("a"), F.col("node").alias("b")).agg(F.count("*").alias("times"))
    stars = stored(_possible(stars, nodes, percent), "ngram-stars")
    nearest = stars.groupBy("b").agg(F.expr("max_by(a, struct(times, a))").alias("a")).select("a", "b")
    short = blocks.where(F.col("size") <= SHORT).select("gram", "node", "n", "at")
    long = stored(blocks.where(F.col("size") > SHORT).select("gram", "node", "n", "at"), "ngram-long")
    partner = short.toDF("gram", "b", "m", "other")
    direct = short.withColumnRenamed("node", "a").join(partner, "gram").where(f"a < b and {reach}").select("a", "b").distinct()
    others = stored(_possible(direct, nodes, percent).union(stars.select("a", "b")).distinct(), "ngram-pairs")
    discard(blocks)

    wanted = others.select(F.explode(F.array("a", "b")).alias("node")).union(long.select("node")).distinct()
    held = texts.join(nodes.join(wanted, "node").select("doc_id", "node"), "doc_id").select("node", "text")
    held = stored(held.mapInArrow(_own_texts(width), "node long, text string"), "ngram-texts")
    release_shuffles(spark)

    links = stored(_linked(nearest, held, width, percent), "ngram-links")
    release_shuffles(spark)
    # Then, each time, only what is still apart.
    rest = _apart(others, stored(components(links), "ngram-labels"))
    links = links.union(stored(_linked(rest, held, width, percent), "ngram-links"))
    release_shuffles(spark)
    labels = stored(components(links), "ngram-labels")
    for again in range(HUBS):
        grouped = _open(long, labels)
        if grouped.isEmpty():
            break
        hub = f"over (partition by gram order by xxhash64(node, {again}), node)"
        pairs = grouped.selectExpr("node as b", "label", f"first(node) {hub} as a", f"first(label) {hub} as other").where("label <> other").select("a", "b").distinct()
        links = links.union(stored(_linked(_possible(pairs, nodes, percent), held, width, percent), "ngram-links"))
        release_shuffles(spark)
        labels = stored(components(links), "ngram-labels")
    grouped = _open(long, labels)
    if not grouped.isEmpty():
        links = links.union(stored(_linked_in_tiles(grouped, held, width, percent), "ngram-links"))
        release_shuffles(spark)
        labels = stored(components(links), "ngram-labels")
    discard(held, long, others, stars, nodes)

    grouped_docs = own.join(labels, "node", "left").withColumn("label", F.when(F.col("n") > 0, F.coalesce("label", "node")))
    first = grouped_docs.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return grouped_docs.join(first, "label", "left").select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
