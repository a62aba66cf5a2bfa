"""Documents packed into few token sequences of a fixed length: best fit first, then a local search by swaps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwash.llm.shingles import slices
from ledgerwash.llm.tables import stored
from ledgerwash.llm.token_output import WordEncoder

#: Pieces that are packed together, about; each such share leaves one sequence partly empty at most.
SHARE = 1 << 15


def _pieces(tokenizer: str, end_id: int, room: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        for batch in batches:
            for part in slices(batch, most=8 << 20):
                ids, sizes = encoder.encode(part.column("text").fill_null(""))
                ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
                sizes = sizes + 1
                counts = -(-sizes // room)
                doc = np.repeat(np.arange(len(sizes)), counts)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
                # All pieces but the first are full.
                start = np.where(piece > 0, sizes[doc] - (counts[doc] - piece) * room, 0)
                bounds = np.append((np.cumsum(sizes) - sizes)[doc] + start, len(ids)).astype(np.int32) * 4
                data = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
                yield pa.record_batch([part.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), data], names=["doc_id", "piece", "start", "ids"])

    return run


def cut(documents: DataFrame, tokenizer: str, end_id: int, room: int = 1024) -> DataFrame:
    """The documents' token ids in pieces of at most ``room``.

    ``documents`` needs doc_id and text; other columns are ignored.  A null text is empty.  Every
    document ends with ``end_id``, so that even an empty one has a piece.  Of a longer document, all pieces but the first are
    full.  The result has for each piece: row (its own number), doc_id, piece (from 0), start (ids of the document before it),
    ids (little-endian u4) and length (their number).  Repeated documents have pieces of their own.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    pieces = texts.mapInArrow(_pieces(tokenizer, end_id, room), "doc_id long, piece int, start long, ids binary")
    return stored(pieces.selectExpr("monotonically_increasing_id() as row", "*", "length(ids) div 4 as length"), "pieces")


def best_fit(sizes: np.ndarray, room: int) -> np.ndarray:
    """The bin of each item: items in descending size, each into the fullest bin that has room for it."""
    bins = np.zeros(len(sizes), np.int64)
    free: list[list[int]] = [[] for _ in range(room + 1)]
    some = count = 0  # bit g of ``some``: there are bins with g free
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        if fits := some >> size:
            left = size + (fits & -fits).bit_length() - 1
            at = free[left].pop()
            some ^= (not free[left]) << left
        else:
            at, left, count = count, room, count + 1
        bins[item] = at
        free[left - size].append(at)
        some |= 1 << (left - size)
    return bins


def empty_bins(sizes: np.ndarray, bins: np.ndarray, room: int) -> np.ndarray:
    """The bins after a local search that empties the least filled ones.

    A step takes one or two items of a bin and moves them to another that isn't full, or exchanges them for one smaller item
    there.  The step that increases the sum of squared fills most is taken, until the bin is empty or no step
    increases it.  The search ends when no bins than the total size needs are left, or none could be emptied.
    """
    fill = np.bincount(bins, sizes).astype(np.int64)
    open_items = np.flatnonzero(fill[bins] < room)
    names, at = np.unique(bins[open_items], return_inverse=True)
    fill, n = fill[names], len(open_items)
    least = -(-int(fill.sum()) // room)
    # Each bin also holds an item of no size, in exchange for which others move there.
    size, at = np.append(sizes[open_items], np.zeros(len(names), np.int64)), np.append(at, np.arange(len(names)))
    before = len(names) + 1
    while least < (left := int((fill > 0).sum())) < before:
        before = left
        for low in np.argsort(fill, kind="stable").tolist():
            while 0 < fill[low] < room and left > least:
                own = np.flatnonzero(at[:n] == low)
                one, two = np.triu_indices(len(own))
                taken, first = np.unique(size[own[one]] + np.where(one == two, 0, size[own[two]]), return_index=True)
                more = taken[:, None] - size
                able = (more > 0) & (more <= room - fill[at]) & (at != low) & (fill[at] > 0)
                gain = np.where(able, more * (fill[at] - fill[low] + more), 0)
                best, other = np.unravel_index(gain.argmax(), gain.shape)
                if gain[best, other] <= 0:
                    break
                to = at[other]
                at[own[[one[first[best]], two[first[best]]]]] = to
                if other < n:
                    at[other] = low
                fill[low] -= more[best, other]
                fill[to] += more[best, other]
                left -= fill[low] == 0
    bins = bins.copy()
    bins[open_items] = names[at[:n]]
    return bins


def _share(room: int):
    def run(share: pa.Table) -> pa.Table:
        row, sizes = share.column("row").to_numpy(), share.column("length").to_numpy().astype(np.int64)
        order = np.argsort(row)
        row, sizes = row[order], sizes[order]
        bins = empty_bins(sizes, best_fit(sizes, room), room)
        order = np.argsort(bins, kind="stable")
        _, first, which = np.unique(bins[order], return_index=True, return_inverse=True)
        before = np.cumsum(sizes[order]) - sizes[order]
        return pa.table({"row": row[order], "sequence_id": row[order][first][which], "offset": before - before[first][which]})

    return run


def place(pieces: DataFrame, room: int = 1024) -> DataFrame:
    """A sequence and an offset in it for each piece, with as few sequences as the search finds.

    ``pieces`` needs row (unique) and length (1 to ``room``).  The result has row, sequence_id (the row of one of the
    sequence's pieces) and offset; each sequence is filled from 0 without gaps.
    """
    whole = pieces.where(F.col("length") == room).selectExpr("row", "row as sequence_id", "0L as offset")
    rest = pieces.where(F.col("length") < room).select("row", "length")
    shares = -(-rest.count() // SHARE) or 1
    rest = rest.groupBy(F.expr(f"pmod(xxhash64(row), {shares})")).applyInArrow(_share(room), "row long, sequence_id long, offset long")
    return whole.union(rest)


def pack(documents: DataFrame, tokenizer: str, end_id: int, room: int = 1024) -> DataFrame:
    """Training sequences of at most ``room`` token ids from whole documents: sequence_id, doc_ids (in order) and ids (little-endian u4)."""
    pieces = cut(documents, tokenizer, end_id, room)
    placed = pieces.join(place(pieces, room), "row")
    own = placed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("own"))
    return own.selectExpr("sequence_id", "own.doc_id as doc_ids", "aggregate(own.ids, X'', (a, x) -> a || x) as ids")
