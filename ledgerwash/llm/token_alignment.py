"""The tokens of two tokenizers lined up by the bytes that they stand for.

Both tokenizers cut the same text, so their tokens' ends are two ascending lists of byte offsets.  Each end of the shorter list is
searched in the longer one by galloping: from a place known to be before it, in steps that double, then by halving the
last step.  Ends found in both lists cut the text into groups that both tokenizers agree on.  The differences between
the places found tell which tokens overlap.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwash.llm.shingles import slices, text_bytes
from ledgerwash.llm.tables import stored
from ledgerwash.llm.token_output import BYTES, WordEncoder

#: Counts of token pairs that are sent to every executor, about 9 MB; those of rarer pairs are joined.
SENT = 1 << 19
#: Distinct pairs that a task counts before it passes them on.
HELD = 1 << 20
_STRIDE = 16


def gallop(keys: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each of the ascending ``keys``, the place of the first of the ascending ``ends`` that isn't smaller.

    The last end must not be smaller than the last key.  Every sixteenth key is searched first; the others start where the one before them was found.
    """
    if len(keys) <= _STRIDE:
        return np.searchsorted(ends, keys)
    low = np.repeat(gallop(keys[::_STRIDE], ends), _STRIDE)[: len(keys)]
    high, step, last = low.copy(), 1, len(ends) - 1
    going = np.flatnonzero(ends[high] < keys)
    while len(going):
        low[going] = high[going] + 1
        high[going] = np.minimum(high[going] + step, last)
        going, step = going[ends[high[going]] < keys[going]], 2 * step
    going = np.flatnonzero(low < high)
    while len(going):
        middle = (low[going] + high[going]) // 2
        less = ends[middle] < keys[going]
        low[going[less]] = middle[less] + 1
        high[going[~less]] = middle[~less]
        going = going[low[going] < high[going]]
    return low


def align(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping tokens and common ends of two lists of token ends with the same last end.

    The result holds the links (token of a, token of b) in ascending order, then for each common end the number of tokens of a and of b up to it.
    """
    if len(b) < len(a):
        link_b, link_a, cut_b, cut_a = align(b, a)
        return link_a, link_b, cut_a, cut_b
    at = gallop(a, b)
    same = b[at] == a if len(a) else np.zeros(0, bool)
    first = np.concatenate(([0], (at + same)[:-1])) if len(a) else at
    counts = at - first + 1
    links = np.repeat(np.arange(len(a)), counts)
    return links, np.arange(len(links)) + np.repeat(first - (np.cumsum(counts) - counts), counts), np.flatnonzero(same) + 1, at[same] + 1


class Pieces:
    """The bytes of each token of a vocabulary."""

    def __init__(self, pieces: list[bytes]) -> None:
        self.data = np.frombuffer(b"".join(pieces), np.uint8)
        self.sizes = np.array([len(x) for x in pieces], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def joined(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens, and where each token ends in them."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.data[np.arange(sizes.sum()) + np.repeat(self.starts[ids] - ends + sizes, sizes)], ends


def _byte_level(path: str) -> tuple[WordEncoder, Pieces]:
    encoder = WordEncoder(path)
    encoder.tokenizer.encode_special_tokens = True  # in texts they are ordinary text
    known, byte = encoder.tokenizer.get_vocab(), {chr(c): b for b, c in BYTES.items()}
    pieces = [b""] * (max(known.values()) + 1)
    for piece, i in known.items():
        pieces[i] = bytes(byte[c] for c in piece) if all(c in byte for c in piece) else piece.encode()
    return encoder, Pieces(pieces)


def _sentence_pieces(path: str):
    from sentencepiece import SentencePieceProcessor

    encoder = SentencePieceProcessor(model_file=path)
    pieces = [encoder.id_to_piece(i) for i in range(encoder.get_piece_size())]
    return encoder, Pieces([bytes([int(x[3:5], 16)]) if encoder.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(pieces)])


def _packed(ids: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Each document's ids as little-endian u4."""
    bounds = np.concatenate(([0], np.cumsum(4 * sizes))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(ids.astype("<u4"))])


def _lists(ids: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(ids, pa.int32()))


def _encoded(first: str, second: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (a, a_pieces), (b, b_pieces) = _byte_level(first), _sentence_pieces(second)
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text").fill_null("")
                whole, bounds = text_bytes(pc.binary_join_element_wise(" ", texts, ""))
                own, a_sizes = a.encode(pc.binary_join_element_wise(" ", texts, ""))
                others = b.encode(texts.to_pylist(), num_threads=1)
                b_sizes = np.fromiter(map(len, others), np.int64, len(others))
                ids = [own.astype(np.int64), np.concatenate([np.array(x, np.int64) for x in others])]
                sound = np.diff(bounds) > 1
                for pieces, some, sizes in zip((a_pieces, b_pieces), ids, (a_sizes, b_sizes)):
                    joined, ends = pieces.joined(some)
                    ends = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(sizes)))]
                    sound &= [np.array_equal(joined[i:j], whole[k:m]) for i, j, k, m in zip(ends[:-1], ends[1:], bounds[:-1], bounds[1:])]
                packed = [_packed(some[np.repeat(sound, sizes)], sizes * sound) for some, sizes in zip(ids, (a_sizes, b_sizes))]
                yield pa.record_batch([part.column("doc_id"), *packed], names=["doc_id", "a", "b"])

    return run


def encode(documents: DataFrame, byte_level: str, sentence_pieces: str) -> DataFrame:
    """Each document's token ids by two tokenizers: row (its own number), doc_id, a and b (little-endian u4).

    ``documents`` needs doc_id and text; other columns are ignored.  ``byte_level`` is a byte-level BPE file of the tokenizers library,
    ``sentence_pieces`` a model of sentencepiece.  A space is put before each text.  A null or empty text has no tokens, nor has one
    that either tokenizer changes.  Repeated documents keep rows of their own.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    encoded = texts.mapInArrow(_encoded(byte_level, sentence_pieces), "doc_id long, a binary, b binary")
    return stored(encoded.withColumn("row", F.monotonically_increasing_id()), "token-ids")


def _parts(batches: Iterator[pa.RecordBatch], most: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """The encoded documents in runs of about ``most`` tokens; a longer document comes alone."""
    for batch in batches:
        ends, at = np.cumsum(pc.binary_length(batch.column("a")).to_numpy().astype(np.int64) // 4), 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, side="right")))
            yield batch.slice(at, end - at)
            at = end


def _ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a packed column, and each document's bounds in them."""
    packed = packed.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    bounds = np.frombuffer(offsets, np.int64)[packed.offset : packed.offset + len(packed) + 1] // 4
    return np.frombuffer(data or b"", "<u4", int(bounds[-1]))[bounds[0] :], bounds - bounds[0]


class _Aligned:
    """The links and groups of a batch of encoded documents."""

    def __init__(self, batch: pa.RecordBatch, sizes: tuple[np.ndarray, np.ndarray]) -> None:
        (self.a, *own), (self.b, *others) = (_ids(batch.column(x)) for x in "ab")
        self.bounds = [*own, *others]
        self.link_a, self.link_b, self.cut_a, self.cut_b = align(*(np.cumsum(s[x]) for s, x in zip(sizes, (self.a, self.b))))
        self.pairs = self.a[self.link_a].astype(np.int64) << 32 | self.b[self.link_b]
        self.links = np.searchsorted(self.link_a, self.bounds[0])
        self.groups = np.searchsorted(self.cut_a, self.bounds[0], side="right")


def _pair_counts(sizes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros((2, 0), np.int64)]
        for batch in _parts(batches):
            held.append(np.stack(np.unique(_Aligned(batch, sizes.value).pairs, return_counts=True)))
            if sum(x.shape[1] for x in held) > HELD:
                held = [_summed(held)]
                if held[0].shape[1] > HELD // 2:
                    yield pa.record_batch(list(map(pa.array, held.pop())), names=["pair", "n"])
        if held:
            yield pa.record_batch(list(map(pa.array, _summed(held))), names=["pair", "n"])

    return run


def _summed(counts: list[np.ndarray]) -> np.ndarray:
    pairs, which = np.unique(np.concatenate([x[0] for x in counts]), return_inverse=True)
    sums = np.zeros(len(pairs), np.int64)
    np.add.at(sums, which, np.concatenate([x[1] for x in counts]))
    return np.stack((pairs, sums))


def _signs(pieces: int, inner: str, last: str) -> list[str]:
    return [f"{i}{sign}" for i in range(pieces) for sign in (inner, last)]


def _scored(sizes, counts):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times, best = counts.value
        signs = pa.array([*_signs(len(sizes.value[0]), ",", "|"), *_signs(len(sizes.value[1]), ",", ";")])
        for batch in _parts(batches):
            x = _Aligned(batch, sizes.value)
            at = np.minimum(np.searchsorted(pairs, x.pairs), max(len(pairs) - 1, 0))
            found = pairs[at] == x.pairs if len(pairs) else np.zeros(len(x.pairs), bool)
            sums = [np.concatenate(([0], np.cumsum(np.where(found, own[at], 0) if len(pairs) else found)))[x.links] for own in (times, best)]
            rare = np.concatenate(([0], np.cumsum(~found)))[x.links]

            # Each group's tokens of a, then those of b, each with the sign that follows it.
            text = np.zeros(len(x.a) + len(x.b), np.int64)
            for ids, cuts, others, more in ((x.a, x.cut_a, np.concatenate(([0], x.cut_b))[:-1], 0), (x.b, x.cut_b, x.cut_a, 2 * len(sizes.value[0]))):
                sign = 2 * ids.astype(np.int64) + more
                sign[cuts - 1] += 1
                text[np.arange(len(ids)) + np.repeat(others, np.diff(cuts, prepend=0))] = sign
            whole, ends = text_bytes(signs.take(pa.array(text)))
            ends = ends[x.bounds[0] + x.bounds[1]]
            digests = [hashlib.sha256(whole[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(ends[:-1], ends[1:])]

            numbers = [*map(np.diff, (*x.bounds, x.groups, x.links, sums[1], sums[0]))]
            others = pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(x.pairs[~found]))
            yield pa.record_batch([batch.column("row"), batch.column("doc_id"), *(pa.array(n, pa.int64()) for n in numbers), pa.array(digests, pa.string()), others], names=["row", "doc_id", *_NUMBERS, "groups_sha256", "others"])

    return run


_NUMBERS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def _token_sizes(encoded: DataFrame, byte_level: str, sentence_pieces: str):
    return encoded.sparkSession.sparkContext.broadcast((_byte_level(byte_level)[1].sizes, _sentence_pieces(sentence_pieces)[1].sizes))


def pair_counts(encoded: DataFrame, sizes) -> DataFrame:
    """How many links hold each pair of tokens: pair (id of a in the upper half, of b in the lower), n, and best: no token of a has more links with this one of b."""
    counts = encoded.select("a", "b").mapInArrow(_pair_counts(sizes), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = stored(counts.withColumn("b", F.expr("pair & 4294967295L")), "pair-counts")
    return counts.join(counts.groupBy("b").agg(F.max("n").alias("most")), "b").selectExpr("pair", "n", "cast(n = most as long) as best")


def score(encoded: DataFrame, byte_level: str, sentence_pieces: str) -> DataFrame:
    """How well the two tokenizers' tokens correspond in each document of ``encode``.

    The result has for each document: doc_id, its tokens (n_a, n_b), groups and links, n_best (links of pairs that are their b's most frequent ones in all
    documents), count_sum (the sum of its links' pair counts) and a digest of its groups: ids joined by commas, a's and b's by ``|``, groups by ``;``.
    """
    spark = encoded.sparkSession
    sizes = _token_sizes(encoded, byte_level, sentence_pieces)
    counts = stored(pair_counts(encoded, sizes), "pair-counts")
    frequent = counts.orderBy(F.desc("n"), "pair").limit(SENT).toArrow().sort_by("pair")
    scored = encoded.mapInArrow(_scored(sizes, spark.sparkContext.broadcast([frequent.column(x).to_numpy() for x in ("pair", "n", "best")])), f"row long, doc_id long, {', '.join(f'{x} long' for x in _NUMBERS)}, groups_sha256 string, others array<long>")
    if counts.count() <= SENT:
        return scored.drop("row", "others")
    scored = stored(scored, "pair-scores")
    others = scored.select("row", F.explode("others").alias("pair")).join(counts, "pair").groupBy("row").agg(F.sum("best").alias("more_best"), F.sum("n").alias("more"))
    return scored.join(others, "row", "left").selectExpr("doc_id", *_NUMBERS[:4], "n_best + coalesce(more_best, 0) as n_best", "count_sum + coalesce(more, 0) as count_sum", "groups_sha256")


def groups(encoded: DataFrame, byte_level: str, sentence_pieces: str) -> DataFrame:
    """The groups of each document of ``encode`` in order: doc_id, and groups, an array of the ids of a and of b in each."""
    sizes = _token_sizes(encoded, byte_level, sentence_pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            x = _Aligned(batch, sizes.value)
            sides = [_lists(ids, np.diff(cuts, prepend=0)) for ids, cuts in ((x.a, x.cut_a), (x.b, x.cut_b))]
            own = pa.ListArray.from_arrays(pa.array(x.groups, pa.int32()), pa.StructArray.from_arrays(sides, ["a", "b"]))
            yield pa.record_batch([batch.column("doc_id"), own], names=["doc_id", "groups"])

    return encoded.mapInArrow(run, "doc_id long, groups array<struct<a: array<int>, b: array<int>>>")
