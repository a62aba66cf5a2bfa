"""Token-id output: encode every text, write the ids as packed segments in document order, and read them back."""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwash.llm.packed_ids import pack, unpack
from ledgerwash.llm.shingles import slices

#: Ids of one segment, except for a longer document, which has one of its own.
SEGMENT = 1 << 20
#: A space at an end or next to white space: byte-level pre-tokenizers may keep these together.
_WIDE_GAP = r"[\t-\r\x1c-\x1f\x85\pZ] | [\t-\r\x1c-\x1f\x85\pZ]| $"
_PLAIN_SPACE = re.compile(r"(?<=\S)(?= \S)")
#: Latin letters with the space before them.
_LETTERS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
#: What byte-level BPE vocabularies write for each byte: printable ones as they are, the others as the characters from U+0100.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTES = {b: b for b in _PRINTED} | {b: 256 + i for i, b in enumerate(x for x in range(256) if x not in _PRINTED)}


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    Such a tokenizer never merges across a single space between two words, across a
    single line end, or from a letter to what follows the letters.  So a text's ids
    are those of these parts, each word taken with the space before it.
    """

    def __init__(self, path: str, most: int = 800_000) -> None:
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_file(path), most
        self.merges = self.tokenizer.model
        self.merges._resize_cache(0)  # each part comes here once
        self.known: dict[str, bytes] = {}

    def part(self, part: str, letters: bool) -> bytes:
        """The ids of a part of a word, as u4.  Letters are what the vocabulary's merges work on; other parts are split first."""
        if (ids := self.known.get(part)) is None:
            if letters:
                coded = [x.id for x in self.merges.tokenize(part.encode().decode("latin-1").translate(BYTES))]
            else:
                coded = self.tokenizer.encode_batch_fast([part], add_special_tokens=False)[0].ids
            ids = self.known[part] = array("I", coded).tobytes()
        return ids

    def word(self, word: str) -> bytes:
        lines = word.split("\n") if "\n" in word else [word]
        if len(lines) > 1 and word.split() != [lines[0].removeprefix(" "), *lines[1:]]:
            return self.part(word, False)
        out = []
        for line in lines:
            if (found := _LETTERS.match(line)) and not line[found.end() : found.end() + 1].isalpha():
                out.append(self.part(found[0], True))
                line = line[found.end() :]
            if line:
                out.append(self.part(line, False))
            out.append(self.part("\n", False))
        return b"".join(out[:-1])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has."""
        if len(self.known) > self.most:
            self.known.clear()
        # Texts with wide gaps are coded on their own and stand here as one word, as does each other text's first word.
        wide = pc.match_substring_regex(texts, _WIDE_GAP)
        words = pc.split_pattern(pc.if_else(wide, "", texts), " ")
        sizes = pc.list_value_length(words).to_numpy()
        firsts = np.cumsum(sizes) - sizes
        distinct = words.flatten().dictionary_encode()
        which = distinct.indices.to_numpy().astype(np.int64)
        coded = [self.word(" " + x) for x in distinct.dictionary.to_numpy(zero_copy_only=False)]
        first_words = words.flatten().take(pa.array(firsts)).to_pylist()
        for at, (first, own) in enumerate(zip(first_words, wide.to_pylist())):
            coded.append(b"".join(map(self.word, _PLAIN_SPACE.split(texts[at].as_py()))) if own else self.word(first))
        which[firsts] = len(distinct.dictionary) + np.arange(len(texts))
        all_lengths = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        starts, lengths = (np.cumsum(all_lengths) - all_lengths)[which], all_lengths[which]
        totals = np.concatenate(([0], np.cumsum(lengths)))
        places = np.arange(totals[-1]) + np.repeat(starts - totals[:-1], lengths)
        return np.frombuffer(b"".join(coded), np.uint32)[places], np.diff(totals[np.concatenate((firsts, [len(which)]))])


def _segments(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = WordEncoder(tokenizer), TaskContext.get().partitionId(), 0
        docs: list[int] = []
        sizes: list[int] = []
        held: list[np.ndarray] = []

        def segment() -> pa.RecordBatch:
            ids = np.concatenate(held)
            row = [[part], [number], [docs], [sizes], [len(ids)], [pack(ids)]]
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary()]
            return pa.record_batch([pa.array(x, k) for x, k in zip(row, kinds)], names=["part", "segment", "doc_ids", "sizes", "n_ids", "ids"])

        for batch in batches:
            for some in slices(batch, most=8 << 20):
                ids, lengths = encoder.encode(some.column("text").fill_null(""))
                ends = np.cumsum(lengths)
                docs += some.column("doc_id").to_pylist()
                sizes += (lengths + 1).tolist()
                held.append(np.insert(ids, ends, end_id).astype(np.uint32))
                if sum(map(len, held)) >= SEGMENT:
                    yield segment()
                    number, docs, sizes, held = number + 1, [], [], []
        if docs:
            yield segment()

    return run


def write_tokens(documents: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Write the token ids of every document to ``path``, in ascending order of doc_id.

    ``documents`` needs doc_id and text; other columns are ignored.  A null text is
    empty.  Each document ends with ``end_id``.  ``tokenizer`` is a byte-level BPE
    file of the tokenizers library, readable on every executor.  Repeated rows are written repeatedly.
    The files hold one row for each segment: its place (part, segment), the
    documents' ids and numbers of token ids, and the packed ids.
    """
    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = "part int, segment int, doc_ids array<long>, sizes array<long>, n_ids long, ids binary"
    ordered.mapInArrow(_segments(tokenizer, end_id), schema).write.option("compression", "none").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, sizes, k = unpack(row["ids"]).astype("<u4"), np.array(row["sizes"], np.int64), len(row["sizes"])
            ends = np.cumsum(sizes)
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends - sizes, ends)]
            place = [pa.array([row[x]] * k, pa.int32()) for x in ("part", "segment")]
            own = [pa.array(x, pa.int64()) for x in (row["doc_ids"], ends - sizes, sizes, sums)]
            yield pa.record_batch(place + own, names=["part", "segment", "doc_id", "at", "n_tokens", "ids_crc32"])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """For each document in the files: doc_id, start (ids of all documents before it), n_tokens and the crc32 of its ids as little-endian u4."""
    segments = spark.read.parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.selectExpr("part", "coalesce(sum(n) over (order by part rows between unbounded preceding and 1 preceding), 0) as before")
    own = segments.selectExpr("part", "segment", "coalesce(sum(n_ids) over (partition by part order by segment rows between unbounded preceding and 1 preceding), 0) as own")
    bases = own.join(parts, "part").selectExpr("part", "segment", "before + own as base")
    documents = segments.select("part", "segment", "doc_ids", "sizes", "ids").mapInArrow(_documents, "part int, segment int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return documents.join(bases, ["part", "segment"]).selectExpr("doc_id", "base + at as start", "n_tokens", "ids_crc32")
