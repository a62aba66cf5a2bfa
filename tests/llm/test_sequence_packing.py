"""Packed sequences hold every document whole, and are as few as a search finds."""

import os
from itertools import groupby

import numpy as np
import pytest

from ledgerwash.llm import sequence_packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def _fewest(sizes, room):
    """The fewest bins, by trying every bin for every item."""
    best = len(sizes)

    def fit(at, fills):
        nonlocal best
        if len(fills) >= best:
            return
        if at == len(sizes):
            best = len(fills)
            return
        for fill in {*fills, 0}:
            if fill + sizes[at] <= room:
                rest = list(fills)
                if fill:
                    rest.remove(fill)
                fit(at + 1, [*rest, fill + sizes[at]])

    fit(0, [])
    return best


def test_search_comes_close_to_the_fewest_bins():
    draw, extra, first = np.random.default_rng(1), 0, 0
    for _ in range(60):
        sizes = draw.integers(2, 14, 9)
        start = sequence_packing.best_fit(sizes, 20)
        bins = sequence_packing.empty_bins(sizes, start, 20)
        assert np.bincount(bins, sizes).max() <= 20
        extra += len(set(bins)) - _fewest(sizes.tolist(), 20)
        first += len(set(start)) - _fewest(sizes.tolist(), 20)
    assert extra <= first and extra <= 3


def test_search_improves_on_best_fit():
    sizes = np.random.default_rng(2).integers(250, 700, 3000)
    start = sequence_packing.best_fit(sizes, 1024)
    bins = sequence_packing.empty_bins(sizes, start, 1024)
    assert len(bins) == len(sizes) and np.bincount(bins, sizes).max() <= 1024
    assert len(set(bins)) < len(set(start))


@pytest.mark.parametrize("sizes", [[], [1], [1024], [5] * 3, [1023, 1023, 1, 1]])
def test_small_cases(sizes):
    sizes = np.array(sizes, np.int64)
    bins = sequence_packing.empty_bins(sizes, sequence_packing.best_fit(sizes, 1024), 1024)
    assert len(set(bins)) == -(-sizes.sum() // 1024)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer files of TOKENIZER_DIR")
def test_sequences_hold_every_document(spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(sequence_packing, "SHARE", 100)
    texts = [f"made up text {i} " * (i % 40) for i in range(400)] + ["word " * 9000, "a" * 5000, "", None, None]
    rows = [(i // 2 * 2, x, 1, "clash") for i, x in enumerate(texts)]  # repeated ids
    documents = spark.createDataFrame(rows, "doc_id long, text string, row int, ids string")
    expected = sorted((doc, [*x.ids, 2]) for (doc, *_), x in zip(rows, Tokenizer.from_file(TOKENIZER).encode_batch([x or "" for x in texts], add_special_tokens=False)))

    pieces = sequence_packing.cut(documents, TOKENIZER, end_id=2, room=64)
    places = {r.row: (r.sequence_id, r.offset) for r in sequence_packing.place(pieces, 64).collect()}
    own = sorted(pieces.collect(), key=lambda r: (r.doc_id, r.row))
    got, current = [], []
    for r in own:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        current = current + ids if r.piece else ids
        assert r.start == len(current) - len(ids) and (len(ids) == 64 or r.piece == 0)
        if ids[-1] == 2:
            got.append((r.doc_id, current))
    assert sorted(got) == expected

    spans = sorted((*places[r.row], len(r.ids) // 4) for r in own)
    for _, held in groupby(spans, lambda x: x[0]):
        end = 0
        for _, offset, length in held:
            assert offset == end
            end += length
        assert end <= 64
    packed = sequence_packing.pack(documents, TOKENIZER, end_id=2, room=64).collect()
    assert sum(len(r.ids) for r in packed) == 4 * sum(len(ids) for _, ids in expected)
    assert sequence_packing.pack(documents.limit(0), TOKENIZER, end_id=2).count() == 0
