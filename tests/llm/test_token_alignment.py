"""Aligned tokens of two tokenizers against a comparison of all tokens, on made-up texts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from ledgerwash.llm import token_alignment

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_galloping_finds_what_a_plain_search_finds():
    draw = np.random.default_rng(4)
    for n, m in ((0, 1), (1, 1), (17, 400), (5000, 5000), (3, 9000)):
        ends = np.unique(draw.integers(1, 40 * m, m))
        keys = np.unique(np.append(draw.choice(ends, min(n, len(ends)) // 2), draw.integers(0, ends[-1] + 1, n)))
        assert (token_alignment.gallop(keys, ends) == np.searchsorted(ends, keys)).all()


def _tokens(text):
    """Each tokenizer's ids and the bytes that they stand for, straight from the libraries."""
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printed)}

    def run(text):
        a = first.encode(" " + text, add_special_tokens=False)
        b = second.encode(text)
        pieces = [second.id_to_piece(i) for i in b]
        return (a.ids, [bytes(byte[c] for c in t) for t in a.tokens]), (b, [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)])

    return [run(x) if x else None for x in text]


def _plain(texts):
    found = []
    for text, both in zip(texts, _tokens(texts)):
        if not text or any(b"".join(pieces) != f" {text}".encode() for _, pieces in both):
            found.append(None)
            continue
        spans = []
        for _, pieces in both:
            ends = np.cumsum([len(p) for p in pieces]).tolist()
            spans.append(list(zip([0, *ends], ends)))
        links = [(both[0][0][i], both[1][0][j]) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]
        cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        parts = [[",".join(str(i) for i, (s, e) in zip(ids, own) if low <= s < high) for (ids, _), own in zip(both, spans)] for low, high in zip([0, *cuts], cuts)]
        found.append((len(spans[0]), len(spans[1]), ";".join("|".join(x) for x in parts), links))
    counts = Counter(pair for x in found if x for pair in x[3])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for x in found:
        if x is None:
            yield (0, 0, 0, 0, 0, 0, "")
        else:
            a, b, groups, links = x
            yield (a, b, groups.count(";") + 1, len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links), hashlib.sha256(groups.encode()).hexdigest())


@pytest.mark.skipif(not all(map(os.path.exists, FILES)), reason="needs the tokenizer files of TOKENIZER_DIR")
@pytest.mark.parametrize("sent", [1 << 19, 40])
def test_scores_equal_a_comparison_of_all_tokens(spark, monkeypatch, sent):
    monkeypatch.setattr(token_alignment, "SENT", sent)
    draw = random.Random(8)
    pieces = ["word", "Wörter ", " unbelievable", "слово", "語", "😀", "<|endoftext|>", "<s>", "<0x41>", "\n", "  ", "\t", "1234", "it's", "!!!", ";\r", "\x00"]
    texts = ["".join(draw.choice(pieces) + draw.choice(["", " "]) for _ in range(draw.randrange(1, 25))) for _ in range(150)]
    texts += ["", None, " ", "\n", "a", "a", "under▁score", "ﬁ", "long text " * 300]
    documents = spark.createDataFrame([(i, x, "clash", 1) for i, x in enumerate(texts)] + [(0, texts[0], "clash", 1)], "doc_id long, text string, a string, row int")
    encoded = token_alignment.encode(documents, *FILES)
    got = sorted(tuple(r) for r in token_alignment.score(encoded, *FILES).collect())
    expected = [(i % len(texts), *x) for i, x in enumerate(_plain([*texts, texts[0]]))]
    assert got == sorted(expected)
    shown = {r.doc_id: ";".join(f"{','.join(map(str, g.a))}|{','.join(map(str, g.b))}" for g in r.groups) for r in token_alignment.groups(encoded, *FILES).collect()}
    assert all((hashlib.sha256(shown[i].encode()).hexdigest() if shown[i] else "") == r for i, *_, r in expected)


@pytest.mark.skipif(not all(map(os.path.exists, FILES)), reason="needs the tokenizer files of TOKENIZER_DIR")
def test_no_documents(spark):
    assert token_alignment.score(token_alignment.encode(spark.createDataFrame([], "doc_id long, text string"), *FILES), *FILES).count() == 0
