"""Written token ids against the tokenizer applied to whole texts."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from ledgerwash.llm import token_output

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer files of TOKENIZER_DIR")

#: Made-up pieces whose borders are easily taken wrongly.
PIECES = ["word", "Été", "straße", "слово", "語", "it's", "'sabc", "I'll,", "x2", "²", "ª", "é", "<|endoftext|>", "%%%", "...", "_", "9", "ab語", "😀", "\x00"]
GAPS = [" "] * 12 + ["\n", "\n", "", "  ", "\n\n", " \n", "\n ", "\t", "\r\n", " ", "　 ", "\x1f", "\x85"]


def _texts():
    draw = random.Random(3)
    made = ["".join(draw.choice(PIECES) + draw.choice(GAPS) for _ in range(draw.randrange(40))) for _ in range(3000)]
    return made + ["", " ", "\n", " a", "a ", "a\n", "\na", "word " * 50000]


def _whole(texts):
    from tokenizers import Tokenizer

    return [x.ids for x in Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)]


def test_ids_equal_those_of_whole_texts():
    texts = _texts()
    ids, sizes = token_output.WordEncoder(TOKENIZER).encode(pa.array(texts))
    ends = np.cumsum(sizes)
    for text, own, end, size in zip(texts, _whole(texts), ends, sizes):
        assert ids[end - size : end].tolist() == own, text[:200]


def test_files_hold_all_documents_in_order(spark, tmp_path):
    texts = [*_texts()[-300:], None]
    rows = [(3 * i, x, "extra") for i, x in enumerate(texts)]
    token_output.write_tokens(spark.createDataFrame(rows, "doc_id long, text string, segment string"), TOKENIZER, str(tmp_path / "tokens"))
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_output.read_token_index(spark, str(tmp_path / "tokens")).collect()}
    start, expected = 0, {}
    for i, ids in enumerate(_whole([x or "" for x in texts])):
        expected[3 * i] = (start, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4").tobytes()))
        start += len(ids) + 1
    assert got == expected
