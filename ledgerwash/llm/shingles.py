"""Word and shingle hashing over whole Arrow batches of texts, without a Python object per word.

A word is a run of bytes other than ASCII white space; A-Z count as a-z.  A
document's shingles are its runs of ``width`` consecutive words; a document with
fewer words has its whole word sequence as its only shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEED = np.uint64(0x9E3779B97F4A7C15)
BASE = np.uint64(0xD6E8FEB86659FD93)
#: The inverse of BASE modulo 2**64.
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

_letters = np.arange(256, dtype=np.uint8)
_letters[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


#: A random 64-bit value for each byte, equal for upper and lower case.
_BYTE_VALUE = mix((_letters.astype(np.uint64) + np.uint64(1)) * SEED)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i up to n, kept for the next batch."""
    if not _powers or len(_powers[0]) <= n:
        size = max(n + 1, 1 << 20)
        _powers[:] = [np.cumprod(np.concatenate(([np.uint64(1)], np.full(size, b, np.uint64)))) for b in (BASE, BASE_INVERSE)]
    return _powers[0], _powers[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array and each text's bounds in it; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of every text, in order, and the bounds of each text's words."""
    data, bounds = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    gap = np.ones(len(data) + 1, bool)  # gap[i]: no word goes on from byte i - 1 into byte i
    space = _SPACE[data]
    gap[1:-1] = space[:-1]
    gap[bounds] = True
    starts = np.flatnonzero(~space & gap[:-1])
    gap[:-1] |= space
    ends = np.flatnonzero(~space & gap[1:]) + 1
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order."""
    words, bounds = word_hashes(texts)
    if len(words) >= width:
        rolled = np.zeros(len(words) - width + 1, np.uint64)
        for k in range(width):
            rolled = rolled * BASE + words[k : k + len(rolled)]
        rolled = mix(rolled)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(rolled[a : b - width + 1]))
        elif b > a:
            short = np.array([b - a], np.uint64)
            for k in range(a, b):
                short = short * BASE + words[k]
            out.append(mix(short))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def slices(batch: pa.RecordBatch, column: str = "text", most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batch's rows in runs of about ``most`` bytes of text; a longer text comes alone."""
    _, bounds = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end
