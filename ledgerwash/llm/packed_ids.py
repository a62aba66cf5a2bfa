"""Patched frame-of-reference coding of token ids.

Ids are cut into blocks of BLOCK.  A block stores its smallest id, and each id's
distance from it in as many bits as ``percentile`` per cent of the distances need.
Larger distances are exceptions: their upper bits stand in lists of their own.
An index of block starts lets a reader decode any range alone.

Layout, little-endian: magic, count of ids, count of exceptions; then for each
block its minimum (u4), width (u1), start of its bits (u8) and start of its exceptions
(u4); then the exceptions' places in their blocks (u1) and upper bits (u4); then the bits.
"""

from __future__ import annotations

import numpy as np

MAGIC = b"PFOR0001"
BLOCK = 256
_FIELDS = (("lows", "<u4"), ("widths", "u1"), ("starts", "<u8"), ("patches", "<u4"))


def pack(ids: np.ndarray, percentile: int = 90) -> bytes:
    """The coded form of unsigned 32-bit ids; no ids give a header only."""
    ids = np.asarray(ids, np.uint32)
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return MAGIC + np.array([0, 0], "<u8").tobytes()
    table = np.concatenate((ids, np.full(blocks * BLOCK - len(ids), ids[-1]))).reshape(blocks, BLOCK)
    lows = table.min(axis=1)
    gaps = table - lows[:, None]
    usual = np.partition(gaps, BLOCK * percentile // 100 - 1, axis=1)[:, BLOCK * percentile // 100 - 1]
    widths = np.frexp(usual.astype(np.float64))[1].astype(np.uint8)  # bits of each value
    upper = gaps.astype(np.uint64) >> widths[:, None].astype(np.uint64)
    rows, places = np.nonzero(upper)
    starts = np.concatenate(([0], np.cumsum(widths.astype(np.int64) * (BLOCK // 8))))
    bits = np.zeros(starts[-1], np.uint8)
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        for some in np.array_split(own, -(-len(own) // 512)):
            single = (gaps[some][:, :, None] >> np.arange(width, dtype=np.uint32)).astype(np.uint8) & 1
            bits[starts[some][:, None] + np.arange(width * BLOCK // 8)] = np.packbits(single.reshape(len(some), -1), axis=1, bitorder="little")
    parts = (lows, widths, starts[:-1], np.searchsorted(rows, np.arange(blocks)))
    head = [np.asarray(x).astype(kind).tobytes() for x, (_, kind) in zip(parts, _FIELDS)]
    return b"".join([MAGIC, np.array([len(ids), len(rows)], "<u8").tobytes(), *head, places.astype(np.uint8).tobytes(), upper[rows, places].astype("<u4").tobytes(), bits.tobytes()])


def unpack(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` (default: all); only the blocks that hold them are decoded."""
    if data[:8] != MAGIC:
        raise ValueError("not a block of packed ids")
    count, exceptions = np.frombuffer(data, "<u8", 2, 8).tolist()
    stop = count if stop is None else min(stop, count)
    if start >= stop:
        return np.zeros(0, np.uint32)
    blocks, at, head = -(-count // BLOCK), 24, {}
    for name, kind in _FIELDS:
        head[name] = np.frombuffer(data, kind, blocks, at)
        at += head[name].nbytes
    places = np.frombuffer(data, np.uint8, exceptions, at)
    upper = np.frombuffer(data, "<u4", exceptions, at + exceptions)
    bits = np.frombuffer(data, np.uint8, offset=at + 5 * exceptions)
    first, last = start // BLOCK, -(-stop // BLOCK)
    widths = head["widths"][first:last]
    gaps = np.zeros((last - first, BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        for some in np.array_split(own, -(-len(own) // 512)):
            packed = bits[head["starts"][first + some].astype(np.int64)[:, None] + np.arange(width * BLOCK // 8)]
            single = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(some), BLOCK, width)
            value = np.zeros((len(some), BLOCK), np.uint32)
            for bit in range(width):
                value |= single[:, :, bit].astype(np.uint32) << np.uint32(bit)
            gaps[some] = value
    bounds = np.append(head["patches"], exceptions)[first : last + 1].astype(np.int64)
    rows = np.repeat(np.arange(last - first), np.diff(bounds))
    own = slice(bounds[0], bounds[-1])
    gaps[rows, places[own]] |= upper[own] << widths[rows].astype(np.uint32)
    return (gaps + head["lows"][first:last, None]).ravel()[start - first * BLOCK : stop - first * BLOCK]
