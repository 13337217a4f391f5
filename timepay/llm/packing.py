"""Patched frame-of-reference blocks: whole numbers below 2**32 in few bits, readable block by block.

A block holds BLOCK numbers.  Its minimum is subtracted, and the differences are packed at the width that
suits PERCENTILE of them; the few larger ones are kept whole in a list of exceptions.  Layout of a
block: minimum (4 bytes), width, number of exceptions, packed differences, exceptions' positions (1
byte each), exceptions' differences (4 bytes each), all little-endian.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
PERCENTILE = 95
HEAD = 6


def pack(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The packed bytes, and the position in them where each block starts."""
    if not len(numbers):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    blocks = np.pad(numbers.astype(np.uint32), (0, -len(numbers) % BLOCK), mode="edge").reshape(-1, BLOCK)
    low = blocks.min(axis=1)
    rest = blocks - low[:, None]
    place = BLOCK * PERCENTILE // 100 - 1
    width = np.ceil(np.log2(np.partition(rest, place, axis=1)[:, place].astype(np.float64) + 1)).astype(np.int64)
    outside = rest >> np.minimum(width, 31)[:, None].astype(np.uint32) > 0
    outside[width == 32] = False
    count = outside.sum(axis=1)
    sizes = HEAD + width * (BLOCK // 8) + 5 * count
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), dtype=np.uint8)
    out[starts[:, None] + np.arange(4)] = low.astype("<u4").view(np.uint8).reshape(-1, 4)
    out[starts + 4], out[starts + 5] = width, count
    bits = rest.astype("<u4").view(np.uint8).reshape(len(blocks), -1)
    for w in np.unique(width[width > 0]).tolist():
        of_width = np.flatnonzero(width == w)
        flags = np.unpackbits(bits[of_width], axis=1, bitorder="little").reshape(len(of_width), BLOCK, 32)[:, :, :w]
        packed = np.packbits(flags.reshape(len(of_width), -1), axis=1, bitorder="little")
        out[(starts[of_width] + HEAD)[:, None] + np.arange(packed.shape[1])] = packed
    block, position = np.nonzero(outside)
    rank = np.arange(len(block)) - np.repeat(np.cumsum(count) - count, count)
    lists = starts[block] + HEAD + width[block] * (BLOCK // 8)
    out[lists + rank] = position
    out[(lists + count[block] + 4 * rank)[:, None] + np.arange(4)] = rest[outside].astype("<u4").view(np.uint8).reshape(-1, 4)
    return out, starts


def unpack(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The numbers of the blocks that begin at ``starts``, including what fills the last block."""
    out = np.zeros((len(starts), BLOCK), dtype=np.uint32)
    if not len(starts):
        return out.ravel()
    low = data[starts[:, None] + np.arange(4)].view("<u4")
    width, count = data[starts + 4].astype(np.int64), data[starts + 5].astype(np.int64)
    for w in np.unique(width[width > 0]).tolist():
        of_width = np.flatnonzero(width == w)
        packed = data[(starts[of_width] + HEAD)[:, None] + np.arange(w * BLOCK // 8)]
        flags = np.zeros((len(of_width), BLOCK, 32), dtype=np.uint8)
        flags[:, :, :w] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(of_width), BLOCK, w)
        out[of_width] = np.packbits(flags.reshape(len(of_width), -1), axis=1, bitorder="little").view("<u4")
    block = np.repeat(np.arange(len(starts)), count)
    rank = np.arange(len(block)) - np.repeat(np.cumsum(count) - count, count)
    lists = starts[block] + HEAD + width[block] * (BLOCK // 8)
    out[block, data[lists + rank]] = data[(lists + count[block] + 4 * rank)[:, None] + np.arange(4)].view("<u4").ravel()
    return (out + low).ravel()
