"""Words of many texts at once, as numpy arrays.

A word is a run of characters other than space and the controls 0x09 to 0x0D.  The helpers
here take the Arrow batches of ``mapInArrow`` apart in pieces of limited size, so that a task's
memory depends on neither the number nor the length of its texts beyond the longest one.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 4 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Texts:
    """The UTF-8 bytes of several texts, end to end; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self, marks: np.ndarray) -> np.ndarray:
        """How many of the marked bytes each text has."""
        return per_text(marks, self.offsets)


@dataclass
class Words:
    """Words of several texts.  Word j is ``vocabulary[codes[j]]``; text i has words[offsets[i]:offsets[i + 1]]."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every task."""
        return word_hashes(self.vocabulary)[self.codes]

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def pieces(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about PIECE_BYTES, or one longer text."""
    if not batch.num_rows:
        return
    ends = np.cumsum(np.diff(_offsets(batch.column(column))), dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + PIECE_BYTES, side="right")))
        yield batch.slice(first, last - first)
        first = last
    give_back()


def give_back() -> None:
    """Return freed memory to the system, since idle workers would keep it from the tasks of later stages."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        getattr(ctypes.CDLL(None), "malloc_trim", int)(0)


def _offsets(column: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    return np.frombuffer(column.buffers()[1], dtype=kind)[column.offset : column.offset + len(column) + 1]


def texts_of(column: pa.Array, lower: bool = False) -> Texts:
    """The bytes of a string column; null counts as empty.  ``lower`` folds A-Z only."""
    column = column.fill_null("")
    offsets = _offsets(column).astype(np.int64)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8)[offsets[0] : offsets[-1]] if buffer else np.zeros(0, np.uint8)
    return Texts(TO_LOWER[data] if lower else data, offsets - offsets[0])


def per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of true marks between consecutive offsets."""
    before = np.zeros(len(marks) + 1, dtype=np.int64)
    np.cumsum(marks, out=before[1:])
    return np.diff(before[offsets])


def spans(texts: Texts, apart: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Runs of bytes that are not ``apart``, as strings, and the offsets of each text's runs."""
    solid = ~apart
    first = solid.copy()
    first[1:] &= apart[:-1]
    begins = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    first[begins] = solid[begins]
    at = np.flatnonzero(first)
    rank = np.cumsum(solid, dtype=np.int32)
    ends = np.append(rank[at] - 1, rank[-1] if len(rank) else 0).astype(np.int32)
    runs = pa.StringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(texts.data[solid]))
    return runs, np.searchsorted(at, texts.offsets)


def words_of(texts: Texts) -> Words:
    """All words of the texts, each distinct word stored once."""
    runs, offsets = spans(texts, IS_SPACE[texts.data])
    coded = runs.dictionary_encode()
    return Words(coded.indices.to_numpy(), offsets, coded.dictionary)


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string: its bytes' random values, summed with weights by position."""
    texts = texts_of(vocabulary)
    if not len(texts):
        return np.zeros(0, dtype=np.uint64)
    lengths = np.diff(texts.offsets)
    place = np.arange(len(texts.data)) - np.repeat(texts.offsets[:-1], lengths)
    weights = np.full(int(lengths.max(initial=0)) + 1, 0x9E3779B97F4A7C15, dtype=np.uint64)
    weights[0] = 1
    weights = np.cumprod(weights)
    sums = np.zeros(len(texts), dtype=np.uint64)
    filled = lengths > 0
    if filled.any():
        sums[filled] = np.add.reduceat(BYTE_VALUES[texts.data] * weights[place], texts.offsets[:-1][filled])
    return mix(sums + lengths.astype(np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly: every input bit changes about half of the output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive values; entry i covers values i to i + width - 1."""
    count = max(0, len(hashes) - width + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + count]
    return mix(total)


def whole_windows(offsets: np.ndarray, width: int) -> np.ndarray:
    """Marks the windows of ``window_hashes`` that lie inside one text."""
    count = max(0, int(offsets[-1]) - width + 1)
    inside = np.ones(count + width, dtype=np.int64)
    for back in range(1, width):
        edges = offsets[1:-1] - back
        inside[edges[edges >= 0]] = 0
    return inside[:count].astype(bool)


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
