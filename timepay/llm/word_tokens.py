"""Token ids of many texts at once, each fragment encoded once.

Byte-level tokenizers split a text at white space, and between a letter or digit and the punctuation beside it, so
the text between these places can be encoded on its own and remembered.  Those that mark the ends of words drop white space
(``WordEncoder``).  Fragments are remembered by a 64-bit hash, and their ids lie
in one number array, so a worker can hold millions of them.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa

from timepay.llm.words import IS_SPACE, Texts, texts_of, word_hashes

#: Fragments that a worker remembers; when there are more, it starts anew.
REMEMBERED = 2_000_000

PUNCTUATION = np.zeros(256, dtype=bool)
PUNCTUATION[list(b',.;:!?()"-')] = True
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True
#: Second bytes of the characters U+00C0 to U+00FF that are letters.
ACCENTED = np.zeros(256, dtype=bool)
ACCENTED[0x80:0xC0] = True
ACCENTED[[0x97, 0xB7]] = False

#: Words, perhaps after a space, whose bytes the tokenizer merges without looking further.
PLAIN = re.compile(" ?[a-zA-ZÀ-ÖØ-öø-ÿ]+")


def beside_punctuation(data: np.ndarray) -> np.ndarray:
    """Marks each byte that begins a fragment because a letter or digit meets punctuation there."""
    accent = np.zeros(len(data), dtype=bool)
    accent[1:] = (data[:-1] == 0xC3) & ACCENTED[data[1:]]
    ends, begins = ALPHANUMERIC[data] | accent, ALPHANUMERIC[data]
    begins[:-1] |= accent[1:]
    mark = PUNCTUATION[data]
    first = np.zeros(len(data), dtype=bool)
    first[1:] = mark[:-1] & begins[1:] | ends[:-1] & mark[1:]
    return first


def fragments(texts: Texts) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The fragments of all texts without white space, each distinct one stored once, and the offsets of each text's fragments."""
    data = texts.data
    solid = ~IS_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    first |= beside_punctuation(data)
    starts = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    first[starts] = solid[starts]
    at = np.flatnonzero(first)
    place = np.cumsum(solid, dtype=np.int32)
    bounds = np.append(place[at] - 1, place[-1] if len(place) else 0).astype(np.int32)
    runs = pa.StringArray.from_buffers(len(at), pa.py_buffer(bounds), pa.py_buffer(data[solid]))
    return runs.dictionary_encode(), np.searchsorted(at, texts.offsets)


class Memory:
    """The ids of fragments that ``encode`` has been asked for."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]) -> None:
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.first, self.sizes, self.known = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def ids(self, coded: pa.DictionaryArray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, with ``end`` after each text, and the number of ids of each text; ``offsets`` are those of the texts' fragments."""
        place = self._places(coded.dictionary)[coded.indices.to_numpy()]
        sizes = self.sizes[place]
        ends = np.append(0, np.cumsum(sizes))
        flat = self.known[np.repeat(self.first[place] - ends[:-1], sizes) + np.arange(ends[-1])]
        marks = ends[offsets]
        return np.insert(flat, marks[1:], end), np.diff(marks) + 1

    def _places(self, distinct: pa.Array) -> np.ndarray:
        """Where each fragment is remembered; new ones are encoded first."""
        hashes = word_hashes(distinct)
        if len(self.hashes) + len(hashes) > REMEMBERED:
            self._forget()
        place = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero(np.append(self.hashes, np.uint64(0))[place] != hashes) if len(self.hashes) else np.arange(len(hashes))
        if len(new):
            encoded = self.encode(distinct.take(pa.array(new)).to_pylist())
            sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
            first = len(self.known) + np.cumsum(sizes) - sizes
            self.known = np.append(self.known, np.fromiter((i for ids in encoded for i in ids), np.uint32, int(sizes.sum())))
            every = np.append(self.hashes, hashes[new])
            order = np.argsort(every, kind="stable")
            self.hashes = every[order]
            self.first, self.sizes = np.append(self.first, first)[order], np.append(self.sizes, sizes)[order]
            place = np.searchsorted(self.hashes, hashes)
        return place


class WordEncoder:
    """Encodes texts as the tokenizer would, without special tokens around them."""

    def __init__(self, definition: str) -> None:
        self.encode = FragmentEncoder(definition, lower=True)
        self.memory = Memory(self.encode)

    def ids(self, column: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, with ``end`` after each text, and the number of ids of each text."""
        texts = texts_of(column)
        if b"<|" not in texts.data.tobytes():  # names of special tokens count as written
            texts = texts_of(column, lower=True)
        return self.memory.ids(*fragments(texts), end)


class FragmentEncoder:
    """Encodes fragments with a tokenizer; plain words go straight to its model, which is several times as fast."""

    def __init__(self, definition: str, lower: bool = False) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(definition)
        self.lower = lower
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {ord(c): byte_level.pre_tokenize_str(c)[0][0] for c in [" ", *map(chr, range(0xC0, 0x100))]}

    def __call__(self, new: list[str]) -> list[list[int]]:
        merge, plain = self.tokenizer.model.tokenize, PLAIN.fullmatch
        found = [[token.id for token in merge((word.lower() if self.lower else word).translate(self.letters))] if plain(word) else None for word in new]
        other = [i for i, ids in enumerate(found) if ids is None]
        for first in range(0, len(other), 10_000):
            some = other[first : first + 10_000]
            for i, encoded in zip(some, self.tokenizer.encode_batch_fast([new[i] for i in some], add_special_tokens=False)):
                found[i] = encoded.ids
        return found


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The worker's encoder; later tasks of the same worker go on with what it remembers."""
    return WordEncoder(definition)
