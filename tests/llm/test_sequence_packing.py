"""Packing against a plain search, ids against the tokenizer itself, and sequences against their own pieces."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from timepay.llm import sequence_packing as packing
from timepay.llm.word_tokens import WordEncoder


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def tightest_by_search(lengths, room):
    """Best-fit decreasing by looking at every open sequence; returns how full each is."""
    left = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, free in enumerate(left) if free >= length]
        if fits:
            left[min(fits, key=left.__getitem__)] -= length
        else:
            left.append(room - length)
    return sorted(room - free for free in left)


@pytest.mark.parametrize("room", [1, 7, 64, 100])
def test_pieces_go_where_a_plain_search_puts_them(room):
    draw = random.Random(room)
    for count in (0, 1, 5, 300):
        lengths = np.array([draw.randint(1, room) for _ in range(count)], dtype=np.int64)
        found = packing.best_fit(lengths, room)
        filled = np.bincount(found, weights=lengths) if count else np.zeros(0)
        assert sorted(filled.astype(int).tolist()) == tightest_by_search(lengths.tolist(), room)


# Invented texts with everything that could be cut in the wrong place.
TEXTS = ["", None, "<|endoftext|> a<|endoftext|>b", "<|ENDOFTEXT|> X", "don't it'll, 'twas I'M!", "été. ×. É,È;÷-a", "a…. x y z",
         "12.5,3 (a) --b-- c_d", "ÀÉ ß.Ÿ ŒUVRE", "a,́b é.", "日本語。漢字, x", " \n\t ", "...", "Σας ΟΔΟΣ.", "İstanbul, a'-s", "x" * 5000]


def test_ids_are_those_of_the_tokenizer(definition):
    draw = random.Random(3)
    marks = ["a", "É", "ß", ".", ",", "'", "s", " ", "-", "<|", "7", "́", "\n", "字", "×", "(", " ", "T"]
    texts = TEXTS + ["".join(draw.choices(marks, k=draw.randint(1, 30))) for _ in range(2000)]
    own = WordEncoder(definition)
    plain = [encoded.ids + [1] for encoded in Tokenizer.from_str(definition).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    for _ in range(2):  # the second time all fragments are known
        ids, lengths = own.ids(pa.array(texts, pa.string()), 1)
        assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == plain


def test_sequences_hold_every_piece_once(spark, definition):
    draw = random.Random(5)
    texts = TEXTS + [" ".join(draw.choices(["one", "two", "three", "four"], k=draw.randint(0, 90))) for _ in range(300)]
    rows = [(None if i % 50 == 7 else i // 2, text, "x") for i, text in enumerate(texts)]  # most doc_ids twice, some missing
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string")
    room = 32
    sequences = packing.packed_sequences(docs, definition, room, group=64).collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    found = []
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) <= room and [at.offset for at in row.documents] == [sum(x.length for x in row.documents[:i]) for i in range(len(row.documents))]
        assert sum(at.length for at in row.documents) == len(ids)
        found += [(at.doc_id, at.piece, at.start, ids[at.offset : at.offset + at.length]) for at in row.documents]
    plain = Tokenizer.from_str(definition)
    wanted = []
    for doc_id, text, _ in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        wanted += [(doc_id, at // room, at, ids[at : at + room]) for at in range(0, len(ids), room)]
    assert sorted(found, key=repr) == sorted(wanted, key=repr)
    total = sum(len(ids) for *_, ids in wanted)
    assert len(sequences) <= total / room * 1.05 + 5


def test_no_documents(spark, definition):
    assert packing.packed_sequences(spark.createDataFrame([], "doc_id long, text string"), definition).collect() == []


def test_query_reads_checksums_from_the_sequences(spark, data_dir, definition):
    root = os.path.join(data_dir, "odd")
    found = packing.document_sequences(spark, root).collect()
    plain = Tokenizer.from_str(definition)
    docs = spark.read.parquet(f"{root}/documents.parquet").collect()
    sums = []
    for doc in docs:
        ids = np.array(plain.encode(doc.text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        sums += [(doc.doc_id, i, 4096 * i, len(part), zlib.crc32(part.tobytes())) for i in range(-(-len(ids) // 4096))
                 for part in [ids[4096 * i : 4096 * i + 4096]]]
    assert sorted(map(repr, sums)) == sorted(repr(tuple(row[:5])) for row in found)
