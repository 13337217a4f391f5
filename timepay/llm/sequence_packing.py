"""Packing: documents as pieces in as few training sequences of a fixed length as possible.

Best-fit decreasing: the longest piece comes first, and each goes into the open sequence that it fills most.
A tree over the room that is left finds that sequence in logarithmic time.  Documents longer than a sequence are cut
into whole sequences and a rest, so only rests and shorter documents need packing.

Those are dealt by a hash into groups of about GROUP pieces, which are packed side by side.  A group has
sequences of every filling, so the groups together need hardly more sequences than one packing of everything.

Null and empty texts have only the end id.  Rows that repeat a doc_id, and rows without one, are packed like any others.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepay.llm.storage import stored
from timepay.llm.word_tokens import word_encoder
from timepay.llm.words import pieces

ROOM = 4096
END = 1
GROUP = 4096

PIECE_SCHEMA = "doc_id long, piece int, start long, length int, ids binary"
SEQUENCE_SCHEMA = ("sequence_id long, ids binary, "
                   "documents array<struct<doc_id: long, piece: int, start: long, length: int, offset: int>>")


class OpenSequences:
    """Sequences by the room they have left.  Node n of the tree counts those below it; its children are 2n and 2n + 1."""

    def __init__(self, room: int) -> None:
        self.leaves = 1 << room.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(room + 1)]

    def add(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the sequence, with its room, that ``length`` fills most; None if it fits nowhere."""
        node = self.leaves + length
        if not self.open[node]:
            while node & 1 or not self.open[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.by_room[room].pop(), room

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.open[node] += change
            node >>= 1


def best_fit(lengths: np.ndarray, room: int = ROOM) -> np.ndarray:
    """The sequence of each piece, numbered from 0; no length may exceed ``room``."""
    found, sequences, count = np.zeros(len(lengths), np.int64), OpenSequences(room), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        sequence, left = sequences.take_tightest(length) or (count, room)
        count += sequence == count
        found[i] = sequence
        if left > length:
            sequences.add(sequence, left - length)
    return found


def tokenized_pieces(docs: DataFrame, tokenizer: str, room: int = ROOM, end: int = END) -> DataFrame:
    """Every document's ids and an end id, cut into pieces of at most ``room`` ids (4 bytes each, little-endian).

    ``tokenizer`` is the definition as JSON text of a tokenizer as ``word_tokens`` describes it.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                ids, lengths = word_encoder(definition.value).ids(part.column("text"), end)
                count = -(-lengths // room)
                document = np.repeat(np.arange(len(lengths)), count)
                piece = np.arange(len(document)) - np.repeat(np.cumsum(count) - count, count)
                length = np.minimum(lengths[document] - piece * room, room)
                bounds = np.append(0, 4 * np.cumsum(length))
                yield pa.record_batch({
                    "doc_id": part.column("doc_id").take(pa.array(document)), "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(piece * room, pa.int64()), "length": pa.array(length, pa.int32()),
                    "ids": pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(bounds.astype(np.int32)),
                                                                           pa.py_buffer(ids.astype("<u4"))])})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_SCHEMA)


def _pack_group(group: pa.Table, room: int) -> pa.Table:
    """The sequences of one group of pieces."""
    group = group.combine_chunks()
    lengths = group["length"].to_numpy().astype(np.int64)
    found = best_fit(lengths, room)
    order = np.argsort(found, kind="stable")
    group, found, lengths = group.take(pa.array(order)), found[order], lengths[order]
    first = np.flatnonzero(np.diff(found, prepend=-1))
    before = np.cumsum(lengths) - lengths
    offset = before - np.repeat(before[first], np.diff(first, append=len(found)))
    columns = {name: group[name].combine_chunks() for name in ("doc_id", "piece", "start", "length")}
    documents = pa.StructArray.from_arrays([*columns.values(), pa.array(offset, pa.int32())], [*columns, "offset"])
    ids = b"".join(group["ids"].to_pylist())
    bounds = 4 * np.append(before[first], lengths.sum())
    return pa.table({
        "sequence_id": group["number"].take(pa.array(first)),
        "ids": pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(ids)]),
        "documents": pa.ListArray.from_arrays(pa.array(np.append(first, len(found)), pa.int32()), documents)})


def packed_sequences(docs: DataFrame, tokenizer: str, room: int = ROOM, end: int = END, group: int = GROUP) -> DataFrame:
    """Training sequences: sequence_id, ids (4 bytes each) and ``documents``, the pieces in the order in which they lie there.

    A sequence is named by the number of its first piece.
    """
    cut = tokenized_pieces(docs, tokenizer, room, end)
    cut = stored(cut.withColumn("number", F.monotonically_increasing_id()), "pieces")
    whole = cut.where(F.col("length") == room).select(
        F.col("number").alias("sequence_id"), "ids",
        F.array(F.struct("doc_id", "piece", "start", "length", F.lit(0).alias("offset"))).alias("documents"))
    rest = cut.where(F.col("length") < room)
    groups = -(-rest.count() // group) or 1
    packed = rest.groupBy(F.pmod(F.xxhash64("number"), F.lit(groups))).applyInArrow(lambda table: _pack_group(table, room), SEQUENCE_SCHEMA)
    return whole.unionByName(packed)


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of the documents of a folder of tables lies in the packed sequences, and the crc32 of its ids there."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        sequences = packed_sequences(spark.read.parquet(f"{root}/documents.parquet"), file.read())
    found = sequences.select("sequence_id", "ids", F.explode("documents").alias("at")).select("sequence_id", "ids", "at.*")
    return found.select("doc_id", "piece", "start", F.col("length").cast("long"),
                        F.expr("crc32(substring(ids, 4 * offset + 1, 4 * length))").alias("ids_crc32"),
                        "sequence_id", F.col("offset").cast("long"))
