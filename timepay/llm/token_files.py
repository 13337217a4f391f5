"""Token files: documents as one stream of token ids, in packed blocks that can be read on their own.

A token file is a Parquet folder, so that any store Spark knows can hold it.  Each row is a segment: whole
documents end to end, about SEGMENT ids or one longer document, packed by ``packing``.  Segments are
in ascending doc_id order: ``part`` numbers the tasks that wrote them, ``part_start`` counts the ids
before a segment within its part, and ``block_starts`` indexes the packed blocks.

Null and empty texts have only the end id.  Rows that share a doc_id all stay, ordered by their text.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timepay.llm.packing import pack, unpack
from timepay.llm.storage import new_folder
from timepay.llm.word_tokens import FragmentEncoder, Memory, beside_punctuation
from timepay.llm.words import pieces, texts_of

END = 0
SEGMENT = 1 << 16

SEGMENT_SCHEMA = ("part int, part_start long, n_ids long, doc_ids array<long>, lengths array<int>, "
                  "block_starts array<int>, blocks binary")

#: Bytes that begin a character which is surely not white space.
SOLID = np.zeros(256, dtype=bool)
SOLID[0x21:0x7F] = True
SOLID[0xC3:] = True
SOLID[0xE1:0xE4] = False


class Encoder:
    """Encodes texts with a byte-level tokenizer that keeps white space.

    A space belongs to the word after it, so a text can be cut before such a space without changing the ids.
    """

    def __init__(self, definition: str) -> None:
        self.memory = Memory(FragmentEncoder(definition))

    def ids(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids with an end id after each text, and the number of ids of each text."""
        texts = texts_of(column)
        cut = beside_punctuation(texts.data)
        cut[:-1] |= (texts.data[:-1] == 0x20) & SOLID[texts.data[1:]]
        cut[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
        at = np.flatnonzero(cut)
        ends = np.append(at, len(texts.data)).astype(np.int32)
        coded = pa.StringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(texts.data)).dictionary_encode()
        return self.memory.ids(coded, np.searchsorted(at, texts.offsets), END)


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The worker's encoder; later tasks of the same worker go on with what it remembers."""
    return Encoder(definition)


def write_token_file(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode every document and write the token file.

    ``tokenizer`` is the definition of a byte-level tokenizer as JSON text; it is sent to the executors, which need no file.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done = TaskContext.get().partitionId(), 0
        for batch in batches:
            for piece in pieces(batch):
                ids, lengths = encoder(definition.value).ids(piece.column("text"))
                ends = np.cumsum(lengths)
                first = 0
                while first < len(lengths):
                    begin = int(ends[first - 1]) if first else 0
                    last = max(first + 1, int(np.searchsorted(ends, begin + SEGMENT, side="right")))
                    end = int(ends[last - 1])
                    blocks, starts = pack(ids[begin:end])
                    yield pa.record_batch({
                        "part": pa.array([part], pa.int32()), "part_start": pa.array([done], pa.int64()),
                        "n_ids": pa.array([end - begin], pa.int64()),
                        "doc_ids": pa.array([piece.column("doc_id")[first:last].to_pylist()], pa.list_(pa.int64())),
                        "lengths": pa.array([lengths[first:last]], pa.list_(pa.int32())),
                        "block_starts": pa.array([starts], pa.list_(pa.int32())),
                        "blocks": pa.array([blocks.tobytes()], pa.binary()),
                    })
                    done += end - begin
                    first = last

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a token file, each with ``start``, the number of ids in the whole file before it."""
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))
    return segments.join(parts, "part").withColumn("start", F.expr("before + part_start")).drop("before")


def ids_of_segment(blocks: bytes, block_starts: np.ndarray, n_ids: int) -> np.ndarray:
    return unpack(np.frombuffer(blocks, np.uint8), block_starts.astype(np.int64))[:n_ids]


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a token file: doc_id, start, and its ids with the end id."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, ids, doc_ids, lengths in _opened(batches):
            ends = np.append(0, np.cumsum(lengths))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int64()))
            yield pa.record_batch({"doc_id": doc_ids, "start": pa.array(start + ends[:-1]), "ids": lists})

    return read_segments(spark, path).mapInArrow(documents, "doc_id long, start long, ids array<long>")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a token file: doc_id, start, n_tokens, and the crc32 of its ids as 32-bit numbers."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, ids, doc_ids, lengths in _opened(batches):
            ends = np.append(0, np.cumsum(lengths)).astype(np.int64)
            data, at = memoryview(ids.astype("<u4").tobytes()), (4 * ends).tolist()
            sums = [zlib.crc32(data[a:b]) for a, b in zip(at, at[1:])]
            yield pa.record_batch({"doc_id": doc_ids, "start": pa.array(start + ends[:-1]),
                                   "n_tokens": pa.array(np.diff(ends)), "ids_crc32": pa.array(sums, pa.int64())})

    return read_segments(spark, path).mapInArrow(checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, pa.Array, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in ("start", "n_ids", "doc_ids", "lengths", "block_starts", "blocks")}
            ids = ids_of_segment(row["blocks"].as_py(), row["block_starts"].values.to_numpy(), row["n_ids"].as_py())
            yield row["start"].as_py(), ids, row["doc_ids"].values, row["lengths"].values.to_numpy()


def tokenized(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write a token file of the documents into the shared folder and return the checksums read back from it."""
    path = new_folder(docs.sparkSession, "token-file")
    with open(tokenizer_file, encoding="utf-8") as file:
        write_token_file(docs, path, file.read())
    return token_checksums(docs.sparkSession, path)


def default_tokenizer() -> str:
    """The path of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents of a folder of tables as a token file and return what it holds of each."""
    return tokenized(spark.read.parquet(f"{root}/documents.parquet"), default_tokenizer())
