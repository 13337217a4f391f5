"""Language identification by compression.

Each language has a dictionary of its most frequent words.  A text is compressed with every dictionary in turn, and
the language whose dictionary gives the smallest result is its language.  If another one comes close, the
prediction is marked as unsure.

Null texts and texts without a letter are ``und``, with score 0.  Without any labelled document, all are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timepay.llm.storage import stored
from timepay.llm.words import pieces

UNKNOWN = "und"
#: Labelled documents used for each language's dictionary, at most about so many; a language with fewer is used whole.
TRAINING_ROWS = 10_000
DICTIONARY_BYTES = 8192
#: Texts are compressed in parts of this length, so that the dictionary keeps its weight in long ones.
PART_BYTES = 4096
#: The runner-up must be larger by this share for a sure prediction.
MARGIN = 0.02

LETTERS = re.compile(r"[^\W\d_]+")
SETTINGS = dict(window_log=15, hash_log=15, chain_log=15, search_log=4, min_match=3, target_length=32,
                strategy=zstandard.STRATEGY_LAZY2, write_content_size=0)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, never used for training."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def train(docs: DataFrame, rows: int = TRAINING_ROWS) -> dict[str, bytes]:
    """A dictionary for each language of ``docs`` (doc_id, text, lang), its most frequent words last."""
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("documents"))
    share = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 40)) / (1 << 40)
    sample = labelled.join(F.broadcast(sizes), "lang").where((F.col("documents") <= rows) | (share * F.col("documents") < rows))
    words = sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    counts = stored(words.groupBy("lang", "word").count(), "word-counts")
    langs = sorted(r.lang for r in counts.select("lang").distinct().collect())
    dictionaries = {}
    for lang in langs:
        often = counts.where(F.col("lang") == lang).orderBy(F.desc("count"), "word").limit(DICTIONARY_BYTES // 2)
        text = b" "
        for word in often.select("word").toArrow().column("word").to_pylist():
            if len(text) + len(word.encode()) < DICTIONARY_BYTES:
                text = b" " + word.encode() + text
        dictionaries[lang] = text
    return dictionaries


def compressed_sizes(text: str, compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    data = f" {' '.join(LETTERS.findall(text.lower()))} ".encode()
    parts = [data[i : i + PART_BYTES] for i in range(0, len(data), PART_BYTES)]
    return np.array([sum(len(c.compress(part)) for part in parts) for c in compressors])


def predict(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """Per document: doc_id, lang_pred, score (how clearly it won, 0 to 1) and sure."""
    langs = list(dictionaries)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = [
            zstandard.ZstdCompressor(compression_params=zstandard.ZstdCompressionParameters(**SETTINGS),
                                     dict_data=zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for lang in langs]
        for batch in batches:
            for piece in pieces(batch):
                rows = []
                for text in piece.column("text"):
                    text = text.as_py()
                    if not langs or text is None or not any(map(str.isalpha, text)):
                        rows.append((UNKNOWN, 0.0, False))
                        continue
                    sizes = compressed_sizes(text, compressors)
                    best = int(sizes.argmin())
                    others = np.delete(sizes, best)
                    sure = not len(others) or others.min() >= (1 + MARGIN) * sizes[best]
                    rows.append((langs[best], float(1 / np.exp((sizes[best] - sizes) / 2).sum()), bool(sure)))
                names, scores, sure = zip(*rows)
                yield pa.record_batch({"doc_id": piece.column("doc_id"), "lang_pred": pa.array(names), "score": pa.array(scores), "sure": pa.array(sure)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predicted, f"doc_id {kind}, lang_pred string, score double, sure boolean")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document of a folder of tables, learning from three quarters of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = predict(docs, train(docs.where(~F.coalesce(held_out(F.col("doc_id")), F.lit(False)))))
    return found.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "lang_pred", "score", "sure")
