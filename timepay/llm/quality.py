"""Quality rules: statistics of each document, two fixed limits, and boosted trees on top.

The trees are trained on labelled documents.  They may only turn against a document as its symbols,
repeated lines or repeated passages increase, so cleaning a text never gets it rejected.

Null and empty texts have no words and fail the fixed limits.  Long texts are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepay.llm.boosting import Trees, fit_trees
from timepay.llm.storage import sample_by_hash
from timepay.llm.words import (IS_SPACE, Texts, mix, per_text, pieces, spans, texts_of, whole_windows,
                               window_hashes, words_of)

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: A document is rejected when the trees give it less than this chance of being good.
MIN_CHANCE = 0.3
#: Labelled documents used for training, at most about so many.
TRAINING_ROWS = 20_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Features of the trees, and the direction in which each may move the chance of being good.
FEATURES = {
    "log_words": 0, "chars_per_word": 0, "symbols_per_word": -1, "duplicate_line_share": -1, "repeated_share": -1,
    "distinct_share": 0, "capital_share": 0, "exclamations_per_word": -1,
}


def _marks(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[ord(c) for c in characters]] = True
    return table


SYMBOLS = _marks("#*$%&|<>")
CAPITALS = _marks("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTERS = CAPITALS | _marks("abcdefghijklmnopqrstuvwxyz")


def distinct_per_text(texts: np.ndarray, codes: np.ndarray, count: int) -> np.ndarray:
    """How many different codes each text has."""
    pairs = pa.array(texts * (int(codes.max(initial=0)) + 1) + codes).unique().to_numpy()
    return np.bincount(pairs // (int(codes.max(initial=0)) + 1), minlength=count)


def duplicate_lines(texts: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text."""
    lines, offsets = spans(texts, texts.data == ord("\n"))
    inside = texts_of(lines)
    words = spans(inside, IS_SPACE[inside.data])[1]
    filled = np.diff(words) > 0
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))[filled]
    codes = lines.dictionary_encode().indices.to_numpy()[filled].astype(np.int64)
    return np.bincount(text, minlength=len(texts)) - distinct_per_text(text, codes, len(texts))


def repeated_words(hashes: np.ndarray, offsets: np.ndarray, width: int = REPEAT_WINDOW) -> np.ndarray:
    """Words inside windows of ``width`` words that the same text has at least twice."""
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    windows = np.flatnonzero(whole_windows(offsets, width))
    keys = window_hashes(hashes, width)[windows] ^ mix(text[windows] + np.uint64(1))
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    again = windows[np.bincount(codes)[codes] > 1] if len(codes) else windows
    steps = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(steps, again, 1)
    np.add.at(steps, again + width, -1)
    return per_text(steps.cumsum()[:-1] > 0, offsets)


def statistics(column: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The counts of each text, and the features of the trees."""
    texts = texts_of(column)
    words = words_of(texts)
    n_words = np.diff(words.offsets)
    in_word = ~IS_SPACE[texts.data]
    counts = {
        "n_words": n_words,
        "word_chars": texts.count(in_word & ((texts.data & 0xC0) != 0x80)),
        "n_symbols": texts.count(SYMBOLS[texts.data]),
        "n_dup_lines": duplicate_lines(texts),
        "n_repeat_words": repeated_words(words.hashes(), words.offsets),
    }
    some = np.maximum(n_words, 1)
    lines = texts.count(texts.data == ord("\n")) + 1
    distinct = distinct_per_text(words.text_of_word(), words.codes.astype(np.int64), len(texts))
    features = np.stack([
        np.log1p(n_words), counts["word_chars"] / some, counts["n_symbols"] / some, counts["n_dup_lines"] / lines,
        counts["n_repeat_words"] / some, distinct / some,
        texts.count(CAPITALS[texts.data]) / np.maximum(texts.count(LETTERS[texts.data]), 1),
        texts.count(texts.data == ord("!")) / some,
    ], axis=1)
    return counts, features


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Too few words, or too many of them in repeated passages."""
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Fit the trees to documents with a ``quality`` label of 0 or 1; ``rows`` bounds how many are used."""
    sample = sample_by_hash(labels.select("doc_id", "quality").where("quality is not null"), "doc_id", rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                values = statistics(piece.column("text"))[1]
                yield pa.record_batch({"quality": piece.column("quality").cast(pa.int32()), **{k: pa.array(values[:, i]) for i, k in enumerate(FEATURES)}})

    kind = "quality int, " + ", ".join(f"{name} double" for name in FEATURES)
    table = texts.mapInArrow(features, kind).toArrow().sort_by([(name, "ascending") for name in ["quality", *FEATURES]])
    values = np.stack([table.column(name).to_numpy() for name in FEATURES], axis=1)
    return fit_trees(values, table.column("quality").to_numpy().astype(float), list(FEATURES.values()))


def judge_documents(docs: DataFrame, trees: Trees) -> DataFrame:
    """Each document's counts, whether it breaks a fixed limit, its chance of being good, and the verdict.

    Other columns of ``docs`` are not read, whatever their names.
    """

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                counts, features = statistics(piece.column("text"))
                failed, chance = base_failed(counts), trees.probability(features)
                yield pa.record_batch({
                    "doc_id": piece.column("doc_id"), **{name: pa.array(counts[name], pa.int64()) for name in COUNTS},
                    "base_failed": pa.array(failed), "chance": pa.array(chance), "kept": pa.array(~failed & (chance >= MIN_CHANCE)),
                })

    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{name} long" for name in COUNTS)
    return docs.select("doc_id", "text").mapInArrow(judged, f"{kind}, base_failed boolean, chance double, kept boolean")


def keep_good(docs: DataFrame, trees: Trees) -> DataFrame:
    """The documents that pass, with all their columns."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                counts, features = statistics(piece.column("text"))
                yield piece.filter(pa.array(~base_failed(counts) & (trees.probability(features) >= MIN_CHANCE)))

    return docs.mapInArrow(kept, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document of a folder of tables, with trees trained on its ``labels``."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    return judge_documents(docs, train(docs, labels))
