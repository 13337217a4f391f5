"""Benchmark decontamination: find training documents that contain test items.

The test items form an inverted index with BM25 impacts.  Every document is cut into overlapping passages, and
each passage is a query that retrieves all items above a threshold.  Items are dealt to blocks, and
each term keeps its highest impact for each block.  A passage opens a block only if the block maxima of its
terms reach the threshold, so most of the index is skipped without a loss (block-max WAND, run for a batch of
passages at once).  A retrieved item counts only if enough of its question and of its answer stand in the document.

Scores are shares: 1 means that a passage has all of an item that it can hold.  Null, empty and blank texts
contain nothing, and null items are ignored.  Words are compared with A-Z folded to lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepay.llm.words import pieces, texts_of, window_hashes, word_hashes, words_of

PASSAGE_WORDS = 64
STEP = PASSAGE_WORDS // 2
MIN_SCORE = 0.5
#: Least share of the question's and of the answer's word runs that the document must have.
MIN_OVERLAP = 0.5
RUN_WORDS = 5
ITEMS_PER_BLOCK = 8
#: Test items in one index.  Larger sets are searched with several indexes, one after the other.
ITEMS_PER_INDEX = 20_000
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


@dataclass
class Index:
    """Postings by term; ``blocks`` and ``block_impact`` have those of the rarer terms, gathered by block."""

    terms: np.ndarray
    first: np.ndarray
    items: np.ndarray
    impact: np.ndarray
    block_first: np.ndarray
    blocks: np.ndarray
    block_impact: np.ndarray
    common: np.ndarray
    item_ids: pa.Array
    halves: list[tuple[np.ndarray, np.ndarray]]


def runs(hashes: np.ndarray) -> np.ndarray:
    """The distinct runs of RUN_WORDS words, or the whole of a shorter text."""
    return np.unique(window_hashes(hashes, min(RUN_WORDS, len(hashes)))) if len(hashes) else hashes


@dataclass
class Statistics:
    """How many of all test items hold each term, in the terms' order, and the items' number and mean length."""

    terms: np.ndarray
    spread: np.ndarray
    items: int
    mean_size: float


def statistics(items: DataFrame) -> Statistics:
    """Count the terms of all test items (question, answer)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [words_of(texts_of(batch.column(name), lower=True)) for name in ("question", "answer")]
            item, term = (np.concatenate([f(p) for p in parts]) for f in (lambda p: p.text_of_word(), lambda p: p.hashes()))
            once = np.unique(np.rec.fromarrays([term, item]))
            terms, spread = np.unique(once.f0, return_counts=True)
            words = int(np.maximum(np.bincount(item, minlength=batch.num_rows), 1).sum())
            at = np.arange(len(terms) + 1)
            yield pa.record_batch({"term": pa.array(np.append(terms, np.uint64(0)).view(np.int64), mask=at == len(terms)),
                                   "items": pa.array(np.append(spread, batch.num_rows)), "words": pa.array(np.where(at == len(terms), words, 0))})

    counts = items.select("question", "answer").mapInArrow(counted, "term long, items long, words long")
    counts = counts.groupBy("term").agg(F.sum("items").alias("items"), F.sum("words").alias("words"))
    total = counts.where("term is null").first()
    table = counts.where("term is not null").select("term", "items").toArrow()
    terms = table.column("term").to_numpy().view(np.uint64)
    order = np.argsort(terms)
    return Statistics(terms[order], table.column("items").to_numpy()[order], total.items, total.words / total.items)


def build_index(items: pa.Table, whole: Statistics) -> Index:
    """Index some rows (item_id, question, answer); rarity and lengths are judged by all test items."""
    parts = [words_of(texts_of(items.column(name).combine_chunks(), lower=True)) for name in ("question", "answer")]
    hashes = [p.hashes() for p in parts]
    sides = [[h[a:b] for a, b in zip(p.offsets[:-1], p.offsets[1:])] for p, h in zip(parts, hashes)]
    sizes = np.maximum(sum(np.diff(p.offsets) for p in parts), 1)
    terms, term = np.unique(np.concatenate(hashes), return_inverse=True)
    item = np.concatenate([p.text_of_word() for p in parts])
    postings, count = np.unique(term.astype(np.int64) * len(items) + item, return_counts=True)
    term, item = postings // max(len(items), 1), postings % max(len(items), 1)
    spread = whole.spread[np.searchsorted(whole.terms, terms)]
    rarity = np.log1p((whole.items - spread + 0.5) / (spread + 0.5))
    norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * sizes / whole.mean_size)
    impact = rarity[term] * count * (SATURATION + 1) / (count + norm[item])
    most = np.bincount(item, impact, len(items)) * np.minimum(1, PASSAGE_WORDS / sizes)
    impact = impact / most[item]

    # Terms in many items say little.  Those that stay below half the threshold in every item can't retrieve one alone.
    order = np.lexsort((-spread[term], item))
    so_far = np.cumsum(impact[order])
    begins = np.searchsorted(item[order], np.arange(len(items)))
    so_far -= np.append(0, so_far)[begins][item[order]]
    over = so_far > MIN_SCORE / 2
    frequent = spread > spread[term[order][over]].max(initial=0)
    common = np.bincount(item, impact * frequent[term], len(items))
    blocks = -(-len(items) // ITEMS_PER_BLOCK)
    rare = ~frequent[term]
    pairs, place = np.unique(term[rare] * max(blocks, 1) + item[rare] // ITEMS_PER_BLOCK, return_inverse=True)
    block_impact = np.zeros(len(pairs))
    np.maximum.at(block_impact, place, impact[rare])
    rest = np.zeros(blocks)
    np.maximum.at(rest, np.arange(len(items)) // ITEMS_PER_BLOCK, common)
    positions = np.arange(len(terms) + 1)
    return Index(terms, np.searchsorted(term, positions), item, impact, np.searchsorted(pairs // max(blocks, 1), positions),
                 pairs % max(blocks, 1), block_impact, rest, items.column("item_id").combine_chunks(), [(runs(q), runs(a)) for q, a in zip(*sides)])


def expanded(first: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all postings of the chosen terms, and for each the index of its term in ``chosen``."""
    count = first[chosen + 1] - first[chosen]
    source = np.repeat(np.arange(len(chosen)), count)
    return np.arange(len(source)) - np.repeat(np.cumsum(count) - count, count) + first[chosen][source], source


def retrieve(index: Index, terms: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All (text, item, score) whose score in one of the text's passages reaches MIN_SCORE; a term of -1 is unknown."""
    size = np.diff(offsets)
    passages = np.maximum(-(-(size - STEP) // STEP), 1)
    first_passage = np.append(0, np.cumsum(passages))
    word = np.flatnonzero(terms >= 0)
    text = np.searchsorted(offsets, word, side="right") - 1
    near = (word - offsets[text]) // STEP
    inside = [(near < passages[text]), near > 0]
    passage = np.concatenate([(first_passage[text] + near - back)[ok] for back, ok in enumerate(inside)])
    known = np.concatenate([terms[word][ok] for ok in inside]).astype(np.int64)

    blocks, items = max(len(index.common), 1), max(len(index.item_ids), 1)
    rare = index.block_first[known + 1] > index.block_first[known]
    pairs = np.unique(passage[rare] * len(index.terms) + known[rare])
    at, source = expanded(index.block_first, pairs % max(len(index.terms), 1))
    places, place = np.unique(pairs[source] // max(len(index.terms), 1) * blocks + index.blocks[at], return_inverse=True)
    bound = np.bincount(place, index.block_impact[at], len(places)) + index.common[places % blocks]
    opened = places[bound >= MIN_SCORE]

    wanted = np.isin(passage, opened // blocks)
    pairs = np.unique(passage[wanted] * len(index.terms) + known[wanted])
    at, source = expanded(index.first, pairs % max(len(index.terms), 1))
    passage, item = pairs[source] // max(len(index.terms), 1), index.items[at]
    in_opened = np.isin(passage * blocks + item // ITEMS_PER_BLOCK, opened)
    hits, place = np.unique((passage * items + item)[in_opened], return_inverse=True)
    score = np.bincount(place, index.impact[at][in_opened], len(hits))
    enough = score >= MIN_SCORE
    text = np.searchsorted(first_passage, hits[enough] // items, side="right") - 1
    found, place = np.unique(text * items + hits[enough] % items, return_inverse=True)
    best = np.zeros(len(found))
    np.maximum.at(best, place, score[enough])
    return found // items, found % items, best


def leaks(index: Index, column: pa.Array) -> dict[str, np.ndarray]:
    """The items that the texts contain: text, item, score, question_overlap, answer_overlap."""
    words = words_of(texts_of(column, lower=True))
    rows: list[tuple] = []
    if len(index.terms) and len(words.codes):
        hashes = word_hashes(words.vocabulary)
        place = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
        terms = np.where(index.terms[place] == hashes, place, -1)[words.codes]
        last, document = -1, hashes[:0]
        for text, item, score in zip(*(x.tolist() for x in retrieve(index, terms, words.offsets))):
            if text != last:
                last, document = text, all_runs(hashes[words.codes[words.offsets[text] : words.offsets[text + 1]]])
            overlaps = [overlap(side, document) for side in index.halves[item]]
            if min(overlaps) >= MIN_OVERLAP:
                rows.append((text, item, score, *overlaps))
    names = ("text", "item", "score", "question_overlap", "answer_overlap")
    return {n: np.array([r[i] for r in rows], np.int64 if i < 2 else np.float64) for i, n in enumerate(names)}


def all_runs(document: np.ndarray) -> np.ndarray:
    """The runs of up to RUN_WORDS words of a document."""
    return np.concatenate([window_hashes(document, width) for width in range(1, min(RUN_WORDS, len(document)) + 1)])


def overlap(side: np.ndarray, document: np.ndarray) -> float:
    """The share of an item's runs that are among the document's; an empty side is always there."""
    return float(np.isin(side, document).mean()) if len(side) else 1.0


def indexes(items: DataFrame) -> Iterator[Index]:
    """Indexes of ITEMS_PER_INDEX items at most on average, which together hold all items (item_id, question, answer)."""
    items = items.where("question is not null or answer is not null").select("item_id", "question", "answer")
    count = -(-items.count() // ITEMS_PER_INDEX)
    whole = statistics(items) if count else None
    for k in range(count):
        part = items.where(F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(count)) == k)
        yield build_index(part.toArrow().sort_by([("item_id", "ascending")]), whole)


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document and test item that it contains."""
    kinds = [frame.schema[name].dataType.simpleString() for frame, name in ((docs, "doc_id"), (items, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, score double, question_overlap double, answer_overlap double"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in indexes(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def matches(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in pieces(batch):
                    rows = leaks(shared.value, piece.column("text"))
                    ids = shared.value.item_ids.take(pa.array(rows["item"]))
                    yield pa.record_batch({"doc_id": piece.column("doc_id").take(pa.array(rows["text"])), "item_id": ids,
                                           **{n: pa.array(rows[n]) for n in ("score", "question_overlap", "answer_overlap")}})

        found = found.union(docs.select("doc_id", "text").mapInArrow(matches, schema))
    return found


def without_test_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no test item, with all their columns."""
    for index in indexes(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in pieces(batch):
                    keep = np.ones(piece.num_rows, dtype=bool)
                    keep[leaks(shared.value, piece.column("text"))["text"]] = False
                    yield piece.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def halved(items: DataFrame) -> DataFrame:
    """Items (item_id, text) without a marked answer: the first half of the words is the question, the rest the answer."""
    words = F.split(F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")), " ")
    half = F.ceil(F.size(words) / 2).cast("int")
    return items.where("text is not null").select(
        "item_id", F.array_join(F.slice(words, 1, half), " ").alias("question"),
        F.array_join(F.slice(words, half + 1, F.size(words)), " ").alias("answer"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The test items that the documents of a folder of tables contain."""
    docs, items = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    return contaminated(docs, halved(items))
