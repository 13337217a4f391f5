"""Cross-entropy difference: how much more a document looks like chosen good text than like the whole collection.

Two bigram models with one vocabulary, the same smoothing and the same word limits are counted over all documents:
the target model over the chosen ones, the background model over all.  A document's score is the mean
difference of their losses over its words and its end; the lower, the more it resembles the target.

The vocabulary holds every word that occurs LEAST times or more in all documents together; the others count as one
unknown word.  Pairs of words that occur as often are evidence of their own; any other word is expected after its
neighbour as often as overall.  With c(v, w) for such pairs, c(v) for their sum over w, and p(w) for a word's share of
all words, the chance of w after v is (c(v, w) + SMOOTHING p(w)) / (c(v) + SMOOTHING).  Its logarithm is a sum of one
value for each word and one for each pair, so a document is scored by joining its words and pairs to a table of values.

A pair is no more frequent than its words, so words are counted first, and pairs only of words that are in the vocabulary.
Pairs are counted in many buckets.  They travel there sorted and as differences, and frequent words as small numbers.

The most frequent words and pairs are looked up in memory, so none that reaches the join is frequent.
A bit map of fixed size keeps most pairs without a value out of the join.  Neither changes a score.

Null, empty and blank texts have no score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepay.llm.storage import stored
from timepay.llm.words import give_back, mix, pieces, texts_of, word_hashes, words_of

#: Occurrences in all documents from which a word or a pair has a place of its own in the models.
LEAST = 5
#: Weight of a word's overall frequency when its frequency after another word is estimated.
SMOOTHING = 50.0
#: At most so many of the most frequent words and pairs are looked up in memory, at 24 bytes each.
FREQUENT = 4_000_000
#: The bit map has 64 * 2**MAP_BITS bits.
MAP_BITS = 20
#: The hash of a text's end, which counts as a word.
END = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Sequence:
    """The words of several texts, each text followed by its end: places in ``hashes``, and -1 before a first word."""

    text: np.ndarray
    before: np.ndarray
    word: np.ndarray
    hashes: np.ndarray
    n_words: np.ndarray


def sequence(column: pa.Array) -> Sequence:
    words = words_of(texts_of(column, lower=True))
    count = np.diff(words.offsets)
    filled = np.flatnonzero(count)
    ends = words.offsets[1:][filled]
    word = np.insert(words.codes.astype(np.int64), ends, len(words.vocabulary))
    text = np.insert(words.text_of_word(), ends, filled)
    before = np.append(-1, word)[:-1]
    before[np.flatnonzero(np.diff(text, prepend=-1))] = -1
    return Sequence(text, before, word, np.append(word_hashes(words.vocabulary), END), count)


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The key of each pair of hashes; ``PAIR_KEY`` is the same in SQL."""
    return (before << np.uint64(1) | before >> np.uint64(63)) ^ word


PAIR_KEY = "(shiftleft(before, 1) | shiftrightunsigned(before, 63)) ^ word"


def chosen_texts(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The texts of documents whose doc_id is in ``chosen``; a bit map of the ids keeps most others out of the join."""
    ids = chosen.select(F.col("doc_id").alias("chosen_id")).distinct()
    bits = docs.sparkSession.sparkContext.broadcast(bit_map(ids.select(F.xxhash64("chosen_id").alias("key"))))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.filter(pa.array(in_map(bits.value, batch.column("key").to_numpy().view(np.uint64))))
            yield found.select(["doc_id", "text"])

    rows = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("key")).mapInArrow(likely, docs.select("doc_id", "text").schema)
    return stored(rows.join(ids, F.col("doc_id") == F.col("chosen_id")).select("text"), "chosen-texts")


def frequent_from(counts: DataFrame, column: str) -> int:
    """The count from which rows are looked up in memory."""
    limits = [LEAST << k for k in range(50)]
    sizes = counts.agg(*(F.count_if(F.col(column) >= limit) for limit in limits)).first()
    return next(limit for limit, size in zip(limits, sizes) if size <= FREQUENT)


def word_counts(texts: DataFrame) -> DataFrame:
    """Rows (word, target, background) with the counts of words; ``word`` is null for all words together."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                s = sequence(piece.column("text"))
                chosen = piece.column("target").to_numpy(zero_copy_only=False)[s.text]
                sides = [np.bincount(s.word[side], minlength=len(s.hashes)) for side in (chosen, ~chosen)]
                word = np.append(s.hashes, END).view(np.int64)
                yield pa.record_batch({"word": pa.array(word, mask=np.arange(len(word)) == len(s.hashes)), **{
                    name: pa.array(np.append(side, side.sum())) for name, side in zip(("target", "background"), sides)}})

    counts = texts.mapInArrow(counted, "word long, target long, background long")
    counts = counts.groupBy("word").agg(F.sum("target").alias("target"), F.sum("background").alias("background"))
    return stored(counts.where(f"background >= {LEAST} or word is null"), "word-counts")


def packed(columns: np.ndarray) -> bytes:
    """Rows of 64-bit numbers, first all their lowest bytes, then the next ones: small numbers leave long runs of zeros."""
    return columns.view(np.uint8).reshape(*columns.shape, 8).transpose(0, 2, 1).tobytes()


def unpacked(data: bytes, rows: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(rows, 8, -1).transpose(0, 2, 1)).view(np.uint64)[:, :, 0]


def word_tables(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The sorted hashes of frequent words, and a bit map of the others."""
    words = words.where("word is not null")
    often = F.col("background") >= frequent_from(words, "background")
    numbered = np.sort(words.where(often).select("word").toArrow().column("word").to_numpy().view(np.uint64))
    return numbered, bit_map(words.where(~often).select(F.col("word").alias("key")))


def pair_blocks(texts: DataFrame, tables: Broadcast, buckets: int) -> DataFrame:
    """Rows (bucket, pairs) with the counted pairs of vocabulary words in some texts.

    ``tables`` has the sorted hashes of the words that travel as their place there, and a bit map of the other words.
    """

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbered, bits = tables.value
        for batch in batches:
            for piece in pieces(batch):
                s = sequence(piece.column("text"))
                chosen = piece.column("target").to_numpy(zero_copy_only=False)[s.text]
                place, hit = places(numbered, s.hashes)
                known, number = hit | in_map(bits, s.hashes), np.where(hit, place.astype(np.uint64), s.hashes)
                inner = np.flatnonzero((s.before >= 0) & known[s.before] & known[s.word])
                pairs, count = np.unique((s.before[inner] * len(known) + s.word[inner]) * 2 + chosen[inner], return_counts=True)
                before, word = pairs // 2 // len(known), pairs // 2 % len(known)
                bucket = (mix(pair_keys(s.hashes[before], s.hashes[word])) % np.uint64(buckets)).astype(np.int64)
                order = np.lexsort((number[before], ~hit[word], bucket))
                columns = np.stack([number[before], number[word], (count * 2 + pairs % 2).astype(np.uint64)])[:, order]
                found, first = np.unique(bucket[order], return_index=True)
                blocks = np.split(columns, first[1:], axis=1) if len(found) else []
                for block in blocks:
                    block[0, 1:] = np.diff(block[0])
                yield pa.record_batch({"bucket": pa.array(found), "pairs": pa.array([packed(np.ascontiguousarray(b)) for b in blocks], pa.binary())})

    return texts.mapInArrow(dealt, "bucket long, pairs binary")


def pair_counts(texts: DataFrame, words: DataFrame, buckets: int) -> DataFrame:
    """Rows (before, word, target, background) with the counts of pairs that occur LEAST times or more."""
    tables = texts.sparkSession.sparkContext.broadcast(word_tables(words))

    def counted(group: pa.Table) -> pa.Table:
        numbered = tables.value[0]
        blocks = [unpacked(data.as_buffer(), 3) for data in group.column("pairs")]
        before, word, count = np.concatenate([np.stack([np.cumsum(b[0], dtype=np.uint64), b[1], b[2]]) for b in blocks], axis=1)
        order = np.lexsort((word, before))
        before, word, count = before[order], word[order], count[order].astype(np.int64)
        first = np.flatnonzero(np.append(True, (before[1:] != before[:-1]) | (word[1:] != word[:-1])))
        target, background = (np.add.reduceat(np.where(count % 2 == side, count // 2, 0), first) for side in (1, 0))
        kept = background >= LEAST
        before, word = before[first[kept]], word[first[kept]]
        for numbers in (before, word):
            short = numbers < len(numbered)
            numbers[short] = numbered[numbers[short].astype(np.int64)]
        return pa.table({"before": before.view(np.int64), "word": word.view(np.int64), "target": target[kept], "background": background[kept]})

    blocks = pair_blocks(texts, tables, buckets)
    return stored(blocks.groupBy("bucket").applyInArrow(counted, "before long, word long, target long, background long"), "pair-counts")


def frequencies(docs: DataFrame, chosen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The counts of words and of pairs, in the chosen documents (target) and in all (background)."""
    texts = docs.select("text", F.lit(False).alias("target")).union(chosen_texts(docs, chosen).select("text", F.lit(True)))
    words = word_counts(texts)
    return words, pair_counts(texts, words, 8 * texts.rdd.getNumPartitions())


def loss_values(words: DataFrame, pairs: DataFrame) -> tuple[DataFrame, tuple[float, float]]:
    """What each word and pair adds to a text's two losses, and what an unknown word adds.

    The table has rows (key, target_value, background_value, count).
    """
    total, words = words.where("word is null").first(), words.where("word is not null")
    known = words.agg(F.count("*").alias("words"), *(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in ("target", "background"))).first()
    sizes = {m: ((total[m] if total else 0) + known.words + 1) for m in ("target", "background")}
    unknown = tuple(float(-np.log(((total[m] if total else 0) - known[m] + 1) / sizes[m])) for m in sizes)
    chances = words.select("word", *(((F.col(m) + 1) / F.lit(float(sizes[m]))).alias(f"{m}_chance") for m in sizes), F.col("background").alias("count"))
    followed = pairs.groupBy(F.col("before").alias("word")).agg(*(F.sum(m).alias(m) for m in sizes))
    single = chances.join(followed, "word", "left").select(F.col("word").alias("key"), *(
        (F.log1p(F.coalesce(m, F.lit(0)) / SMOOTHING) - F.log(f"{m}_chance")).alias(f"{m}_value") for m in sizes), "count")
    double = pairs.join(chances.drop("count"), "word").select(F.expr(PAIR_KEY).alias("key"), *(
        (-F.log1p(F.col(m) / (SMOOTHING * F.col(f"{m}_chance")))).alias(f"{m}_value") for m in sizes), F.col("background").alias("count"))
    return stored(single.union(double), "word-values"), unknown


def places(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sorted ``keys`` have each wanted one, and whether they do."""
    place = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return place, keys[place] == wanted if len(keys) else np.zeros(len(wanted), bool)


def bit_map(keys: DataFrame) -> np.ndarray:
    """A map with the bit of each key set; the bits of other keys may be set too."""
    slot, bit = F.shiftrightunsigned("key", 64 - MAP_BITS), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {58 - MAP_BITS}) & 63 as int))")
    found = keys.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << MAP_BITS, np.uint64)
    bits[found.column("slot").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return bits


def in_map(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (bits[keys >> np.uint64(64 - MAP_BITS)] >> (keys >> np.uint64(58 - MAP_BITS) & np.uint64(63)) & np.uint64(1)).astype(bool)


def by_key(values: DataFrame) -> list[np.ndarray]:
    """The columns of a table of values in the order of its unsigned keys, fetched by ranges of keys to hold few copies."""
    names, ranges = ("key", "target_value", "background_value"), []
    for start in range(16):
        part = values.where(F.shiftrightunsigned("key", 60) == start).toArrow()
        order = np.argsort(part.column("key").to_numpy().view(np.uint64))
        ranges.append({name: part.column(name).to_numpy()[order] for name in names})
        del part
        give_back()
    return [np.concatenate([part.pop(name) for part in ranges]) for name in names]


def score(docs: DataFrame, values: DataFrame, unknown: tuple[float, float]) -> DataFrame:
    """Per document: doc_id, n_words, mean losses per word, and their difference."""
    least = frequent_from(values, "count")
    often = by_key(values.where(F.col("count") >= least).drop("count"))
    rare = values.where(F.col("count") < least).drop("count")
    tables = docs.sparkSession.sparkContext.broadcast((often[0].view(np.uint64), often[1:], bit_map(rare)))
    del often
    give_back()

    def looked_up(keys: np.ndarray, otherwise: tuple[float, float]) -> tuple[list[np.ndarray], np.ndarray]:
        """The values of keys, and which of them the join must still find."""
        known, columns, bits = tables.value
        place, hit = places(known, keys)
        open_ = ~hit & in_map(bits, keys)
        return [np.where(open_, 0, np.where(hit, c[place], o) if len(known) else o) for c, o in zip(columns, otherwise)], open_

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                s, rows = sequence(piece.column("text")), piece.column("row").to_numpy()
                inner = np.flatnonzero(s.before >= 0)
                pairs = pair_keys(s.hashes[s.before[inner]], s.hashes[s.word[inner]])
                single, open_words = looked_up(s.hashes, unknown)
                double, open_pairs = looked_up(pairs, (0.0, 0.0))
                sums = [np.bincount(s.text, one[s.word], len(rows)) + np.bincount(s.text[inner], two, len(rows)) for one, two in zip(single, double)]
                later = np.flatnonzero(open_words[s.word])
                keys = np.concatenate([mix(rows.view(np.uint64)), s.hashes[s.word[later]], pairs[open_pairs]]).view(np.int64)
                more = len(keys) - len(rows)
                padded = lambda column: pa.concat_arrays([column, pa.nulls(more, column.type)])
                kind = np.repeat([0, 1, 2], [len(rows), len(later), more - len(later)])
                yield pa.record_batch({
                    "row": pa.array(np.concatenate([rows, rows[s.text[later]], rows[s.text[inner[open_pairs]]]])), "key": pa.array(keys),
                    "is_word": pa.array(kind == 1), "doc_id": padded(piece.column("doc_id")), "n_words": padded(pa.array(s.n_words, pa.int64())),
                    **{name: padded(pa.array(column)) for name, column in zip(("target_sum", "background_sum"), sums)}})

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        scored, f"row long, key long, is_word boolean, doc_id {kind}, n_words long, target_sum double, background_sum double")
    models = list(zip(("target", "background"), unknown))
    whole = found.join(rare, "key", "left").groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), *(
        F.sum(F.when(F.col("n_words").isNotNull(), F.col(f"{m}_sum")).otherwise(
            F.coalesce(f"{m}_value", F.when(F.col("is_word"), F.lit(u)).otherwise(F.lit(0.0))))).alias(m) for m, u in models))
    means = [F.when(F.col("n_words") > 0, F.col(m) / (F.col("n_words") + 1)) for m, _ in models]
    return whole.select("doc_id", "n_words", means[0].alias("target_loss"), means[1].alias("background_loss"), (means[0] - means[1]).alias("difference"))


def cross_entropy_difference(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Score all documents against those whose doc_id is in ``chosen``."""
    return score(docs, *loss_values(*frequencies(docs, chosen)))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score the documents of a folder of tables against those labelled as good and not toxic."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    return cross_entropy_difference(docs, labels.where("quality = 1 and coalesce(toxic, 0) = 0"))
