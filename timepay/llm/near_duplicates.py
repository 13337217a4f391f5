"""Near duplicates: documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Two parity sketches stand for a document's set.  In the first, shingles are dealt to segments and each segment
holds the exclusive or of its shingles' hashes.  The segments of two documents then differ in at most as many
places as the sets differ in shingles.  Similar documents differ in few shingles for their size, so by the
pigeonhole principle they agree on one of the first few segments, and documents are joined on those, within
bands of similar size.  In the second, each shingle flips one bit.  Its Hamming distance is never above the
number of differing shingles, which clears most of the pairs found.  The rest are verified on the whole sets.

Groups of copies are not expanded into pairs.  Of equal sets, only the first takes part, and segments that the same
documents share count once.  Each document is compared with the first of every group it
shares a segment with, and components are formed.  Where a small group still spans several components, documents of
different components are compared with each other, so no link between components is lost.

In a large group that would take far too many comparisons, as in a crowd of loose copies of one text.  Such a group
has a core, the shingles that most of its members have.  Two linked documents either share a shingle outside
the core, or both have nearly all of their shingles in it.  Those of the second kind are compared with the one closest to the
core, and with each other if they are still in different components.  Those of the first kind meet again in smaller groups, one for each
shingle outside the core, and large ones among these have cores of their own.

Passages that many documents
quote would bring all of these together; segments that hold nothing else therefore come late in the order in
which documents take their first few.  A sample of the documents shows which shingles are common.  Any order and any core
give the same links, so samples bear on the amount of work alone.

Null, empty and blank texts have no shingles and link with nothing.  A text of fewer than five words
counts as one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timepay.llm.components import connected_components
from timepay.llm.storage import sample_by_hash, stored
from timepay.llm.words import mix, pieces, texts_of, window_hashes, words_of

SHINGLE_WORDS = 5
#: Two documents link when 100 * shared shingles >= PERCENT * all their shingles.
PERCENT = 80
#: Each size band reaches from its lowest size to this many times it.
BAND_RATIO = 2

#: Groups with more members are divided around their cores, ROUNDS times at most, until few pairs are left to compare.
MEMBERS, ROUNDS = 64, 6
#: Members, at most, whose shingles decide on a group's core.
REPRESENTATIVES = 32

#: Documents, on average, whose shingles are counted to find common ones, and in how many of them a common one occurs.
SAMPLE_DOCUMENTS, COMMON_FROM = 20_000, 4
#: The most frequent common shingles that are kept, 8 bytes each.
COMMON_SHINGLES = 100_000


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; A-Z are folded to lower case."""
    words = words_of(texts_of(column, lower=True))
    hashes = words.hashes()
    windows = window_hashes(hashes, SHINGLE_WORDS)
    sets = []
    for first, last in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if last - first >= SHINGLE_WORDS:
            sets.append(distinct(windows[first : last - SHINGLE_WORDS + 1]))
        elif last > first:
            sets.append(window_hashes(hashes[first:last], last - first) ^ np.uint64(last - first))
        else:
            sets.append(hashes[:0])
    return sets


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]


def among(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Marks the values that the sorted array ``ordered`` has."""
    return ordered.take(np.searchsorted(ordered, values), mode="clip") == values if len(ordered) else np.zeros(len(values), bool)


def bands_of(size: int) -> list[int]:
    """The size bands a set takes part in.

    Band b serves every pair whose smaller set has between r**b and r**(b+1) shingles; the larger one
    can have 100 / PERCENT times as many.
    """
    band = int(np.log(size) / np.log(BAND_RATIO) + 1e-9)
    smallest_partner = size * PERCENT / 100
    return [band, band - 1] if band and smallest_partner < BAND_RATIO**band else [band]


def sketch_keys(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The join keys of one set: for each of its bands, the segments that a linked document must share one of.

    Sets of a and b shingles that link differ in at most (a + b) / 9 of them, and so in at most a quarter
    of either size.  Of all segments in one fixed order, the first ``differing + 1`` of either document
    therefore hold one on which both agree.  Segments with common shingles alone come late in that order, and
    empty ones last, since they tell little.
    """
    size = len(shingles)
    keys = []
    usual = among(common, shingles)
    for band in bands_of(size) if size else []:
        segments = int(0.5 * BAND_RATIO ** (band + 1)) + 2
        wanted = (100 - PERCENT) * size // PERCENT + 1
        segment = ((shingles >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        first = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
        order = np.argsort(np.logical_and.reduceat(usual, first), kind="stable")[:wanted]
        content, chosen = np.bitwise_xor.reduceat(mix(shingles), first)[order], segment[first][order]
        if len(chosen) < wanted:
            empty = np.setdiff1d(np.arange(segments, dtype=np.uint64), chosen)[: wanted - len(chosen)]
            chosen, content = np.append(chosen, empty), np.append(content, np.zeros(len(empty), np.uint64))
        keys.append(mix(content + chosen * np.uint64(64) + np.uint64(band)))
    return np.concatenate(keys) if keys else shingles


def bit_sketch(shingles: np.ndarray, band: int) -> np.ndarray:
    """A sketch with about one bit for each shingle of the band's largest sets; each shingle flips one.

    Sets that share half of their shingles already differ in more bits than linked ones can.
    """
    bits = 64 * max(1, int(BAND_RATIO ** (band + 1)) // 64)
    flips = np.bincount((shingles & np.uint64(0xFFFFFFFF)).astype(np.int64) * bits >> 32, minlength=bits)
    return np.packbits(flips & 1).view(np.int64)


def outlines(sets: list[np.ndarray]) -> dict[str, pa.Array]:
    """Small descriptions of sets: size, a hash of the whole, and a bit sketch for each band."""
    sketches = [[bit_sketch(s, band) for band in bands_of(len(s))] if len(s) else [] for s in sets]
    digests = [mix(s).sum(dtype=np.uint64) for s in sets]
    return {
        "n_shingles": pa.array([len(s) for s in sets], pa.int32()),
        "digest": pa.array(np.array(digests, np.uint64).view(np.int64)),
        "sketches": pa.array(sketches, pa.list_(pa.list_(pa.int64()))),
    }


def may_link(a: str, b: str) -> Column:
    """Whether two outlines leave a link possible: the Hamming distance must not exceed the allowed difference."""
    apart = "aggregate(zip_with(x, y, (p, q) -> bit_count(p ^ q)), 0, (total, n) -> total + n)"
    near = f"{100 + PERCENT} * {apart} <= {100 - PERCENT} * ({a}.n_shingles + {b}.n_shingles)"
    return F.expr(f"exists({a}.sketches, x -> exists({b}.sketches, y -> size(x) = size(y) and {near}))")


def similar(a: bytes, b: bytes) -> bool:
    """Whether two stored shingle sets link."""
    one, two = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    both = len(np.intersect1d(one, two, assume_unique=True))
    return 100 * both >= PERCENT * (len(one) + len(two) - both)


OUTLINE = "n_shingles int, digest long, sketches array<array<long>>"


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles that several documents of a sample have, the most frequent COMMON_SHINGLES at most, in order."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                values, count = np.unique(np.concatenate(shingle_sets(piece.column("text"))), return_counts=True)
                yield pa.record_batch({"shingle": pa.array(values.view(np.int64)), "count": pa.array(count)})

    sample = sample_by_hash(docs.select("doc_id", "text"), "doc_id", SAMPLE_DOCUMENTS)
    counts = sample.mapInArrow(each, "shingle long, count long").groupBy("shingle").agg(F.sum("count").alias("count"))
    often = counts.where(F.col("count") >= COMMON_FROM).orderBy(F.desc("count"), "shingle").limit(COMMON_SHINGLES)
    return np.sort(often.select("shingle").toArrow().column("shingle").to_numpy().view(np.uint64))


def _keys_and_outlines(docs: DataFrame, common: Broadcast[np.ndarray]) -> DataFrame:
    """One row (key, doc_id) for each sketch key, and one with the outline of each document."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                ids, sets = piece.column("doc_id").to_numpy(), shingle_sets(piece.column("text"))
                each = [sketch_keys(s, common.value) for s in sets]
                joined = np.concatenate([mix(ids.view(np.uint64)), *each]).view(np.int64)
                blank = len(joined) - len(sets)
                whole = {name: pa.concat_arrays([values, pa.nulls(blank, values.type)]) for name, values in outlines(sets).items()}
                owners = np.append(ids, np.repeat(ids, [len(k) for k in each]))
                yield pa.record_batch({"key": pa.array(joined), "doc_id": pa.array(owners), **whole})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, f"key long, doc_id long, {OUTLINE}")


def _sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows (doc_id, shingles) with the sets of the documents in ``wanted``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                whole = pa.array([s.tobytes() for s in shingle_sets(piece.column("text"))], pa.binary())
                yield pa.record_batch({"doc_id": piece.column("doc_id"), "shingles": whole})

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id", "left_semi")
    return stored(texts.mapInArrow(sets, "doc_id long, shingles binary"), "shingles")


def _linked(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    pairs = stored(pairs.distinct(), "candidates")

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = batch.column("one").to_pylist(), batch.column("two").to_pylist()
            yield batch.select(["a", "b"]).filter(pa.array([similar(*sides) for sides in zip(one, two)], pa.bool_()))

    whole = _sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    one, two = (whole.select(F.col("doc_id").alias(side), F.col("shingles").alias(name)) for side, name in (("a", "one"), ("b", "two")))
    checked = pairs.join(one, "a").join(two, "b").select("a", "b", "one", "two").mapInArrow(verified, "a long, b long")
    return stored(checked, "links")


def _possible(pairs: DataFrame, outline: DataFrame) -> DataFrame:
    """The pairs (a, b) whose outlines leave a link possible."""
    one, two = (outline.toDF(side, name) for side, name in (("a", "one"), ("b", "two")))
    return pairs.join(one, "a").join(two, "b").where(may_link("one", "two")).select("a", "b")


def _apart(shared: DataFrame, found: DataFrame) -> DataFrame:
    """Rows (key, doc_id, component) of the keys whose documents lie in several components."""
    placed = shared.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    return placed.join(split, "key", "left_semi")


def _joined(found: DataFrame, links: DataFrame) -> DataFrame:
    """The components after more links (a, b) are known."""
    return found if links.isEmpty() else connected_components(links.union(found.toDF("a", "b")))


def core_of(key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
    """The shingles that more than half of a group's chosen members have, and a hash of them all."""
    sets = [np.frombuffer(s, np.uint64) for s in members.column("shingles").to_pylist()]
    values, count = np.unique(np.concatenate(sets), return_counts=True)
    core = values[2 * count > len(sets)]
    digest = mix(core).sum(dtype=np.uint64).view(np.int64)
    return pa.table({"key": pa.array([key[0].as_py()], pa.int64()), "core": pa.array([digest], pa.int64()), "core_shingles": pa.array([core.tobytes()], pa.binary())})


def outside_keys(shingles: np.ndarray, core: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The shingles outside a core of which a linked document must share one, unless both lie in the core.

    Linked sets share at least PERCENT of the shingles of either, so in one fixed order a few more than the rest will do.
    Common shingles come last.
    """
    outside = shingles[~among(core, shingles)]
    return outside[np.argsort(among(common, outside), kind="stable")][: (100 - PERCENT) * len(shingles) // 100 + 1]


def _around_cores(groups: DataFrame, docs: DataFrame, common: Broadcast[np.ndarray]) -> DataFrame:
    """Rows (core, doc_id, n_shingles, inside, outside): how many shingles lie in the core, and the keys of those outside."""
    sets = _sets(docs, groups.select("doc_id").distinct())
    chosen = groups.groupBy("key", F.pmod(F.xxhash64("doc_id"), F.lit(REPRESENTATIVES)).alias("slot")).agg(F.min("doc_id").alias("doc_id"))
    cores = chosen.join(sets, "doc_id").select("key", "shingles").groupBy("key").applyInArrow(core_of, "key long, core long, core_shingles binary")
    cores = stored(cores, "cores")
    members = groups.join(cores.select("key", "core"), "key").select("core", "doc_id").distinct()

    def divided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, inside, outside = [], [], []
            for digest, one, two in zip(*(batch.column(name).to_pylist() for name in ("core", "shingles", "core_shingles"))):
                shingles, core = np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64)
                size.append(len(shingles))
                inside.append(int(among(core, shingles).sum()))
                outside.append(mix(outside_keys(shingles, core, common.value) ^ np.int64(digest).view(np.uint64)).view(np.int64))
            yield pa.record_batch({"core": batch.column("core"), "doc_id": batch.column("doc_id"), "n_shingles": pa.array(size, pa.int32()),
                                   "inside": pa.array(inside, pa.int32()), "outside": pa.array(outside, pa.list_(pa.int64()))})

    whole = members.join(cores.groupBy("core").agg(F.first("core_shingles").alias("core_shingles")), "core").join(sets, "doc_id")
    return stored(whole.select("core", "doc_id", "shingles", "core_shingles").mapInArrow(
        divided, "core long, doc_id long, n_shingles int, inside int, outside array<long>"), "around-cores")


def _to_centres(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of the document closest to each core and every other one that may lie in it."""
    near = members.where(f"100 * inside >= {PERCENT} * n_shingles")
    centres = near.groupBy("core").agg(F.min_by("doc_id", F.struct(F.expr("n_shingles - 2 * inside"), "doc_id")).alias("centre"))
    return near.join(centres, "core").where("doc_id <> centre").select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct()


def _within_cores(members: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components that may share enough shingles of a core alone.

    Those of a core's largest component are never compared with each other.
    """
    near = members.where(f"100 * inside >= {PERCENT} * n_shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    near = near.select("core", "doc_id", "n_shingles", "inside", F.coalesce("component", "doc_id").alias("component"))
    enough = lambda inside, sizes: f"{100 + PERCENT} * {inside} >= {PERCENT} * ({sizes})"
    near = near.join(near.groupBy("core").agg(F.min("n_shingles").alias("least")), "core").where(enough("inside", "n_shingles + least"))
    largest = near.groupBy("core", "component").count().groupBy("core").agg(F.max_by("component", "count").alias("largest"))
    one, two = (near.select("core", F.struct("doc_id", "n_shingles", "inside", "component").alias(side)) for side in ("one", "two"))
    pairs = one.join(largest, "core").where("one.component <> largest").join(two, "core").where(
        "one.component <> two.component and " + enough("least(one.inside, two.inside)", "one.n_shingles + two.n_shingles"))
    return pairs.select(F.least("one.doc_id", "two.doc_id").alias("a"), F.greatest("one.doc_id", "two.doc_id").alias("b")).distinct()


def _components(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, and component_id, the smallest doc_id it reaches over links.

    ``docs`` has text and doc_id, an integer that is never null and that no two rows share.
    """
    same = Window.partitionBy("key")
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs))
    rows = _keys_and_outlines(docs, common).withColumns({
        "documents": F.count("*").over(same), "members": F.bit_xor(F.xxhash64("doc_id")).over(same)})
    rows = stored(rows.where("n_shingles is not null or documents > 1").drop("key", "documents"), "shared-keys")
    documents = rows.where("n_shingles is not null").select("doc_id", "n_shingles", "digest", "sketches")
    sets = documents.where("n_shingles > 0").groupBy("digest").agg(F.min_by(F.struct("doc_id", "n_shingles", "sketches"), "doc_id").alias("set"))
    equal = documents.join(sets, "digest").where("set.doc_id <> doc_id").select(F.col("set.doc_id").alias("a"), F.col("doc_id").alias("b"))
    outline = sets.select("set.doc_id", "set")
    # Keys with the same members find the same pairs, so one of them will do.
    shared = rows.where("n_shingles is null").select(F.col("members").alias("key"), "doc_id").distinct()
    shared = stored(shared.join(outline.select("doc_id"), "doc_id", "left_semi"), "groups")

    firsts = shared.groupBy("key").agg(F.min("doc_id").alias("a"))
    to_first = shared.join(firsts, "key").where("a <> doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    found = connected_components(_linked(_possible(to_first, outline), docs).union(equal))

    apart, small, within = stored(_apart(shared, found), "apart"), [], []
    for _ in range(ROUNDS):
        large = apart.groupBy("key").count().where(F.col("count") > MEMBERS)
        pairs = large.agg(F.sum(F.col("count") * F.col("count"))).first()[0]
        if not pairs or small and pairs <= MEMBERS * apart.count():  # another round would take longer than comparing them
            break
        small.append(apart.join(large, "key", "left_anti"))
        members = _around_cores(apart.join(large, "key", "left_semi"), docs, common)
        found = _joined(found, _linked(_possible(_to_centres(members), outline), docs))
        within.append(_possible(_within_cores(members, found), outline))
        apart = stored(_apart(members.select(F.explode("outside").alias("key"), "doc_id"), found), "apart")

    apart = reduce(DataFrame.union, small, apart).select("key", "doc_id")
    apart = stored(_apart(apart, found).join(outline, "doc_id").select("key", "component", "set"), "apart")
    left, right = (apart.select("key", F.col("component").alias(f"component_{side}"), F.col("set").alias(side)) for side in "ab")
    across = left.join(right, (left.key == right.key) & F.expr("component_a < component_b") & may_link("a", "b"))
    across = across.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"))
    found = _joined(found, _linked(reduce(DataFrame.union, within, across), docs))
    return documents.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.col("n_shingles").cast("long"), F.coalesce("component", "doc_id").alias("component_id"))


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as a stored table (number, doc); no two rows share a number."""
    return stored(docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*docs.columns).alias("doc")), "numbered")


def _grouped(numbered: DataFrame) -> DataFrame:
    """Per row: number, doc_id, n_shingles, and ``kept``, the (doc_id, number) of the row that stands for its component.

    That is the row with the smallest doc_id, and the smallest number among equal ones; null comes last.
    """
    found = _components(numbered.select(F.col("number").alias("doc_id"), F.col("doc.text").alias("text"))).toDF("number", "n_shingles", "component")
    rows = stored(found.join(numbered.select("number", F.col("doc.doc_id").cast("long").alias("doc_id")), "number"), "grouped")
    kept = rows.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "number")).alias("kept"))
    return rows.join(kept, "component").drop("component")


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_shingles, and component_id, the smallest doc_id it reaches over links.

    ``docs`` needs doc_id, an integer, and text; other columns are not read.  Rows may repeat, share a doc_id or have none:
    each is a document of its own.  A component_id is null if no row of the component has a doc_id.
    """
    return _grouped(_numbered(docs.select("doc_id", "text"))).select("doc_id", "n_shingles", F.col("kept.doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each component, that with the smallest doc_id, with all its columns."""
    numbered = _numbered(docs)
    copies = _grouped(numbered).where("kept.number <> number").select("number")
    return numbered.join(copies, "number", "left_anti").select("doc.*")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document of a folder of tables."""
    return near_duplicate_components(spark.read.parquet(f"{root}/documents.parquet"))
