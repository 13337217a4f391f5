"""Manifest: one digest for a whole collection of documents, and for each document the proof that it belongs to it.

Each row is a leaf, named by the SHA-256 of its columns.  The leaves of a language ascend by doc_id, and runs of RUN nodes
become one node, level by level, until one is left.  The languages' last nodes are joined in the same way.

The tree is kept as records, each named by the digest of a node, with the children below it for LEVELS levels.
Requests for leaves start at the root and go down by the digits of a leaf's rank.  They collect the children that they don't
choose; in reverse order these are the proof.  Requests for the same part of the tree travel as one row.

A null in any column counts as a value of its own.  Rows that repeat a doc_id are ordered by their digest, and equal rows are leaves
of their own.  A collection without rows has no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepay.llm.storage import stored

RUN = 8
LEVELS = 3
SPAN = RUN**LEVELS

PATH = "array<struct<before: string, after: string>>"
RECORD_SCHEMA = ("tree long, rank long, size long, digest string, levels array<array<string>>, "
                 "leaves array<struct<doc_id: long, received: string>>")
REQUEST_SCHEMA = f"tree long, rank long, digest string, subroot string, root string, path {PATH}"
PROOF_SCHEMA = f"doc_id long, received string, leaf string, subroot string, root string, path {PATH}"


def leaf_digest(*columns: Column) -> Column:
    """The SHA-256 of the columns as text, each preceded by its number of bytes and a colon; ``-`` stands for null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along its path."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def ranked(leaves: DataFrame) -> DataFrame:
    """Add ``tree``, the number of the row's language, ``rank``, its place there, and ``size``, the rows of that language.

    Rows are sorted in ranges, and sums over the ranges' sizes say where each begins.  Only the languages are numbered in one task.
    """
    ordered = leaves.repartitionByRange("lang", "doc_id", "leaf").sortWithinPartitions("lang", "doc_id", "leaf")
    ordered = stored(ordered.withColumn("place", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("place", 33)
    parts = ordered.groupBy("lang", part.alias("part")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy("lang")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("lang", "part", "first", F.sum("rows").over(whole).alias("size"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    trees = parts.select("lang").distinct().select("lang", (F.row_number().over(Window.orderBy("lang")) - 1).cast("long").alias("tree"))
    parts = parts.alias("p").join(trees.alias("t"), F.expr("p.lang <=> t.lang")).select("p.*", "tree")
    same = F.expr("o.lang <=> p.lang and shiftright(o.place, 33) = p.part")
    return ordered.alias("o").join(parts.alias("p"), same).select("tree", F.expr("place - first + before").alias("rank"), "size", F.col("leaf").alias("digest"), "doc_id", "received")


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(nodes: list[str], alone: bool) -> list[list[str]]:
    """The nodes and those above them: LEVELS levels, or up to the last node if these are all nodes of their tree."""
    levels = [nodes]
    while len(levels[-1]) > 1 or not alone and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + RUN])) for i in range(0, len(below), RUN)])
    return levels


def _record(nodes: pa.Table) -> pa.Table:
    """The record above one span of nodes."""
    nodes = nodes.sort_by("rank")
    size, rank = nodes["size"][0].as_py(), nodes["rank"][0].as_py() // SPAN
    levels = _levels(nodes["digest"].to_pylist(), size <= SPAN)
    leaves = nodes.select(["doc_id", "received"]).to_pylist() if "doc_id" in nodes.column_names else None
    return pa.table({
        "tree": nodes["tree"][:1], "rank": pa.array([rank]), "size": pa.array([-(-size // SPAN)]), "digest": pa.array(levels[-1]),
        "levels": pa.array([levels], pa.list_(pa.list_(pa.string()))),
        "leaves": pa.array([leaves], pa.list_(pa.struct({"doc_id": pa.int64(), "received": pa.string()})))})


def records(nodes: DataFrame) -> list[DataFrame]:
    """The stored records of all trees, from those above the given nodes to those of the last nodes."""
    found, more = [], True
    while more:
        spans = nodes.groupBy("tree", F.floor(F.col("rank") / SPAN))
        found.append(stored(spans.applyInArrow(_record, RECORD_SCHEMA), "records"))
        nodes = found[-1].select("tree", "rank", "size", "digest")
        more = not nodes.where("size > 1").isEmpty()
    return found


def _chosen(levels: list[list[str]], rank: int) -> tuple[list[str], list[str]]:
    """The children that are not chosen on the way from the last node down to a rank: those before and those after the chosen one."""
    before, after = [], []
    for level in range(len(levels) - 2, -1, -1):
        node = rank // RUN**level
        first = node // RUN * RUN
        before.append("".join(levels[level][first:node]))
        after.append("".join(levels[level][node + 1 : first + RUN]))
    return before, after


def _paths(before: list[list[str]], after: list[list[str]]) -> pa.Array:
    ends = np.append(0, np.cumsum([len(steps) for steps in before])).astype(np.int32)
    flat = [pa.array([text for steps in side for text in steps], pa.string()) for side in (before, after)]
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(flat, ["before", "after"]))


def _descend(batches: Iterator[pa.RecordBatch], to_leaves: bool) -> Iterator[pa.RecordBatch]:
    """Split each request, which has met its record, into one for each node at the foot of the record."""
    for batch in batches:
        for request in (row for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            levels, path = request["levels"], request["path"]
            count = len(levels[0])
            before, after = zip(*[_chosen(levels, rank) for rank in range(count)])
            before = [[step["before"] for step in path] + steps for steps in before]
            after = [[step["after"] for step in path] + steps for steps in after]
            same = {name: pa.array([request[name]] * count, pa.string()) for name in ("subroot", "root")}
            if to_leaves:
                yield pa.record_batch({
                    "doc_id": pa.array([leaf["doc_id"] for leaf in request["leaves"]], pa.int64()),
                    "received": pa.array([leaf["received"] for leaf in request["leaves"]], pa.string()),
                    "leaf": pa.array(levels[0]), **same, "path": _paths([x[::-1] for x in before], [x[::-1] for x in after])})
            else:
                yield pa.record_batch({
                    "tree": pa.array([request["tree"]] * count, pa.int64()),
                    "rank": pa.array(range(request["rank"] * SPAN, request["rank"] * SPAN + count), pa.int64()),
                    "digest": pa.array(levels[0]), **same, "path": _paths(before, after)})


def _met(requests: DataFrame, records_of_round: DataFrame) -> DataFrame:
    """Requests with their records.  Equal parts of the collection have equal digests, so the place must agree too."""
    return requests.join(records_of_round.drop("size"), ["tree", "rank", "digest"])


def proofs(leaves: DataFrame) -> DataFrame:
    """For each leaf its language's last node (``subroot``), the root, and the path to it.

    ``leaves`` has lang, doc_id, leaf and ``received``, the digest of a copy that is to be checked.  A path's steps go from the
    leaf to the root; each has the digests ``before`` and ``after`` the node in its run, end to end.
    """
    by_language = records(ranked(leaves))
    subroots = by_language[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank"), "digest")
    over_languages = records(subroots.withColumn("size", F.lit(subroots.count()).cast("long")))
    requests = over_languages[-1].select("tree", "rank", "digest", F.col("digest").alias("root"),
                                         F.lit(None).cast("string").alias("subroot"), F.array().cast(PATH).alias("path"))
    for round_ in reversed(over_languages):
        requests = _met(requests, round_).mapInArrow(lambda batches: _descend(batches, False), REQUEST_SCHEMA)
    requests = requests.select(F.col("rank").alias("tree"), F.lit(0).cast("long").alias("rank"), "digest", "root", F.col("digest").alias("subroot"), "path")
    for round_ in reversed(by_language[1:]):
        requests = _met(requests, round_).mapInArrow(lambda batches: _descend(batches, False), REQUEST_SCHEMA)
    return _met(requests, by_language[0]).mapInArrow(lambda batches: _descend(batches, True), PROOF_SCHEMA)


def checked_copies(docs: DataFrame) -> DataFrame:
    """Prove every document, and check the copy of its text in ``received_text`` against the root.

    ``verified`` says whether the copy, with the document's other columns, leads to the root.
    """
    columns = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("lang", F.col("doc_id").cast("long"), leaf_digest(*columns, F.col("text")).alias("leaf"),
                         leaf_digest(*columns, F.col("received_text")).alias("received"))
    others = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    found = proofs(stored(leaves, "leaves")).withColumn("folded_root", folded(F.col("received"), F.col("path")))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(others, 256).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))
