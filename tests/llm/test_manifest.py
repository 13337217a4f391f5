"""Digests and proofs against a tree built in one piece."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from timepay.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(*values):
    return digest("".join("-" if value is None else f"{len(str(value).encode())}:{value}" for value in values))


def tree(nodes):
    """The last node, and for each node the others of its runs on the way up."""
    above, proof, at = list(nodes), [""] * len(nodes), list(range(len(nodes)))
    while len(above) > 1:
        for i, node in enumerate(at):
            first = node // 8 * 8
            proof[i] += "".join(above[first:node] + above[node + 1 : first + 8])
            at[i] = node // 8
        above = [digest("".join(above[i : i + 8])) for i in range(0, len(above), 8)]
    return above[0], proof


def expected(rows):
    """(doc_id, leaf, subroot, root, digest of the proof, verified) of each row (doc_id, source, lang, n_chars, text, received)."""
    languages = sorted({row[2] for row in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    parts = []
    for lang in languages:
        own = sorted((row for row in rows if row[2] == lang), key=lambda row: (row[0] is not None, row[0], leaf_of(*row[:5])))
        parts.append((own, [leaf_of(*row[:5]) for row in own]))
    subroots = [tree(leaves) for _, leaves in parts]
    root, upper = tree([subroot for subroot, _ in subroots])
    return [(row[0], leaf, subroot, root, digest(own + above), row[4] == row[5])
            for (rows_of, leaves), (subroot, proof), above in zip(parts, subroots, upper) for row, leaf, own in zip(rows_of, leaves, proof)]


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received_text string"


def checked(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"path": F.lit(1), "leaf": F.lit("x")})
    return manifest.checked_copies(docs).drop("folded_root").collect()


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 1}, {"en": 700, "": 9, "é": 1, "zz": 65, None: 513}])
def test_proofs_equal_those_of_one_tree(spark, sizes):
    rows = []
    for lang, size in sizes.items():
        for i in range(size):
            text = None if i % 11 == 3 else "" if i % 11 == 4 else f"Text {i} é" * (i % 5)
            doc_id = None if i % 90 == 8 else 3 * i if i % 10 else 3 * i + 3  # some missing, some twice
            rows.append((doc_id, f"s{i % 3}" if i % 7 else None, lang, i, text, text.lower() if text and i % 3 == 0 else text))
    assert sorted(map(repr, map(tuple, checked(spark, rows)))) == sorted(map(repr, expected(rows)))


def test_equal_rows_are_leaves_of_their_own(spark):
    rows = [(7, "s", "en", 1, "same", "same")] * 1100 + [(8, "s", "en", 1, "x", "y")]
    assert sorted(map(repr, map(tuple, checked(spark, rows)))) == sorted(map(repr, expected(rows)))


def test_more_languages_than_one_record_holds(spark):
    rows = [(i, "s", f"l{i:04}", 1, "t", "t") for i in range(600)]
    assert sorted(map(repr, map(tuple, checked(spark, rows)))) == sorted(map(repr, expected(rows)))


def test_no_documents(spark):
    assert checked(spark, []) == []
