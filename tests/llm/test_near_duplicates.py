"""Near-duplicate components against a comparison of all pairs."""

import random
import re
from collections import Counter

import pytest

from timepay.llm import near_duplicates
from timepay.llm.near_duplicates import keep_one_of_each, near_duplicate_components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {i: shingles(text) for i, text in rows}
    component = {i: i for i in sets}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                component[high] = low
    return {(i, len(sets[i]), root(i)) for i in sets}


def made_up_texts():
    """Invented texts: copies with more and more changed words, a shared passage, and odd rows."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcde") for _ in range(5))
    passage = [word() for _ in range(60)]
    texts = [None, "", " \t\n", "one", "One", "one two three four", "one two three four five", "É É É É É É É"]
    for size in (12, 40, 130, 700):
        for _ in range(4):
            base = [word() for _ in range(size)]
            texts.append(" ".join(base))
            for changes in range(0, size // 12 + 2, 1 + size // 100):
                copy = list(base)
                for at in draw.sample(range(size), changes):
                    copy[at] = word()
                texts.append("\n".join(copy).upper())
        texts += [" ".join(passage + [word() for _ in range(size)]) for _ in range(6)]
    texts.append(" ".join(word() for _ in range(30_000)))
    draw.shuffle(texts)
    return list(enumerate(texts, start=5))


def test_same_components_as_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS key", "2 AS component")
    found = near_duplicate_components(docs)
    assert {tuple(r) for r in found.collect()} == expected(rows)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _, c in expected(rows) if i == c}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_little_input(spark, rows):
    found = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [(i, 0, i) for i, _ in rows]


def test_repeated_rows_shared_and_missing_ids(spark):
    first, second, third = (" ".join(f"{letter}{i}" for i in range(30)) for letter in "abc")
    rows = [(1, first), (1, first), (2, first), (2, second), (None, third), (None, third), (7, third), (None, "alone"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter((r.doc_id, r.component_id) for r in near_duplicate_components(docs).collect())
    assert found == Counter([(1, 1), (1, 1), (2, 1), (2, 2), (None, 7), (None, 7), (7, 7), (None, None), (None, None)])
    kept = Counter(map(tuple, keep_one_of_each(docs).collect()))
    assert kept == Counter([(1, first), (2, second), (7, third), (None, "alone"), (None, None)])


def test_crowd_of_loose_copies_takes_few_comparisons(spark, monkeypatch):
    """Invented copies of one text, about half of them too far from it to link, and texts that quote one passage."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcde") for _ in range(7))
    base, rows = [word() for _ in range(150)], []
    for i in range(400):
        copy = list(base)
        for at in draw.sample(range(150), 1 + i % 6):
            copy[at] = word()
        if i % 50 == 5:
            copy[:3] = []
        rows.append((i, " ".join(copy)))
        if i % 20 == 5:  # links with the copy before it alone
            rows.append((1000 + i, " ".join([*copy[:-1], word()])))
        if i % 4 == 0:
            rows.append((2000 + i, " ".join(base[:60] + [word() for _ in range(60)])))
    compared, linked = [], near_duplicates._linked

    def counted(pairs, docs):
        compared.append(pairs.distinct().count())
        return linked(pairs, docs)

    monkeypatch.setattr(near_duplicates, "_linked", counted)
    found = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == expected(rows)
    assert sum(compared) < 8 * len(rows)
