"""The audit against filters that are applied one document at a time."""

import random
import re
from itertools import permutations

import pytest

from timepay.llm import filter_audit

SCHEMA = "doc_id long, source string, text string"
draw = random.Random(11)
WORDS = [f"w{i}" for i in range(90)]


def invented_text(i):
    """Texts that fail every combination of filters, some of them several times."""
    if i % 13 == 0:
        return [None, "", "  \n"][i % 3]
    words = WORDS[: 60 + i % 3] if i & 1 else WORDS[: 40 + i % 2]
    words = words + words * (i >> 1 & 1)
    text = " ".join(words) + (" #" if i & 4 else "")
    return (text.upper() if i & 8 else text) + (" " if i % 5 == 0 else "")


ROWS = [(i * 37 % 101, f"s{draw.randint(0, 2)}" if i % 9 else None, invented_text(draw.randint(0, 60))) for i in range(400)]
ROWS += [(None, "s1", invented_text(3)), (None, "s1", invented_text(3)), (500, "s1", "É" * 7), ROWS[5], ROWS[5]]
LABELS = [(i, i % 3 % 2, int(i % 7 == 0)) for i in range(0, 101, 2)] + [(4, 1, None)]


def expected():
    smallest = {}
    for doc_id, _, text in ROWS:
        if doc_id is not None:
            smallest[text or ""] = min(smallest.get(text or "", doc_id), doc_id)
    documents = []
    for doc_id, part, text in ROWS:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {name for name, failed in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search(r"[#$%&*|]", text), "E": doc_id is not None and doc_id > smallest[text]}.items() if failed}
        own = [label for label in LABELS if label[0] == doc_id]
        documents.append((part or "", fails, any(x[1] == 1 for x in own), any(x[2] == 1 for x in own)))
    rows = []
    for part in {part for part, *_ in documents}:
        removals = dict.fromkeys("ABCDE", 0)
        of_part = []
        for order in permutations("ABCDE"):
            left = [document for document in documents if document[0] == part]
            for step, name in enumerate(order):
                failing = sum(name in fails for p, fails, *_ in documents if p == part)
                gone = [document for document in left if name in document[1]]
                left = [document for document in left if name not in document[1]]
                removals[name] += len(gone)
                alone = sum(fails == {name} for p, fails, *_ in documents if p == part)
                of_part.append([part, "".join(order), step + 1, len(left), len(gone), failing - len(gone), alone,
                                sum(x[2] for x in gone), sum(x[3] for x in gone), name])
        rows += [tuple(row[:-1] + [removals[row[-1]]]) for row in of_part]
    return sorted(rows)


@pytest.mark.parametrize("files, batches", [(1, 4), (6, 6), (6, 2)])
def test_equals_filters_applied_in_turn(spark, scratch, files, batches):
    docs = spark.createDataFrame(sorted(ROWS, key=lambda row: -(row[0] or 0)), SCHEMA)
    docs.coalesce(1).write.option("maxRecordsPerFile", -(-len(ROWS) // files)).parquet(f"{scratch}/documents")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_files(spark, f"{scratch}/documents", labels, batches)
    assert sorted(map(tuple, found.collect())) == expected()


def test_a_repeated_batch_changes_nothing(spark, scratch):
    audit = filter_audit.Audit(scratch, spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int"))
    for batch, rows in enumerate([ROWS[:150], ROWS[150:300], ROWS[300:]]):
        for _ in range(2):
            audit.add(spark.createDataFrame(rows, SCHEMA), batch)
    assert sorted(map(tuple, filter_audit.every_order(audit.counters(spark)).collect())) == expected()


def test_table_in_one_file(spark, data_dir):
    found = filter_audit.document_filters(spark, f"{data_dir}/odd").where("filter_order = 'ABCDE' and step = 1")
    assert sum(row.kept + row.removed for row in found.collect()) == spark.read.parquet(f"{data_dir}/odd/documents.parquet").count()


def test_no_documents(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_files(spark, f"{scratch}/documents", labels).collect() == []
