"""Filter audit: what each document filter removes, alone and after the others, in every order of the filters.

Filters name the documents that they remove:

- A: fewer than 50 words
- B: distinct words are under 65 percent of all words
- C: capitals A-Z are over 5 percent of the characters
- D: the text holds one of the symbols ``#$%&*|``
- E: a smaller doc_id has the same text

E depends on all documents, but files arrive one after the other.  They are read as a stream.  Its state keeps, for each text, the
smallest doc_id so far.  When a smaller one arrives, the counters take back what they said of the earlier document and count it as a
copy.  A batch writes only its own folders and reads those of the batch before it, so a batch that is run again after a stop gives
the same counts.

The counters hold, for each part of the collection and each combination of failed filters, the number of documents.  All orders
follow from sums of these.

A null text is empty, and a null part is the empty string.  A document without a doc_id is no copy and has none; rows that repeat a doc_id and its
text aren't copies of each other.  A document with several labels has a quality or is toxic if one of them says so.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timepay.llm.storage import new_folder

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
ALL = (1 << len(FILTERS)) - 1
#: The files are dealt over so many batches.  Each batch reads the state once.
BATCHES = 4

SPACE = r"[ \x09-\x0D]+"
DOCUMENT = ["part", "failed", "good", "toxic"]


def failed_filters(text: Column) -> Column:
    """The filters A to D that remove a text, as bits."""
    words = F.split(text, SPACE)
    blank = F.size(F.filter(F.slice(words, 1, 1), lambda word: word == "")) + F.when(F.size(words) > 1, (F.element_at(words, -1) == "").cast("int")).otherwise(0)
    count = F.size(words) - blank
    distinct = F.size(F.array_distinct(words)) - (blank > 0).cast("int")
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    conditions = [count < 50, 100 * distinct < 65 * count, 100 * capitals > 5 * F.length(text), text.rlike(r"[#$%&*|]")]
    return sum((condition.cast("int") * (1 << i) for i, condition in enumerate(conditions)), F.lit(0))


class Audit:
    """The stream's state and counters, in folders below ``folder`` that are named by batch."""

    def __init__(self, folder: str, labels: DataFrame) -> None:
        self.folder = folder
        flag = lambda name: F.coalesce(F.max(F.col(name) == 1), F.lit(False)).alias(name)
        self.labels = labels.groupBy("doc_id").agg(flag("quality"), flag("toxic"))

    def _written(self, df: DataFrame, name: str, batch: int) -> DataFrame:
        path = f"{self.folder}/{name}/batch={batch}"
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def add(self, docs: DataFrame, batch: int) -> None:
        """Count the documents of one batch, and correct what was said of earlier ones."""
        text = F.coalesce("text", F.lit(""))
        rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("text_key"), failed_filters(text).alias("failed"))
        rows = self._written(rows, "rows", batch)
        rows = rows.join(self.labels, "doc_id", "left").select(
            "doc_id", "text_key", "part", "failed", F.coalesce("quality", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
        rows = self._written(rows, "documents", batch)

        named = rows.where("doc_id is not null")
        earlier = rows.limit(0).withColumn("documents", F.lit(0).cast("long"))
        if batch:
            earlier = docs.sparkSession.read.schema(earlier.schema).parquet(f"{self.folder}/first/batch={batch - 1}")
        keys = ["text_key", "doc_id"]
        lowest = named.select(keys).unionByName(earlier.select(keys)).groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
        new = named.join(lowest, keys, "left_semi").groupBy(*keys, *DOCUMENT).agg(F.count(F.lit(1)).alias("documents"))
        first = self._written(earlier.join(lowest, keys, "left_semi").unionByName(new), "first", batch)

        # Each document counts as a copy at first.  The first documents of this batch's state then count as such, and those of the earlier state no longer.
        copy = F.col("failed").bitwiseOR(F.lit(COPY))
        counted = rows.select("part", F.when(F.col("doc_id").isNull(), F.col("failed")).otherwise(copy).alias("failed"), "good", "toxic", F.lit(1).cast("long").alias("documents"))
        for table, sign in ((first, 1), (earlier, -1)):
            for failed, change in ((F.col("failed"), sign), (copy, -sign)):
                counted = counted.unionByName(table.select("part", failed.alias("failed"), "good", "toxic", (change * F.col("documents")).alias("documents")))
        self._written(counted.groupBy(*DOCUMENT).agg(F.sum("documents").alias("documents")), "counters", batch)

    def counters(self, spark: SparkSession) -> DataFrame:
        """The number of documents for each part, combination of failed filters and labels."""
        schema = "part string, failed int, good boolean, toxic boolean, documents long, batch int"
        return spark.read.schema(schema).parquet(f"{self.folder}/counters").groupBy(*DOCUMENT).agg(F.sum("documents").alias("documents"))


def every_order(counters: DataFrame) -> DataFrame:
    """What each filter removes at each place in each order of the filters, for each part."""
    def passing(rows: Column) -> Column:
        """For each set of filters, the documents that pass all of them."""
        return F.array(*[F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.lit(used)) == 0, rows)), F.lit(0)) for used in range(ALL + 1)])

    n = F.col("documents")
    parts = counters.groupBy("part").agg(passing(n).alias("all"), passing(F.when(F.col("good"), n)).alias("good"), passing(F.when(F.col("toxic"), n)).alias("toxic"))
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = parts.select("*", F.explode(orders).alias("filter_order"))
    steps = steps.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))

    def bits(letters: Column) -> Column:
        return sum((F.when(F.contains(letters, F.lit(letter)), 1 << i).otherwise(0) for i, letter in enumerate(FILTERS)), F.lit(0))

    steps = steps.withColumns({"own": bits(F.substring("filter_order", F.col("step"), F.lit(1))),
                               "before": bits(F.substring("filter_order", F.lit(1), F.col("step") - 1))})
    own, before = F.col("own"), F.col("before")
    left = lambda of, used: F.col(of)[used]
    removed = lambda of, used: left(of, used) - left(of, used + own)
    sets = F.filter(F.sequence(F.lit(0), F.lit(ALL)), lambda used: used.bitwiseAND(own) == 0)
    ways = F.array(*[F.lit(factorial(used.bit_count()) * factorial(max(0, len(FILTERS) - 1 - used.bit_count()))) for used in range(ALL + 1)])
    return steps.select(
        "part", "filter_order", "step", left("all", before + own).alias("kept"), removed("all", before).alias("removed"),
        (removed("all", F.lit(0)) - removed("all", before)).alias("redundant"), removed("all", F.lit(ALL) - own).alias("unique_fails"),
        removed("good", before).alias("good_lost"), removed("toxic", before).alias("toxic_lost"),
        F.aggregate(sets, F.lit(0).cast("long"), lambda total, used: total + ways[used] * removed("all", used)).alias("shapley"))


def audit_files(spark: SparkSession, path: str, labels: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Stream the documents of a Parquet table through the audit and return its result.

    ``labels`` has doc_id, quality and toxic, with 1 for yes.
    """
    table = spark.read.parquet(path)
    files = -(-len(table.inputFiles()) // batches) or 1
    folder = new_folder(spark, "filter-audit")
    audit = Audit(f"{folder}/tables", labels)
    parent, name = path.rstrip("/").rsplit("/", 1)
    source = f"{parent}/{{{name}}}"  # a pattern, as a stream takes a table of one file only so
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", files).parquet(source)
    query = stream.writeStream.foreachBatch(audit.add).option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start()
    query.awaitTermination()
    return every_order(audit.counters(spark))


def document_filters(spark: SparkSession, root: str) -> DataFrame:
    """Audit the filters on the documents of a folder of tables."""
    return audit_files(spark, f"{root}/documents.parquet", spark.read.parquet(f"{root}/labels.parquet"))
