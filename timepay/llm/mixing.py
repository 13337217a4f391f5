"""Mixing: how often each document is used so that its source reaches its share of the training text.

Sizes are counted in words.  Sources weigh 5, 2, 1 and so on in turn, in code-point order with null last, and
share as many words as the collection has.  No source is repeated more than MAX_EPOCHS times; what it
can't take goes to the others by weight.  A source's documents are first used whole, as often as its
target allows.  The rest of the target is filled by weighted sampling without replacement: each
document draws an exponential key divided by its quality weight, and the lowest keys are taken up to the budget.

The order of keys is never materialised for a whole source.  A histogram of the keys leads to the bucket
where the budget ends, and only that bucket is sorted.  A document is then judged by its own key.

Null and empty texts have size 0.  Keys come from a hash of doc_id and text, so runs agree, and rows that repeat
both are treated alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timepay.llm.storage import stored

WEIGHTS = [5, 2, 1]
MAX_EPOCHS = 3
#: Parts into which each source's rows are dealt when they meet the plan, since one source can hold much of all.
PARTS = 32
#: Buckets of the histogram of keys; a source's rows spread evenly over them.
BUCKETS = 4096

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """1 for a text without markup symbols, falling to 0.1 for one with a tenth of them or more."""
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 9 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(1.0))


def sampling_key(doc_id: Column, text: Column, weight: Column) -> Column:
    """An exponential key with the given rate; equal documents draw equal keys."""
    chance = (F.pmod(F.xxhash64(F.lit("mix"), doc_id, text), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(chance) / weight


def source_targets(sizes: DataFrame) -> DataFrame:
    """Each source's target, from rows (source, source_size).

    Sources are taken in the order in which a rising water level fills them.  The level is right at the first
    source that stays below its limit.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(WEIGHTS)))
    weighed = sizes.select("*", F.element_at(F.array(*map(F.lit, WEIGHTS)), (turn + 1).cast("int")).alias("weight"))
    order = Window.orderBy(F.expr("source_size / weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * MAX_EPOCHS
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everyone = Window.partitionBy()
    levels = weighed.select("*", F.row_number().over(order).alias("place"), ((F.sum("source_size").over(everyone) - full) / open_weight).alias("level"))
    fits = F.when(F.col("level") * F.col("weight") <= MAX_EPOCHS * F.col("source_size"), F.struct("place", "level"))
    level = F.min(fits).over(everyone)["level"]
    return levels.select("source", "source_size", F.least(level * F.col("weight"), (MAX_EPOCHS * F.col("source_size")).cast("double")).alias("target"))


def _plan(keyed: DataFrame) -> DataFrame:
    """Per source: source_size, target, epochs, and ``last_key``, the highest key taken once more."""
    bucket = F.floor(BUCKETS / (1 + F.col("key")))
    buckets = keyed.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("size"))
    sources = source_targets(buckets.groupBy("source").agg(F.sum("size").alias("source_size")))
    sources = sources.select("*", F.coalesce(F.floor(F.expr("try_divide(target, source_size)")), F.lit(0)).alias("epochs"))
    sources = sources.withColumn("budget", F.expr("target - epochs * source_size"))

    earlier = Window.partitionBy("source").orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("*", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    same = F.col("s.source").eqNullSafe(F.col("b.source"))
    last = sources.alias("s").join(buckets.alias("b"), same & F.expr("before <= budget and budget < before + size")).select(
        "b.source", "bucket", "before", "budget")

    same = F.col("k.source").eqNullSafe(F.col("l.source")) & (F.col("k.bucket") == F.col("l.bucket"))
    within = keyed.withColumn("bucket", bucket).alias("k").join(last.alias("l"), same)
    within = within.groupBy("k.source", "key", "k.bucket", "before", "budget").agg(F.sum("size").alias("size"))
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("key"))
    within = within.select("*", (F.col("before") + so_far - F.col("size") / 2).alias("middle"))
    # Higher buckets hold lower keys.  If not even the bucket's first key fits, the earlier buckets' keys are taken.
    lowest = BUCKETS / (F.col("bucket") + 1) - 1
    ends = within.groupBy("source").agg(F.coalesce(F.max(F.when(F.expr("middle <= budget"), F.col("key"))), F.min(lowest)).alias("last_key"))
    return sources.alias("s").join(ends.alias("e"), F.col("s.source").eqNullSafe(F.col("e.source")), "left").select(
        "s.source", "source_size", "target", "epochs", "last_key")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       sampling_key(F.col("doc_id"), F.col("text"), quality_weight(F.col("text"))).alias("key"))


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add to rows (row, source, key) what the plan says of their source, and how often they are used."""
    plan = plan.withColumnRenamed("source", "of").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    same = F.col("source").eqNullSafe(F.col("of")) & (F.pmod(F.hash("key"), F.lit(PARTS)) == F.col("part"))
    uses = F.col("epochs") + F.when(F.col("key") <= F.col("last_key"), 1).otherwise(0)
    return rows.join(plan, same).withColumn("uses", uses.cast("int"))


def mixed_words(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, size, source_size, target, taken (words used, repeats counted) and uses."""
    keyed = stored(_keyed(docs), "sampling-keys")
    return _with_plan(keyed, _plan(keyed)).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("uses")).alias("taken"), "uses")


def mix(docs: DataFrame) -> DataFrame:
    """The documents as the mix uses them: each row as often as it is taken, with all its columns."""
    key = sampling_key(F.col("doc_id"), F.col("text"), quality_weight(F.col("text")))
    whole = docs.select(F.struct(*docs.columns).alias("doc"), "source", key.alias("key"))
    chosen = _with_plan(whole, _plan(stored(_keyed(docs), "sampling-keys"))).where("uses > 0")
    return chosen.select("doc", F.explode(F.expr("sequence(1, uses)"))).select("doc.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document of a folder of tables the mix takes."""
    return mixed_words(spark.read.parquet(f"{root}/documents.parquet"))
