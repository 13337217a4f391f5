"""Join and ranking helpers that keep every task's work bounded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def spread(df: DataFrame, keys: Sequence[str], like: DataFrame, bytes_per_task: int = 8 << 20) -> DataFrame:
    """Partition rows by ``keys``, over more tasks the larger the table ``like`` is that they come from.

    A task's share, and so its memory, then stays the same as the table grows.  Spark itself merges
    partitions by their compressed size, which for time-clock rows is a fiftieth of what they take in
    memory.  A small table, or one whose size Spark doesn't know, is left to it.
    """
    size = int(like._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    tasks = size // bytes_per_task
    known = size < 1 << 60
    return df.repartition(tasks, *keys) if known and tasks > df.sparkSession.sparkContext.defaultParallelism else df.repartition(*keys)


def position_in_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    out_col: str,
    bucket_size: int = 65536,
    bucket_col: str | None = None,
) -> DataFrame:
    """1-based position of each row in its group, ordered by ``order_cols``.

    The last order column must be integral and unique within the rows that
    share the other columns, and no key may be null.  Rows are split into buckets of at most
    ``bucket_size`` consecutive values of it, each bucket is numbered in its
    own task, and bucket offsets come from a running sum over the small
    table of bucket counts.  A group of any size therefore never lands in
    one task, unlike a plain ``row_number`` over the group.

    ``bucket_col`` names a column that already holds ``floor(last /
    bucket_size)``; when the rows are partitioned on it, the numbering needs
    no new shuffle.
    """
    group_cols = list(group_cols)
    *lead, last = list(order_cols)
    if bucket_col is None:
        bucket = "_position_bucket"
        keyed = df.withColumn(bucket, F.floor(F.col(last) / F.lit(bucket_size)))
    else:
        bucket, keyed = bucket_col, df
    bucket_keys = group_cols + lead + [bucket]

    local = Window.partitionBy(*bucket_keys).orderBy(F.col(last).asc_nulls_first())
    numbered = keyed.withColumn("_local_position", F.row_number().over(local))
    # Bucket sizes come from the numbered rows, whose partitioning by the
    # bucket keys already satisfies this aggregation: no second pass upstream.
    counts = numbered.groupBy(*bucket_keys).agg(F.max("_local_position").alias("_bucket_rows"))
    before = (Window.partitionBy(*group_cols)
              .orderBy(*[F.col(c).asc_nulls_first() for c in lead + [bucket]])
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(
        *bucket_keys,
        F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_bucket_offset"),
    )
    out = (numbered.join(offsets, bucket_keys, "inner")
           .withColumn(out_col, (F.col("_bucket_offset") + F.col("_local_position")).cast("int"))
           .drop("_bucket_offset", "_local_position"))
    return out if bucket_col is not None else out.drop(bucket)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str,
    salt_col: str,
    salts: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    Each group is first cut to ``k`` rows per salt bucket (hash of
    ``salt_col``), so no task ranks a whole large group; the final ranking
    sees at most ``k * salts`` rows per group.
    """
    group_cols = list(group_cols)
    salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salts))
    partial = (df.withColumn("_salt", salt)
               .withColumn("_partial_rank", F.row_number().over(
                   Window.partitionBy(*group_cols, "_salt").orderBy(*order)))
               .where(F.col("_partial_rank") <= k)
               .drop("_salt", "_partial_rank"))
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return (partial.withColumn(rank_col, F.row_number().over(w2))
            .where(F.col(rank_col) <= k))


def global_position(df: DataFrame, order: Sequence[Column], out_col: str,
                    buckets: int = 256, sampled: int = 8192) -> DataFrame:
    """1-based position of each row in the ascending order of ``order`` (unique, nulls first).

    Split points from a sample, which a hash of the rows chooses, divide the
    order into ranges.  A row's range depends on its own values alone, so
    the ranges are the same wherever the plan computes them.  Each range is
    numbered in its own task, and a running sum over the range sizes (at most
    ``buckets + 1`` rows) supplies the offsets.
    """
    keyed = df.withColumn("_key", F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)]))
    sample = keyed.select("_key").orderBy(F.xxhash64("_key"), "_key").limit(sampled)
    points = sample.agg(F.sort_array(F.collect_list("_key")).alias("keys")).select(
        F.filter("keys", lambda _key, i: i % (sampled // buckets) == 0)).scalar()
    below = F.size(F.filter("_points", lambda point: point <= F.col("_key")))
    ranged = keyed.withColumn("_points", points).withColumn("_range", below).drop("_points")
    numbered = ranged.withColumn("_index", F.row_number().over(Window.partitionBy("_range").orderBy("_key")))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = numbered.groupBy("_range").agg(F.max("_index").cast("long").alias("_rows"))
    offsets = sizes.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_range")
            .withColumn(out_col, (F.col("_offset") + F.col("_index")).cast("int"))
            .drop("_key", "_range", "_index", "_offset"))


def append(a: DataFrame, b: DataFrame) -> DataFrame:
    """Union of all rows, aligned by column name; columns missing on one side are null."""
    return a.unionByName(b, allowMissingColumns=True)
