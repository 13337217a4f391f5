"""Shared scratch folders and bounded samples."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder that all executors share, from ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder; a cluster without it is an error.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith(("local[", "local-cluster")) and context.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="timepay-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new table in the shared folder."""
    return f"{checkpoint_folder(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that later steps never recompute it."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_by_hash(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows chosen by a hash of their key, the same ones in every run; all rows if there are no more."""
    total = df.count()
    if total <= rows:
        return df
    share = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 40))
    return df.where(share < int(rows / total * (1 << 40)))
