"""A Spark session configured for these jobs when none is supplied."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed
    # join partitions (one clock name can hold a large share of all rows).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def new_shared_folder(spark: SparkSession, name: str) -> str:
    """A path for a job's own tables and files in the folder that ``spark.checkpoint.dir`` names.

    All executors must reach that folder.  A session on one machine gets a
    temporary one when it is unset; on a cluster that is an error.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="timepay-checkpoint-"))
    return f"{context.getCheckpointDir()}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared folder and read it back, for plans that use it more than once."""
    path = new_shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_session(cores: int | str = "*", shuffle_partitions: int | None = None,
                  app_name: str = "timepay") -> SparkSession:
    """A local session for running the jobs on one machine."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for k, v in SESSION_SETTINGS.items():
        builder = builder.config(k, v)
    parts = shuffle_partitions or (os.cpu_count() if cores == "*" else int(cores))
    builder = builder.config("spark.sql.shuffle.partitions", str(parts))
    builder = builder.config("spark.driver.memory", os.environ.get("TIMEPAY_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        # One machine: a local folder is the shared folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="timepay-checkpoint-"))
    return spark
