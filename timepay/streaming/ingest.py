"""Incremental ingest of time-clock uploads with Structured Streaming.

Uploads arrive as files (one file per upload) in a landing folder.  Each
micro-batch, handled by ``foreachBatch``, does what the batch export does
for the uploads it holds:

* rejects every upload holding a malformed work date and records it;
* drops blank-date and nameless rows and counts a row delivered twice once;
* decides, per employee-month, whether one of its uploads is newer than the
  upload that currently owns the month (newest by ``uploaded_at``, then
  ``upload_id``), and if so replaces that month's daily facts and tallies.

State lives in tables under ``state_dir``, one partition per batch id: the
owner changes (``owners``), the monthly tallies they produced
(``tallies``, the revisions a batch emits) and the rejected uploads
(``rejects``).  A batch only ever overwrites its own partitions and reads the
state of earlier batches, so replaying a batch after a stop gives the same
tables, and because ownership is a maximum the result does not depend on
how uploads are grouped into batches.  The facts are a versioned table
(``timepay.sources.versions``): a batch adds its rows as a layer, which
replaces the employee-months they hold in one step.  So a batch costs what
its own uploads cost, however much is stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepay.functions import columns as C
from timepay.operators import attendance as A
from timepay.sources.tables import PUNCHES
from timepay.sources.versions import VersionedTables

OWNER_ORDER = ["uploaded_at", "upload_id"]
TALLY_COLUMNS = ["weekday_full", "weekday_half", "sunday_full", "sunday_half", "worked_days",
                 "hours_rounded", "ot_hours_all", "ot_hours_paid", "absences"]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster file system (any Hadoop scheme)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


class UploadStream:
    """Maintains daily facts and monthly tallies from a stream of upload files."""

    def __init__(self, spark: SparkSession, facts_dir: str, state_dir: str,
                 holidays: DataFrame, compact_every: int = 20):
        self.spark = spark
        self.facts_dir = facts_dir
        self.state_dir = state_dir
        self.holidays = holidays
        self.compact_every = compact_every

    def _state(self, name: str) -> str:
        return os.path.join(self.state_dir, name)

    def _earlier(self, name: str, batch_id: int) -> DataFrame | None:
        path = self._state(name)
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.parquet(path).where(F.col("batch_id") < batch_id)

    def _snapshots(self) -> list[int]:
        """Batch ids that have an owners snapshot (the owners up to that batch)."""
        path = self._state("owners_snapshot")
        if not path_exists(self.spark, path):
            return []
        jvm = self.spark.sparkContext._jvm
        fs_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = fs_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        done = fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))
        ids = [int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(fs_path)
               if st.isDirectory() and st.getPath().getName().startswith("upto=")]
        return sorted(ids) if done else []

    def _prior_owners(self, batch_id: int) -> DataFrame | None:
        """Owner per employee-month after all batches before ``batch_id``.

        Reads the newest snapshot taken before this batch plus the owner
        changes of the batches after it, so the work per batch stays bounded
        however long the stream runs.
        """
        earlier = self._earlier("owners", batch_id)
        if earlier is None:
            return None
        snaps = [b for b in self._snapshots() if b < batch_id]
        parts = earlier
        if snaps:
            last = snaps[-1]
            snap = (self.spark.read.parquet(self._state("owners_snapshot"))
                    .where(F.col("upto") == last).drop("upto"))
            parts = earlier.where(F.col("batch_id") > last).drop("batch_id").unionByName(snap)
        return (parts.groupBy(*A.EMPLOYEE_MONTH)
                .agg(F.max(F.struct(*OWNER_ORDER)).alias("_prior")))

    def _compact(self, batch_id: int) -> None:
        """Every ``compact_every`` batches, store the owners up to this batch."""
        if self.compact_every <= 0 or batch_id % self.compact_every != 0:
            return
        merged = self._prior_owners(batch_id + 1)
        if merged is None:
            return
        (merged.select(*A.EMPLOYEE_MONTH, "_prior.uploaded_at", "_prior.upload_id")
         .withColumn("upto", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("upto").parquet(self._state("owners_snapshot")))

    def _write_partition(self, df: DataFrame, name: str, batch_id: int) -> None:
        (df.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self._state(name)))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        checked = A.check_dates(batch)
        rejected = (checked.where("date_bad").groupBy("upload_id")
                    .agg(F.max("uploaded_at").alias("uploaded_at"),
                         F.count(F.lit(1)).alias("bad_rows")))
        self._write_partition(rejected, "rejects", batch_id)

        clean = (checked.join(F.broadcast(rejected.select("upload_id")), "upload_id", "left_anti")
                 .where(~F.col("date_blank") & F.col("employee_name").isNotNull())
                 .withColumn("period", C.period_of_date("day")))
        clean = A.drop_copies(clean).cache()
        candidates = A.month_owners(clean).join(
            clean.select("upload_id", "uploaded_at").distinct(), "upload_id")

        prior = self._prior_owners(batch_id)
        if prior is not None:
            candidates = (candidates.join(prior, A.EMPLOYEE_MONTH, "left")
                          .where(F.col("_prior").isNull()
                                 | (F.struct(*OWNER_ORDER) > F.col("_prior")))
                          .drop("_prior"))
        changed = candidates.cache()
        self._write_partition(changed, "owners", batch_id)

        new_rows = clean.join(changed.select(*A.EMPLOYEE_MONTH, "upload_id"),
                              [*A.EMPLOYEE_MONTH, "upload_id"], "left_semi")
        tallies = (A.monthly_tallies(A.payroll_day_inputs(new_rows, self.holidays))
                   .join(changed, A.EMPLOYEE_MONTH)
                   .select(*A.EMPLOYEE_MONTH, *OWNER_ORDER, *TALLY_COLUMNS))
        self._write_partition(tallies, "tallies", batch_id)

        facts = VersionedTables(self.spark, self.facts_dir).change()
        facts.layer("facts", A.export_facts(new_rows).select(*A.EXPORT_COLUMNS), ["employee_name"], ["year", "month"])
        facts.commit()
        self._compact(batch_id)
        clean.unpersist()
        changed.unpersist()


def start_ingest(spark: SparkSession, landing_dir: str, facts_dir: str, state_dir: str,
                 checkpoint_dir: str, holidays: DataFrame, files_per_batch: int | None = None,
                 available_now: bool = True, compact_every: int = 20, bytes_per_batch: int = 256 << 20):
    """Start the streaming query over upload files in ``landing_dir``; returns the query.

    A batch takes as many waiting uploads as ``bytes_per_batch`` holds, or ``files_per_batch`` if given.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", bytes_per_batch)
    stream = spark.readStream.schema(PUNCHES).option(*limit).parquet(landing_dir)
    sink = UploadStream(spark, facts_dir, state_dir, holidays, compact_every)
    writer = (stream.writeStream.foreachBatch(sink.process)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_facts(spark: SparkSession, facts_dir: str) -> DataFrame:
    """The maintained daily facts table."""
    return VersionedTables(spark, facts_dir).read("facts")


def current_tallies(spark: SparkSession, state_dir: str) -> DataFrame:
    """The maintained monthly tallies: per employee-month, those of its newest owner."""
    deltas = spark.read.parquet(os.path.join(state_dir, "tallies"))
    latest = F.max_by(F.struct(*TALLY_COLUMNS), F.struct(*OWNER_ORDER)).alias("_t")
    return (deltas.groupBy(*A.EMPLOYEE_MONTH).agg(latest)
            .select(*A.EMPLOYEE_MONTH, *[F.col("_t." + c).alias(c) for c in TALLY_COLUMNS]))


def revisions(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every tally row a batch emitted, with its batch id: the revision log."""
    return spark.read.parquet(os.path.join(state_dir, "tallies"))
