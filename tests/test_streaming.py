"""The streaming ingest against the batch jobs, across restarts and compaction."""

import os
from collections import Counter

from pyspark.sql import functions as F

from tests.test_attendance import _punches
from timepay.operators import attendance as A
from timepay.sources.tables import PUBLIC_HOLIDAYS
from timepay.streaming import ingest


def _land(spark, punches, folder, uploads):
    """Write each chosen upload as its own file in the landing folder."""
    for u in uploads:
        (punches.where(F.col("upload_id") == u).coalesce(1)
         .write.mode("errorifexists").parquet(os.path.join(folder, f"upload-{u}")))


def test_stream_matches_batch_across_restart(spark, scratch):
    punches = _punches(spark)
    holidays = spark.createDataFrame([], PUBLIC_HOLIDAYS)
    landing = os.path.join(scratch, "landing")
    facts, state, ckpt = (os.path.join(scratch, n) for n in ("facts", "state", "ckpt"))
    uploads = sorted(r.upload_id for r in punches.select("upload_id").distinct().collect())
    # First run sees the later uploads only; the restart brings an older one late.
    first, late = uploads[1:], uploads[:1]
    _land(spark, punches, landing, first)
    q = ingest.start_ingest(spark, landing + "/*", facts, state, ckpt, holidays,
                            files_per_batch=1, compact_every=2)
    q.awaitTermination()
    _land(spark, punches, landing, late)
    q = ingest.start_ingest(spark, landing + "/*", facts, state, ckpt, holidays,
                            files_per_batch=1, compact_every=2)
    q.awaitTermination()

    batch = A.export_facts(A.kept_rows(punches)).select(*A.EXPORT_COLUMNS)
    streamed = ingest.current_facts(spark, facts)
    assert Counter(map(tuple, streamed.collect())) == Counter(map(tuple, batch.collect()))
    tallies = ingest.current_tallies(spark, state)
    report = A.monthly_attendance(A.kept_rows(punches), holidays).select(*tallies.columns)
    assert Counter(map(tuple, tallies.collect())) == Counter(map(tuple, report.collect()))
    rejected = spark.read.parquet(os.path.join(state, "rejects")).select("upload_id").collect()
    assert [r.upload_id for r in rejected] == [3]
    assert os.path.isdir(os.path.join(state, "owners_snapshot"))


def test_waiting_uploads_share_a_batch(spark, scratch):
    """However many small uploads wait, the number of batches follows their size."""
    punches = _punches(spark)
    uploads = sorted(r.upload_id for r in punches.select("upload_id").distinct().collect())
    _land(spark, punches, os.path.join(scratch, "landing"), uploads)
    facts, state, ckpt = (os.path.join(scratch, n) for n in ("facts", "state", "ckpt"))
    holidays = spark.createDataFrame([], PUBLIC_HOLIDAYS)
    ingest.start_ingest(spark, os.path.join(scratch, "landing", "*"), facts, state, ckpt, holidays).awaitTermination()
    assert ingest.revisions(spark, state).select("batch_id").distinct().count() == 1
    batch = A.export_facts(A.kept_rows(punches)).select(*A.EXPORT_COLUMNS)
    assert Counter(map(tuple, ingest.current_facts(spark, facts).collect())) == Counter(map(tuple, batch.collect()))
