"""Per-upload checks of time-clock files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepay.functions import columns as C
from timepay.operators import attendance as A


def upload_rejects(punches: DataFrame) -> DataFrame:
    """Uploads holding a malformed work date: distinct rows, bad rows, first bad text."""
    checked = A.check_dates(punches.select(*A.DELIVERY_KEY, "uploaded_at", "work_date"))
    rows = A.drop_copies(checked.join(F.broadcast(A.rejected_uploads(checked)), "upload_id", "left_semi"))
    per_upload = rows.groupBy("upload_id").agg(
        F.max("uploaded_at").alias("uploaded_at"),
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if("date_bad").alias("bad_rows"),
        F.min_by("work_date", F.when(F.col("date_bad"), F.col("row_no"))).alias("first_bad_value"))
    return per_upload.select("upload_id", "uploaded_at", "rows_total", "bad_rows", "first_bad_value")


def quality_report(punches: DataFrame, staff: DataFrame) -> DataFrame:
    """One row per upload with the defect counts an operator must review.

    ``superseded_rows`` counts rows of accepted uploads whose employee-month
    a later accepted upload also holds, so the stored facts drop them.
    """
    raw = punches.groupBy("upload_id").agg(F.count(F.lit(1)).alias("_raw_rows"))
    index = A.upload_month_index(punches)
    verdicts = index.groupBy("upload_id").agg(F.max("has_bad").alias("_rejected"))
    owners = A.owners_from_index(index).withColumnRenamed("upload_id", "_owner")
    names = staff.select("employee_name").distinct().withColumn("_known", F.lit(True))
    rows = (A.check_dates(A.drop_copies(punches))
            .withColumn("period", C.period_of_date("day"))
            .join(verdicts, "upload_id", "left")
            .join(owners, A.EMPLOYEE_MONTH, "left")
            .join(names, "employee_name", "left"))
    wt = F.trim("work_time")
    bad_work_time = ~C.is_blank("work_time") & ~wt.rlike(C.DURATION_PATTERN)
    clean = ~F.col("_rejected") & ~F.col("date_blank") & F.col("employee_name").isNotNull()
    superseded = clean & (F.col("_owner") != F.col("upload_id"))
    per_upload = rows.groupBy("upload_id").agg(
        F.max("uploaded_at").alias("uploaded_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("employee_name").isNull()).alias("blank_names"),
        F.count_if(bad_work_time).alias("bad_work_time"),
        F.count_if(C.is_blank("clock_in")).alias("missing_clock_in"),
        F.count_if(C.is_blank("clock_out")).alias("missing_clock_out"),
        F.count_if(F.col("employee_name").isNotNull() & F.col("_known").isNull()).alias("unknown_names"),
        F.max("_rejected").alias("_is_rejected"),
        F.count_if(superseded).alias("superseded_rows"))
    return (per_upload.join(raw, "upload_id")
            .select("upload_id", "uploaded_at", "rows",
                    (F.col("_raw_rows") - F.col("rows")).alias("repeated_deliveries"),
                    "blank_names", "bad_work_time", "missing_clock_in", "missing_clock_out",
                    "unknown_names", (~F.col("_is_rejected")).alias("accepted"), "superseded_rows"))
