"""Attendance jobs: each takes (spark, root) and returns a DataFrame.

``root`` is the folder holding the input tables as ``<name>.parquet``.
Parameters that a user picks (a month, a cutoff) are keyword arguments with
defaults.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timepay.functions import columns as C
from timepay.operators import attendance as A
from timepay.operators.joins import top_k_per_group
from timepay.sources.tables import Tables


def attendance_export(spark: SparkSession, root: str) -> DataFrame:
    """Stored daily work facts: one row per kept punch row, exact-hours day credit."""
    t = Tables(spark, root)
    return A.export_facts(A.kept_rows(t.punches, columns=A.WORKED)).select(*A.EXPORT_COLUMNS)


def daily_facts_as_of(spark: SparkSession, root: str,
                      cutoff: str = "2025-01-01 00:00:00") -> DataFrame:
    """Daily facts as they stood at ``cutoff``, from the uploads that had arrived by then."""
    t = Tables(spark, root)
    punches = t.punches.where(F.col("uploaded_at") <= F.lit(cutoff).cast("timestamp_ntz"))
    return A.export_facts(A.kept_rows(punches)).select(
        "upload_id", "row_no", "employee_name", "work_date", "att_hours", "att_rounded",
        "ot_hours", "day_credit")


def attendance_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Daily view in dashboard mode with lateness, early leaving, status and row numbers."""
    t = Tables(spark, root)
    return A.dashboard_facts(A.kept_rows(t.punches), t.public_holidays).select(*A.DASHBOARD_COLUMNS)


def monthly_attendance_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per employee-month: calendar, full and half days, hours, OT and absences."""
    t = Tables(spark, root)
    return A.monthly_attendance(A.kept_rows(t.punches, columns=A.WORKED), t.public_holidays).select(*A.REPORT_COLUMNS)


def correction_diff(spark: SparkSession, root: str) -> DataFrame:
    """Employee-months held by two or more accepted uploads: first against last upload."""
    t = Tables(spark, root)
    clean = A.drop_copies(A.clean_rows(t.punches))
    att_rounded = C.round_even_int(C.hours_from_duration(F.col("work_time")))
    out_c = A.impute_punches(F.col("clock_in"), F.col("clock_out"), True, A.DEFAULT_POLICY)[1]
    per_upload = (clean.groupBy("employee_name", "period", "upload_id", "uploaded_at")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.count_if(att_rounded > 6.5).alias("full_days"),
                       F.sum(A.overtime_hours(out_c).cast("bigint")).alias("ot_hours")))
    order = F.struct("uploaded_at", "upload_id")
    per_month = per_upload.groupBy("employee_name", "period").agg(
        F.count(F.lit(1)).alias("_uploads"),
        F.min_by(F.struct("upload_id", "rows", "full_days", "ot_hours"), order).alias("_first"),
        F.max_by(F.struct("upload_id", "rows", "full_days", "ot_hours"), order).alias("_last"))
    return (per_month.where(F.col("_uploads") >= 2)
            .select("employee_name", "period",
                    F.col("_first.upload_id").alias("first_upload_id"),
                    F.col("_last.upload_id").alias("last_upload_id"),
                    F.col("_first.rows").alias("rows_before"),
                    F.col("_last.rows").alias("rows_after"),
                    F.col("_first.full_days").alias("full_days_before"),
                    F.col("_last.full_days").alias("full_days_after"),
                    F.col("_first.ot_hours").alias("ot_hours_before"),
                    F.col("_last.ot_hours").alias("ot_hours_after")))


def _dashboard(spark: SparkSession, root: str, row_numbers: bool = False) -> DataFrame:
    t = Tables(spark, root)
    return A.dashboard_facts(A.kept_rows(t.punches), t.public_holidays, with_row_numbers=row_numbers)


def _exact_sum(c: str) -> F.Column:
    """Sum of two-place hours in decimal, so the total (and any ranking on it)
    does not depend on the order rows are added in."""
    return F.sum(F.col(c).cast("decimal(18,2)")).cast("double").alias(c)


def late_early_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly lateness and early leaving per clock name."""
    d = _dashboard(spark, root)
    return d.groupBy("employee_name", "period").agg(
        F.count_if(F.col("late_hours") > 0).alias("late_days"),
        _exact_sum("late_hours"),
        F.count_if(F.col("early_hours") > 0).alias("early_days"),
        _exact_sum("early_hours"))


def late_arrival_ranking(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` clock names with the most late hours in each month."""
    d = _dashboard(spark, root)
    per_name = (d.groupBy("employee_name", "period")
                .agg(_exact_sum("late_hours"),
                     F.count_if(F.col("late_hours") > 0).alias("late_days"))
                .where(F.col("late_hours") > 0))
    ranked = top_k_per_group(per_name, ["period"],
                             [F.col("late_hours").desc(), F.col("employee_name").asc()],
                             top, "rank", "employee_name")
    return ranked.select("period", F.col("rank").cast("int").alias("rank"), "employee_name",
                         "late_hours", "late_days")


def daily_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Per date: present rows with credit, absent rows, distinct names, holiday flag."""
    d = _dashboard(spark, root)
    return d.groupBy("work_date").agg(
        F.count_if((F.col("status") == "present") & (F.col("day_credit") > 0)).alias("present_rows"),
        F.count_if("absent").alias("absent_rows"),
        F.count_distinct("employee_name").alias("names"),
        F.max(F.col("status") == "holiday").alias("is_holiday"))


def approx_active_headcount(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct names with worked hours per month (HyperLogLog++)."""
    t = Tables(spark, root)
    f = A.export_facts(A.kept_rows(t.punches))
    return (f.where(F.col("att_hours") > 0)
            .groupBy(F.make_date("year", "month", F.lit(1)).alias("period"))
            .agg(F.approx_count_distinct("employee_name", rsd).cast("double").alias("active_names")))


def approx_work_hours_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily worked hours per month."""
    t = Tables(spark, root)
    f = A.export_facts(A.kept_rows(t.punches))
    q = F.percentile_approx("att_hours", [0.5, 0.9], accuracy)
    return (f.where(F.col("att_hours") > 0)
            .groupBy(F.make_date("year", "month", F.lit(1)).alias("period"))
            .agg(q.alias("_q"))
            .select("period", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours")))


def dashboard_days(spark: SparkSession, root: str, names: Sequence[str] | None = None,
                   month: str = "2025-06-01", include_sundays: bool = True) -> DataFrame:
    """The dashboard's daily rows for chosen names (None = everyone) and one month."""
    t, period = Tables(spark, root), month[:7] + "-01"
    days = A.dashboard_facts(A.kept_rows(t.punches, [period]), t.public_holidays).select(*A.DASHBOARD_COLUMNS)
    return A.filter_attendance(days, names, period, include_sundays)


def dashboard_month_summary(spark: SparkSession, root: str, names: Sequence[str] | None = None,
                            month: str = "2025-06-01") -> DataFrame:
    """The dashboard's totals for chosen names and one month, with Sundays shown and left out."""
    t, period = Tables(spark, root), month[:7] + "-01"
    days = A.dashboard_facts(A.kept_rows(t.punches, [period]), t.public_holidays, with_row_numbers=False)
    return A.summary_of_days(A.filter_attendance(days, names, period))


def unrecorded_days(spark: SparkSession, root: str) -> DataFrame:
    """Working days without any clock row, which cost pay but never show as absences."""
    t = Tables(spark, root)
    return A.unrecorded_days(A.kept_rows(t.punches, columns=()), t.public_holidays)


def day_credit_basis_diff(spark: SparkSession, root: str) -> DataFrame:
    """Days whose exact-hours credit differs from the rounded-hours credit payroll uses."""
    t = Tables(spark, root)
    f = A.export_facts(A.kept_rows(t.punches))
    rounded = C.day_credit(F.col("att_rounded").cast("double"))
    return (f.withColumn("rounded_credit", rounded)
            .where(F.col("day_credit") != F.col("rounded_credit"))
            .select("upload_id", "row_no", "employee_name", "work_date", "att_hours",
                    "att_rounded", F.col("day_credit").alias("exact_credit"), "rounded_credit"))


def overnight_punches(spark: SparkSession, root: str) -> DataFrame:
    """Days whose clock-out precedes the clock-in: no overtime, counted as early leaving."""
    t = Tables(spark, root)
    kept = A.kept_rows(t.punches)
    in_m = C.clock_minutes(F.trim("clock_in"))
    out_m = C.clock_minutes(F.trim("clock_out"))
    f = A.export_facts(kept.withColumn("in_minutes", in_m).withColumn("out_minutes", out_m)
                       .where(F.col("out_minutes") < F.col("in_minutes"))
                       .drop("in_minutes", "out_minutes"))
    return f.select("upload_id", "row_no", "employee_name", "work_date",
                    C.clock_minutes("clock_in").alias("in_minutes"),
                    C.clock_minutes("clock_out").alias("out_minutes"), "ot_hours")


def shared_name_days(spark: SparkSession, root: str) -> DataFrame:
    """Name-dates with more than one kept row: likely several people on one clock name."""
    t = Tables(spark, root)
    f = A.export_facts(A.kept_rows(t.punches))
    return (f.groupBy("employee_name", "work_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("att_hours") > 0).alias("worked_rows"))
            .where(F.col("rows") > 1))


def absences_list(spark: SparkSession, root: str) -> DataFrame:
    """Absences that do not fall on a public holiday; Sundays count."""
    d = _dashboard(spark, root)
    return (d.where(F.col("absent") & (F.col("status") != "holiday"))
            .select("upload_id", "row_no", "employee_name", "work_date"))


def holiday_work_days(spark: SparkSession, root: str) -> DataFrame:
    """Rows worked on public holidays, which earn no premium."""
    t = Tables(spark, root)
    d = A.dashboard_facts(A.kept_rows(t.punches), t.public_holidays, with_row_numbers=False)
    names = F.broadcast(A.holiday_date_set(t.public_holidays)
                        .withColumnRenamed("holiday_date", "work_date"))
    return (d.where((F.col("status") == "holiday") & (F.col("day_credit") > 0))
            .join(names, "work_date", "inner")
            .select("upload_id", "row_no", "employee_name", "work_date", "holiday_name", "day_credit"))


def extract_file_name() -> Column:
    """The file of a row's employee and month, such as ``Asha_K_June_2025.csv``."""
    return F.concat(F.replace("employee_name", F.lit(" "), F.lit("_")), F.lit("_"), F.date_format("work_date", "MMMM_yyyy"), F.lit(".csv"))


def month_export_extract(spark: SparkSession, root: str, month: str = "2025-06-01") -> DataFrame:
    """Every employee's dashboard-mode daily facts for one month, with the export file name."""
    t = Tables(spark, root)
    rows = A.dashboard_facts(A.kept_rows(t.punches, [month[:7] + "-01"]), t.public_holidays, with_row_numbers=False)
    return rows.select("upload_id", "row_no", "employee_name", "work_date", "day_name", "work_time",
                       "clock_in", "clock_out", "absent", "att_hours", "att_rounded", "ot_hours",
                       "day_credit", extract_file_name().alias("export_file"))


def daily_facts_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Stored facts without derived columns, completed; day credit always recomputed."""
    from timepay.operators.backfill import backfill_daily

    stored = attendance_export(spark, root).drop("att_hours", "att_rounded", "ot_hours", "day_credit")
    return backfill_daily(stored).select(
        "upload_id", "row_no", "employee_name", "work_date", "att_hours", "att_rounded",
        "ot_hours", "day_credit")


def upload_date_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Uploads rejected for a malformed work date, with counts and the first bad value."""
    from timepay.operators.quality import upload_rejects

    return upload_rejects(Tables(spark, root).punches)


def attendance_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per upload, the defects an operator must see before trusting a time-clock file."""
    from timepay.operators.quality import quality_report

    t = Tables(spark, root)
    return quality_report(t.punches, t.staff)


def roster(spark: SparkSession, root: str) -> DataFrame:
    """Distinct clock names over all uploads, with their distinct row counts."""
    t = Tables(spark, root)
    return (t.punches.where(F.col("employee_name").isNotNull())
            .select("employee_name", "upload_id", "row_no").distinct()
            .groupBy("employee_name").agg(F.count(F.lit(1)).alias("rows")))


def unmatched_clock_names(spark: SparkSession, root: str) -> DataFrame:
    """Clock names with no exact master row, and the master name they match loosely."""
    t = Tables(spark, root)
    names = roster(spark, root).withColumnRenamed("employee_name", "clock_name")
    staff = t.staff.select("employee_name", "seq")
    exact = staff.select(F.col("employee_name").alias("clock_name")).distinct()
    loose = (staff.groupBy(F.lower(F.trim("employee_name")).alias("_fold"))
             .agg(F.min_by("employee_name", "seq").alias("suggested_name")))
    return (names.join(exact, "clock_name", "left_anti")
            .withColumn("_fold", F.lower(F.trim("clock_name")))
            .join(loose, "_fold", "left")
            .select("clock_name", "rows", "suggested_name"))


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    """Sorted report filter choices: attendance years, employee types, departments."""
    t = Tables(spark, root)
    years = (A.month_owner_index(t.punches).select(F.year("period").alias("_n")).distinct()
             .select(F.lit("year").alias("kind"), F.col("_n").cast("string").alias("value"),
                     F.col("_n").cast("long").alias("_n")))
    text = None
    for kind in ("employee_type", "department"):
        part = (t.staff.where(F.col(kind).isNotNull()).select(F.col(kind).alias("value")).distinct()
                .select(F.lit(kind).alias("kind"), "value", F.lit(None).cast("long").alias("_n")))
        text = part if text is None else text.unionByName(part)
    w = Window.partitionBy("kind").orderBy("_n", "value")
    return (years.unionByName(text)
            .withColumn("position", F.row_number().over(w).cast("int"))
            .select("kind", "value", "position"))
