"""Jobs that keep stored tables: daily facts, payroll by period, and the month-end close; and jobs that write files.

Stored tables are versioned (``timepay.sources.versions``): each job changes all its tables in one step, so
a run that stops leaves them as they were, and a rerun gives the same tables.  ``folder`` is where they
lie; without it a job uses a new folder in the session's shared one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepay.operators import attendance as A
from timepay.operators import calendar as K
from timepay.operators import deductions as D
from timepay.operators import staff as S
from timepay.operators.joins import position_in_group
from timepay.operators.payroll import run_payroll
from timepay.operators.quality import upload_rejects
from timepay.plans import attendance_jobs, payroll_jobs
from timepay.session import new_shared_folder, stored
from timepay.sources import csv_files, sinks, tables
from timepay.sources.tables import Tables
from timepay.sources.versions import VersionedTables


def _tables(spark: SparkSession, folder: str | None, name: str) -> VersionedTables:
    return VersionedTables(spark, folder or new_shared_folder(spark, name))


# ---- daily facts ------------------------------------------------------------


def load_uploads(spark: SparkSession, root: str, folder: str, after: str | None = None,
                 until: str | None = None, load: int | None = None) -> None:
    """Add the uploads that arrived after one moment and until another to the stored daily facts.

    Only these uploads are read.  They replace the employee-months that they hold; all other stored rows
    stay.  Loads must follow each other in time, since later uploads win.  Loading the same uploads again
    changes nothing.  Rejected uploads are recorded in the table ``rejects``.  ``load`` numbers the rows.
    """
    punches = Tables(spark, root).punches
    if after is not None:
        punches = punches.where(F.col("uploaded_at") > F.lit(after).cast("timestamp_ntz"))
    if until is not None:
        punches = punches.where(F.col("uploaded_at") <= F.lit(until).cast("timestamp_ntz"))
    facts = A.export_facts(A.kept_rows(punches, columns=A.WORKED)).select(*A.EXPORT_COLUMNS)
    if load is not None:
        facts = facts.withColumn("load", F.lit(load))
    change = VersionedTables(spark, folder).change()
    change.merge("facts", facts, key=["employee_name"], by=["year", "month"])
    change.merge("rejects", upload_rejects(punches), key=["upload_id"])
    change.commit()


def facts_incremental_load(spark: SparkSession, root: str, cutoff: str = "2025-01-10 00:00:00",
                           folder: str | None = None) -> DataFrame:
    """The stored daily facts after two loads: the uploads until ``cutoff``, then only the later ones."""
    stored = _tables(spark, folder, "facts")
    load_uploads(spark, root, stored.root, until=cutoff, load=1)
    load_uploads(spark, root, stored.root, after=cutoff, load=2)
    return stored.read("facts")


def facts_export_rerun(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The stored daily facts after the whole export has run twice."""
    stored = _tables(spark, folder, "facts")
    for _ in range(2):
        load_uploads(spark, root, stored.root)
    return stored.read("facts")


# ---- payroll ------------------------------------------------------------------


def payroll_from_facts(spark: SparkSession, root: str, folder: str, periods: Sequence[str] | None = None) -> DataFrame:
    """Payroll from the stored daily facts of the chosen months ('yyyy-mm-01'; None = all), without the punches."""
    t = Tables(spark, root)
    facts = VersionedTables(spark, folder).read("facts")
    if periods is not None:
        chosen = [f"(year = {int(p[:4])} and month = {int(p[5:7])})" for p in periods]
        facts = facts.where(" or ".join(chosen) or "false")
    monthly = A.monthly_attendance_from_facts(facts, t.public_holidays)
    return run_payroll(monthly, t.staff, t.staff_types, t.pay_deductions)


def payroll_from_stored_facts(spark: SparkSession, root: str, month: str = "2024-06-01",
                              folder: str | None = None) -> DataFrame:
    """Store the daily facts of all months, then pay one month from that month's stored facts."""
    stored = _tables(spark, folder, "facts")
    load_uploads(spark, root, stored.root)
    return payroll_from_facts(spark, root, stored.root, [month])


def payroll_run_write(spark: SparkSession, root: str, cutoff: str = "2025-01-10 00:00:00",
                      periods: Sequence[str] = ("2024-12-01", "2025-01-01"), folder: str | None = None) -> DataFrame:
    """The stored payroll after a run over the uploads until ``cutoff`` and a rerun of the chosen periods over all uploads."""
    stored = _tables(spark, folder, "payroll")
    for run, pay, chosen in ((1, payroll_jobs.payroll(spark, root, cutoff=cutoff), ()),
                             (2, payroll_jobs.payroll(spark, root, periods=list(periods)), periods)):
        change = stored.change()
        change.replace_partitions("payroll", pay.withColumn("run", F.lit(run)), ["period"], [f"period={p}" for p in chosen])
        change.commit()
    return stored.read("payroll")


def write_payroll_run(spark: SparkSession, root: str, payroll_dir: str, skipped_dir: str) -> None:
    """Write payroll as plain Parquet by period, and the people it skipped.

    A rerun replaces only the periods present in its result.  Skipped people
    are master names without attendance in a month and clock names without
    a master row.
    """
    sinks.write_payroll(payroll_jobs.payroll_run(spark, root), payroll_dir)
    sinks.write_rejects(payroll_jobs.payroll_exceptions(spark, root), skipped_dir)


def month_end_close(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Apply all pending edits to the master, deductions and holidays, and pay everyone from the updated tables.

    Loan schedules apply before the deduction edits, so an explicit edit wins.  The three updated tables, the
    rejected master edits and the payroll appear together, or none of them does.
    """
    t, stored = Tables(spark, root), _tables(spark, folder, "close")
    master, rejected = S.upsert_staff(t.staff, t.staff_changes, t.staff_types)
    change = stored.change()
    change.replace("staff", master)
    change.replace("staff_rejects", rejected)
    change.replace("pay_deductions", D.upsert_deductions(D.apply_loans(t.pay_deductions, t.loan_requests), t.deduction_changes))
    change.replace("public_holidays", K.apply_holiday_edits(t.public_holidays, t.holiday_edits))
    monthly = A.monthly_attendance(A.kept_rows(t.punches, columns=A.WORKED), change.read("public_holidays"))
    pay = run_payroll(monthly, change.read("staff"), t.staff_types, change.read("pay_deductions"))
    change.replace("payroll", pay, ["period"])
    change.commit()
    return stored.read("payroll")


# ---- files ----------------------------------------------------------------------


def write_period_payslips(spark: SparkSession, root: str, folder: str, layout: str = "both",
                          company: str = "Company") -> None:
    """Render every payslip and write one text file per period, in master order."""
    seqs = S.staff_current(Tables(spark, root).staff).select("employee_name", "seq")
    slips = payroll_jobs.payslips_render(spark, root, layout, company).join(seqs, "employee_name")
    sinks.write_payslips(position_in_group(slips, ["period"], ["seq"], "slip_no"), folder)


def payslip_files(spark: SparkSession, root: str, layout: str = "both", company: str = "Company",
                  folder: str | None = None) -> DataFrame:
    """The payslips as read back from the files written for printing, one per period."""
    folder = folder or new_shared_folder(spark, "payslips")
    write_period_payslips(spark, root, folder, layout, company)
    return sinks.read_payslips(spark, folder)


def month_extract_files(spark: SparkSession, root: str, month: str = "2025-06-01", folder: str | None = None) -> DataFrame:
    """A month's daily facts as read back from the CSV files written for each employee, with each row's file name."""
    folder = folder or new_shared_folder(spark, "extract")
    sinks.write_month_extract(attendance_jobs.month_export_extract(spark, root, month), folder)
    return sinks.read_month_extract(spark, folder).withColumn("export_file", attendance_jobs.extract_file_name())


def payroll_from_csv(spark: SparkSession, clock: str, staff: str, staff_types: DataFrame, deductions: str,
                     holidays: str) -> DataFrame:
    """Payroll from CSV files alone; only the pay presets of the employee types are a table.

    Missing and empty files count as empty tables.  The clock files are parsed once, into a table in the shared folder.
    """
    punches = stored(csv_files.read_clock_csv(spark, clock), "punches")
    kept = A.kept_rows(punches, columns=A.WORKED)
    monthly = A.monthly_attendance(kept, csv_files.read_table_csv(spark, holidays, "public_holidays"))
    return run_payroll(monthly, csv_files.read_table_csv(spark, staff, "staff"), staff_types,
                       csv_files.read_table_csv(spark, deductions, "pay_deductions"))


def load_csv_tables(spark: SparkSession, root: str, clock: str, staff: str, deductions: str | None = None,
                    holidays: str | None = None, staff_types: str | None = None) -> None:
    """Write the input tables of all jobs from CSV files, into a folder without tables.

    ``staff_types`` is a Parquet table; without it every employee is paid by the
    day.  Tables without a file are empty.
    """
    files = {"staff": staff, "pay_deductions": deductions, "public_holidays": holidays}
    for name, schema in tables.SCHEMAS.items():
        if name == "punches":
            table = csv_files.read_clock_csv(spark, clock)
        elif name == "staff_types" and staff_types:
            table = spark.read.schema(schema).parquet(staff_types)
        elif files.get(name):
            table = csv_files.read_table_csv(spark, files[name], name)
        else:
            table = spark.createDataFrame([], schema)
        sinks.write_new_table(table, tables.table_path(root, name))
