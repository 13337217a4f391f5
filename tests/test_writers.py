"""Round trips of the written tables and files."""

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from timepay.plans import attendance_jobs, master_jobs, payroll_jobs, writers
from timepay.sources import sinks


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_payroll_partial_rerun_replaces_only_its_periods(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    out = os.path.join(scratch, "payroll")
    pay = payroll_jobs.payroll_run(spark, root)
    sinks.write_payroll(pay, out)
    periods = sorted({r.period for r in pay.select("period").distinct().collect()})
    one = periods[0]
    changed = pay.where(F.col("period") == F.lit(one)).withColumn("net", F.lit(0).cast("decimal(18,4)"))
    sinks.write_payroll(changed, out)
    stored = spark.read.parquet(out)
    assert stored.where(F.col("period") == F.lit(one)).where(F.col("net") != 0).count() == 0
    others = stored.where(F.col("period") != F.lit(one)).count()
    assert others == pay.where(F.col("period") != F.lit(one)).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_month_extract_files_hold_the_extract(spark, data_dir, scratch, folder):
    root = os.path.join(data_dir, folder)
    extract = attendance_jobs.month_export_extract(spark, root).drop("upload_id", "row_no")
    for _ in range(2):
        found = writers.month_extract_files(spark, root, folder=scratch)
        assert _rows(found.select(*extract.columns)) == _rows(extract)
    names = {r.export_file for r in extract.select("export_file").distinct().collect()}
    assert len(os.listdir(scratch)) == len(names) and len(names & set(os.listdir(scratch))) > 0.8 * len(names)


# Invented names that a CSV file, an HTML comment or a file system could spoil.
NAMES = [' "Ann", B ', "Ann\nB", "a/b", "<!-- 1 x -->", "&lt; --", "ශ්‍රී" * 90, "0130", "Bee K", "Bee_K", "\\", "-"]


def test_files_keep_awkward_names(spark, scratch):
    rows = [(i, n, dt.date(2025, 6, i + 1), n, "" if i % 2 else " 7:05") for i, n in enumerate(NAMES * 2)]
    days = spark.createDataFrame(rows, "row_no long, employee_name string, work_date date, clock_in string, work_time string").selectExpr(
        "1L upload_id", "*", "'Monday' day_name", "if(row_no % 3 = 0, null, '') clock_out", "true absent", "1.5D att_hours", "2 att_rounded", "0 ot_hours", "0.5D day_credit")
    days = days.withColumn("export_file", attendance_jobs.extract_file_name())
    assert sinks.write_month_extract(days, f"{scratch}/extract") == len(NAMES) - 1  # two names share a file
    found = sinks.read_month_extract(spark, f"{scratch}/extract")
    assert _rows(found) == _rows(days.select(*found.columns))
    slips = days.selectExpr("trunc(work_date, 'month') period", "row_no slip_no", "employee_name", "concat('<p>\n', row_no, '</p>\n') slip_html")
    sinks.write_payslips(slips, f"{scratch}/slips")
    assert _rows(sinks.read_payslips(spark, f"{scratch}/slips")) == _rows(slips)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_payslip_files_one_per_period_in_master_order(spark, data_dir, scratch, folder):
    root = os.path.join(data_dir, folder)
    slips = payroll_jobs.payslips_render(spark, root).drop("layout").collect()
    seqs = {r.employee_name: r.seq for r in master_jobs.staff_current(spark, root).collect()}
    expected, number = [], {}
    for slip in sorted(slips, key=lambda slip: seqs[slip.employee_name]):
        number[slip.period] = number.get(slip.period, 0) + 1
        expected.append((slip.period, number[slip.period], slip.employee_name, slip.slip_html))
    for _ in range(2):
        found = writers.payslip_files(spark, root, folder=scratch)
        assert _rows(found) == sorted(expected)
    for period in number:
        assert len([f for f in os.listdir(f"{scratch}/period={period}") if f.startswith("part-")]) == 1
