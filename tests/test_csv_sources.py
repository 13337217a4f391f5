"""CSV sources: time-clock exports and master tables, including missing and empty files."""

import os

import pytest

from pyspark.sql import functions as F

from timepay.operators.attendance import filter_attendance
from timepay.operators.joins import append
from timepay.sources.csv_files import read_clock_csv, read_table_csv
from timepay.plans import attendance_jobs


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_clock_csv_rows_and_columns(spark, scratch):
    folder = os.path.join(scratch, "clock")
    os.makedirs(folder)
    # Made-up time-clock exports; the extra Dept column must be ignored.
    _write(os.path.join(folder, "gate1.csv"),
           "Date,Name,Dept,Work Time,Clock In,Clock Out,Absent\n"
           "1/6/2025,130,X,08:53,08:01,18:30,\n"
           "2/6/2025,Asha K,X,,,,True\n"
           "3/6/2025,Asha K,X,7:90, ,17:31,\n")
    _write(os.path.join(folder, "gate2.csv"),
           "Date,Name,Dept,Work Time,Clock In,Clock Out,Absent\n4/6/2025,Ravi,Y,06:30,08:00,17:00,\n")
    rows = read_clock_csv(spark, folder).collect()
    assert len(rows) == 4
    by_file = {}
    for r in rows:
        by_file.setdefault(r.upload_id, []).append((r.row_no, r.employee_name, r.work_time, r.clock_in))
    lines = sorted(sorted(v) for v in by_file.values())
    assert lines == [[(1, "130", "08:53", "08:01"), (2, "Asha K", None, None), (3, "Asha K", "7:90", " ")],
                     [(1, "Ravi", "06:30", "08:00")]]
    assert all(r.uploaded_at is not None for r in rows)
    # Columns in another order, a quoted name, empty text beside a missing value, and an arrival time in the name.
    _write(os.path.join(folder, "20250110093000123456_17.csv"),
           'Name,Absent,Work Time,Date,Clock Out,Clock In\n" Ra""vi, é",,"",5/6/2025,17:00,\n')
    row = read_clock_csv(spark, folder).where("upload_id = 17").first()
    assert (row.employee_name, row.work_date, row.work_time, row.clock_in, row.clock_out) == (' Ra"vi, é', "5/6/2025", "", None, "17:00")
    assert row.uploaded_at.isoformat() == "2025-01-10T09:30:00.123456"
    _write(os.path.join(folder, "gate4.csv"), "Name,Day\nRavi,5\n")
    with pytest.raises(Exception, match="no header"):
        read_clock_csv(spark, folder).collect()


def test_missing_and_empty_files_give_empty_tables(spark, scratch):
    empty = os.path.join(scratch, "empty.csv")
    _write(empty, "")
    for path in (empty, os.path.join(scratch, "nope.csv")):
        assert read_table_csv(spark, path, "staff").count() == 0
        assert read_clock_csv(spark, path).count() == 0


def test_master_csv_optional_columns_and_bad_values(spark, scratch):
    path = os.path.join(scratch, "staff.csv")
    # Made-up master rows without the optional Department column.
    _write(path, "Employee Name,Employee Type,EPF No,Basic Salary,BRA,Normal Pay Rate,Sunday Pay Rate,"
                 "Attendance Bonus,Other Allowances,Meal Allowance\n"
                 "130,Floor,,24000,3000,1080,1620,1500,0,0\n"
                 "Bee,Floor,E2,abc,3000,1080.5,1620,1500,,0\n")
    rows = read_table_csv(spark, path, "staff").orderBy("seq").collect()
    assert [r.employee_name for r in rows] == ["130", "Bee"]
    assert rows[0].department is None and rows[1].basic_salary is None
    assert str(rows[1].normal_rate) == "1080.50"
    hol = os.path.join(scratch, "holidays.csv")
    _write(hol, "Holiday Date,Holiday Name,Year,Month\n2025-05-12,Made-up Day,2025,May\n31/05/2025,Bad,2025,May\n")
    hrows = read_table_csv(spark, hol, "public_holidays").orderBy("seq").collect()
    assert hrows[0].holiday_date.isoformat() == "2025-05-12" and hrows[1].holiday_date is None


def test_chosen_attendance_and_appended_rows(spark, data_dir):
    facts = attendance_jobs.attendance_export(spark, os.path.join(data_dir, "sf0.001"))
    no_sun = filter_attendance(facts, period="2024-06-01", include_sundays=False)
    assert no_sun.where(F.dayofweek("work_date") == 1).count() == 0
    both = append(facts.select("upload_id", "row_no"), facts.select("row_no"))
    assert both.where(F.col("upload_id").isNull()).count() == facts.count()
