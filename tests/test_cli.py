"""The command line: job listing and a job written to a new folder."""

import os

from timepay.__main__ import job_catalog, main


def test_catalog_has_the_jobs():
    jobs = job_catalog()
    for name in ("payroll_run", "attendance_export", "contract_cost_trend", "staff_upsert", "roster"):
        assert name in jobs
    assert "payroll" in jobs and "_dashboard" not in jobs


def test_run_writes_a_job(spark, data_dir, scratch):
    out = os.path.join(scratch, "pay_rates")
    assert main(["run", "pay_rates", "--tables", os.path.join(data_dir, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["run", "deduction_totals", "--tables", os.path.join(data_dir, "sf0.001"),
                 "--param", "year=2025", "--show", "1"]) == 0


def test_payroll_from_csv_files_alone(spark, scratch):
    # Made-up time-clock and master rows.
    clock, staff, folder = (os.path.join(scratch, name) for name in ("clock.csv", "staff.csv", "tables"))
    with open(clock, "w") as file:
        file.write("Date,Name,Work Time,Clock In,Clock Out,Absent\n01/02/2024,Bee,08:00,08:00,17:00,\n02/02/2024,Bee,08:00,08:00,17:00,\n")
    with open(staff, "w") as file:
        file.write("Employee Name,Employee Type,EPF No,Basic Salary,BRA,Normal Pay Rate,Sunday Pay Rate,Attendance Bonus,Other Allowances,Meal Allowance\n"
                   "Bee,Floor,E2,24000,3000,1000,1620,1500,0,0\n")
    assert main(["load-csv", "--clock", clock, "--staff", staff, "--tables", folder]) == 0
    pay = job_catalog()["payroll_run"](spark, folder).collect()
    assert [(r.employee_name, int(r.gross)) for r in pay] == [("Bee", 2000)]
