"""Worked payroll examples on hand-built rows, and pay identities on the odd tables."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from timepay.operators import attendance as A
from timepay.operators.payroll import run_payroll, manual_payroll
from timepay.plans import payroll_jobs
from timepay.sources.tables import (MANUAL_SLIPS, PAY_DEDUCTIONS, PUBLIC_HOLIDAYS, PUNCHES, STAFF,
                                    STAFF_TYPES)

T0 = dt.datetime(2025, 7, 2, 8, 0)
D = Decimal


def _june_days():
    d = dt.date(2025, 6, 1)
    while d.month == 6:
        yield d
        d += dt.timedelta(days=1)


def _punches_for(name, upload, full_weekdays, half_weekdays, sundays, ot_days):
    """Rows for one person in June 2025 (names are made up for the test)."""
    rows, n = [], 0
    weekdays = [d for d in _june_days() if d.weekday() != 6]
    suns = [d for d in _june_days() if d.weekday() == 6]
    for i, d in enumerate(weekdays[:full_weekdays + half_weekdays]):
        work = "08:00" if i < full_weekdays else "04:00"
        out = "18:00" if i < ot_days else "17:00"
        n += 1
        rows.append((upload, n, T0, None, d.strftime("%d/%m/%Y"), name, work, "08:00", out, None))
    for d in suns[:sundays]:
        n += 1
        rows.append((upload, n, T0, None, d.strftime("%d/%m/%Y"), name, "08:00", "08:00", "17:00", None))
    return rows


def _tables(spark):
    punches = (_punches_for("Worker A", 1, 22, 1, 3, 10)
               + _punches_for("Worker B", 2, 21, 1, 3, 0)
               + _punches_for("Salaried C", 3, 15, 0, 0, 0))
    # An employee flagged absent every weekday.
    absent = [(4, i + 1, T0, None, d.strftime("%d/%m/%Y"), "Absent D", None, None, None, "True")
              for i, d in enumerate(d for d in _june_days() if d.weekday() != 6)]
    staff = spark.createDataFrame([
        ("Worker A", 1, "Floor", None, D("24000"), D("3000"), D("1080"), D("1620"), D("1500"), D("0"), D("0"), "Cutting"),
        ("Worker B", 2, "Floor", None, D("24000"), D("3000"), D("1080"), D("1620"), D("1500"), D("0"), D("0"), "Cutting"),
        ("Salaried C", 3, "Salaried", "E1", D("24000"), D("3000"), D("1080"), D("1620"), D("3000"), D("3000"), D("0"), None),
        ("Absent D", 4, "Floor", None, D("24000"), D("3000"), D("1080"), D("1620"), D("1500"), D("0"), D("0"), "Packing"),
        ("Worker A", 9, "Salaried", None, D("1"), D("1"), D("1"), D("1"), D("1"), D("1"), D("1"), "Ignored"),
    ], STAFF)
    types = spark.createDataFrame([
        ("Floor", False, D("24000"), D("3000"), D("1080"), D("1620"), D("1500"), D("0"), D("0")),
        ("Salaried", True, D("24000"), D("3000"), D("1080"), D("1620"), D("3000"), D("0"), D("0")),
    ], STAFF_TYPES)
    holidays = spark.createDataFrame(
        [(dt.date(2025, 6, 10), "Made-up Tuesday", 2025, "June", 1),
         (dt.date(2025, 6, 14), "Made-up Saturday", 2025, "June", 2)], PUBLIC_HOLIDAYS)
    deductions = spark.createDataFrame([
        ("Worker A", 2025, "June", D("0"), D("1000"), 1),
        ("Worker A", 2025, "June", D("500"), D("500"), 2),
        ("Worker B", 2025, "July", D("700"), D("0"), 3),
    ], PAY_DEDUCTIONS)
    return spark.createDataFrame(punches + absent, PUNCHES), staff, types, holidays, deductions


def _pay(spark):
    punches, staff, types, holidays, deductions = _tables(spark)
    monthly = A.monthly_attendance(A.kept_rows(punches), holidays)
    rows = run_payroll(monthly, staff, types, deductions).collect()
    return {r.employee_name: r for r in rows}


def test_worked_examples(spark):
    pay = _pay(spark)
    a = pay["Worker A"]           # exactly on the threshold of 22 (Saturday holiday ignored)
    assert (a.weekday_full, a.weekday_half, a.sunday_full, a.ot_hours_paid) == (22, 1, 3, 10)
    assert (a.base_pay, a.sunday_pay, a.ot_pay, a.bonus) == (D("24300"), D("4860"), D("2030"), D("1500"))
    assert (a.gross, a.advance, a.loan, a.epf_8, a.net) == (D("32690"), D("0"), D("1000"), D("2160"), D("29530"))
    b = pay["Worker B"]           # one full day short: no bonus, no deduction row this month
    assert (b.bonus, b.advance, b.loan) == (D("0"), D("0"), D("0"))
    assert b.gross == D("23220") + D("4860")
    c = pay["Salaried C"]         # fixed salary: base is basic + BRA, bonus always
    assert (c.base_pay, c.ot_pay, c.sunday_pay, c.bonus, c.gross, c.net) == (
        D("27000"), D("0"), D("0"), D("3000"), D("33000"), D("30840"))
    d = pay["Absent D"]           # absent all month: nothing earned, EPF still charged
    assert (d.gross, d.net) == (D("0"), D("-2160"))
    assert (a.epf_12, a.etf_3, a.ot_hourly) == (D("3240"), D("810"), D("203"))


def test_payroll_identities_on_odd_tables(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    pay = payroll_jobs.payroll_run(spark, root)
    bad = pay.where(F.col("net").isNotNull() & (
        F.col("gross") - F.col("net") != F.col("advance") + F.col("loan") + F.col("epf_8")))
    assert bad.count() == 0
    assert pay.groupBy("employee_name", "period").count().where("count > 1").count() == 0


def test_manual_payroll(spark):
    entries = spark.createDataFrame([
        (1, "Made-up Person", "Consultant", None, D("30000"), D("2500"), D("0"), D("0"), D("0"),
         D("1000"), None, D("250"), D("3000"), None),
        (2, "  ", "Clerk", None, D("1"), D("1"), D("1"), D("1"), D("1"), D("1"), D("1"), D("1"), D("1"), D("1")),
        (3, "Negative", "Clerk", None, D("-5"), D("1"), D("1"), D("1"), D("1"), D("1"), D("1"), D("1"), D("1"), D("1")),
    ], MANUAL_SLIPS)
    rows = manual_payroll(entries).collect()
    assert [r.entry_id for r in rows] == [1]
    r = rows[0]
    assert (r.salary_for_epf, r.gross, r.epf_8, r.net) == (D("32500"), D("33750"), D("2600"), D("28150"))
