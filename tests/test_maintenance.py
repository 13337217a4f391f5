"""Batch edits of deductions, loans, holidays and the master; ranking helpers.

All names, dates and amounts below are made up for the tests.
"""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from timepay.operators import calendar as K
from timepay.operators import deductions as Dd
from timepay.operators import staff as S
from timepay.operators.joins import global_position, position_in_group
from timepay.operators.payslips import payslip_batches
from timepay.sources.tables import (DEDUCTION_CHANGES, HOLIDAY_EDITS, LOAN_REQUESTS, PAY_DEDUCTIONS,
                                    PUBLIC_HOLIDAYS, STAFF, STAFF_CHANGES, STAFF_TYPES)

D = Decimal
TS = dt.datetime(2025, 1, 1)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_deduction_upsert_rules_and_idempotence(spark):
    stored = spark.createDataFrame([
        ("Ann", 2025, "June", D("4000"), D("1000"), 1),
        ("Ann", 2025, "June", D("10"), None, 2),
        ("Bob", 2025, "May", D("1"), D("2"), 3)], PAY_DEDUCTIONS)
    changes = spark.createDataFrame([
        (1, "Ann", 2025, "June", None, D("0")),
        (2, "Cid", 2025, "July", D("300"), None),
        (3, "Cid", 2025, "July", D("500"), None),
        (4, "Cid", 2025, "July", None, None)], DEDUCTION_CHANGES)
    once = Dd.upsert_deductions(stored, changes).drop("seq")
    assert _sorted(once) == sorted([
        ("Ann", 2025, "June", D("4000"), D("0")), ("Ann", 2025, "June", D("10"), D("0")),
        ("Bob", 2025, "May", D("1"), D("2")), ("Cid", 2025, "July", D("500"), D("0"))])
    again = Dd.upsert_deductions(once.withColumn("seq", F.monotonically_increasing_id()), changes).drop("seq")
    assert _sorted(again) == _sorted(once)
    adv = Dd.set_advances(stored, changes).drop("seq")
    assert ("Ann", 2025, "June", D("4000"), D("1000")) in _sorted(adv)


def test_loans_expand_validate_and_replace(spark):
    loans = spark.createDataFrame([
        (1, "Ann", dt.date(2025, 11, 20), dt.date(2026, 2, 3), D("500"), TS),
        (2, "Ann", dt.date(2026, 1, 5), dt.date(2026, 1, 6), D("900"), TS),
        (3, "Bob", dt.date(2025, 5, 1), dt.date(2025, 4, 1), D("100"), TS),
        (4, "Bob", dt.date(2025, 5, 1), dt.date(2025, 5, 1), None, TS),
        (5, "Bob", dt.date(2025, 5, 1), dt.date(2025, 5, 1), D("-1"), TS)], LOAN_REQUESTS)
    expanded = Dd.expand_loans(loans).collect()
    assert sorted((r.request_id, r.period.isoformat(), r.months) for r in expanded) == [
        (1, "2025-11-01", 4), (1, "2025-12-01", 4), (1, "2026-01-01", 4), (1, "2026-02-01", 4),
        (2, "2026-01-01", 1)]
    stored = spark.createDataFrame([("Ann", 2026, "January", D("700"), D("5"), 1)], PAY_DEDUCTIONS)
    applied = _sorted(Dd.apply_loans(stored, loans).drop("seq"))
    assert ("Ann", 2026, "January", D("700"), D("900")) in applied
    assert ("Ann", 2025, "November", D("0"), D("500")) in applied and len(applied) == 4
    overlap = Dd.loan_overlaps(loans).collect()
    assert [(r.requests, r.winning_request_id, r.replaced_total) for r in overlap] == [(2, 2, D("500"))]


def test_holiday_add_keeps_existing_and_voids_bad_dates(spark):
    stored = spark.createDataFrame([
        (dt.date(2025, 5, 1), "Old name", 2025, "May", 1),
        (None, "Lost date", 2025, "May", 2)], PUBLIC_HOLIDAYS)
    edits = spark.createDataFrame([
        (1, "add", " 2025-05-01 ", "New name"), (2, "add", "2025-06-02", "June day"),
        (3, "add", "2025-06-02", "Later duplicate"), (4, "add", "02/06/2025", "Day first"),
        (5, "add", "2025-02-30", "Impossible"), (6, "delete", "2025-05-01", None)], HOLIDAY_EDITS)
    added = K.add_holidays(stored, edits).orderBy("position").collect()
    assert [(r.holiday_name, r.position) for r in added] == [
        ("Old name", 1), ("June day", 2), ("Lost date", 3)]
    assert added[1].month == "June" and added[1].year == 2025
    kept = K.delete_holidays(stored, edits).collect()
    assert [r.holiday_name for r in kept] == ["Lost date"]


def test_staff_upsert_resolution(spark):
    stored = spark.createDataFrame([
        ("Ann", 1, "Floor", "E1", D("30000"), D("3000"), D("1200"), D("1700"), D("1500"), None, D("0"), "Cut"),
        ("Ann", 2, "Floor", "E9", D("1"), D("1"), D("1"), D("1"), D("1"), D("1"), D("1"), "Old"),
        ("Bob", 3, "Floor", None, D("24000"), D("3000"), D("1080"), D("1620"), D("1500"), D("0"), D("0"), None),
    ], STAFF)
    types = spark.createDataFrame([
        ("Floor", False, D("24000"), D("3000"), D("1080"), D("1620"), D("1500"), D("0"), D("0")),
        ("Salaried", True, D("24000"), D("3000"), D("1080"), D("1620"), D("3000"), D("0"), D("0")),
    ], STAFF_TYPES)
    N = None
    changes = spark.createDataFrame([
        (1, "Ann", "Salaried", N, N, N, N, N, N, N, N, N),
        (2, "Ann", N, N, D("-5"), N, N, N, N, N, N, N),        # rejected: negative
        (3, "Cy", "Unknown", N, N, N, N, N, N, N, N, N),       # rejected: unknown type
        (4, "Dee", N, N, N, N, D("2049.99"), N, N, N, N, "QA"),
    ], STAFF_CHANGES)
    new, rejected = S.upsert_staff(stored, changes, types)
    rows = {r.employee_name: r for r in new.collect()}
    assert sorted(r.change_id for r in rejected.collect()) == [2, 3]
    assert new.where("employee_name = 'Ann'").count() == 1
    ann = rows["Ann"]
    assert (ann.employee_type, ann.basic_salary, ann.normal_rate, ann.epf_no) == (
        "Salaried", D("30000"), D("1200"), "E1")
    assert ann.other_allowances == D("0")        # stored null falls back to the preset
    dee = rows["Dee"]
    assert (dee.employee_type, dee.normal_hourly, dee.ot_hourly, dee.department) == (
        "Floor Staff (Unit K)", D("257"), D("386"), "QA")
    assert dee.basic_salary is None               # unknown default type has no preset row
    assert rows["Bob"].salary_for_epf == D("27000") and rows["Bob"].epf_8 == D("2160")
    assert "Cy" not in rows


def test_pay_rate_examples(spark):
    df = spark.createDataFrame([(D("1080"), D("24000"), D("3000")), (D("2049.99"), D("62250"), D("7000"))],
                               "normal_rate decimal(18,2), basic_salary decimal(18,2), bra decimal(18,2)")
    rows = S.with_pay_rates(df).collect()
    assert [(r.normal_hourly, r.ot_hourly) for r in rows] == [(D("135"), D("203")), (D("257"), D("386"))]
    assert (rows[1].epf_8, rows[1].epf_12, rows[1].etf_3) == (D("5540"), D("8310"), D("2077.50"))


def test_payslip_batches_of_three(spark):
    rows = [(dt.date(2025, 6, 1), f"P{i}", 10 - i) for i in range(7)]
    df = spark.createDataFrame(rows, "period date, employee_name string, seq long")
    out = sorted((r.batch, r.employee_names) for r in payslip_batches(df).collect())
    assert out == [(0, ["P6", "P5", "P4"]), (1, ["P3", "P2", "P1"]), (2, ["P0"])]


def test_positions_match_row_number(spark):
    rng = random.Random(7)
    rows = [(rng.choice("ab"), rng.randint(0, 3), i * 7 % 1000 + rng.randint(0, 5) * 1000) for i in range(400)]
    rows = list({(g, o, k): None for g, o, k in rows})
    df = spark.createDataFrame(rows, "g string, o int, k long")
    got = position_in_group(df, ["g"], ["o", "k"], "pos", bucket_size=16)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("o", "k")))
    assert _sorted(got.select("g", "o", "k", "pos")) == _sorted(want.select("g", "o", "k", "pos"))
    glob = global_position(df.repartition(5), [F.col("g"), F.col("o"), F.col("k")], "pos")
    want_g = df.withColumn("pos", F.row_number().over(Window.orderBy("g", "o", "k")))
    assert _sorted(glob.select("g", "o", "k", "pos")) == _sorted(want_g.select("g", "o", "k", "pos"))
