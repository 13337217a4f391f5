"""Stored tables: merges against plain dictionaries, stops, and the jobs that keep facts, payroll and the close."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from timepay.plans import attendance_jobs, payroll_jobs, writers
from timepay.policy import MONTH_NAMES
from timepay.sources.tables import SCHEMAS, Tables
from timepay.sources.versions import Change, VersionedTables

SCHEMA = "name string, value int, year int"


def _rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_merges_replace_only_the_groups_they_hold(spark, scratch):
    tables, expected, draw = VersionedTables(spark, scratch), {}, random.Random(2)
    assert tables.read("t") is None
    for turn in range(5):
        groups = {(draw.choice("abcdef"), draw.choice([2023, 2024, 2025 + turn])) for _ in range(4)} if turn != 3 else set()
        new = {group: [turn * 10 + i for i in range(draw.randint(1, 3))] for group in groups}
        change = tables.change()
        change.merge("t", spark.createDataFrame([(n, v, y) for (n, y), values in new.items() for v in values], SCHEMA), ["name"], ["year"])
        change.merge("flat", spark.createDataFrame([(n, v, y) for (n, y), values in new.items() for v in values], SCHEMA), ["name", "year"])
        change.commit()
        expected |= new
        rows = sorted(repr((n, v, y)) for (n, y), values in expected.items() for v in values)
        assert _rows(tables.read("t")) == rows == _rows(tables.read("flat"))
    assert tables.version() == 5 and tables.read("t", version=1).count() < tables.read("t").count()


def test_a_month_without_replaced_groups_only_gains_a_folder(spark, scratch):
    tables = VersionedTables(spark, scratch)
    for name in "ab":
        change = tables.change()
        change.merge("t", spark.createDataFrame([(name, 1, 2024)], SCHEMA), ["name"], ["year"])
        change.commit()
    (first,), both = (tables.contents(version)["t"]["folders"]["year=2024"] for version in (1, 2))
    assert len(both) == 2 and first in both


def test_a_month_whose_groups_are_all_replaced_is_not_written_anew(spark, scratch):
    tables = VersionedTables(spark, scratch)
    for value in (1, 2):
        change = tables.change()
        change.merge("t", spark.createDataFrame([("a", value, 2024), ("b", value, 2024)], SCHEMA), ["name"], ["year"])
        change.commit()
        assert change.writes == 1
    assert len(tables.contents(2)["t"]["folders"]["year=2024"]) == 1
    assert _rows(tables.read("t")) == ["('a', 2, 2024)", "('b', 2, 2024)"]


def test_a_layer_replaces_its_groups_and_rewrites_nothing(spark, scratch):
    tables, expected = VersionedTables(spark, scratch), {}
    for turn, names in enumerate(["abc", "b", "cd", "b"]):
        new = {(name, year): turn for name in names for year in (2024, 2025 + turn)}
        change = tables.change()
        change.layer("t", spark.createDataFrame([(n, v, y) for (n, y), v in new.items()], SCHEMA), ["name"], ["year"])
        change.commit()
        assert change.writes == 1
        expected |= new
        assert _rows(tables.read("t")) == sorted(repr((n, v, y)) for (n, y), v in expected.items())
    # A merge into a layered table.
    change = tables.change()
    change.merge("t", spark.createDataFrame([("c", 9, 2024)], SCHEMA), ["name"], ["year"])
    change.commit()
    assert _rows(tables.read("t")) == sorted(repr((n, v, y)) for (n, y), v in (expected | {("c", 2024): 9}).items())


def test_the_second_of_two_changes_at_once_fails(spark, scratch):
    tables = VersionedTables(spark, scratch)
    first, second = tables.change(), tables.change()
    for change, name in ((first, "a"), (second, "b")):
        change.replace("t", spark.createDataFrame([(name, 1, 2024)], SCHEMA))
    first.commit()
    with pytest.raises(Exception, match="(?i)exist"):
        second.commit()
    assert [row.name for row in tables.read("t").collect()] == ["a"]


@pytest.mark.parametrize("folder, cutoff", [("sf0.01", "2025-01-10 00:00:00"), ("odd", "2024-07-05 12:00:00"), ("odd", "2020-01-01 00:00:00"), ("odd", "2030-01-01 00:00:00")])
def test_two_loads_equal_one_export(spark, data_dir, scratch, folder, cutoff):
    root = os.path.join(data_dir, folder)
    found = writers.facts_incremental_load(spark, root, cutoff, scratch)
    assert _rows(found.drop("load")) == _rows(attendance_jobs.attendance_export(spark, root))
    before = attendance_jobs.daily_facts_as_of(spark, root, cutoff)
    late = Tables(spark, root).punches.where(F.col("uploaded_at") > F.lit(cutoff).cast("timestamp_ntz")).select("upload_id").distinct()
    assert _rows(found.where("load = 2").select("upload_id").distinct()) == _rows(found.join(late, "upload_id", "left_semi").select("upload_id").distinct())
    assert found.where("load = 1").join(before, ["upload_id", "row_no"], "left_anti").isEmpty()
    rejects = VersionedTables(spark, scratch).read("rejects")
    assert _rows(rejects) == _rows(attendance_jobs.upload_date_rejects(spark, root))
    stored = _rows(found)
    writers.load_uploads(spark, root, scratch, after=cutoff, load=2)
    assert _rows(VersionedTables(spark, scratch).read("facts")) == stored


def test_second_load_reads_only_later_uploads_and_months_are_pruned(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    writers.facts_export_rerun(spark, root, scratch)
    plan = writers.payroll_from_facts(spark, root, scratch, ["2024-06-01"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "punches" not in plan


def test_rerun_and_payroll_from_stored_facts(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    assert _rows(writers.facts_export_rerun(spark, root, scratch)) == _rows(attendance_jobs.attendance_export(spark, root))
    pay = payroll_jobs.payroll_run(spark, root)
    assert _rows(writers.payroll_from_facts(spark, root, scratch)) == _rows(pay)
    assert _rows(writers.payroll_from_stored_facts(spark, root, "2024-06-01")) == _rows(pay.where("period = '2024-06-01'"))
    assert writers.payroll_from_stored_facts(spark, root, "2019-06-01").count() == 0


def test_payroll_rerun_replaces_only_chosen_periods(spark, data_dir):
    root, cutoff, chosen = os.path.join(data_dir, "odd"), "2025-01-10 00:00:00", ["2024-12-01", "2025-01-01", "2019-01-01"]
    found = writers.payroll_run_write(spark, root, cutoff, chosen)
    first = payroll_jobs.payroll(spark, root, cutoff=cutoff).where(~F.col("period").isin(*chosen)).withColumn("run", F.lit(1))
    second = payroll_jobs.payroll_run(spark, root).where(F.col("period").isin(*chosen)).withColumn("run", F.lit(2))
    assert _rows(found) == _rows(first.unionByName(second)) and found.where("run = 2").count() > 0


def closed_tables(t):
    """The master, deductions and holidays after all edits, applied one at a time."""
    types = {row.type_name: row for row in t.staff_types.collect()}
    money = ["basic_salary", "bra", "normal_rate", "sunday_rate", "attendance_bonus", "other_allowances", "meal_allowance"]
    staff = [row.asDict() for row in t.staff.orderBy("seq").collect()]
    stored = {row["employee_name"]: row for row in reversed(staff)}
    edited = {}
    for edit in t.staff_changes.orderBy("change_id").collect():
        if (edit.employee_type or next(iter(types))) not in types or any((edit[c] or 0) < 0 for c in money):
            continue
        own = edited.setdefault(edit.employee_name, {})
        own |= {k: v for k, v in edit.asDict().items() if v is not None}
    for name, own in edited.items():
        row = {k: None for k in SCHEMAS["staff"].names} | {k: v for k, v in stored.get(name, {}).items() if v is not None} | own
        row["employee_type"] = row["employee_type"] or "Floor Staff (Unit K)"
        preset = types.get(row["employee_type"])
        row |= {c: preset[c] for c in money if row[c] is None and preset}
        staff = [other for other in staff if other["employee_name"] != name] + [row | {"employee_name": name}]
    deductions = [row.asDict() for row in t.pay_deductions.orderBy("seq").collect()]

    def put(name, year, month, **given):
        own = [row for row in deductions if (row["employee_name"], row["year"], row["month"]) == (name, year, month)]
        if not own:
            own = [{"employee_name": name, "year": year, "month": month, "advance": Decimal(0), "loan": Decimal(0)}]
            deductions.extend(own)
        for row in own:
            row |= {k: v for k, v in given.items() if v is not None}

    for loan in t.loan_requests.orderBy("request_id").collect():
        at, end = loan.start_date.replace(day=1), loan.end_date.replace(day=1)
        while loan.instalment is not None and loan.instalment >= 0 and at <= end:
            put(loan.employee_name, at.year, MONTH_NAMES[at.month - 1], loan=loan.instalment)
            at = (at + dt.timedelta(days=31)).replace(day=1)
    for edit in t.deduction_changes.orderBy("change_id").collect():
        put(edit.employee_name, edit.year, edit.month, advance=edit.advance, loan=edit.loan)
    holidays = {row.holiday_date for row in t.public_holidays.collect()} - {None}
    for edit in t.holiday_edits.orderBy("edit_id").collect():
        try:
            day = dt.datetime.strptime((edit.holiday_date or "").strip(), "%Y-%m-%d").date()
        except ValueError:
            continue
        (holidays.add if edit.action == "add" else holidays.discard)(day)
    return {"staff": staff, "pay_deductions": deductions, "public_holidays": [{"holiday_date": day} for day in sorted(holidays)]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_close_equals_edits_applied_one_at_a_time(spark, data_dir, scratch, folder):
    root = os.path.join(data_dir, folder)
    t = Tables(spark, root)
    for name, rows in closed_tables(t).items():
        rows = [tuple((row | {"seq": i}).get(column) for column in SCHEMAS[name].names) for i, row in enumerate(rows)]
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{scratch}/in/{name}.parquet")
    t.punches.write.parquet(f"{scratch}/in/punches.parquet")
    t.staff_types.write.parquet(f"{scratch}/in/staff_types.parquet")
    closed = writers.month_end_close(spark, root, f"{scratch}/books")
    assert _rows(closed) == _rows(payroll_jobs.payroll_run(spark, f"{scratch}/in"))
    assert _rows(closed) != _rows(payroll_jobs.payroll_run(spark, root))
    assert VersionedTables(spark, f"{scratch}/books").version() == 1


def test_a_stopped_close_changes_nothing(spark, data_dir, scratch, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    monkeypatch.setattr(Change, "commit", lambda self: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        writers.month_end_close(spark, root, scratch)
    assert VersionedTables(spark, scratch).contents(0) == {} and VersionedTables(spark, scratch).version() == 0
