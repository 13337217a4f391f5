"""Kept rows and monthly tallies against a brute-force model on hand-built uploads."""

import datetime as dt

from pyspark.sql import functions as F

from timepay.operators import attendance as A
from timepay.operators.calendar import month_calendar
from timepay.sources.tables import PUBLIC_HOLIDAYS, PUNCHES

T0 = dt.datetime(2024, 2, 1, 9, 0)

# Invented time-clock rows: (upload, row, uploaded_at, date, name, work_time, in, out, absent).
ROWS = [
    # upload 1: January, two people and a shared name with many rows per date.
    (1, 1, T0, "01/01/2024", "Asha K", "08:10", "08:00", "17:10", None),
    (1, 2, T0, "2/1/2024", "Asha K", "06:30", "08:00", "18:31", None),
    (1, 3, T0, "07/01/2024", "Asha K", "05:00", None, None, " True"),
    (1, 4, T0, "01/01/2024", "Pool", "07:00", "07:55", "17:00", None),
    (1, 5, T0, "01/01/2024", "Pool", "00:20", " ", " ", None),
    (1, 6, T0, "01/01/2024", "Pool", None, None, None, "true"),
    (1, 6, T0, "01/01/2024", "Pool", None, None, None, "true"),  # delivered twice
    (1, 7, T0, "", "Pool", "08:00", None, None, None),           # blank date: dropped
    (1, 8, T0, "03/01/2024", None, "08:00", None, None, None),   # no name: dropped
    (1, 9, T0, "15/01/2024", "Ravi", "7:90", "08:00", "17:31", "yes"),
    # upload 2: later correction of Asha's January only.
    (2, 1, T0 + dt.timedelta(days=3), "01/01/2024", "Asha K", "09:00", "08:00", "19:30", None),
    # upload 3: holds a malformed date, rejected whole (its Ravi row must not win).
    (3, 1, T0 + dt.timedelta(days=5), "15/01/2024", "Ravi", "01:00", None, None, None),
    (3, 2, T0 + dt.timedelta(days=5), "31/06/2024", "Ravi", "01:00", None, None, None),
    # uploads 4 and 5 arrive at the same time: the larger upload_id owns the month.
    (5, 1, T0 + dt.timedelta(days=9), "05/02/2024", "Ravi", "08:00", None, None, None),
    (4, 1, T0 + dt.timedelta(days=9), "05/02/2024", "Ravi", "04:00", None, None, None),
    (4, 2, T0 + dt.timedelta(days=9), "06/02/2024", "ravi ", "04:00", None, None, None),
]


def _punches(spark):
    return spark.createDataFrame(
        [(u, r, t, None, d, n, w, i, o, a) for u, r, t, d, n, w, i, o, a in ROWS], PUNCHES)


def _model_kept():
    """Brute force: rejection, blank drop, copies once, newest upload per employee-month."""
    def parse(d):
        try:
            day, month, year = d.split("/")
            if len(year) != 4 or not (1 <= len(day) <= 2) or not (1 <= len(month) <= 2):
                return None
            return dt.date(int(year), int(month), int(day))
        except (ValueError, AttributeError):
            return None
    blank = lambda d: d is None or d.strip() in ("", "nan", "NaN")
    bad = {u for u, _, _, d, *_ in ROWS if not blank(d) and parse(d) is None}
    once = {}
    for row in ROWS:
        u, r, t, d, n = row[:5]
        if u in bad or blank(d) or n is None:
            continue
        once[(u, r)] = (row, parse(d))
    owner = {}
    for (u, r), (row, day) in once.items():
        key = (row[4], day.replace(day=1))
        owner[key] = max(owner.get(key, (row[2], u)), (row[2], u))
    return sorted((u, r) for (u, r), (row, day) in once.items()
                  if owner[(row[4], day.replace(day=1))][1] == u)


def test_kept_rows_match_model(spark):
    kept = A.kept_rows(_punches(spark)).select("upload_id", "row_no").collect()
    assert sorted(tuple(r) for r in kept) == _model_kept()


def test_export_facts_values(spark):
    facts = {(r.upload_id, r.row_no): r for r in A.export_facts(A.kept_rows(_punches(spark))).collect()}
    assert (1, 1) not in facts                      # superseded by upload 2
    assert facts[(2, 1)].ot_hours == 2 and facts[(2, 1)].att_hours == 9.0
    assert facts[(1, 5)].clock_in == "00:00" and facts[(1, 5)].clock_out == "00:00"
    assert facts[(1, 5)].day_credit == 0.5          # exact basis: 20 minutes is a half day
    assert facts[(1, 6)].absent is True and facts[(1, 6)].work_time == "0:00"
    assert facts[(1, 9)].att_hours == 8.5 and facts[(1, 9)].absent is False
    assert facts[(5, 1)].employee_name == "Ravi" and (4, 1) not in facts
    assert facts[(4, 2)].employee_name == "ravi "    # names compare exactly
    assert (1, 2) not in facts and facts[(2, 1)].day_name == "Monday"


def test_monthly_tallies_brute_force(spark):
    holidays = spark.createDataFrame(
        [(dt.date(2024, 1, 7), "Made-up Holiday", 2024, "January", 1),
         (dt.date(2024, 1, 15), "Made-up Holiday 2", 2024, "January", 2),
         (None, "lost", 2024, "January", 3)], PUBLIC_HOLIDAYS)
    kept = A.kept_rows(_punches(spark))
    report = {(r.employee_name, r.period): r for r in A.monthly_attendance(kept, holidays).collect()}
    pool = report[("Pool", dt.date(2024, 1, 1))]
    # 07:00 full, 00:20 rounds to 0 h (no credit), absent row counted once.
    assert (pool.weekday_full, pool.weekday_half, pool.worked_days, pool.absences) == (1, 0, 1, 1)
    asha = report[("Asha K", dt.date(2024, 1, 1))]
    assert (asha.weekday_full, asha.ot_hours_all, asha.ot_hours_paid) == (1, 2, 2)
    ravi = report[("Ravi", dt.date(2024, 1, 1))]
    assert ravi.absences == 0                        # 'yes' is not absent
    assert (ravi.mf_holidays, ravi.weekend_holidays, ravi.days_in_month, ravi.sundays) == (1, 1, 31, 4)
    assert ravi.working_days == 27


def test_month_calendar_threshold(spark):
    holidays = spark.createDataFrame(
        [(dt.date(2025, 6, 10), "Tue", 2025, "June", 1), (dt.date(2025, 6, 14), "Sat", 2025, "June", 2),
         (dt.date(2025, 6, 10), "dup", 2025, "June", 3)], PUBLIC_HOLIDAYS)
    row = month_calendar(spark, holidays, "2025-06-01", "2025-06-01").collect()[0]
    assert (row.days_in_month, row.sundays, row.working_days) == (30, 5, 25)
    assert (row.mf_holidays, row.weekend_holidays, row.bonus_threshold) == (1, 1, 22)


def test_shared_name_spreads_over_uploads(spark):
    plan = A.kept_rows(_punches(spark))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan


def test_month_limited_rows_keep_whole_upload_rejection(spark):
    punches = _punches(spark)
    jan = A.kept_rows(punches, ["2024-01-01"]).select("upload_id", "row_no").collect()
    want = [k for k in _model_kept() if k[0] != 5 and k != (4, 2)]
    assert sorted(tuple(r) for r in jan) == want
    assert all(r.upload_id != 3 for r in jan)
