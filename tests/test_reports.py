"""Reports without a plain SQL statement, checked against exact or brute-force versions."""

import html
import os
from bisect import bisect_left, bisect_right
from decimal import Decimal

from pyspark.sql import functions as F

from timepay.operators import attendance as A
from timepay.plans import attendance_jobs, master_jobs, payroll_jobs
from timepay.sources.tables import Tables


def test_approx_headcount_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    approx = {r.period: r.active_names for r in attendance_jobs.approx_active_headcount(spark, root).collect()}
    facts = A.export_facts(A.kept_rows(Tables(spark, root).punches)).where("att_hours > 0")
    exact = {r.period: r.n for r in facts.groupBy(F.make_date("year", "month", F.lit(1)).alias("period"))
             .agg(F.count_distinct("employee_name").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for p, n in exact.items():
        assert abs(approx[p] - n) <= 0.05 * n


def test_approx_quantiles_rank_within_one_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    q = {r.period: r for r in attendance_jobs.approx_work_hours_quantiles(spark, root).collect()}
    facts = A.export_facts(A.kept_rows(Tables(spark, root).punches)).where("att_hours > 0")
    values = {}
    for r in facts.select(F.make_date("year", "month", F.lit(1)).alias("p"), "att_hours").collect():
        values.setdefault(r.p, []).append(r.att_hours)
    assert q.keys() == values.keys()
    for p, vals in values.items():
        vals.sort()
        n = len(vals)
        for got, frac in ((q[p].p50_hours, 0.5), (q[p].p90_hours, 0.9)):
            lo, hi = bisect_left(vals, got), bisect_right(vals, got)
            target = frac * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1 and got in vals


def test_payroll_adjustments_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    cutoff = "2025-01-01 00:00:00"
    before = {(r.employee_name, r.period): r for r in payroll_jobs.payroll(spark, root, cutoff=cutoff).collect()}
    after = {(r.employee_name, r.period): r for r in payroll_jobs.payroll(spark, root).collect()}
    want = set()
    for key in before.keys() | after.keys():
        b, a = before.get(key), after.get(key)
        gb, nb = (b.gross, b.net) if b else (None, None)
        ga, na = (a.gross, a.net) if a else (None, None)
        if gb != ga or nb != na:
            want.add((key[0], key[1], gb, ga, nb, na, (na - nb) if na is not None and nb is not None else None))
    got = {tuple(r) for r in payroll_jobs.payroll_adjustments(spark, root, cutoff).collect()}
    assert got == want and len(want) > 0


def test_payslips_contain_the_required_items(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    pay = {(r.employee_name, r.period): r for r in payroll_jobs.payroll_run(spark, root).collect()}
    slips = payroll_jobs.payslips_render(spark, root, "both", "Acme & Sons").collect()
    assert len(slips) == len(pay)
    for s in slips[:200]:
        p = pay[(s.employee_name, s.period)]
        assert html.escape(s.employee_name) in s.slip_html
        assert "Acme &amp; Sons" in s.slip_html
        assert s.period.strftime("%B %Y") in s.slip_html
        assert ("N/A" in s.slip_html) == (p.epf_no is None) or p.epf_no is not None
        if p.net is not None:
            assert f"{p.net.quantize(Decimal('0.01')):,}" in s.slip_html
    first = payroll_jobs.payslips_render(spark, root, "first").first()
    assert "EPF 12%" not in first.slip_html and "Net salary" in first.slip_html


def test_manual_payslips_show_designation(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    entries = {r.entry_id: r for r in Tables(spark, root).manual_slips.collect()}
    for s in master_jobs.manual_payslips(spark, root).collect():
        designation = entries[s.entry_id].designation or ""
        assert html.escape(designation) in s.slip_html
        assert html.escape(s.employee_name) in s.slip_html
