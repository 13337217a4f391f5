"""Payslip documents rendered as an HTML string column, and print batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepay.functions import columns as C
from timepay.operators.joins import position_in_group

LAYOUTS = ("first", "second", "both")


def _money(c: str) -> Column:
    return F.coalesce(C.money(c), F.lit(""))


def _count(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def _line(label: str, value: Column) -> Column:
    return F.concat(F.lit(f"<tr><td>{label}</td><td>"), value, F.lit("</td></tr>"))


def _table(title: str, lines: list[Column]) -> Column:
    return F.concat(F.lit(f'<table class="slip-{title}">'), *lines, F.lit("</table>"))


def earnings_section(fixed: Column) -> Column:
    """Rates, day counts and earnings; counts and OT hours show 0 for fixed salary."""
    def count(c: str) -> Column:
        return _count(F.when(fixed, F.lit(0)).otherwise(F.col(c)))
    return _table("first", [
        _line("Daily rate", _money("normal_rate")),
        _line("Weekday full days", count("weekday_full")),
        _line("Weekday half days", count("weekday_half")),
        _line("Sunday full days", count("sunday_full")),
        _line("Sunday half days", count("sunday_half")),
        _line("OT hours", count("ot_hours_paid")),
        _line("Base pay", _money("base_pay")),
        _line("OT pay", _money("ot_pay")),
        _line("Sunday pay", _money("sunday_pay")),
        _line("Attendance bonus", _money("bonus")),
        _line("Other allowances", _money("other_allowances")),
        _line("Meal allowance", _money("meal_allowance")),
        _line("Gross salary", _money("gross")),
        _line("Advance", _money("advance")),
        _line("Loan", _money("loan")),
        _line("EPF 8%", _money("epf_8")),
        _line("Net salary", _money("net")),
    ])


def statutory_section(company: str, heading: Column) -> Column:
    """Company, period or designation, EPF number, salary build-up and contributions."""
    deductions = (F.coalesce("advance", F.lit(0)) + F.coalesce("loan", F.lit(0))
                  + F.coalesce("epf_8", F.lit(0))).cast("decimal(18,4)")
    return _table("second", [
        F.concat(F.lit("<tr><th colspan=\"2\">"), C.html_escape(F.lit(company)), F.lit("</th></tr>")),
        _line("For", heading),
        _line("EPF No", C.html_escape(F.coalesce(F.col("epf_no"), F.lit("N/A")))),
        _line("Basic salary", _money("basic_salary")),
        _line("BRA", _money("bra")),
        _line("Salary for EPF", _money("salary_for_epf")),
        _line("Gross salary", _money("gross")),
        _line("Advance", _money("advance")),
        _line("Loan", _money("loan")),
        _line("EPF 8%", _money("epf_8")),
        _line("Total deductions", F.coalesce(C.money(deductions), F.lit(""))),
        _line("Net salary", _money("net")),
        _line("EPF 12% (employer)", _money("epf_12")),
        _line("ETF 3% (employer)", _money("etf_3")),
    ])


def render(df: DataFrame, layout: str, company: str, heading: Column, fixed: Column) -> Column:
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, got {layout!r}")
    name = F.concat(F.lit('<div class="payslip"><h3>'), C.html_escape(F.col("employee_name")),
                    F.lit("</h3>"))
    parts = [name]
    if layout in ("first", "both"):
        parts.append(earnings_section(fixed))
    if layout in ("second", "both"):
        parts.append(statutory_section(company, heading))
    parts.append(F.lit("</div>"))
    return F.concat(*parts)


def render_payslips(payroll: DataFrame, layout: str = "both", company: str = "Company") -> DataFrame:
    """One HTML slip per payroll row; needs the payroll columns plus ``fixed_salary``."""
    heading = F.concat(C.month_name("period"), F.lit(" "), F.date_format("period", "yyyy"))
    slip = render(payroll, layout, company, heading, F.coalesce(F.col("fixed_salary"), F.lit(False)))
    return payroll.select("employee_name", "period", F.lit(layout).alias("layout"),
                          slip.alias("slip_html"))


def render_manual_payslips(manual: DataFrame, layout: str = "both",
                           company: str = "Company") -> DataFrame:
    """Slips for hand-entered pay lines: designation instead of period, no day counts."""
    heading = C.html_escape(F.coalesce(F.col("designation"), F.lit("")))
    zeroed = manual
    for c in ("weekday_full", "weekday_half", "sunday_full", "sunday_half", "ot_hours_paid"):
        zeroed = zeroed.withColumn(c, F.lit(0))
    for c in ("ot_pay", "sunday_pay"):
        zeroed = zeroed.withColumn(c, F.lit(0).cast("decimal(18,2)"))
    if "basic_salary" not in zeroed.columns:
        zeroed = zeroed.withColumn("basic_salary", F.lit(None).cast("decimal(18,2)"))
    if "bra" not in zeroed.columns:
        zeroed = zeroed.withColumn("bra", F.lit(None).cast("decimal(18,2)"))
    slip = render(zeroed, layout, company, heading, F.lit(True))
    return zeroed.select("entry_id", "employee_name", F.lit(layout).alias("layout"),
                         slip.alias("slip_html"))


def payslip_batches(payroll_with_seq: DataFrame, per_batch: int = 3) -> DataFrame:
    """Each period's slips in master order, grouped ``per_batch`` at a time.

    Positions come from ``position_in_group``, so a period with many
    employees is numbered across many tasks; each batch then gathers at most
    ``per_batch`` names.
    """
    numbered = position_in_group(payroll_with_seq, ["period"], ["seq"], "_n")
    batches = (numbered.withColumn("batch", ((F.col("_n") - 1) / per_batch).cast("int"))
               .groupBy("period", "batch")
               .agg(F.array_sort(F.collect_list(F.struct("_n", "employee_name"))).alias("_slips")))
    return batches.select("period", "batch",
                          F.transform("_slips", lambda s: s["employee_name"]).alias("employee_names"))
