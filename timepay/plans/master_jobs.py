"""Jobs over the master, deduction, loan, holiday and manual-entry tables.

Each takes (spark, root) and returns a DataFrame; ``root`` holds the input
tables.  Maintenance jobs return the whole new table; ``timepay.sources.sinks``
writes it to a new location, never over its own input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepay.operators import calendar as K
from timepay.operators import costs as CO
from timepay.operators import deductions as D
from timepay.operators import staff as S
from timepay.operators.payroll import manual_payroll as compute_manual_payroll
from timepay.operators.payslips import render_manual_payslips
from timepay.operators.validation import find_invalid
from timepay.sources.tables import Tables

# ---- employee master -------------------------------------------------------


def staff_current(spark: SparkSession, root: str) -> DataFrame:
    """The master row that counts for each name: the first in stored order."""
    return S.staff_current(Tables(spark, root).staff)


def staff_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Names with several master rows: the row kept and the rows ignored."""
    return S.staff_duplicates(Tables(spark, root).staff)


def pay_rates(spark: SparkSession, root: str) -> DataFrame:
    """Derived hourly and overtime rates and statutory contributions per employee."""
    cur = S.staff_current(Tables(spark, root).staff)
    return S.with_pay_rates(cur).select("employee_name", "salary_for_epf", "normal_hourly",
                                        "ot_hourly", "epf_8", "epf_12", "etf_3")


def staff_selection(spark: SparkSession, root: str, groups: Sequence[str] | None = None,
                    names: Sequence[str] | None = None) -> DataFrame:
    """Current master rows selected by department and by name (None = everyone)."""
    cur = S.staff_current(Tables(spark, root).staff)
    return S.select_staff(cur, groups, names).select("employee_name", "seq", "department",
                                                     "employee_type")


def staff_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The new master after applying the batch of master edits."""
    t = Tables(spark, root)
    new, _rejected = S.upsert_staff(t.staff, t.staff_changes, t.staff_types)
    return new.drop("seq")


def staff_upsert_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Master edits the upsert rejects, with the reason."""
    t = Tables(spark, root)
    _new, rejected = S.upsert_staff(t.staff, t.staff_changes, t.staff_types)
    return rejected


def input_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every broken entry rule in the master, change, loan and manual tables."""
    t = Tables(spark, root)
    return find_invalid(t.staff, t.staff_changes, t.staff_types, t.loan_requests, t.manual_slips)


# ---- deductions and loans --------------------------------------------------


def deduction_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Deduction rows whose name has no master row."""
    t = Tables(spark, root)
    return D.deduction_orphans(t.pay_deductions, t.staff)


def repeated_deduction_keys(spark: SparkSession, root: str) -> DataFrame:
    """Deduction keys stored more than once: the charged row against all rows."""
    return D.repeated_keys(Tables(spark, root).pay_deductions)


def deduction_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The deductions table after merging the batch of deduction edits."""
    t = Tables(spark, root)
    return D.upsert_deductions(t.pay_deductions, t.deduction_changes).drop("seq")


def advance_entry(spark: SparkSession, root: str) -> DataFrame:
    """The deductions table after setting advances from the batch, loans kept."""
    t = Tables(spark, root)
    return D.set_advances(t.pay_deductions, t.deduction_changes).drop("seq")


def deduction_report(spark: SparkSession, root: str, year: int = 2024, month: str | None = None,
                     employee: str | None = None) -> DataFrame:
    """Filtered advances and loans ordered by name and calendar month."""
    return D.deduction_report(Tables(spark, root).pay_deductions, year, month, employee)


def deduction_totals(spark: SparkSession, root: str, year: int = 2024, month: str | None = None,
                     employee: str | None = None) -> DataFrame:
    """Total advances and loans of the filtered deductions."""
    return D.deduction_totals(Tables(spark, root).pay_deductions, year, month, employee)


def first_loan_instalment(spark: SparkSession, root: str) -> DataFrame:
    """Each person's first positive loan instalment in stored order."""
    return D.first_loan_instalment(Tables(spark, root).pay_deductions)


def loan_balance_remaining(spark: SparkSession, root: str, month: str = "2025-01-01") -> DataFrame:
    """Loan instalments still due per person from ``month`` on."""
    return D.loan_balance(Tables(spark, root).pay_deductions, month)


def loan_expansion(spark: SparkSession, root: str) -> DataFrame:
    """One instalment row per valid loan request and covered month."""
    return D.expand_loans(Tables(spark, root).loan_requests)


def loan_schedule_apply(spark: SparkSession, root: str) -> DataFrame:
    """The deductions table with all loan requests' instalments written in."""
    t = Tables(spark, root)
    return D.apply_loans(t.pay_deductions, t.loan_requests).drop("seq")


def loan_overlap_report(spark: SparkSession, root: str) -> DataFrame:
    """Months where several loan requests of one person overlap."""
    return D.loan_overlaps(Tables(spark, root).loan_requests)


# ---- holidays ----------------------------------------------------------------


def holiday_add(spark: SparkSession, root: str) -> DataFrame:
    """The holiday table with new dates from the edit batch; stored dates win clashes."""
    t = Tables(spark, root)
    return K.add_holidays(t.public_holidays, t.holiday_edits).select(
        "holiday_date", "holiday_name", "year", "month", "position")


def holiday_replace(spark: SparkSession, root: str) -> DataFrame:
    """The holiday table cleaned: one row per date, year and month from the date."""
    return K.replace_holidays(Tables(spark, root).public_holidays)


def holiday_delete(spark: SparkSession, root: str) -> DataFrame:
    """The holiday table without the dates named by delete edits."""
    t = Tables(spark, root)
    return K.delete_holidays(t.public_holidays, t.holiday_edits)


def holiday_report(spark: SparkSession, root: str) -> DataFrame:
    """Holidays with weekday names in date order."""
    return K.holiday_report(Tables(spark, root).public_holidays)


def month_calendar(spark: SparkSession, root: str, first: str = "2024-01-01",
                   last: str = "2025-12-01") -> DataFrame:
    """Per month: days, Sundays, working days, holiday counts and bonus threshold."""
    return K.month_calendar(spark, Tables(spark, root).public_holidays, first, last)


# ---- contract cost -------------------------------------------------------------


def contract_cost(spark: SparkSession, root: str, month: str = "2024-06-01") -> DataFrame:
    """Per-employee contractual cost of a month, ignoring attendance."""
    t = Tables(spark, root)
    return CO.contract_cost(t.staff, t.pay_deductions, month)


def contract_cost_by_group(spark: SparkSession, root: str, month: str = "2024-06-01",
                           types: Sequence[str] | None = None) -> DataFrame:
    """Contractual cost of a month per department; every named department shown."""
    t = Tables(spark, root)
    return CO.cost_by_department(t.staff, t.pay_deductions, month, types)


def company_total_cost(spark: SparkSession, root: str, month: str = "2024-06-01") -> DataFrame:
    """Company-wide contractual cost of a month: the department groups added up."""
    return CO.company_total(contract_cost_by_group(spark, root, month))


def cost_summary_by_type(spark: SparkSession, root: str, month: str = "2024-06-01") -> DataFrame:
    """Contractual cost of a month by employee type, with the company total."""
    t = Tables(spark, root)
    return CO.cost_by_type(t.staff, t.pay_deductions, month)


def contract_cost_trend(spark: SparkSession, root: str, first: str = "2024-01-01",
                        last: str = "2025-12-01") -> DataFrame:
    """Contractual cost by department for every month of the range."""
    t = Tables(spark, root)
    return CO.cost_trend(t.staff, t.pay_deductions, first, last)


# ---- manual pay lines -------------------------------------------------------------


def manual_payroll(spark: SparkSession, root: str) -> DataFrame:
    """Pay for hand-entered people paid without attendance."""
    return compute_manual_payroll(Tables(spark, root).manual_slips)


def manual_payslips(spark: SparkSession, root: str, layout: str = "both",
                    company: str = "Company") -> DataFrame:
    """Payslips for the hand-entered pay lines."""
    t = Tables(spark, root)
    zero = F.lit(0).cast("decimal(18,2)")
    entries = t.manual_slips.select("entry_id", F.coalesce("basic_salary", zero).alias("basic_salary"),
                                    F.coalesce("bra", zero).alias("bra"))
    pay = compute_manual_payroll(t.manual_slips).join(entries, "entry_id", "left")
    return render_manual_payslips(pay, layout, company)
