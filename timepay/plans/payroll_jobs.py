"""Payroll jobs: monthly pay and the reports built on it.

Each takes (spark, root) and returns a DataFrame; ``root`` holds the input
tables.  ``payroll`` is the shared plan: raw punches -> kept rows -> monthly
attendance -> pay, all in one lazy plan that Spark optimises end to end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepay.operators import attendance as A
from timepay.operators.payroll import PAYROLL_COLUMNS, run_payroll
from timepay.operators.staff import staff_current
from timepay.session import stored
from timepay.sources.tables import Tables

D4 = "decimal(18,4)"
D2 = "decimal(18,2)"


def payroll(spark: SparkSession, root: str, cutoff: str | None = None,
            keep_extra: bool = False, periods: list[str] | None = None) -> DataFrame:
    """Pay for every payable employee-month; ``cutoff`` limits punches to uploads
    that had arrived by then, ``periods`` ('yyyy-mm-01') to those months."""
    t = Tables(spark, root)
    punches = t.punches
    if cutoff is not None:
        punches = punches.where(F.col("uploaded_at") <= F.lit(cutoff).cast("timestamp_ntz"))
    monthly = A.monthly_attendance(A.kept_rows(punches, periods, A.WORKED), t.public_holidays)
    return run_payroll(monthly, t.staff, t.staff_types, t.pay_deductions, keep_extra=keep_extra)


def payroll_run(spark: SparkSession, root: str) -> DataFrame:
    """Monthly pay for every employee-month with attendance and a master row."""
    return payroll(spark, root)


def period_payroll(spark: SparkSession, root: str, month: str = "2024-01-01") -> DataFrame:
    """Every payable employee's net pay for one month."""
    first_day = month[:7] + "-01"
    return (payroll(spark, root, periods=[first_day])
            .select("employee_name", "employee_type", "period", "gross", "advance", "loan",
                    "epf_8", "net"))


def employee_month_pay(spark: SparkSession, root: str, employee: str | None = None,
                       month: str = "2024-06-01") -> DataFrame:
    """The payroll row of one employee and month (default: the first master name)."""
    t = Tables(spark, root)
    rows = payroll(spark, root, periods=[month[:7] + "-01"])
    if employee is None:
        first = t.staff.agg(F.min_by("employee_name", "seq").alias("employee_name"))
        return rows.join(F.broadcast(first), "employee_name", "left_semi").select(*PAYROLL_COLUMNS)
    return rows.where(F.col("employee_name") == employee)


def payroll_adjustments(spark: SparkSession, root: str,
                        cutoff: str = "2025-01-01 00:00:00") -> DataFrame:
    """Pay changes caused by uploads that arrived after a payroll cutoff."""
    key = ["employee_name", "period"]
    before = payroll(spark, root, cutoff=cutoff).select(
        *key, F.col("gross").alias("gross_before"), F.col("net").alias("net_before"),
        F.lit(True).alias("_b"))
    after = payroll(spark, root).select(
        *key, F.col("gross").alias("gross_after"), F.col("net").alias("net_after"),
        F.lit(True).alias("_a"))
    both = before.join(after, key, "full_outer")
    changed = (~F.col("gross_before").eqNullSafe(F.col("gross_after"))
               | ~F.col("net_before").eqNullSafe(F.col("net_after")))
    return (both.where(changed)
            .select(*key, "gross_before", "gross_after", "net_before", "net_after",
                    (F.col("net_after") - F.col("net_before")).cast(D4).alias("net_change")))


def payroll_month_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each person's pay in a month beside the month before: who joined, left or is paid differently.

    Each payroll row counts for its own month and, as the row before, for the next one.  So one aggregation pairs
    the months, and a gap leaves a side empty.
    """
    pay = payroll(spark, root).select("employee_name", "period", "gross", "net")
    pay = stored(pay, "payroll")
    sides = F.array(F.struct("period", F.lit(True).alias("own")), F.struct(F.add_months("period", 1).alias("period"), F.lit(False).alias("own")))
    rows = pay.select("employee_name", "gross", "net", F.explode(sides).alias("at")).select("employee_name", "gross", "net", "at.*")
    months = pay.agg(F.struct(F.min("period").alias("first"), F.max("period").alias("last"))).scalar()
    own = F.col("own")
    both = (rows.where((F.col("period") > months["first"]) & (F.col("period") <= months["last"]))
            .groupBy("employee_name", "period")
            .agg(F.when(F.every(own), "joined").when(F.every(~own), "left").otherwise("both").alias("status"),
                 F.max(F.when(~own, F.col("gross"))).alias("gross_before"), F.max(F.when(own, F.col("gross"))).alias("gross_after"),
                 F.max(F.when(~own, F.col("net"))).alias("net_before"), F.max(F.when(own, F.col("net"))).alias("net_after")))
    return both.withColumn("net_change", (F.col("net_after") - F.col("net_before")).cast(D4))


def _sum0(c: str, t: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c)


def employee_year_summary(spark: SparkSession, root: str) -> DataFrame:
    """Year-end pay and contribution totals per employee."""
    p = payroll(spark, root)
    return (p.groupBy("employee_name", F.year("period").alias("year"))
            .agg(F.count(F.lit(1)).alias("months"),
                 _sum0("gross", D4), _sum0("net", D4), _sum0("advance", D2), _sum0("loan", D2),
                 _sum0("epf_8", D2), _sum0("epf_12", D2), _sum0("etf_3", D2),
                 F.count_if(F.col("gross").isNull() | F.col("net").isNull()).alias("null_months")))


def _with_department(spark: SparkSession, root: str, df: DataFrame) -> DataFrame:
    t = Tables(spark, root)
    dept = staff_current(t.staff).select("employee_name", "department")
    return df.join(dept, "employee_name", "left")


def payroll_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Payroll gross against contractual gross for every payroll row."""
    t = Tables(spark, root)
    cur = staff_current(t.staff)
    zero = F.lit(0).cast(D2)
    contract = (F.coalesce("basic_salary", zero) + F.coalesce("bra", zero)
                + F.coalesce("other_allowances", zero) + F.coalesce("meal_allowance", zero)
                + F.coalesce("attendance_bonus", zero)).cast(D2)
    rates = cur.select("employee_name", contract.alias("contract_gross"))
    return (payroll(spark, root).select("employee_name", "period", "gross")
            .join(rates, "employee_name", "inner")
            .select("employee_name", "period", "gross", "contract_gross",
                    (F.col("gross") - F.col("contract_gross")).cast(D4).alias("difference")))


def payroll_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Monthly payroll register totals per department (null department is its own group)."""
    p = _with_department(spark, root, payroll(spark, root))
    return (p.groupBy("period", "department")
            .agg(F.count(F.lit(1)).alias("employees"),
                 _sum0("gross", D4), _sum0("net", D4),
                 _sum0("epf_8", D2), _sum0("epf_12", D2), _sum0("etf_3", D2)))


def overtime_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Paid overtime hours and cost per department and month."""
    p = _with_department(spark, root, payroll(spark, root))
    return (p.groupBy("period", "department")
            .agg(F.coalesce(F.sum("ot_hours_paid"), F.lit(0)).cast("bigint").alias("ot_hours"),
                 F.coalesce(F.sum("ot_pay"), F.lit(0)).cast(D4).alias("ot_pay"),
                 F.count_if(F.col("ot_hours_paid") > 0).alias("employees_with_ot")))


def absence_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Absences and attendance rows per department and month, with the absence share."""
    t = Tables(spark, root)
    days = A.payroll_day_inputs(A.kept_rows(t.punches, columns=A.WORKED), t.public_holidays)
    monthly = A.monthly_tallies(days)
    cur = staff_current(t.staff).select("employee_name", "department")
    rows = monthly.join(cur, "employee_name", "inner")
    return (rows.groupBy("period", "department")
            .agg(F.sum("absences").cast("bigint").alias("absences"),
                 F.sum("attendance_rows").cast("bigint").alias("attendance_rows"))
            .withColumn("absence_share",
                        F.when(F.col("attendance_rows") > 0,
                               F.col("absences").cast("double") / F.col("attendance_rows"))))


def bonus_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Attendance-bonus check for daily-rated staff."""
    p = payroll(spark, root, keep_extra=True).where(~F.col("fixed_salary"))
    eligible = F.col("weekday_full") >= F.col("bonus_threshold")
    return p.select(
        "employee_name", "period", F.col("bonus_threshold").alias("threshold"), "weekday_full",
        eligible.alias("eligible"),
        F.col("attendance_bonus").alias("bonus_offered"),
        F.when(eligible, F.col("attendance_bonus")).otherwise(F.lit(0)).cast(D2).alias("bonus"))


def statutory_remittance(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals of provident and trust fund contributions owed."""
    p = payroll(spark, root)
    has_epf = F.col("epf_no").isNotNull() & (F.trim("epf_no") != "")
    return (p.groupBy("period")
            .agg(F.count(F.lit(1)).alias("employees"),
                 F.count_if(has_epf).alias("with_epf_no"),
                 _sum0("salary_for_epf", D2), _sum0("epf_8", D2), _sum0("epf_12", D2),
                 _sum0("etf_3", D2))
            .withColumn("epf_total", (F.col("epf_8") + F.col("epf_12")).cast(D2))
            .select("period", "employees", "with_epf_no", "salary_for_epf", "epf_8", "epf_12",
                    "epf_total", "etf_3"))


def negative_net_pay(spark: SparkSession, root: str) -> DataFrame:
    """Payroll rows whose deductions exceed earnings."""
    return (payroll(spark, root).where(F.col("net") < 0)
            .select("employee_name", "period", "gross", "advance", "loan", "epf_8", "net"))


def payroll_exceptions(spark: SparkSession, root: str) -> DataFrame:
    """People left out of a month's payroll: master names with no attendance and
    clock names with no master row, for every month with attendance."""
    t = Tables(spark, root)
    report = A.month_owner_index(t.punches).select("employee_name", "period")
    all_months = report.agg(F.collect_set("period")).scalar()
    names = t.staff.select("employee_name").distinct()
    attended = report.groupBy("employee_name").agg(F.collect_set("period").alias("_seen"))
    no_attendance = (names.join(attended, "employee_name", "left")
                     .select("employee_name", F.explode(F.array_except(
                         all_months, F.coalesce("_seen", F.array().cast("array<date>")))).alias("period"))
                     .withColumn("reason", F.lit("no_attendance")))
    no_master = (report.join(names, "employee_name", "left_anti")
                 .withColumn("reason", F.lit("no_master_row")))
    return no_attendance.unionByName(no_master).select("employee_name", "period", "reason")


def payslips_render(spark: SparkSession, root: str, layout: str = "both",
                    company: str = "Company") -> DataFrame:
    """An HTML payslip for every payroll row in the chosen layout."""
    from timepay.operators.payslips import render_payslips

    return render_payslips(payroll(spark, root, keep_extra=True), layout, company)


def payslip_batches(spark: SparkSession, root: str) -> DataFrame:
    """Each period's payslips grouped three at a time in master order."""
    from timepay.operators.payslips import payslip_batches as batches

    t = Tables(spark, root)
    seqs = staff_current(t.staff).select("employee_name", "seq")
    rows = payroll(spark, root).select("employee_name", "period").join(seqs, "employee_name")
    return batches(rows)
