"""Monthly pay for every payable employee and month.

``run_payroll`` joins the monthly attendance report (one row per
employee-month, already aggregated) to the current master row, the type
presets and the charged deductions, then computes pay in one projection.
The joins happen after aggregation, on roughly a thirtieth of the rows the
attendance stage reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepay.functions import columns as C
from timepay.operators.deductions import charged_deductions
from timepay.operators.staff import contribution, overtime_rate, staff_current
from timepay.policy import DEFAULT_POLICY, PayPolicy

PAYROLL_COLUMNS = [
    "employee_name", "employee_type", "epf_no", "period", "weekday_full", "weekday_half",
    "sunday_full", "sunday_half", "ot_hours_paid", "normal_rate", "ot_hourly", "basic_salary",
    "bra", "salary_for_epf", "base_pay", "ot_pay", "sunday_pay", "bonus", "other_allowances",
    "meal_allowance", "gross", "advance", "loan", "epf_8", "net", "epf_12", "etf_3",
]

D4 = "decimal(18,4)"


def _days(full: str, half: str) -> Column:
    return F.col(full).cast("decimal(18,1)") + F.col(half).cast("decimal(18,1)") * F.lit(0.5).cast("decimal(2,1)")


def attach_master(monthly: DataFrame, staff: DataFrame, types: DataFrame) -> DataFrame:
    """Employee-months whose name has a master row, with that name's current row
    and ``fixed_salary`` (true only for a type flagged fixed in the presets)."""
    current = staff_current(staff).drop("seq")
    fixed = F.broadcast(types.select(F.col("type_name").alias("employee_type"),
                                     F.col("fixed_salary").alias("_fixed")))
    return (monthly.join(current, "employee_name", "inner")
            .join(fixed, "employee_type", "left")
            .withColumn("fixed_salary", F.coalesce(F.col("_fixed"), F.lit(False)))
            .drop("_fixed"))


def attach_deductions(df: DataFrame, deductions: DataFrame) -> DataFrame:
    """The charged advance and loan for each employee-month; 0 when no row
    matches, while a null amount on a matching row stays null."""
    charged = (charged_deductions(deductions)
               .select("employee_name", "year", "month",
                       F.col("advance").alias("_advance"), F.col("loan").alias("_loan"),
                       F.lit(True).alias("_matched")))
    zero = F.lit(0).cast("decimal(18,2)")
    return (df.withColumn("year", F.year("period")).withColumn("month", C.month_name("period"))
            .join(charged, ["employee_name", "year", "month"], "left")
            .withColumn("advance", F.when(F.col("_matched").isNull(), zero).otherwise(F.col("_advance")))
            .withColumn("loan", F.when(F.col("_matched").isNull(), zero).otherwise(F.col("_loan")))
            .drop("year", "month", "_advance", "_loan", "_matched"))


def compute_pay(df: DataFrame, policy: PayPolicy = DEFAULT_POLICY) -> DataFrame:
    """Pay columns from tallies, rates, calendar and deductions.

    Daily-rated: base = (full + half/2) x daily rate, Sunday pay likewise at
    the Sunday rate, OT = paid OT hours x OT rate, and the bonus only when
    weekday full days reach the month's threshold.  Fixed salary: base is
    basic + BRA, no OT or Sunday pay, bonus always.  Net has no floor.
    """
    fixed = F.col("fixed_salary")
    zero4 = F.lit(0).cast(D4)
    daily_base = (_days("weekday_full", "weekday_half") * F.col("normal_rate")).cast(D4)
    sunday = (_days("sunday_full", "sunday_half") * F.col("sunday_rate")).cast(D4)
    ot = (F.col("ot_hours_paid").cast("decimal(18,0)") * F.col("ot_hourly")).cast(D4)
    earned_bonus = F.when(F.col("weekday_full") >= F.col("bonus_threshold"),
                          F.col("attendance_bonus")).otherwise(F.lit(0)).cast(D4)
    out = (df
           .withColumn("salary_for_epf", (F.col("basic_salary") + F.col("bra")).cast("decimal(18,2)"))
           .withColumn("ot_hourly", overtime_rate(F.col("normal_rate"), policy))
           .withColumn("base_pay", F.when(fixed, F.col("salary_for_epf").cast(D4)).otherwise(daily_base))
           .withColumn("ot_pay", F.when(fixed, zero4).otherwise(ot))
           .withColumn("sunday_pay", F.when(fixed, zero4).otherwise(sunday))
           .withColumn("bonus", F.when(fixed, F.col("attendance_bonus").cast(D4)).otherwise(earned_bonus))
           .withColumn("gross", (F.col("base_pay") + F.col("ot_pay") + F.col("sunday_pay") + F.col("bonus")
                                 + F.col("other_allowances") + F.col("meal_allowance")).cast(D4))
           .withColumn("epf_8", contribution(F.col("salary_for_epf"), policy.epf_employee_rate))
           .withColumn("epf_12", contribution(F.col("salary_for_epf"), policy.epf_employer_rate))
           .withColumn("etf_3", contribution(F.col("salary_for_epf"), policy.etf_rate))
           .withColumn("net", (F.col("gross") - F.col("advance") - F.col("loan") - F.col("epf_8")).cast(D4)))
    return out


def run_payroll(monthly: DataFrame, staff: DataFrame, types: DataFrame, deductions: DataFrame,
                policy: PayPolicy = DEFAULT_POLICY, keep_extra: bool = False) -> DataFrame:
    """Full pay for every employee-month of the monthly attendance report that has a master row.

    ``monthly`` is the output of ``monthly_attendance`` (it carries the
    calendar columns).  With ``keep_extra`` the threshold, fixed flag and
    offered bonus stay on the output for the checks built on it.
    """
    df = attach_deductions(attach_master(monthly, staff, types), deductions)
    out = compute_pay(df, policy)
    if keep_extra:
        return out
    return out.select(*PAYROLL_COLUMNS)


MANUAL_COLUMNS = [
    "entry_id", "employee_name", "designation", "epf_no", "normal_rate", "ot_hourly",
    "sunday_rate", "salary_for_epf", "base_pay", "bonus", "other_allowances", "meal_allowance",
    "gross", "advance", "loan", "epf_8", "net", "epf_12", "etf_3",
]
MANUAL_MONEY = ("basic_salary", "bra", "normal_rate", "ot_hourly", "sunday_rate",
                "attendance_bonus", "other_allowances", "meal_allowance", "advance", "loan")


def manual_payroll(entries: DataFrame, policy: PayPolicy = DEFAULT_POLICY) -> DataFrame:
    """Pay for hand-entered people paid without attendance.

    Entries need a non-empty name and no negative amount; null amounts
    count as 0.  Base is basic + BRA, the bonus is unconditional, and days,
    OT and Sunday pay are 0.  Repeated names stay separate rows.
    """
    zero = F.lit(0).cast("decimal(18,2)")
    ok = (F.col("employee_name").isNotNull() & (F.trim("employee_name") != "")
          & ~F.greatest(*[F.coalesce(F.col(c) < 0, F.lit(False)) for c in MANUAL_MONEY]))
    filled = entries.where(ok).select(
        "entry_id", "employee_name", "designation", "epf_no",
        *[F.coalesce(F.col(c), zero).alias(c) for c in MANUAL_MONEY])
    d2 = "decimal(18,2)"
    return (filled
            .withColumn("salary_for_epf", (F.col("basic_salary") + F.col("bra")).cast(d2))
            .withColumn("base_pay", F.col("salary_for_epf"))
            .withColumn("bonus", F.col("attendance_bonus").cast(d2))
            .withColumn("gross", (F.col("base_pay") + F.col("bonus") + F.col("other_allowances")
                                  + F.col("meal_allowance")).cast(d2))
            .withColumn("epf_8", contribution(F.col("salary_for_epf"), policy.epf_employee_rate))
            .withColumn("epf_12", contribution(F.col("salary_for_epf"), policy.epf_employer_rate))
            .withColumn("etf_3", contribution(F.col("salary_for_epf"), policy.etf_rate))
            .withColumn("net", (F.col("gross") - F.col("advance") - F.col("loan") - F.col("epf_8")).cast(d2))
            .select(*MANUAL_COLUMNS))
