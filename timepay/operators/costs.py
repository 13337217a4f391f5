"""Contractual cost reports: what each employee costs by contract, ignoring attendance."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepay.functions import columns as C
from timepay.operators.joins import global_position
from timepay.policy import DEFAULT_POLICY, PayPolicy

D2, D4 = "decimal(18,2)", "decimal(18,4)"
MEASURES = ["contract_gross", "advance", "loan", "epf_8", "etf_3"]


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast(D2))


def _rate(base: Column, rate: Decimal) -> Column:
    return (base * F.lit(rate)).cast(D4)


def staff_contract_values(staff: DataFrame, policy: PayPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per master row: contract gross and the unrounded contributions, nulls as 0."""
    sal = _z("basic_salary") + _z("bra")
    gross = (sal + _z("other_allowances") + _z("meal_allowance") + _z("attendance_bonus")).cast(D2)
    return staff.select(
        "seq", "employee_name", "employee_type", "department",
        gross.alias("contract_gross"),
        _rate(sal, policy.epf_employee_rate).alias("epf_8"),
        _rate(sal, policy.epf_employer_rate).alias("epf_12"),
        _rate(sal, policy.etf_rate).alias("etf_3"))


def month_deductions(deductions: DataFrame, period: str) -> DataFrame:
    """Deduction rows stored under the year and English month name of ``period``."""
    p = F.to_date(F.lit(period))
    return (deductions.where((F.col("year") == F.year(p)) & (F.col("month") == C.month_name(p)))
            .select("employee_name", F.col("seq").alias("deduction_seq"),
                    _z("advance").alias("advance"), _z("loan").alias("loan")))


def contract_cost(staff: DataFrame, deductions: DataFrame, period: str,
                  policy: PayPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every master row joined to each of its deduction rows for the month
    (one row with no deduction when none match), ranked for the report."""
    rows = (staff_contract_values(staff, policy)
            .join(month_deductions(deductions, period), "employee_name", "left")
            .withColumn("advance", _z("advance"))
            .withColumn("loan", _z("loan")))
    order = [F.col("department").isNull(), F.col("department"), F.col("employee_name"), F.col("seq"),
             F.col("deduction_seq")]
    ranked = global_position(rows, order, "report_rank")
    return ranked.select("seq", "deduction_seq", "employee_name", "employee_type", "department",
                         "contract_gross", "advance", "loan", "epf_8", "epf_12", "etf_3",
                         "report_rank")


def with_groups(staff: DataFrame) -> DataFrame:
    """The master with the group of each row in ``department``: the employee type if no row has a department."""
    has_departments = staff.agg(F.coalesce(F.max(F.col("department").isNotNull()), F.lit(False))).scalar()
    return staff.withColumn("department", F.when(has_departments, F.col("department")).otherwise(F.col("employee_type")))


def _group_sums(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *[F.sum(c).cast(D2 if c in ("contract_gross", "advance", "loan") else D4).alias(c)
          for c in MEASURES])


def _zero_fill(df: DataFrame) -> DataFrame:
    for c in MEASURES:
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast(
            D2 if c in ("contract_gross", "advance", "loan") else D4))
    return df


def cost_by_department(staff: DataFrame, deductions: DataFrame, period: str,
                       types: Sequence[str] | None = None,
                       policy: PayPolicy = DEFAULT_POLICY) -> DataFrame:
    """Contract cost of a month summed by department; every named department of
    the master appears, with zeros when no selected row falls in it.

    ``types`` selects employee types (None = all, [] = none).  Rows with a
    null department belong to no group.  A master without any department is
    grouped by employee type instead.
    """
    staff = with_groups(staff)
    rows = (staff_contract_values(staff, policy)
            .join(month_deductions(deductions, period), "employee_name", "left")
            .withColumn("advance", _z("advance")).withColumn("loan", _z("loan")))
    if types is not None:
        rows = rows.where(F.col("employee_type").isin(list(types)) if types else F.lit(False))
    sums = _group_sums(rows.where(F.col("department").isNotNull()), ["department"])
    departments = staff.where(F.col("department").isNotNull()).select("department").distinct()
    return _zero_fill(departments.join(sums, "department", "left")).select("department", *MEASURES)


def company_total(by_department: DataFrame) -> DataFrame:
    """One row: the department sums added up (null-department staff are not in it)."""
    return _zero_fill(by_department.agg(*[F.sum(c).alias(c) for c in MEASURES]))


def cost_by_type(staff: DataFrame, deductions: DataFrame, period: str) -> DataFrame:
    """Contract cost of a month by employee type and for the company, in one aggregation.

    People without a type are in no group and not in the company's cost.  A row of zeros stands for the company
    itself, so its total is there even if nobody has a type.
    """
    rows = (staff_contract_values(staff).where("employee_type is not null")
            .join(month_deductions(deductions, period), "employee_name", "left")
            .select("employee_type", "contract_gross", _z("advance").alias("advance"), _z("loan").alias("loan"), "epf_8", "etf_3"))
    company = _zero_fill(staff.sparkSession.createDataFrame([(None,)], "employee_type string").select(
        "employee_type", *[F.lit(None).cast(D2).alias(c) for c in MEASURES]))
    sums = rows.unionByName(company).rollup("employee_type").agg(
        F.grouping("employee_type").alias("all"), *[F.sum(c).cast(D2 if c in MEASURES[:3] else D4).alias(c) for c in MEASURES])
    return (sums.where("all = 1 or employee_type is not null")
            .select(F.when(F.col("all") == 1, "company").otherwise("group").alias("level"), "employee_type", *MEASURES))


def cost_trend(staff: DataFrame, deductions: DataFrame, first: str, last: str,
               policy: PayPolicy = DEFAULT_POLICY) -> DataFrame:
    """Department cost for every month from ``first`` to ``last``.

    A master row counts once per matching deduction row of the month (at
    least once), so each department-month is its period-independent base plus,
    for names with k > 1 deduction rows that month, k - 1 extra copies and the
    deduction amounts.  No master row is paired with months it has no
    deductions in, so the work is proportional to the two tables.
    """
    values = staff_contract_values(with_groups(staff), policy).where(F.col("department").isNotNull())
    months = F.sequence(F.trunc(F.to_date(F.lit(first)), "month"),
                        F.trunc(F.to_date(F.lit(last)), "month"), F.expr("interval 1 month"))
    base = (values.groupBy("department")
            .agg(F.sum("contract_gross").alias("contract_gross"), F.sum("epf_8").alias("epf_8"),
                 F.sum("etf_3").alias("etf_3"))
            .select("department", F.explode(months).alias("period"), "contract_gross",
                    F.lit(0).cast(D2).alias("advance"), F.lit(0).cast(D2).alias("loan"),
                    "epf_8", "etf_3"))
    ded = (deductions.withColumn("period", C.period_of("year", "month"))
           .where(F.col("period").between(F.to_date(F.lit(first)), F.to_date(F.lit(last))))
           .groupBy("employee_name", "period")
           .agg(F.count(F.lit(1)).alias("_k"), F.sum(_z("advance")).alias("advance"),
                F.sum(_z("loan")).alias("loan")))
    extra_n = (F.col("_k") - 1).cast("decimal(18,0)")
    extra = (values.join(ded, "employee_name", "inner")
             .select("department", "period",
                     (F.col("contract_gross") * extra_n).alias("contract_gross"),
                     "advance", "loan",
                     (F.col("epf_8") * extra_n).alias("epf_8"),
                     (F.col("etf_3") * extra_n).alias("etf_3")))
    return _group_sums(base.unionByName(extra), ["period", "department"]).select(
        "period", "department", *MEASURES)
