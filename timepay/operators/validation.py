"""Entry rules of the maintenance forms, checked over whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepay.operators.payroll import MANUAL_MONEY
from timepay.sources.tables import STAFF_MONEY


def _any_negative(cols) -> Column:
    return F.greatest(*[F.coalesce(F.col(c) < 0, F.lit(False)) for c in cols])


def _broken(df: DataFrame, table: str, id_col: str, rules: list[tuple[str, Column]]) -> DataFrame:
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                       lambda r: r.isNotNull())
    return (df.select(F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"),
                      F.explode(reasons).alias("reason"))
            .distinct())


def find_invalid(staff: DataFrame, changes: DataFrame, types: DataFrame,
                 loans: DataFrame, manual: DataFrame) -> DataFrame:
    """One row per (table, row id, broken rule) over the four edited tables."""
    known = F.broadcast(types.select(F.col("type_name").alias("_known")).distinct())
    staff_k = staff.join(known, staff.employee_type == known._known, "left")
    changes_k = changes.join(known, changes.employee_type == known._known, "left")
    staff_bad = _broken(staff_k, "staff", "seq", [
        ("unknown_type", F.col("_known").isNull()),
        ("negative_amount", _any_negative(STAFF_MONEY))])
    change_bad = _broken(changes_k, "staff_changes", "change_id", [
        ("unknown_type", F.col("employee_type").isNotNull() & F.col("_known").isNull()),
        ("negative_amount", _any_negative(STAFF_MONEY))])
    loan_bad = _broken(loans, "loan_requests", "request_id", [
        ("end_before_start", F.col("end_date") < F.col("start_date")),
        ("missing_amount", F.col("instalment").isNull()),
        ("negative_amount", F.coalesce(F.col("instalment") < 0, F.lit(False)))])
    manual_bad = _broken(manual, "manual_slips", "entry_id", [
        ("empty_name", F.col("employee_name").isNull() | (F.trim("employee_name") == "")),
        ("negative_amount", _any_negative(MANUAL_MONEY))])
    return staff_bad.unionByName(change_bad).unionByName(loan_bad).unionByName(manual_bad)
