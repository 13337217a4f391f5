"""Employee master: current rows, derived rates, selection and batch edits."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepay.functions import columns as C
from timepay.policy import DEFAULT_POLICY, PayPolicy
from timepay.sources.tables import STAFF_MONEY

STAFF_COLUMNS = ["employee_name", "seq", "employee_type", "epf_no", *STAFF_MONEY, "department"]


def staff_current(staff: DataFrame) -> DataFrame:
    """The row that counts for each name: the lowest seq, all columns as stored.

    A grouped ``min_by`` rather than a window, so Spark pre-aggregates on the
    map side and a name with many rows never needs sorting in one task.
    """
    rest = [c for c in STAFF_COLUMNS if c != "employee_name"]
    first = F.min_by(F.struct(*rest), C.stored_order("seq")).alias("_first")
    return (staff.groupBy("employee_name").agg(first)
            .select("employee_name", *[F.col("_first." + c).alias(c) for c in rest]))


def contribution(base: Column, rate: Decimal) -> Column:
    """A statutory contribution rounded half-even to cents."""
    return F.bround(base * F.lit(rate), 2).cast("decimal(18,2)")


def hourly_rate(normal_rate: Column, policy: PayPolicy = DEFAULT_POLICY) -> Column:
    """Daily rate over hours per day, rounded up to a whole amount."""
    return F.ceil(normal_rate / F.lit(policy.hours_per_day)).cast("decimal(18,2)")


def overtime_rate(normal_rate: Column, policy: PayPolicy = DEFAULT_POLICY) -> Column:
    """The hourly rate times the overtime multiplier, rounded up again."""
    return F.ceil(hourly_rate(normal_rate, policy) * F.lit(policy.ot_multiplier)).cast("decimal(18,2)")


def with_pay_rates(df: DataFrame, policy: PayPolicy = DEFAULT_POLICY) -> DataFrame:
    """Adds salary for EPF, hourly and overtime rates and the three contributions."""
    sal = (F.col("basic_salary") + F.col("bra")).cast("decimal(18,2)")
    return (df.withColumn("salary_for_epf", sal)
            .withColumn("normal_hourly", hourly_rate(F.col("normal_rate"), policy))
            .withColumn("ot_hourly", overtime_rate(F.col("normal_rate"), policy))
            .withColumn("epf_8", contribution(F.col("salary_for_epf"), policy.epf_employee_rate))
            .withColumn("epf_12", contribution(F.col("salary_for_epf"), policy.epf_employer_rate))
            .withColumn("etf_3", contribution(F.col("salary_for_epf"), policy.etf_rate)))


def staff_duplicates(staff: DataFrame) -> DataFrame:
    """Names with several master rows: which seq counts, which are ignored, and
    whether the rows differ in any column other than seq."""
    others = [c for c in STAFF_COLUMNS if c not in ("employee_name", "seq")]
    row = F.struct(*others)
    grouped = staff.groupBy("employee_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("seq").alias("kept_seq"),
        F.array_sort(F.collect_list("seq")).alias("_seqs"),
        F.count_distinct(F.to_json(row)).alias("_variants"),
    )
    return (grouped.where(F.col("rows") >= 2)
            .select("employee_name", "rows", "kept_seq",
                    F.slice("_seqs", 2, F.size("_seqs")).alias("ignored_seqs"),
                    (F.col("_variants") > 1).alias("differs")))


def select_staff(current: DataFrame, groups: Sequence[str] | None = None,
                 names: Sequence[str] | None = None, group_col: str = "department") -> DataFrame:
    """Membership filter on group and name; ``None`` selects everyone, ``[]`` no one."""
    out = current
    if groups is not None:
        out = out.where(F.col(group_col).isin(list(groups)) if groups else F.lit(False))
    if names is not None:
        out = out.where(F.col("employee_name").isin(list(names)) if names else F.lit(False))
    return out


def change_problems(changes: DataFrame, types: DataFrame) -> DataFrame:
    """Adds ``problems``, the array of reasons a master edit is rejected."""
    known = F.broadcast(types.select(F.col("type_name").alias("_known_type")))
    negative = F.greatest(*[F.coalesce(F.col(c) < 0, F.lit(False)) for c in STAFF_MONEY])
    unknown = F.col("employee_type").isNotNull() & F.col("_known_type").isNull()
    return (changes.join(known, changes.employee_type == known._known_type, "left")
            .withColumn("problems", F.filter(F.array(
                F.when(unknown, F.lit("unknown_type")),
                F.when(negative, F.lit("negative_amount"))), lambda x: x.isNotNull()))
            .drop("_known_type"))


def upsert_staff(staff: DataFrame, changes: DataFrame, types: DataFrame,
                 policy: PayPolicy = DEFAULT_POLICY) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of master edits; returns (new master, rejected changes).

    Each field of a changed name is its last non-null accepted value, else the
    name's current stored value, else the preset of the resolved type (money
    fields).  A changed name ends with one row; other names keep their rows.
    ``seq`` stays as stored and is null for new names.
    """
    checked = change_problems(changes, types)
    rejected = checked.where(F.size("problems") > 0).select(
        "change_id", "employee_name", F.array_join("problems", ",").alias("reason"))
    accepted = checked.where(F.size("problems") == 0)

    fields = ["employee_type", "epf_no", *STAFF_MONEY, "department"]
    last_given = [F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("change_id"))).alias("new_" + f)
                  for f in fields]
    latest = accepted.groupBy("employee_name").agg(*last_given)

    current = staff_current(staff)
    presets = F.broadcast(types.select(
        F.col("type_name").alias("_resolved_type"),
        *[F.col(c).alias("preset_" + c) for c in STAFF_MONEY]))
    merged = (latest.join(current, "employee_name", "left")
              .withColumn("_resolved_type", F.coalesce(
                  F.col("new_employee_type"), F.col("employee_type"),
                  F.lit(policy.default_employee_type)))
              .join(presets, "_resolved_type", "left"))
    resolved = merged.select(
        "employee_name",
        F.col("_resolved_type").alias("employee_type"),
        F.coalesce("new_epf_no", "epf_no").alias("epf_no"),
        *[F.coalesce("new_" + c, c, "preset_" + c).alias(c) for c in STAFF_MONEY],
        F.coalesce("new_department", "department").alias("department"),
        "seq",
    )
    untouched = staff.join(latest.select("employee_name"), "employee_name", "left_anti")
    out = untouched.select(*resolved.columns).unionByName(resolved)
    out = with_pay_rates(out, policy).select(*UPSERT_COLUMNS, "seq")
    return out, rejected


UPSERT_COLUMNS = [
    "employee_name", "employee_type", "epf_no", "basic_salary", "bra", "salary_for_epf",
    "normal_rate", "normal_hourly", "ot_hourly", "sunday_rate", "attendance_bonus",
    "other_allowances", "meal_allowance", "epf_8", "epf_12", "etf_3", "department",
]
