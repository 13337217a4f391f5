"""Monthly advances and loan instalments: merges, loan schedules and reports.

Deductions are keyed by (employee_name, year, English month name).  Merges
take a whole batch of changes and return the whole new table; they are
joins, never per-row updates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepay.functions import columns as C
from timepay.operators.joins import global_position

DEDUCTION_KEY = ["employee_name", "year", "month"]
DEDUCTION_COLUMNS = ["employee_name", "year", "month", "advance", "loan"]


def _zero() -> Column:
    return F.lit(0).cast("decimal(18,2)")


def charged_deductions(deductions: DataFrame) -> DataFrame:
    """The row payroll charges for each key: the lowest seq, amounts as stored."""
    first = F.min_by(F.struct("advance", "loan", "seq"), C.stored_order("seq")).alias("_first")
    return (deductions.groupBy(*DEDUCTION_KEY).agg(first)
            .select(*DEDUCTION_KEY, "_first.advance", "_first.loan", F.col("_first.seq").alias("seq")))


def _last_given(field: str) -> Column:
    """The field's value on the highest change_id where it is not null."""
    return F.max_by(F.col(field), F.when(F.col(field).isNotNull(), F.col("change_id"))).alias("new_" + field)


def upsert_deductions(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Partial-update merge of a change batch into the deductions table.

    Each field ends as the last non-null change value, else the stored value
    (a stored null stays null), else 0 for a key that had no stored row.  Every
    stored row of a changed key is updated; untouched rows pass through.
    Applying the same batch twice gives the same table.  ``seq`` stays as stored
    and is null on added rows.
    """
    latest = changes.groupBy(*DEDUCTION_KEY).agg(_last_given("advance"), _last_given("loan"))
    updated = (stored.select(*DEDUCTION_COLUMNS, "seq")
               .join(latest, DEDUCTION_KEY, "left")
               .select(*DEDUCTION_KEY,
                       F.coalesce("new_advance", "advance").alias("advance"),
                       F.coalesce("new_loan", "loan").alias("loan"), "seq"))
    inserted = (latest.join(stored.select(*DEDUCTION_KEY).distinct(), DEDUCTION_KEY, "left_anti")
                .select(*DEDUCTION_KEY,
                        F.coalesce("new_advance", _zero()).alias("advance"),
                        F.coalesce("new_loan", _zero()).alias("loan"), F.lit(None).cast("long").alias("seq")))
    return updated.unionByName(inserted)


def set_advances(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Set advances from a batch and keep loans; changes without an advance do nothing."""
    advances = (changes.where(F.col("advance").isNotNull())
                .withColumn("loan", F.lit(None).cast("decimal(18,2)")))
    return upsert_deductions(stored, advances)


def valid_loans(loans: DataFrame) -> DataFrame:
    """Requests with a non-negative instalment whose end month is not before the start month."""
    return loans.where(
        F.col("instalment").isNotNull() & (F.col("instalment") >= 0)
        & (F.trunc("end_date", "month") >= F.trunc("start_date", "month")))


def expand_loans(loans: DataFrame) -> DataFrame:
    """One row per valid request and month from its start month to its end month."""
    start, end = F.trunc("start_date", "month"), F.trunc("end_date", "month")
    months = (F.months_between(end, start).cast("int") + 1).alias("months")
    return (valid_loans(loans)
            .select("request_id", "employee_name",
                    F.explode(F.sequence(start, end, F.expr("interval 1 month"))).alias("period"),
                    months, "instalment"))


def winning_instalments(expanded: DataFrame) -> DataFrame:
    """Per (employee_name, period) covered: the instalment of the largest request_id."""
    return (expanded.groupBy("employee_name", "period")
            .agg(F.max_by("instalment", "request_id").alias("instalment"),
                 F.max("request_id").alias("winning_request_id"),
                 F.count(F.lit(1)).alias("requests"),
                 F.sum("instalment").alias("_all")))


def apply_loans(stored: DataFrame, loans: DataFrame) -> DataFrame:
    """Write instalments from all requests into the deductions table.

    Overlapping requests replace each other (largest request_id wins); they
    never add.  Stored rows of a covered month get the winning loan and keep
    their advance; covered months without a stored row are added with
    advance 0; all other rows are unchanged.
    """
    wins = (winning_instalments(expand_loans(loans))
            .select("employee_name", F.year("period").alias("year"),
                    C.month_name("period").alias("month"),
                    F.col("instalment").alias("new_loan")))
    updated = (stored.select(*DEDUCTION_COLUMNS, "seq").join(wins, DEDUCTION_KEY, "left")
               .select(*DEDUCTION_KEY, "advance",
                       F.when(F.col("new_loan").isNotNull(), F.col("new_loan"))
                        .otherwise(F.col("loan")).alias("loan"), "seq"))
    added = (wins.join(stored.select(*DEDUCTION_KEY).distinct(), DEDUCTION_KEY, "left_anti")
             .select(*DEDUCTION_KEY, _zero().alias("advance"), F.col("new_loan").alias("loan"), F.lit(None).cast("long").alias("seq")))
    return updated.unionByName(added)


def loan_overlaps(loans: DataFrame) -> DataFrame:
    """Months covered by two or more valid requests of one person."""
    return (winning_instalments(expand_loans(loans))
            .where(F.col("requests") >= 2)
            .select("employee_name", "period", "requests", "winning_request_id",
                    F.col("instalment").alias("winning_instalment"),
                    (F.col("_all") - F.col("instalment")).cast("decimal(18,2)").alias("replaced_total")))


def filter_deductions(deductions: DataFrame, year: int, month: str | None = None,
                      employee: str | None = None) -> DataFrame:
    """Rows of one year, optionally one month name and one employee (None = all)."""
    out = deductions.where(F.col("year") == year)
    if month is not None:
        out = out.where(F.col("month") == month)
    if employee is not None:
        out = out.where(F.col("employee_name") == employee)
    return out


def deduction_report(deductions: DataFrame, year: int, month: str | None = None,
                     employee: str | None = None) -> DataFrame:
    """Filtered deductions ranked by name, calendar month, then seq."""
    rows = filter_deductions(deductions, year, month, employee)
    order = [F.col("employee_name"), C.month_number("month").isNull(), C.month_number("month"), F.col("month"), F.col("seq")]
    ranked = global_position(rows, order, "report_rank")
    return ranked.select("seq", "employee_name", "year", "month", "advance", "loan", "report_rank")


def deduction_totals(deductions: DataFrame, year: int, month: str | None = None,
                     employee: str | None = None) -> DataFrame:
    """Total advances and loans of the filtered rows, nulls as 0."""
    rows = filter_deductions(deductions, year, month, employee)
    return rows.agg(
        F.coalesce(F.sum(F.coalesce("advance", _zero())), _zero()).cast("decimal(18,2)").alias("total_advance"),
        F.coalesce(F.sum(F.coalesce("loan", _zero())), _zero()).cast("decimal(18,2)").alias("total_loan"))


def first_loan_instalment(deductions: DataFrame) -> DataFrame:
    """Per name, the loan of the lowest-seq row with a positive loan, else 0."""
    return (deductions.groupBy("employee_name")
            .agg(F.min_by("loan", F.when(F.col("loan") > 0, F.col("seq"))).alias("first_loan"))
            .select("employee_name", F.coalesce("first_loan", _zero()).cast("decimal(18,2)").alias("first_loan")))


def loan_balance(deductions: DataFrame, from_period: str) -> DataFrame:
    """Instalments still due from a month on, over the rows payroll charges."""
    charged = charged_deductions(deductions).withColumn("period", C.period_of("year", "month"))
    due = charged.where((F.col("period") >= F.to_date(F.lit(from_period))) & (F.col("loan") > 0))
    return due.groupBy("employee_name").agg(
        F.count(F.lit(1)).alias("months_remaining"),
        F.sum("loan").cast("decimal(18,2)").alias("remaining_total"),
        F.max("period").alias("last_period"))


def deduction_orphans(deductions: DataFrame, staff: DataFrame) -> DataFrame:
    """Deduction rows whose name has no master row; payroll can never charge them."""
    names = staff.select("employee_name").distinct()
    return (deductions.join(names, "employee_name", "left_anti")
            .select("seq", "employee_name", "year", "month", "advance", "loan"))


def repeated_keys(deductions: DataFrame) -> DataFrame:
    """Keys stored more than once: the charged (lowest-seq) row against all rows."""
    first = F.min_by(F.struct("seq", "advance", "loan"), "seq")
    return (deductions.groupBy(*DEDUCTION_KEY)
            .agg(F.count(F.lit(1)).alias("rows"), first.alias("_first"),
                 F.sum(F.coalesce("advance", _zero())).cast("decimal(18,2)").alias("all_advance"),
                 F.sum(F.coalesce("loan", _zero())).cast("decimal(18,2)").alias("all_loan"))
            .where(F.col("rows") >= 2)
            .select(*DEDUCTION_KEY, "rows",
                    F.col("_first.seq").alias("charged_seq"),
                    F.col("_first.advance").alias("charged_advance"),
                    F.col("_first.loan").alias("charged_loan"),
                    "all_advance", "all_loan"))
