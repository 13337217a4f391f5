"""Month calendar, holiday counts and holiday-table maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepay.functions import columns as C
from timepay.operators.joins import global_position
from timepay.policy import DEFAULT_POLICY, PayPolicy


def month_range(spark: SparkSession, first: str, last: str) -> DataFrame:
    """One row per month from ``first`` to ``last`` (both 'yyyy-mm-dd'), column ``period``."""
    return spark.range(1).select(F.explode(F.sequence(
        F.trunc(F.to_date(F.lit(first)), "month"),
        F.trunc(F.to_date(F.lit(last)), "month"),
        F.expr("interval 1 month"))).alias("period"))


def holiday_counts(holidays: DataFrame) -> DataFrame:
    """Distinct non-null holiday dates per month, split Monday-Friday and weekend.

    The month comes from the date itself, never from the stored year and
    month text.  One row per month, so the result is small.
    """
    dates = holidays.where(F.col("holiday_date").isNotNull()).select("holiday_date").distinct()
    return (dates.groupBy(C.period_of_date("holiday_date").alias("period"))
            .agg(F.count_if(~C.is_weekend("holiday_date")).cast("int").alias("mf_holidays"),
                 F.count_if(C.is_weekend("holiday_date")).cast("int").alias("weekend_holidays")))


def with_calendar(df: DataFrame, holidays: DataFrame,
                  policy: PayPolicy = DEFAULT_POLICY) -> DataFrame:
    """Adds days, Sundays, working days (Monday-Saturday), holiday counts and
    the attendance bonus threshold for the month in column ``period``."""
    last = F.last_day("period")
    sundays = F.size(F.filter(F.sequence(F.col("period"), last),
                              lambda d: F.dayofweek(d) == 1)).cast("int")
    counts = F.broadcast(holiday_counts(holidays))
    return (df.join(counts, "period", "left")
            .withColumn("days_in_month", F.dayofmonth(last).cast("int"))
            .withColumn("sundays", sundays)
            .withColumn("working_days", (F.col("days_in_month") - F.col("sundays")).cast("int"))
            .withColumn("mf_holidays", F.coalesce("mf_holidays", F.lit(0)).cast("int"))
            .withColumn("weekend_holidays", F.coalesce("weekend_holidays", F.lit(0)).cast("int"))
            .withColumn("bonus_threshold",
                        (F.col("working_days") - F.col("mf_holidays")
                         - F.lit(policy.bonus_slack_days)).cast("int")))


CALENDAR_COLUMNS = ["period", "days_in_month", "sundays", "working_days", "mf_holidays",
                    "weekend_holidays", "bonus_threshold"]


def month_calendar(spark: SparkSession, holidays: DataFrame, first: str, last: str,
                   policy: PayPolicy = DEFAULT_POLICY) -> DataFrame:
    """Calendar facts for every month from ``first`` to ``last``."""
    return with_calendar(month_range(spark, first, last), holidays, policy).select(*CALENDAR_COLUMNS)


def holiday_report(holidays: DataFrame) -> DataFrame:
    """Holidays with a date, their weekday, numbered by date then stored order."""
    dated = holidays.where(F.col("holiday_date").isNotNull())
    ranked = global_position(dated, [F.col("holiday_date"), F.col("seq")], "position")
    return ranked.select("position", "holiday_date", C.day_name("holiday_date").alias("weekday"),
                         "holiday_name")


def valid_edits(edits: DataFrame, action: str) -> DataFrame:
    """Edits of one action whose trimmed date reads as ISO yyyy-mm-dd."""
    return (edits.where(F.col("action") == action)
            .withColumn("edit_date", C.parse_iso_date("holiday_date"))
            .where(F.col("edit_date").isNotNull()))


def add_holidays(holidays: DataFrame, edits: DataFrame) -> DataFrame:
    """Stored rows unchanged plus new dates from 'add' edits; a stored date wins a clash.

    Only the lowest edit_id per new date is added.  ``position`` orders by
    date (nulls last), stored rows before added ones, then seq or edit_id.
    """
    stored_dates = holidays.where(F.col("holiday_date").isNotNull()).select(
        F.col("holiday_date").alias("edit_date")).distinct()
    adds = (valid_edits(edits, "add")
            .groupBy("edit_date")
            .agg(F.min_by("holiday_name", "edit_id").alias("holiday_name"),
                 F.min("edit_id").alias("order_id"))
            .join(stored_dates, "edit_date", "left_anti")
            .select(F.col("edit_date").alias("holiday_date"), "holiday_name",
                    F.year("edit_date").alias("year"), C.month_name("edit_date").alias("month"),
                    F.lit(1).alias("origin"), "order_id"))
    stored = holidays.select("holiday_date", "holiday_name", "year", "month",
                             F.lit(0).alias("origin"), F.col("seq").alias("order_id"))
    order = [F.col("holiday_date").isNull(), F.col("holiday_date"), F.col("origin"), F.col("order_id")]
    return global_position(stored.unionByName(adds), order, "position").drop("origin", "order_id")


def apply_holiday_edits(holidays: DataFrame, edits: DataFrame) -> DataFrame:
    """The holiday table after 'add' and 'delete' edits in edit_id order: the last valid edit of a date decides.

    Stored rows of a date that stays a holiday are kept as they are; added rows have no ``seq``.
    """
    last = (valid_edits(edits, "add").unionByName(valid_edits(edits, "delete"))
            .groupBy("edit_date").agg(F.max_by(F.struct("action", "holiday_name"), "edit_id").alias("last"))
            .select(F.col("edit_date").alias("holiday_date"), "last.*"))
    deleted = last.where("action = 'delete'")
    added = (last.where("action = 'add'").join(holidays, "holiday_date", "left_anti")
             .select("holiday_date", "holiday_name", F.year("holiday_date").alias("year"),
                     C.month_name("holiday_date").alias("month"), F.lit(None).cast("long").alias("seq")))
    return holidays.join(deleted, "holiday_date", "left_anti").select(*added.columns).unionByName(added)


def replace_holidays(edited: DataFrame) -> DataFrame:
    """The edited table cleaned: first row per date (null included), year and month re-derived."""
    first = (edited.groupBy("holiday_date")
             .agg(F.min_by("holiday_name", "seq").alias("holiday_name")))
    return first.select("holiday_date", "holiday_name",
                        F.year("holiday_date").alias("year"),
                        C.month_name("holiday_date").alias("month"))


def delete_holidays(holidays: DataFrame, edits: DataFrame) -> DataFrame:
    """Stored rows whose date no valid 'delete' edit names; null dates are never deleted."""
    gone = valid_edits(edits, "delete").select(F.col("edit_date").alias("holiday_date")).distinct()
    return (holidays.join(F.broadcast(gone), "holiday_date", "left_anti")
            .select("holiday_date", "holiday_name", "year", "month"))
