"""Completing stored daily facts that lack derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepay.functions import columns as C
from timepay.operators.attendance import overtime_hours
from timepay.policy import DEFAULT_POLICY, PayPolicy


def backfill_daily(df: DataFrame, policy: PayPolicy = DEFAULT_POLICY) -> DataFrame:
    """Compute hours, rounded hours and OT only where the column is missing.

    Stored values are trusted; OT is 0 when there is no clock-out column.
    The day credit is always recomputed from rounded hours.  The column check
    happens once, when the plan is built.
    """
    cols = set(df.columns)
    if "att_hours" not in cols:
        df = df.withColumn("att_hours", C.hours_from_duration(F.col("work_time")))
    if "att_rounded" not in cols:
        df = df.withColumn("att_rounded", C.round_even_int(F.col("att_hours")))
    if "ot_hours" not in cols:
        ot = overtime_hours(F.col("clock_out"), policy) if "clock_out" in cols else F.lit(0)
        df = df.withColumn("ot_hours", ot.cast("int"))
    return df.withColumn("day_credit", C.day_credit(F.col("att_rounded"), policy.full_day_hours))
