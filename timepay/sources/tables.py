"""Declared schemas and readers for the input tables.

Each table lives at ``<root>/<name>.parquet``.  Readers always pass the
declared schema, so a time-clock file is read as text whatever its writer
inferred, and column pruning and filters still reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

PUNCHES = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
    T.StructField("terminal", T.StringType()),
    T.StructField("work_date", T.StringType()),
    T.StructField("employee_name", T.StringType()),
    T.StructField("work_time", T.StringType()),
    T.StructField("clock_in", T.StringType()),
    T.StructField("clock_out", T.StringType()),
    T.StructField("absent", T.StringType()),
])

STAFF_MONEY = ("basic_salary", "bra", "normal_rate", "sunday_rate",
               "attendance_bonus", "other_allowances", "meal_allowance")

STAFF = T.StructType(
    [T.StructField("employee_name", T.StringType()),
     T.StructField("seq", T.LongType()),
     T.StructField("employee_type", T.StringType()),
     T.StructField("epf_no", T.StringType())]
    + [T.StructField(c, MONEY) for c in STAFF_MONEY]
    + [T.StructField("department", T.StringType())]
)

STAFF_TYPES = T.StructType(
    [T.StructField("type_name", T.StringType()),
     T.StructField("fixed_salary", T.BooleanType())]
    + [T.StructField(c, MONEY) for c in STAFF_MONEY]
)

PUBLIC_HOLIDAYS = T.StructType([
    T.StructField("holiday_date", T.DateType()),
    T.StructField("holiday_name", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.StringType()),
    T.StructField("seq", T.LongType()),
])

HOLIDAY_EDITS = T.StructType([
    T.StructField("edit_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("holiday_date", T.StringType()),
    T.StructField("holiday_name", T.StringType()),
])

PAY_DEDUCTIONS = T.StructType([
    T.StructField("employee_name", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.StringType()),
    T.StructField("advance", MONEY),
    T.StructField("loan", MONEY),
    T.StructField("seq", T.LongType()),
])

LOAN_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("employee_name", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("instalment", MONEY),
    T.StructField("requested_at", T.TimestampNTZType()),
])

DEDUCTION_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("employee_name", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.StringType()),
    T.StructField("advance", MONEY),
    T.StructField("loan", MONEY),
])

STAFF_CHANGES = T.StructType(
    [T.StructField("change_id", T.LongType()),
     T.StructField("employee_name", T.StringType()),
     T.StructField("employee_type", T.StringType()),
     T.StructField("epf_no", T.StringType())]
    + [T.StructField(c, MONEY) for c in STAFF_MONEY]
    + [T.StructField("department", T.StringType())]
)

MANUAL_SLIPS = T.StructType(
    [T.StructField("entry_id", T.LongType()),
     T.StructField("employee_name", T.StringType()),
     T.StructField("designation", T.StringType()),
     T.StructField("epf_no", T.StringType())]
    + [T.StructField(c, MONEY) for c in (
        "basic_salary", "bra", "normal_rate", "ot_hourly", "sunday_rate",
        "attendance_bonus", "other_allowances", "meal_allowance", "advance", "loan")]
)

SCHEMAS: dict[str, T.StructType] = {
    "punches": PUNCHES,
    "staff": STAFF,
    "staff_types": STAFF_TYPES,
    "public_holidays": PUBLIC_HOLIDAYS,
    "holiday_edits": HOLIDAY_EDITS,
    "pay_deductions": PAY_DEDUCTIONS,
    "loan_requests": LOAN_REQUESTS,
    "deduction_changes": DEDUCTION_CHANGES,
    "staff_changes": STAFF_CHANGES,
    "manual_slips": MANUAL_SLIPS,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the input tables under one folder: ``Tables(spark, root).punches``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
