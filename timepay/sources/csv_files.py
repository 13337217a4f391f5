"""CSV sources: time-clock exports and the master tables as a spreadsheet saves them.

Everything is read as text, so ``130`` stays a name and outer spaces stay.  Columns are found
by the header of each file, in any order, and unknown ones are ignored.  An empty field is null, a
quoted empty one is empty text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timepay.functions import columns as C
from timepay.sources import tables

# Header names of a time-clock export, and the column each one fills.
CLOCK_HEADERS = {
    "Date": "work_date",
    "Name": "employee_name",
    "Work Time": "work_time",
    "Clock In": "clock_in",
    "Clock Out": "clock_out",
    "Absent": "absent",
    "terminal": "terminal",
}

# Header names of the master-table CSV files, per table.
TABLE_HEADERS = {
    "staff": {
        "Employee Name": "employee_name", "Employee Type": "employee_type", "EPF No": "epf_no",
        "Basic Salary": "basic_salary", "BRA": "bra", "Normal Pay Rate": "normal_rate",
        "Sunday Pay Rate": "sunday_rate", "Attendance Bonus": "attendance_bonus",
        "Other Allowances": "other_allowances", "Meal Allowance": "meal_allowance",
        "Department": "department",
    },
    "pay_deductions": {
        "Employee Name": "employee_name", "Year": "year", "Month": "month",
        "Monthly Advanced": "advance", "Monthly Loan Deduction": "loan",
    },
    "public_holidays": {
        "Holiday Date": "holiday_date", "Holiday Name": "holiday_name", "Year": "year", "Month": "month",
    },
}


#: Columns that a file may have.
WIDTH = 48
FORMAT = {"escape": '"', "multiLine": "true", "nullValue": "\0"}  # so an empty field is null, and "" is empty text


def _read_by_header(spark: SparkSession, path: str, headers: dict[str, str], needed: Sequence[str]) -> DataFrame | None:
    """The known columns of CSV files as text, found by each file's own header; None when there is no such path.

    Each row also has ``_file``, ``_modified`` and ``_scan_order``, which ascends within a file.  A file
    without the ``needed`` headers is an error.
    """
    fields = [f"c{i}" for i in range(WIDTH)]
    try:
        lines = spark.read.text(path)
        rows = spark.read.schema(", ".join(f"{c} string" for c in fields)).options(**FORMAT).csv(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    is_header = reduce(lambda a, b: a & b, [F.contains("value", F.lit(h)) for h in needed])
    layouts = (lines.where(is_header).groupBy(F.col("_metadata.file_path").alias("_file"))
               .agg(F.split(F.regexp_replace(F.min("value"), '["\\uFEFF\r]', ""), ",").alias("_header")))
    rows = rows.select(F.array(*fields).alias("_values"), F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.file_modification_time").alias("_modified"), F.monotonically_increasing_id().alias("_scan_order"))
    rows = rows.join(F.broadcast(layouts), "_file", "left")
    problem = F.raise_error(F.concat(F.lit(f"no header with {', '.join(needed)} in "), F.col("_file"))).cast("array<string>")
    rows = rows.withColumn("_header", F.coalesce("_header", problem))
    rows = rows.select("_file", "_modified", "_scan_order",
                       *[F.get("_values", F.array_position("_header", header) - 1).alias(c) for header, c in headers.items()])
    first = headers[needed[0]]
    return rows.where(~F.col(first).eqNullSafe(F.lit(needed[0])))


def read_clock_csv(spark: SparkSession, path: str) -> DataFrame:
    """Time-clock export files as punches rows.

    Each file is one upload, and ``row_no`` is the 1-based line among its data rows.  A file or folder name
    such as ``20250110093000123456_17`` says when the upload arrived (to the microsecond) and its number.
    Other files arrived when they were last modified, and are numbered by a hash of their path.
    """
    rows = _read_by_header(spark, path, CLOCK_HEADERS, [h for h in CLOCK_HEADERS if h != "terminal"])
    if rows is None:
        return spark.createDataFrame([], tables.PUNCHES)
    named = r"(\d{14})(\d{6})_(\d+)"
    # One task reads a whole file, so one task can number it.
    numbered = rows.withColumn("_line", F.row_number().over(Window.partitionBy("_file").orderBy("_scan_order")))
    moment = F.concat_ws(".", F.regexp_extract("_file", named, 1), F.regexp_extract("_file", named, 2))
    arrived = F.try_to_timestamp(moment, F.lit("yyyyMMddHHmmss.SSSSSS")).cast("timestamp_ntz")
    return numbered.select(
        F.coalesce(F.regexp_extract("_file", named, 3).try_cast("long"), F.xxhash64("_file")).alias("upload_id"),
        F.col("_line").cast("long").alias("row_no"),
        F.coalesce(arrived, F.col("_modified").cast("timestamp_ntz")).alias("uploaded_at"),
        *[f.name for f in tables.PUNCHES.fields[3:]])


def read_table_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A master table saved as CSV, typed like its Parquet form.

    A missing or empty file gives an empty table; optional columns missing
    from the file are null; amounts and years that do not parse become null,
    and holiday dates are read leniently as ISO dates.  ``seq`` is the stored
    row order.
    """
    schema, headers = tables.SCHEMAS[table], TABLE_HEADERS[table]
    raw = _read_by_header(spark, path, headers, [next(iter(headers))])
    if raw is None:
        return spark.createDataFrame([], schema)
    cols = []
    for field in schema.fields:
        if field.name == "seq":
            cols.append(F.col("_scan_order").alias("seq"))
            continue
        src = F.col(field.name)
        if isinstance(field.dataType, T.DateType):
            cols.append(C.parse_iso_date(src).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            cols.append(src.alias(field.name))
        else:
            cols.append(F.trim(src).try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)
