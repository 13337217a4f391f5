"""Writers for plain tables and files that other programs read.

Every writer takes its destination as an argument.  Merged tables always go
to a new location (``write_new_table``), because Spark deletes an overwritten
Parquet path before it has finished reading it.  Tables that the jobs
themselves maintain are in ``timepay.sources.versions``.
"""

from __future__ import annotations

import csv
import io
import re
import uuid
from collections.abc import Iterator
from hashlib import sha1
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepay.functions import columns as C


def _overwrite_partitions(df: DataFrame, path: str, cols: list[str], fmt: str = "parquet") -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).format(fmt).save(path))


def write_payroll(payroll: DataFrame, root: str) -> None:
    """Write payroll partitioned by period; a rerun replaces only the periods it covers."""
    n = payroll.sparkSession.conf.get("spark.sql.shuffle.partitions")
    _overwrite_partitions(payroll.repartitionByRange(int(n), "period", "employee_name"), root, ["period"])


def write_new_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a whole table to a location that must not exist yet."""
    df.write.mode("errorifexists").format(fmt).option("header", "true").save(path)


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Record rejected uploads (or rejected changes) as a table at ``path``."""
    rejects.write.mode("overwrite").parquet(path)


#: What ends a slip in a file.  Slips are HTML with escaped text, so it can't occur inside one.
SLIP_END = "\n<!-- end of slip -->\n"
SLIP_HEAD = r"(?s)^<!-- (\d+) ([^>]*) -->\n(.*)$"


def write_payslips(slips: DataFrame, folder: str) -> None:
    """One text file per period with all its slips in order of ``slip_no``; a rerun replaces the periods it covers.

    Each slip follows a comment with its number and the employee's name.  Slips are rendered and numbered
    in many tasks; the one task that writes a period's file only sorts and copies text.
    """
    head = F.concat(F.lit("<!-- "), F.col("slip_no"), F.lit(" "), C.html_escape("employee_name"), F.lit(" -->\n"))
    (slips.select("period", "slip_no", F.concat(head, "slip_html").alias("value"))
     .repartition("period").sortWithinPartitions("period", "slip_no").drop("slip_no")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("lineSep", SLIP_END).partitionBy("period").text(folder))


def read_payslips(spark: SparkSession, folder: str) -> DataFrame:
    """The slips in the files of ``write_payslips``: period, slip_no, employee_name and slip_html."""
    text = spark.read.schema("value string, period date").option("lineSep", SLIP_END).text(folder)
    part = lambda i: F.regexp_extract("value", SLIP_HEAD, i)
    return text.select("period", part(1).cast("long").alias("slip_no"), C.html_unescape(part(2)).alias("employee_name"), part(3).alias("slip_html"))


#: Headers of the month extract, and the columns below them.
EXTRACT_COLUMNS = {
    "Date": "work_date date", "Name": "employee_name string", "Day": "day_name string", "Work Time": "work_time string",
    "Clock In": "clock_in string", "Clock Out": "clock_out string", "Absent": "absent boolean", "ATT_Time": "att_hours double",
    "RND(ATT_Time)": "att_rounded int", "OT Time": "ot_hours int", "Real Day": "day_credit double",
}


def _storable(name: str) -> str:
    """The given file name, or a digest and its beginning if file systems can't hold it or Spark would take it for hidden."""
    if len(name.encode()) <= 240 and not set(name) & set("/\0\\:") and name[0] not in "_.":
        return name
    return sha1(name.encode()).hexdigest() + "_" + re.sub(r"[^\w.-]", "_", name, flags=re.ASCII)[:80] + ".csv"


def write_month_extract(extract: DataFrame, folder: str) -> int:
    """Write one CSV with a header row per ``export_file``, under that name, and return the number of files.

    Each task writes the files of its rows where they are to stay, through the file system that ``folder`` names.  A
    file appears under its name when it is complete, in place of an earlier one.
    """
    names = [column.split()[0] for column in EXTRACT_COLUMNS.values()]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = pa.fs.FileSystem.from_uri(folder)
        system.create_dir(root)
        rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        count = 0
        for name, own in groupby(rows, key=itemgetter(-1)):
            draft = f"{root}/.{uuid.uuid4().hex}"
            with system.open_output_stream(draft) as raw, io.TextIOWrapper(raw, "utf-8", newline="") as file:
                csv.writer(file, lineterminator="\n").writerow(EXTRACT_COLUMNS)
                csv.writer(file, lineterminator="\n", quoting=csv.QUOTE_STRINGS).writerows(row[:-1] for row in own)
            system.move(draft, f"{root}/{_storable(name)}")
            count += 1
        yield pa.record_batch({"files": pa.array([count], pa.int64())})

    order = ["export_file", "work_date", "upload_id", "row_no"]
    rows = extract.repartition("export_file").sortWithinPartitions(*order).select(*names, "export_file")
    return rows.mapInArrow(write, "files long").agg(F.coalesce(F.sum("files"), F.lit(0))).first()[0]


def read_month_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all files of ``write_month_extract``; an empty field is null, a quoted empty one is empty text."""
    options = {"header": "true", "escape": '"', "multiLine": "true", "nullValue": "\0"}
    return spark.read.schema(", ".join(EXTRACT_COLUMNS.values())).options(**options).csv(folder)


def with_period_columns(df: DataFrame, date_col: str) -> DataFrame:
    """Adds integer ``year`` and ``month`` of a date column, for partitioned writes."""
    return df.withColumn("year", F.year(date_col)).withColumn("month", F.month(date_col))
