"""Boundary cases of the per-row rules: durations, clock times, credits, flags."""

from pyspark.sql import functions as F

from timepay.functions import columns as C
from timepay.operators import attendance as A


def _one(spark, rows, schema, *cols):
    df = spark.createDataFrame(rows, schema)
    return [tuple(r) for r in df.select(*cols).collect()]


def test_work_time_hours_rounding_and_credit(spark):
    cases = [
        (None, 0.0, 0, 0.0, 0.0), ("abc", 0.0, 0, 0.0, 0.0), ("7:30:00", 0.0, 0, 0.0, 0.0),
        ("00:30", 0.5, 0, 0.5, 0.0), ("00:31", 0.52, 1, 0.5, 0.5), ("06:30", 6.5, 6, 0.5, 0.5),
        ("06:31", 6.52, 7, 1.0, 1.0), ("07:30", 7.5, 8, 1.0, 1.0), ("7:90", 8.5, 8, 1.0, 1.0),
        ("08:53", 8.88, 9, 1.0, 1.0), (" 7:05 ", 7.08, 7, 1.0, 1.0), ("--:--", 0.0, 0, 0.0, 0.0),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "w string")
    hours = C.hours_from_duration(F.col("w"))
    got = df.select(
        "w", hours.alias("h"), C.round_even_int(hours).alias("r"),
        C.day_credit(hours).alias("exact"),
        C.day_credit(C.round_even_int(hours).cast("double")).alias("rounded")).collect()
    assert [tuple(r) for r in got] == [tuple(c) for c in cases]


def test_punch_metrics(spark):
    # (in, out, late, early, ot) after imputation; overnight 01:00 is 16 h early, no OT.
    cases = [
        ("09:03", "17:00", 1.05, 0.0, 0), ("8:01", "16:15", 0.02, 0.75, 0),
        ("08:00", "17:30", 0.0, 0.0, 0), ("08:00", "17:31", 0.0, 0.0, 1),
        ("08:00", "18:30", 0.0, 0.0, 2), ("08:00", "19:30", 0.0, 0.0, 2),
        ("08:00", "01:00", 0.0, 16.0, 0), ("08:00", "24:00", 0.0, 0.0, 0),
        ("00:00", "00:00", 0.0, 0.0, 0), ("abc", "0", 0.0, 0.0, 0),
    ]
    df = spark.createDataFrame([(a, b) for a, b, *_ in cases], "i string, o string")
    got = df.select(A.late_hours(F.col("i")), A.early_hours(F.col("o")),
                    A.overtime_hours(F.col("o"))).collect()
    assert [tuple(r) for r in got] == [tuple(c[2:]) for c in cases]


def test_imputation_modes(spark):
    rows = [(None, None), (" ", " "), (None, "18:04"), ("09:03", None), ("nan", "NaN"), ("", "17:05")]
    df = spark.createDataFrame(rows, "i string, o string")
    export = df.select(*A.impute_punches(F.col("i"), F.col("o"), True, A.DEFAULT_POLICY)).collect()
    dash = df.select(*A.impute_punches(F.col("i"), F.col("o"), False, A.DEFAULT_POLICY)).collect()
    assert [tuple(r) for r in export] == [
        ("08:00", "17:00"), ("00:00", "00:00"), ("08:00", "18:04"), ("09:03", "17:00"),
        ("08:00", "17:00"), ("08:00", "17:05")]
    assert [tuple(r) for r in dash] == [
        ("00:00", "00:00"), ("00:00", "00:00"), ("08:00", "18:04"), ("09:03", "17:00"),
        ("00:00", "00:00"), ("08:00", "17:05")]


def test_dates_and_flags(spark):
    df = spark.createDataFrame(
        [("1/6/2025", "True"), ("31/06/2025", " true "), ("2025-06-01", "1"), (" 1/6/2025", "yes"),
         ("29/02/2024", None), ("nan", "TRUE")], "d string, a string")
    got = df.select(C.parse_day_first("d").cast("string"), C.is_blank("d"), C.is_absent("a")).collect()
    assert [tuple(r) for r in got] == [
        ("2025-06-01", False, True), (None, False, True), (None, False, False),
        (None, False, False), ("2024-02-29", False, False), (None, True, True)]


def test_month_names_and_money(spark):
    df = spark.createDataFrame([("2024", "June", 1234567.125), ("2024", "june", 0.005)],
                               "y string, m string, x double")
    got = df.select(C.period_of(F.col("y").cast("int"), "m").cast("string"),
                    C.money(F.col("x").cast("decimal(18,4)"))).collect()
    assert [tuple(r) for r in got] == [("2024-06-01", "1,234,567.12"), (None, "0.00")]
