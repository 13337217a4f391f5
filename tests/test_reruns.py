"""Results that must hold when inputs change, runs stop midway or values are out of range."""

import pytest
from pyspark.sql import functions as F

from tests.test_attendance import _punches
from timepay.functions import columns as C
from timepay.operators import attendance as A
from timepay.operators import costs
from timepay.operators.deductions import deduction_report
from timepay.plans import attendance_jobs
from timepay.sources.tables import PAY_DEDUCTIONS, PUBLIC_HOLIDAYS, PUNCHES, STAFF
from timepay.sources.versions import Change
from timepay.streaming import ingest


def _upload(spark, upload_id, name, day, work_time="8:00"):
    stamp = f"timestamp_ntz'2024-03-{upload_id:02d} 00:00:00'"
    return spark.sql(f"""SELECT {upload_id}L upload_id, 1L row_no, {stamp} uploaded_at, 'T' terminal, '{day}' work_date,
        '{name}' employee_name, '{work_time}' work_time, '08:00' clock_in, '17:00' clock_out, '' absent""").to(PUNCHES)


def test_uploads_that_arrive_between_runs_count(spark, scratch):
    folder = f"{scratch}/punches.parquet"
    _upload(spark, 1, "A", "01/02/2024").write.parquet(folder)
    assert attendance_jobs.attendance_export(spark, scratch).count() == 1
    _upload(spark, 2, "A", "02/02/2024").union(_upload(spark, 2, "B", "02/02/2024")).write.mode("append").parquet(folder)
    rows = attendance_jobs.attendance_export(spark, scratch).select("employee_name", "upload_id").collect()
    assert sorted(map(tuple, rows)) == [("A", 2), ("B", 2)]


def test_every_rank_once_on_a_large_table(spark):
    rows = spark.range(150_000).select(
        F.concat(F.lit("n"), F.xxhash64("id") % 60_000).alias("employee_name"), F.lit(2024).alias("year"), F.lit("May").alias("month"),
        F.lit(1).cast("decimal(18,2)").alias("advance"), F.lit(None).cast("decimal(18,2)").alias("loan"), F.col("id").alias("seq"))
    report = deduction_report(rows.repartition(9), 2024).toPandas().sort_values("report_rank")
    assert report.report_rank.tolist() == list(range(1, 150_001))
    order = list(zip(report.employee_name, report.seq))
    assert order == sorted(order)


def test_stream_survives_a_stop_before_its_batch_is_visible(spark, scratch, monkeypatch):
    stream = ingest.UploadStream(spark, f"{scratch}/facts", f"{scratch}/state", spark.createDataFrame([], PUBLIC_HOLIDAYS))
    stream.process(_upload(spark, 1, "A", "01/02/2024"), 0)
    names = lambda: sorted(r.employee_name for r in ingest.current_facts(spark, f"{scratch}/facts").collect())
    with monkeypatch.context() as patch:
        patch.setattr(Change, "commit", lambda self: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            stream.process(_upload(spark, 2, "B", "01/02/2024"), 1)
    assert names() == ["A"]
    stream.process(_upload(spark, 2, "B", "01/02/2024"), 1)
    assert names() == ["A", "B"]


def test_durations_out_of_range_count_as_none(spark):
    texts = ["99999999999:00", "9" * 40 + ":00", "9223372036854775807:59", "8:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(C.round_even_int(C.hours_from_duration("t"))).collect()
    assert [r[0] for r in rows] == [0, 0, 0, 8]


def test_cost_by_employee_type_without_departments(spark):
    staff = spark.createDataFrame([("A", "Clerk"), ("B", "Clerk"), ("C", "Driver")], "employee_name string, employee_type string")
    staff = staff.withColumns({f.name: F.lit(None).cast(f.dataType) for f in STAFF.fields if f.name not in staff.columns})
    staff = staff.withColumns({"seq": F.monotonically_increasing_id(), "basic_salary": F.lit(100).cast("decimal(18,2)")})
    none = spark.createDataFrame([], PAY_DEDUCTIONS)
    groups = costs.cost_by_department(staff, none, "2024-01-01")
    assert {r.department: int(r.contract_gross) for r in groups.collect()} == {"Clerk": 200, "Driver": 100}
    assert int(costs.company_total(groups).first().contract_gross) == 300
    trend = costs.cost_trend(staff, none, "2024-01-01", "2024-02-01").collect()
    assert sorted((r.department, int(r.contract_gross)) for r in trend) == [("Clerk", 200)] * 2 + [("Driver", 100)] * 2
    mixed = staff.withColumn("department", F.when(F.col("employee_name") == "A", "Office"))
    assert [r.department for r in costs.cost_by_department(mixed, none, "2024-01-01").collect()] == ["Office"]
