"""Identities that must hold on any input, checked on the odd tables."""

import os

from pyspark.sql import functions as F

from timepay.plans import attendance_jobs, master_jobs, payroll_jobs


def test_day_tallies_add_up(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    report = attendance_jobs.monthly_attendance_report(spark, root)
    bad = report.where(F.col("weekday_full") + F.col("weekday_half") + F.col("sunday_full")
                       + F.col("sunday_half") != F.col("worked_days"))
    assert bad.count() == 0
    assert report.where(F.col("ot_hours_paid") > F.col("ot_hours_all")).count() == 0


def test_group_totals_add_up_to_company_total(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    groups = master_jobs.contract_cost_by_group(spark, root)
    total = master_jobs.company_total_cost(spark, root).first()
    sums = groups.agg(*[F.sum(c).alias(c) for c in ("contract_gross", "advance", "loan", "epf_8", "etf_3")]).first()
    assert tuple(sums) == tuple(total)
    trend = master_jobs.contract_cost_trend(spark, root).where(F.col("period") == "2024-06-01").drop("period")
    assert sorted(map(tuple, trend.collect())) == sorted(map(tuple, groups.collect()))


def test_repartitioning_changes_nothing(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    before = sorted(map(tuple, payroll_jobs.payroll_run(spark, root).collect()))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = sorted(map(tuple, payroll_jobs.payroll_run(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


def test_every_kept_row_is_exported_once(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    facts = attendance_jobs.attendance_export(spark, root)
    assert facts.groupBy("upload_id", "row_no").count().where("count > 1").count() == 0
    dash = attendance_jobs.attendance_dashboard(spark, root)
    assert dash.count() == facts.count()
    per_month = dash.groupBy("employee_name", F.trunc("work_date", "month")).agg(
        F.count(F.lit(1)).alias("n"), F.max("row_in_month").alias("top"), F.min("row_in_month").alias("low"))
    assert per_month.where((F.col("n") != F.col("top")) | (F.col("low") != 1)).count() == 0
