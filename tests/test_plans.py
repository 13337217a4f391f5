"""Physical plans: no Python evaluation, no cartesian products, pruned scans."""

import os

from timepay.operators.joins import spread
from timepay.plans import attendance_jobs, master_jobs, payroll_jobs, writers
from timepay.sources.tables import Tables

JOBS = [attendance_jobs.attendance_export, attendance_jobs.attendance_dashboard,
        attendance_jobs.monthly_attendance_report, payroll_jobs.payroll_run,
        payroll_jobs.payroll_exceptions, attendance_jobs.late_arrival_ranking,
        master_jobs.contract_cost_trend, master_jobs.staff_upsert, master_jobs.loan_schedule_apply,
        attendance_jobs.attendance_quality_report]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_and_no_cartesian(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for job in JOBS:
        plan = _plan(job(spark, root))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (job.__name__, bad)


def test_scans_read_only_needed_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = _plan(attendance_jobs.roster(spark, root))
    assert "ReadSchema: struct<upload_id:bigint,row_no:bigint,employee_name:string>" in plan
    assert "terminal" not in _plan(attendance_jobs.monthly_attendance_report(spark, root))


def test_cutoff_filter_reaches_the_scan(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = _plan(attendance_jobs.daily_facts_as_of(spark, root))
    assert "PushedFilters: [IsNotNull(uploaded_at), LessThanOrEqual(uploaded_at" in plan


def test_rows_are_shuffled_once(spark, data_dir):
    """Ownership, copies and row numbers share one partitioning; only names and dates are shuffled besides."""
    exchanges = [line for line in _plan_nodes(attendance_jobs.attendance_dashboard(spark, os.path.join(data_dir, "sf0.001")))
                 if "Exchange" in line[0] and "clock_in" in line[1]]
    assert len(exchanges) == 1


def _plan_nodes(df):
    """Name and output columns of each node of the physical plan."""
    def walk(node):
        yield node.nodeName(), node.output().mkString(",")
        children = node.children()
        for i in range(children.size()):
            yield from walk(children.apply(i))
    return list(walk(df._jdf.queryExecution().executedPlan().initialPlan()))


def test_only_keys_and_dates_are_read_to_find_rejected_uploads(spark, data_dir):
    plan = _plan(attendance_jobs.upload_date_rejects(spark, os.path.join(data_dir, "sf0.001")))
    assert "clock_in" not in plan and "employee_name" not in plan


def test_clock_files_are_parsed_once(spark, data_dir, scratch):
    """The payroll reads the punches several times, but from a stored table."""
    clock, missing = os.path.join(scratch, "clock.csv"), os.path.join(scratch, "missing")
    with open(clock, "w", encoding="utf-8") as file:  # a made-up export
        file.write("Date,Name,Work Time,Clock In,Clock Out,Absent\n1/6/2025,Asha K,08:53,08:01,18:30,\n")
    types = Tables(spark, os.path.join(data_dir, "sf0.001")).staff_types
    plan = _plan(writers.payroll_from_csv(spark, clock, missing, types, missing, missing))
    assert "FileScan parquet" in plan and "FileScan csv" not in plan


def test_tasks_grow_with_the_table(spark, scratch):
    counts = []
    for rows in (20_000, 80_000):
        path = os.path.join(scratch, str(rows))
        spark.range(rows).write.parquet(path)
        table = spark.read.parquet(path)
        counts.append(spread(table, ["id"], like=table, bytes_per_task=1000).rdd.getNumPartitions())
    assert counts[1] > 2 * counts[0] > spark.sparkContext.defaultParallelism
