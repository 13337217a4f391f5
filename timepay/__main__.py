"""Command line: run a job over a folder of input tables.

    python -m timepay load-csv --clock "/data/csv/clock/*.csv" --staff /data/csv/staff.csv --tables /data/tables
    python -m timepay list
    python -m timepay run payroll_run --tables /data/tables --out /data/out/payroll.parquet
    python -m timepay run period_payroll --tables /data/tables --param month=2024-06-01 --show 20
    python -m timepay export-facts --tables /data/tables --facts /data/facts
    python -m timepay payroll --tables /data/tables --out /data/payroll --skipped /data/skipped
    python -m timepay payroll --tables /data/tables --facts /data/facts --month 2024-06-01 \
        --out /data/payroll
    python -m timepay payslips --tables /data/tables --out /data/slips --layout both --company "Acme"
    python -m timepay month-extract --tables /data/tables --month 2025-06-01 --out /data/extract
    python -m timepay stream --tables /data/tables --landing /data/landing --facts /data/facts \
        --state /data/state --checkpoint /data/checkpoint
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from timepay.plans import attendance_jobs, master_jobs, payroll_jobs, writers


def job_catalog() -> dict:
    """Every job function taking (spark, root, **params), by name."""
    jobs = {}
    for module in (attendance_jobs, payroll_jobs, master_jobs, writers):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            if list(signature.parameters)[:2] == ["spark", "root"] and signature.return_annotation == "DataFrame":
                jobs[name] = fn
    return jobs


def _params(pairs: list[str]) -> dict:
    out = {}
    for pair in pairs or []:
        key, _, value = pair.partition("=")
        if value.startswith("[") and value.endswith("]"):
            out[key] = [v for v in value[1:-1].split(",") if v]
        elif value.lstrip("-").isdigit():
            out[key] = int(value)
        else:
            out[key] = value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="timepay", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    lc = sub.add_parser("load-csv", help="write the input tables from CSV files")
    for flag in ("--clock", "--staff", "--tables"):
        lc.add_argument(flag, required=True)
    for flag in ("--deductions", "--holidays", "--staff-types"):
        lc.add_argument(flag)
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--out")
    run.add_argument("--format", default="parquet")
    run.add_argument("--param", action="append")
    run.add_argument("--show", type=int, default=0)
    ef = sub.add_parser("export-facts", help="store daily facts and rejected uploads")
    ef.add_argument("--tables", required=True)
    ef.add_argument("--facts", required=True)
    ef.add_argument("--after", help="only uploads that arrived after this moment (earlier ones are stored already)")
    ef.add_argument("--until", help="only uploads that had arrived by this moment")
    pr = sub.add_parser("payroll", help="write payroll by period and the people skipped")
    pr.add_argument("--tables", required=True)
    pr.add_argument("--out", required=True)
    pr.add_argument("--skipped", help="also write the people skipped (reads the punches)")
    pr.add_argument("--facts", help="read stored daily facts instead of the punches")
    pr.add_argument("--month", action="append", help="limit to these months (yyyy-mm-01)")
    ps = sub.add_parser("payslips", help="write one slip file per period")
    ps.add_argument("--tables", required=True)
    ps.add_argument("--out", required=True)
    ps.add_argument("--layout", default="both")
    ps.add_argument("--company", default="Company")
    me = sub.add_parser("month-extract", help="write one CSV per employee for a month")
    me.add_argument("--tables", required=True)
    me.add_argument("--month", required=True)
    me.add_argument("--out", required=True)
    st = sub.add_parser("stream", help="ingest upload files as they arrive")
    for flag in ("--tables", "--landing", "--facts", "--state", "--checkpoint"):
        st.add_argument(flag, required=True)
    st.add_argument("--files-per-batch", type=int, help="by default a batch is limited by its size in bytes")
    st.add_argument("--continuous", action="store_true")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(job_catalog().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0

    spark = SparkSession.builder.appName("timepay").getOrCreate()
    if args.command == "load-csv":
        writers.load_csv_tables(spark, args.tables, args.clock, args.staff, args.deductions, args.holidays, args.staff_types)
    elif args.command == "run":
        df = job_catalog()[args.job](spark, args.tables, **_params(args.param))
        if args.out:
            df.write.mode("errorifexists").format(args.format).option("header", "true").save(args.out)
        if args.show or not args.out:
            df.show(args.show or 20, truncate=False)
    elif args.command == "export-facts":
        writers.load_uploads(spark, args.tables, args.facts, args.after, args.until)
    elif args.command == "payroll":
        from timepay.sources.sinks import write_payroll, write_rejects

        if args.facts:
            pay = writers.payroll_from_facts(spark, args.tables, args.facts, args.month)
        else:
            pay = payroll_jobs.payroll_run(spark, args.tables)
        write_payroll(pay, args.out)
        if args.skipped:
            write_rejects(payroll_jobs.payroll_exceptions(spark, args.tables), args.skipped)
    elif args.command == "payslips":
        writers.write_period_payslips(spark, args.tables, args.out, args.layout, args.company)
    elif args.command == "month-extract":
        writers.month_extract_files(spark, args.tables, args.month, args.out)
    elif args.command == "stream":
        from timepay.sources.tables import Tables
        from timepay.streaming.ingest import start_ingest

        query = start_ingest(spark, args.landing, args.facts, args.state, args.checkpoint,
                             Tables(spark, args.tables).public_holidays, args.files_per_batch,
                             available_now=not args.continuous)
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
