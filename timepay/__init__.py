"""timepay: attendance and payroll analytics as Spark jobs.

Time-clock exports become daily work facts; these combine with the employee
master, public holidays and monthly deductions into monthly attendance,
payroll, payslips and cost reports for every employee and month at once.
Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own column expressions, so Catalyst can push filters into the scans, prune
columns and fuse the arithmetic into whole-stage code.
"""

from timepay.policy import PayPolicy, DEFAULT_POLICY

__all__ = ["PayPolicy", "DEFAULT_POLICY"]
