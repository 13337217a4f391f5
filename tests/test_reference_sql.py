"""Spark jobs against their plain SQL statements, run in DuckDB on the same tables."""

import os

import pytest

from tests.oracle import compare
from timepay.plans import (attendance_jobs, attendance_sql, master_jobs, master_sql, payroll_jobs,
                           payroll_sql)

CASES = [
    ("attendance_export", attendance_jobs.attendance_export, attendance_sql.ATTENDANCE_EXPORT_SQL),
    ("monthly_attendance_report", attendance_jobs.monthly_attendance_report, attendance_sql.MONTHLY_ATTENDANCE_REPORT_SQL),
    ("daily_facts_as_of", attendance_jobs.daily_facts_as_of, attendance_sql.DAILY_FACTS_AS_OF_SQL),
    ("attendance_dashboard", attendance_jobs.attendance_dashboard, attendance_sql.ATTENDANCE_DASHBOARD_SQL),
    ("late_early_summary", attendance_jobs.late_early_summary, attendance_sql.LATE_EARLY_SUMMARY_SQL),
    ("late_arrival_ranking", attendance_jobs.late_arrival_ranking, attendance_sql.LATE_ARRIVAL_RANKING_SQL),
    ("daily_headcount", attendance_jobs.daily_headcount, attendance_sql.DAILY_HEADCOUNT_SQL),
    ("absences_list", attendance_jobs.absences_list, attendance_sql.ABSENCES_LIST_SQL),
    ("holiday_work_days", attendance_jobs.holiday_work_days, attendance_sql.HOLIDAY_WORK_DAYS_SQL),
    ("month_export_extract", attendance_jobs.month_export_extract, attendance_sql.MONTH_EXPORT_EXTRACT_SQL),
    ("day_credit_basis_diff", attendance_jobs.day_credit_basis_diff, attendance_sql.DAY_CREDIT_BASIS_DIFF_SQL),
    ("overnight_punches", attendance_jobs.overnight_punches, attendance_sql.OVERNIGHT_PUNCHES_SQL),
    ("shared_name_days", attendance_jobs.shared_name_days, attendance_sql.SHARED_NAME_DAYS_SQL),
    ("daily_facts_backfill", attendance_jobs.daily_facts_backfill, attendance_sql.DAILY_FACTS_BACKFILL_SQL),
    ("correction_diff", attendance_jobs.correction_diff, attendance_sql.CORRECTION_DIFF_SQL),
    ("upload_date_rejects", attendance_jobs.upload_date_rejects, attendance_sql.UPLOAD_DATE_REJECTS_SQL),
    ("roster", attendance_jobs.roster, attendance_sql.ROSTER_SQL),
    ("unmatched_clock_names", attendance_jobs.unmatched_clock_names, attendance_sql.UNMATCHED_CLOCK_NAMES_SQL),
    ("attendance_quality_report", attendance_jobs.attendance_quality_report,
     attendance_sql.ATTENDANCE_QUALITY_REPORT_SQL),
    ("filter_options", attendance_jobs.filter_options, attendance_sql.FILTER_OPTIONS_SQL),
    ("unrecorded_days", attendance_jobs.unrecorded_days, attendance_sql.UNRECORDED_DAYS_SQL),
    ("dashboard_month_summary", attendance_jobs.dashboard_month_summary, attendance_sql.DASHBOARD_MONTH_SUMMARY_SQL),
    ("payroll_month_changes", payroll_jobs.payroll_month_changes, payroll_sql.PAYROLL_MONTH_CHANGES_SQL),
    ("cost_summary_by_type", master_jobs.cost_summary_by_type, master_sql.COST_SUMMARY_BY_TYPE_SQL),
    ("payroll_run", payroll_jobs.payroll_run, payroll_sql.PAYROLL_RUN_SQL),
    ("period_payroll", payroll_jobs.period_payroll, payroll_sql.PERIOD_PAYROLL_SQL),
    ("employee_month_pay", payroll_jobs.employee_month_pay, payroll_sql.EMPLOYEE_MONTH_PAY_SQL),
    ("employee_year_summary", payroll_jobs.employee_year_summary, payroll_sql.EMPLOYEE_YEAR_SUMMARY_SQL),
    ("payroll_reconciliation", payroll_jobs.payroll_reconciliation, payroll_sql.PAYROLL_RECONCILIATION_SQL),
    ("payroll_by_department", payroll_jobs.payroll_by_department, payroll_sql.PAYROLL_BY_DEPARTMENT_SQL),
    ("overtime_by_department", payroll_jobs.overtime_by_department, payroll_sql.OVERTIME_BY_DEPARTMENT_SQL),
    ("absence_by_department", payroll_jobs.absence_by_department, payroll_sql.ABSENCE_BY_DEPARTMENT_SQL),
    ("bonus_eligibility", payroll_jobs.bonus_eligibility, payroll_sql.BONUS_ELIGIBILITY_SQL),
    ("statutory_remittance", payroll_jobs.statutory_remittance, payroll_sql.STATUTORY_REMITTANCE_SQL),
    ("negative_net_pay", payroll_jobs.negative_net_pay, payroll_sql.NEGATIVE_NET_PAY_SQL),
    ("payroll_exceptions", payroll_jobs.payroll_exceptions, payroll_sql.PAYROLL_EXCEPTIONS_SQL),
    ("payslip_batches", payroll_jobs.payslip_batches, payroll_sql.PAYSLIP_BATCHES_SQL),
    ("payroll_adjustments", payroll_jobs.payroll_adjustments, payroll_sql.PAYROLL_ADJUSTMENTS_SQL),
    ("staff_current", master_jobs.staff_current, master_sql.STAFF_CURRENT_SQL),
    ("pay_rates", master_jobs.pay_rates, master_sql.PAY_RATES_SQL),
    ("staff_selection", master_jobs.staff_selection, master_sql.STAFF_SELECTION_SQL),
    ("staff_duplicates", master_jobs.staff_duplicates, master_sql.STAFF_DUPLICATES_SQL),
    ("input_validation", master_jobs.input_validation, master_sql.INPUT_VALIDATION_SQL),
    ("deduction_orphans", master_jobs.deduction_orphans, master_sql.DEDUCTION_ORPHANS_SQL),
    ("repeated_deduction_keys", master_jobs.repeated_deduction_keys, master_sql.REPEATED_DEDUCTION_KEYS_SQL),
    ("deduction_upsert", master_jobs.deduction_upsert, master_sql.DEDUCTION_UPSERT_SQL),
    ("advance_entry", master_jobs.advance_entry, master_sql.ADVANCE_ENTRY_SQL),
    ("deduction_report", master_jobs.deduction_report, master_sql.DEDUCTION_REPORT_SQL),
    ("deduction_totals", master_jobs.deduction_totals, master_sql.DEDUCTION_TOTALS_SQL),
    ("first_loan_instalment", master_jobs.first_loan_instalment, master_sql.FIRST_LOAN_INSTALMENT_SQL),
    ("loan_balance_remaining", master_jobs.loan_balance_remaining, master_sql.LOAN_BALANCE_REMAINING_SQL),
    ("loan_expansion", master_jobs.loan_expansion, master_sql.LOAN_EXPANSION_SQL),
    ("loan_overlap_report", master_jobs.loan_overlap_report, master_sql.LOAN_OVERLAP_REPORT_SQL),
    ("loan_schedule_apply", master_jobs.loan_schedule_apply, master_sql.LOAN_SCHEDULE_APPLY_SQL),
    ("holiday_add", master_jobs.holiday_add, master_sql.HOLIDAY_ADD_SQL),
    ("holiday_replace", master_jobs.holiday_replace, master_sql.HOLIDAY_REPLACE_SQL),
    ("holiday_delete", master_jobs.holiday_delete, master_sql.HOLIDAY_DELETE_SQL),
    ("holiday_report", master_jobs.holiday_report, master_sql.HOLIDAY_REPORT_SQL),
    ("month_calendar", master_jobs.month_calendar, master_sql.MONTH_CALENDAR_SQL),
    ("contract_cost", master_jobs.contract_cost, master_sql.CONTRACT_COST_SQL),
    ("contract_cost_by_group", master_jobs.contract_cost_by_group, master_sql.CONTRACT_COST_BY_GROUP_SQL),
    ("company_total_cost", master_jobs.company_total_cost, master_sql.COMPANY_TOTAL_COST_SQL),
    ("contract_cost_trend", master_jobs.contract_cost_trend, master_sql.CONTRACT_COST_TREND_SQL),
    ("manual_payroll", master_jobs.manual_payroll, master_sql.MANUAL_PAYROLL_SQL),
    ("staff_upsert", master_jobs.staff_upsert, master_sql.STAFF_UPSERT_SQL),
    ("staff_upsert_rejects", master_jobs.staff_upsert_rejects, master_sql.STAFF_UPSERT_REJECTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, name, job, sql):
    root = os.path.join(data_dir, folder)
    only_spark, only_sql = compare(job(spark, root), root, sql)
    assert only_spark == [] and only_sql == [], (only_spark[:3], only_sql[:3])
