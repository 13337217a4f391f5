"""Plain SQL statements of what the payroll jobs return (DuckDB dialect).

Built on the monthly report statement; the tables are registered as views
under their own names.
"""

import re

from timepay.plans.attendance_sql import MONTHLY_REPORT_CTE

PAYROLL_CTE = MONTHLY_REPORT_CTE + r""",
cur AS (
    SELECT * FROM staff QUALIFY row_number() OVER (PARTITION BY employee_name ORDER BY seq) = 1
),
ded AS (
    SELECT * FROM pay_deductions
    QUALIFY row_number() OVER (PARTITION BY employee_name, year, month ORDER BY seq) = 1
),
base AS (
    SELECT r.*, c.employee_type, c.epf_no, c.basic_salary, c.bra, c.normal_rate, c.sunday_rate,
           c.attendance_bonus, c.other_allowances, c.meal_allowance,
           coalesce(ty.fixed_salary, false) AS fixed,
           CAST(c.basic_salary + c.bra AS DECIMAL(18,2)) AS salary_for_epf,
           CAST(ceil(ceil(c.normal_rate / 8) * 1.5) AS DECIMAL(18,2)) AS ot_hourly,
           r.working_days - r.mf_holidays - 2 AS threshold,
           CASE WHEN d.seq IS NULL THEN 0 ELSE d.advance END AS advance,
           CASE WHEN d.seq IS NULL THEN 0 ELSE d.loan END AS loan
    FROM report r
    JOIN cur c USING (employee_name)
    LEFT JOIN staff_types ty ON ty.type_name = c.employee_type
    LEFT JOIN ded d ON d.employee_name = r.employee_name AND d.year = year(r.period)
                   AND d.month = monthname(r.period)
),
pay AS (
    SELECT *,
           CASE WHEN fixed THEN salary_for_epf
                ELSE (weekday_full + weekday_half * 0.5) * normal_rate END AS base_pay,
           CASE WHEN fixed THEN 0 ELSE ot_hours_paid * ot_hourly END AS ot_pay,
           CASE WHEN fixed THEN 0
                ELSE (sunday_full + sunday_half * 0.5) * sunday_rate END AS sunday_pay,
           CASE WHEN fixed THEN attendance_bonus
                WHEN weekday_full >= threshold THEN attendance_bonus ELSE 0 END AS bonus,
           round_even(salary_for_epf * 0.08, 2) AS epf_8,
           round_even(salary_for_epf * 0.12, 2) AS epf_12,
           round_even(salary_for_epf * 0.03, 2) AS etf_3
    FROM base
),
payroll AS (
    SELECT employee_name, employee_type, epf_no, period, weekday_full, weekday_half, sunday_full,
           sunday_half, ot_hours_paid, normal_rate, ot_hourly, basic_salary, bra, salary_for_epf,
           CAST(base_pay AS DECIMAL(18,4)) AS base_pay, CAST(ot_pay AS DECIMAL(18,4)) AS ot_pay,
           CAST(sunday_pay AS DECIMAL(18,4)) AS sunday_pay, CAST(bonus AS DECIMAL(18,4)) AS bonus,
           other_allowances, meal_allowance,
           CAST(base_pay + ot_pay + sunday_pay + bonus + other_allowances + meal_allowance
                AS DECIMAL(18,4)) AS gross,
           CAST(advance AS DECIMAL(18,2)) AS advance, CAST(loan AS DECIMAL(18,2)) AS loan,
           CAST(epf_8 AS DECIMAL(18,2)) AS epf_8,
           CAST(base_pay + ot_pay + sunday_pay + bonus + other_allowances + meal_allowance
                - advance - loan - epf_8 AS DECIMAL(18,4)) AS net,
           CAST(epf_12 AS DECIMAL(18,2)) AS epf_12, CAST(etf_3 AS DECIMAL(18,2)) AS etf_3
    FROM pay
)
"""

PAYROLL_RUN_SQL = "WITH " + PAYROLL_CTE + "SELECT * FROM payroll\n"

PERIOD_PAYROLL_SQL = "WITH " + PAYROLL_CTE + r"""
SELECT employee_name, employee_type, period, gross, advance, loan, epf_8, net
FROM payroll WHERE period = DATE '2024-01-01'
"""

EMPLOYEE_MONTH_PAY_SQL = "WITH " + PAYROLL_CTE + r"""
SELECT * FROM payroll
WHERE period = DATE '2024-06-01'
  AND employee_name = (SELECT arg_min(employee_name, seq) FROM staff)
"""

EMPLOYEE_YEAR_SUMMARY_SQL = "WITH " + PAYROLL_CTE + r"""
SELECT employee_name, CAST(year(period) AS INTEGER) AS year, count(*) AS months,
       CAST(coalesce(sum(gross), 0) AS DECIMAL(18,4)) AS gross,
       CAST(coalesce(sum(net), 0) AS DECIMAL(18,4)) AS net,
       CAST(coalesce(sum(advance), 0) AS DECIMAL(18,2)) AS advance,
       CAST(coalesce(sum(loan), 0) AS DECIMAL(18,2)) AS loan,
       CAST(coalesce(sum(epf_8), 0) AS DECIMAL(18,2)) AS epf_8,
       CAST(coalesce(sum(epf_12), 0) AS DECIMAL(18,2)) AS epf_12,
       CAST(coalesce(sum(etf_3), 0) AS DECIMAL(18,2)) AS etf_3,
       count(*) FILTER (WHERE gross IS NULL OR net IS NULL) AS null_months
FROM payroll GROUP BY employee_name, year(period)
"""

PAYROLL_RECONCILIATION_SQL = "WITH " + PAYROLL_CTE + r"""
SELECT p.employee_name, p.period, p.gross,
       CAST(coalesce(c.basic_salary, 0) + coalesce(c.bra, 0) + coalesce(c.other_allowances, 0)
            + coalesce(c.meal_allowance, 0) + coalesce(c.attendance_bonus, 0) AS DECIMAL(18,2)) AS contract_gross,
       CAST(p.gross - (coalesce(c.basic_salary, 0) + coalesce(c.bra, 0) + coalesce(c.other_allowances, 0)
            + coalesce(c.meal_allowance, 0) + coalesce(c.attendance_bonus, 0)) AS DECIMAL(18,4)) AS difference
FROM payroll p JOIN cur c USING (employee_name)
"""

PAYROLL_BY_DEPARTMENT_SQL = "WITH " + PAYROLL_CTE + r"""
SELECT p.period, c.department, count(*) AS employees,
       CAST(coalesce(sum(p.gross), 0) AS DECIMAL(18,4)) AS gross,
       CAST(coalesce(sum(p.net), 0) AS DECIMAL(18,4)) AS net,
       CAST(coalesce(sum(p.epf_8), 0) AS DECIMAL(18,2)) AS epf_8,
       CAST(coalesce(sum(p.epf_12), 0) AS DECIMAL(18,2)) AS epf_12,
       CAST(coalesce(sum(p.etf_3), 0) AS DECIMAL(18,2)) AS etf_3
FROM payroll p JOIN cur c USING (employee_name) GROUP BY p.period, c.department
"""

OVERTIME_BY_DEPARTMENT_SQL = "WITH " + PAYROLL_CTE + r"""
SELECT p.period, c.department, CAST(coalesce(sum(p.ot_hours_paid), 0) AS BIGINT) AS ot_hours,
       CAST(coalesce(sum(p.ot_pay), 0) AS DECIMAL(18,4)) AS ot_pay,
       count(*) FILTER (WHERE p.ot_hours_paid > 0) AS employees_with_ot
FROM payroll p JOIN cur c USING (employee_name) GROUP BY p.period, c.department
"""

ABSENCE_BY_DEPARTMENT_SQL = "WITH " + PAYROLL_CTE + r""",
rows_per AS (SELECT employee_name, period, count(*) AS n FROM facts2 GROUP BY employee_name, period)
SELECT r.period, c.department, CAST(sum(r.absences) AS BIGINT) AS absences,
       CAST(sum(x.n) AS BIGINT) AS attendance_rows,
       CASE WHEN sum(x.n) > 0 THEN CAST(sum(r.absences) AS DOUBLE) / sum(x.n) END AS absence_share
FROM report r JOIN cur c USING (employee_name) JOIN rows_per x USING (employee_name, period)
GROUP BY r.period, c.department
"""

BONUS_ELIGIBILITY_SQL = "WITH " + PAYROLL_CTE + r"""
SELECT employee_name, period, CAST(threshold AS INTEGER) AS threshold, weekday_full,
       weekday_full >= threshold AS eligible, attendance_bonus AS bonus_offered,
       CAST(CASE WHEN weekday_full >= threshold THEN attendance_bonus ELSE 0 END AS DECIMAL(18,2)) AS bonus
FROM pay WHERE NOT fixed
"""

STATUTORY_REMITTANCE_SQL = "WITH " + PAYROLL_CTE + r"""
SELECT period, count(*) AS employees,
       count(*) FILTER (WHERE epf_no IS NOT NULL AND trim(epf_no) <> '') AS with_epf_no,
       CAST(coalesce(sum(salary_for_epf), 0) AS DECIMAL(18,2)) AS salary_for_epf,
       CAST(coalesce(sum(epf_8), 0) AS DECIMAL(18,2)) AS epf_8,
       CAST(coalesce(sum(epf_12), 0) AS DECIMAL(18,2)) AS epf_12,
       CAST(coalesce(sum(epf_8), 0) + coalesce(sum(epf_12), 0) AS DECIMAL(18,2)) AS epf_total,
       CAST(coalesce(sum(etf_3), 0) AS DECIMAL(18,2)) AS etf_3
FROM payroll GROUP BY period
"""

NEGATIVE_NET_PAY_SQL = "WITH " + PAYROLL_CTE + r"""
SELECT employee_name, period, gross, advance, loan, epf_8, net FROM payroll WHERE net < 0
"""

PAYROLL_EXCEPTIONS_SQL = "WITH " + PAYROLL_CTE + r""",
months AS (SELECT list(DISTINCT period) AS all_periods FROM report),
seen AS (SELECT employee_name, list(period) AS periods FROM report GROUP BY employee_name),
names AS (SELECT DISTINCT employee_name FROM staff)
SELECT employee_name, period, 'no_attendance' AS reason FROM (
    SELECT n.employee_name,
           unnest(list_filter((SELECT all_periods FROM months),
                              lambda p: NOT list_contains(coalesce(s.periods, []), p))) AS period
    FROM names n LEFT JOIN seen s USING (employee_name))
UNION ALL
SELECT r.employee_name, r.period, 'no_master_row' FROM report r
WHERE r.employee_name NOT IN (SELECT employee_name FROM names)
"""

PAYSLIP_BATCHES_SQL = "WITH " + PAYROLL_CTE + r""",
numbered AS (
    SELECT p.period, p.employee_name,
           row_number() OVER (PARTITION BY p.period ORDER BY c.seq) AS n
    FROM payroll p JOIN cur c USING (employee_name)
)
SELECT period, CAST((n - 1) // 3 AS INTEGER) AS batch, list(employee_name ORDER BY n) AS employee_names
FROM numbered GROUP BY period, (n - 1) // 3
"""


def _renamed(cte: str, prefix: str) -> str:
    """The same steps under prefixed step names, so two runs can sit in one statement."""
    for name in re.findall(r"^(\w+) AS \(", cte, re.M):
        cte = re.sub(rf"\b{name}\b", prefix + name, cte)
    return cte


# Payroll from the uploads that had arrived by the cutoff, against payroll from all uploads.
PAYROLL_ADJUSTMENTS_SQL = (
    "WITH "
    + _renamed(PAYROLL_CTE.replace(
        "FROM punches",
        "FROM (SELECT * FROM punches WHERE uploaded_at <= TIMESTAMP '2025-01-01 00:00:00')"), "b_")
    + ", " + PAYROLL_CTE + r"""
SELECT coalesce(a.employee_name, b.employee_name) AS employee_name,
       coalesce(a.period, b.period) AS period,
       b.gross AS gross_before, a.gross AS gross_after, b.net AS net_before, a.net AS net_after,
       CAST(a.net - b.net AS DECIMAL(18,4)) AS net_change
FROM b_payroll b FULL OUTER JOIN payroll a ON a.employee_name = b.employee_name AND a.period = b.period
WHERE b.gross IS DISTINCT FROM a.gross OR b.net IS DISTINCT FROM a.net
""")

PAYROLL_MONTH_CHANGES_SQL = "WITH " + PAYROLL_CTE + r""",
compared AS (
    SELECT b.gross AS gross_before, b.net AS net_before, a.gross AS gross_after, a.net AS net_after,
           coalesce(a.employee_name, b.employee_name) AS employee_name,
           coalesce(a.period, CAST(b.period + INTERVAL 1 MONTH AS DATE)) AS period,
           CASE WHEN b.period IS NULL THEN 'joined' WHEN a.period IS NULL THEN 'left' ELSE 'both' END AS status
    FROM payroll a FULL JOIN payroll b ON a.employee_name = b.employee_name AND a.period = b.period + INTERVAL 1 MONTH
)
SELECT employee_name, period, status, gross_before, gross_after, net_before, net_after,
       net_after - net_before AS net_change
FROM compared
WHERE period > (SELECT min(period) FROM payroll) AND period <= (SELECT max(period) FROM payroll)
"""
