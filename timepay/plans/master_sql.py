"""Plain SQL statements of what the master, deduction, loan, holiday, cost and
manual-entry jobs return (DuckDB dialect, tables registered under their names)."""

MONTHS = ("'January','February','March','April','May','June','July','August','September',"
          "'October','November','December'")

STAFF_CURRENT_SQL = r"""
SELECT employee_name, seq, employee_type, epf_no, basic_salary, bra, normal_rate, sunday_rate,
       attendance_bonus, other_allowances, meal_allowance, department
FROM staff QUALIFY row_number() OVER (PARTITION BY employee_name ORDER BY seq) = 1
"""

PAY_RATES_SQL = r"""
WITH cur AS (SELECT * FROM staff QUALIFY row_number() OVER (PARTITION BY employee_name ORDER BY seq) = 1)
SELECT employee_name,
       CAST(basic_salary + bra AS DECIMAL(18,2)) AS salary_for_epf,
       CAST(ceil(normal_rate / 8) AS DECIMAL(18,2)) AS normal_hourly,
       CAST(ceil(ceil(normal_rate / 8) * 1.5) AS DECIMAL(18,2)) AS ot_hourly,
       CAST(round_even((basic_salary + bra) * 0.08, 2) AS DECIMAL(18,2)) AS epf_8,
       CAST(round_even((basic_salary + bra) * 0.12, 2) AS DECIMAL(18,2)) AS epf_12,
       CAST(round_even((basic_salary + bra) * 0.03, 2) AS DECIMAL(18,2)) AS etf_3
FROM cur
"""

STAFF_SELECTION_SQL = r"""
SELECT employee_name, seq, department, employee_type
FROM staff QUALIFY row_number() OVER (PARTITION BY employee_name ORDER BY seq) = 1
"""

DEDUCTION_ORPHANS_SQL = r"""
SELECT seq, employee_name, year, month, advance, loan FROM pay_deductions
WHERE employee_name NOT IN (SELECT employee_name FROM staff)
"""

REPEATED_DEDUCTION_KEYS_SQL = r"""
SELECT employee_name, year, month, count(*) AS rows, min(seq) AS charged_seq,
       arg_min(advance, seq) AS charged_advance, arg_min(loan, seq) AS charged_loan,
       CAST(sum(coalesce(advance, 0)) AS DECIMAL(18,2)) AS all_advance,
       CAST(sum(coalesce(loan, 0)) AS DECIMAL(18,2)) AS all_loan
FROM pay_deductions GROUP BY employee_name, year, month HAVING count(*) >= 2
"""

_UPSERT = r"""
WITH ch AS (SELECT * FROM {changes}),
latest AS (
    SELECT employee_name, year, month,
           arg_max(advance, change_id) FILTER (WHERE advance IS NOT NULL) AS new_advance,
           arg_max(loan, change_id) FILTER (WHERE loan IS NOT NULL) AS new_loan
    FROM ch GROUP BY employee_name, year, month
)
SELECT d.employee_name, d.year, d.month,
       coalesce(l.new_advance, d.advance) AS advance, coalesce(l.new_loan, d.loan) AS loan
FROM pay_deductions d LEFT JOIN latest l USING (employee_name, year, month)
UNION ALL
SELECT employee_name, year, month, CAST(coalesce(new_advance, 0) AS DECIMAL(18,2)),
       CAST(coalesce(new_loan, 0) AS DECIMAL(18,2))
FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM pay_deductions d WHERE d.employee_name = l.employee_name
                  AND d.year = l.year AND d.month = l.month)
"""

DEDUCTION_UPSERT_SQL = _UPSERT.format(changes="deduction_changes")
ADVANCE_ENTRY_SQL = _UPSERT.format(
    changes="(SELECT change_id, employee_name, year, month, advance, CAST(NULL AS DECIMAL(18,2)) AS loan "
            "FROM deduction_changes WHERE advance IS NOT NULL)")

DEDUCTION_REPORT_SQL = r"""
SELECT seq, employee_name, year, month, advance, loan,
       CAST(row_number() OVER (ORDER BY employee_name COLLATE "C",
            list_position([""" + MONTHS + r"""], month) NULLS LAST, month COLLATE "C", seq) AS INTEGER)
           AS report_rank
FROM pay_deductions WHERE year = 2024
"""

DEDUCTION_TOTALS_SQL = r"""
SELECT CAST(coalesce(sum(coalesce(advance, 0)), 0) AS DECIMAL(18,2)) AS total_advance,
       CAST(coalesce(sum(coalesce(loan, 0)), 0) AS DECIMAL(18,2)) AS total_loan
FROM pay_deductions WHERE year = 2024
"""

FIRST_LOAN_INSTALMENT_SQL = r"""
SELECT employee_name,
       CAST(coalesce(arg_min(loan, seq) FILTER (WHERE loan > 0), 0) AS DECIMAL(18,2)) AS first_loan
FROM pay_deductions GROUP BY employee_name
"""

LOAN_BALANCE_REMAINING_SQL = r"""
WITH charged AS (
    SELECT *, make_date(year, list_position([""" + MONTHS + r"""], month), 1) AS period
    FROM pay_deductions
    WHERE list_position([""" + MONTHS + r"""], month) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_name, year, month ORDER BY seq) = 1
)
SELECT employee_name, count(*) AS months_remaining,
       CAST(sum(loan) AS DECIMAL(18,2)) AS remaining_total, max(period) AS last_period
FROM charged WHERE period >= DATE '2025-01-01' AND loan > 0 GROUP BY employee_name
"""

LOAN_CTE = r"""
valid AS (
    SELECT * FROM loan_requests
    WHERE instalment IS NOT NULL AND instalment >= 0
      AND date_trunc('month', end_date) >= date_trunc('month', start_date)
),
expanded AS (
    SELECT request_id, employee_name,
           CAST(unnest(generate_series(date_trunc('month', start_date), date_trunc('month', end_date),
                                       INTERVAL 1 MONTH)) AS DATE) AS period,
           CAST(date_diff('month', date_trunc('month', start_date), date_trunc('month', end_date)) + 1
                AS INTEGER) AS months,
           instalment
    FROM valid
),
wins AS (
    SELECT employee_name, period, count(*) AS requests, max(request_id) AS winning_request_id,
           arg_max(instalment, request_id) AS winning_instalment, sum(instalment) AS all_instalments
    FROM expanded GROUP BY employee_name, period
)
"""

LOAN_EXPANSION_SQL = "WITH " + LOAN_CTE + "SELECT * FROM expanded\n"

LOAN_OVERLAP_REPORT_SQL = "WITH " + LOAN_CTE + r"""
SELECT employee_name, period, requests, winning_request_id, winning_instalment,
       CAST(all_instalments - winning_instalment AS DECIMAL(18,2)) AS replaced_total
FROM wins WHERE requests >= 2
"""

LOAN_SCHEDULE_APPLY_SQL = "WITH " + LOAN_CTE + r""",
w AS (SELECT employee_name, CAST(year(period) AS INTEGER) AS year, monthname(period) AS month,
             winning_instalment FROM wins)
SELECT d.employee_name, d.year, d.month, d.advance,
       CASE WHEN w.winning_instalment IS NOT NULL THEN w.winning_instalment ELSE d.loan END AS loan
FROM pay_deductions d LEFT JOIN w USING (employee_name, year, month)
UNION ALL
SELECT employee_name, year, month, CAST(0 AS DECIMAL(18,2)), winning_instalment
FROM w WHERE NOT EXISTS (SELECT 1 FROM pay_deductions d WHERE d.employee_name = w.employee_name
                         AND d.year = w.year AND d.month = w.month)
"""

EDITS_CTE = r"""
edits AS (
    SELECT *, CASE WHEN regexp_full_match(trim(holiday_date), '\d{4}-\d{2}-\d{2}')
                   THEN CAST(try_strptime(trim(holiday_date), '%Y-%m-%d') AS DATE) END AS edit_date
    FROM holiday_edits
)
"""

HOLIDAY_ADD_SQL = "WITH " + EDITS_CTE + r""",
adds AS (
    SELECT edit_date AS holiday_date, arg_min(holiday_name, edit_id) AS holiday_name,
           min(edit_id) AS order_id
    FROM edits WHERE action = 'add' AND edit_date IS NOT NULL
      AND edit_date NOT IN (SELECT holiday_date FROM public_holidays WHERE holiday_date IS NOT NULL)
    GROUP BY edit_date
),
allrows AS (
    SELECT holiday_date, holiday_name, year, month, 0 AS origin, seq AS order_id FROM public_holidays
    UNION ALL
    SELECT holiday_date, holiday_name, CAST(year(holiday_date) AS INTEGER), monthname(holiday_date),
           1, order_id FROM adds
)
SELECT holiday_date, holiday_name, year, month,
       CAST(row_number() OVER (ORDER BY holiday_date NULLS LAST, origin, order_id) AS INTEGER) AS position
FROM allrows
"""

HOLIDAY_REPLACE_SQL = r"""
SELECT holiday_date, arg_min(holiday_name, seq) AS holiday_name,
       CAST(year(holiday_date) AS INTEGER) AS year, monthname(holiday_date) AS month
FROM public_holidays GROUP BY holiday_date
"""

HOLIDAY_DELETE_SQL = "WITH " + EDITS_CTE + r"""
SELECT holiday_date, holiday_name, year, month FROM public_holidays
WHERE holiday_date IS NULL OR holiday_date NOT IN (
    SELECT edit_date FROM edits WHERE action = 'delete' AND edit_date IS NOT NULL)
"""

HOLIDAY_REPORT_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY holiday_date, seq) AS INTEGER) AS position,
       holiday_date, dayname(holiday_date) AS weekday, holiday_name
FROM public_holidays WHERE holiday_date IS NOT NULL
"""

MONTH_CALENDAR_SQL = r"""
WITH months AS (
    SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS period
),
days AS (
    SELECT m.period, CAST(unnest(generate_series(m.period, last_day(m.period), INTERVAL 1 DAY)) AS DATE) AS d
    FROM months m
),
cal AS (
    SELECT period, CAST(count(*) AS INTEGER) AS days_in_month,
           CAST(count(*) FILTER (WHERE dayofweek(d) = 0) AS INTEGER) AS sundays
    FROM days GROUP BY period
),
h AS (
    SELECT CAST(date_trunc('month', holiday_date) AS DATE) AS period,
           count(*) FILTER (WHERE dayofweek(holiday_date) BETWEEN 1 AND 5) AS mf,
           count(*) FILTER (WHERE dayofweek(holiday_date) IN (0, 6)) AS we
    FROM (SELECT DISTINCT holiday_date FROM public_holidays WHERE holiday_date IS NOT NULL) GROUP BY 1
)
SELECT c.period, c.days_in_month, c.sundays, CAST(c.days_in_month - c.sundays AS INTEGER) AS working_days,
       CAST(coalesce(h.mf, 0) AS INTEGER) AS mf_holidays, CAST(coalesce(h.we, 0) AS INTEGER) AS weekend_holidays,
       CAST(c.days_in_month - c.sundays - coalesce(h.mf, 0) - 2 AS INTEGER) AS bonus_threshold
FROM cal c LEFT JOIN h USING (period)
"""

COST_CTE = r"""
vals AS (
    SELECT seq, employee_name, employee_type, department,
           CAST(coalesce(basic_salary, 0) + coalesce(bra, 0) + coalesce(other_allowances, 0)
                + coalesce(meal_allowance, 0) + coalesce(attendance_bonus, 0) AS DECIMAL(18,2)) AS contract_gross,
           CAST((coalesce(basic_salary, 0) + coalesce(bra, 0)) * 0.08 AS DECIMAL(18,4)) AS epf_8,
           CAST((coalesce(basic_salary, 0) + coalesce(bra, 0)) * 0.12 AS DECIMAL(18,4)) AS epf_12,
           CAST((coalesce(basic_salary, 0) + coalesce(bra, 0)) * 0.03 AS DECIMAL(18,4)) AS etf_3
    FROM staff
),
june AS (
    SELECT employee_name, seq AS deduction_seq, coalesce(advance, 0) AS advance, coalesce(loan, 0) AS loan
    FROM pay_deductions WHERE year = 2024 AND month = 'June'
),
cost AS (
    SELECT v.seq, j.deduction_seq, v.employee_name, v.employee_type, v.department, v.contract_gross,
           CAST(coalesce(j.advance, 0) AS DECIMAL(18,2)) AS advance,
           CAST(coalesce(j.loan, 0) AS DECIMAL(18,2)) AS loan, v.epf_8, v.epf_12, v.etf_3
    FROM vals v LEFT JOIN june j USING (employee_name)
),
by_group AS (
    SELECT d.department,
           CAST(coalesce(sum(c.contract_gross), 0) AS DECIMAL(18,2)) AS contract_gross,
           CAST(coalesce(sum(c.advance), 0) AS DECIMAL(18,2)) AS advance,
           CAST(coalesce(sum(c.loan), 0) AS DECIMAL(18,2)) AS loan,
           CAST(coalesce(sum(c.epf_8), 0) AS DECIMAL(18,4)) AS epf_8,
           CAST(coalesce(sum(c.etf_3), 0) AS DECIMAL(18,4)) AS etf_3
    FROM (SELECT DISTINCT department FROM staff WHERE department IS NOT NULL) d
    LEFT JOIN cost c USING (department)
    GROUP BY d.department
)
"""

CONTRACT_COST_SQL = "WITH " + COST_CTE + r"""
SELECT *, CAST(row_number() OVER (ORDER BY department COLLATE "C" NULLS LAST, employee_name COLLATE "C",
                                  seq, deduction_seq NULLS FIRST) AS INTEGER) AS report_rank
FROM cost
"""

CONTRACT_COST_BY_GROUP_SQL = "WITH " + COST_CTE + "SELECT * FROM by_group\n"

COMPANY_TOTAL_COST_SQL = "WITH " + COST_CTE + r"""
SELECT CAST(coalesce(sum(contract_gross), 0) AS DECIMAL(18,2)) AS contract_gross,
       CAST(coalesce(sum(advance), 0) AS DECIMAL(18,2)) AS advance,
       CAST(coalesce(sum(loan), 0) AS DECIMAL(18,2)) AS loan,
       CAST(coalesce(sum(epf_8), 0) AS DECIMAL(18,4)) AS epf_8,
       CAST(coalesce(sum(etf_3), 0) AS DECIMAL(18,4)) AS etf_3
FROM by_group
"""

COST_SUMMARY_BY_TYPE_SQL = "WITH " + COST_CTE + r""",
typed AS (SELECT * FROM cost WHERE employee_type IS NOT NULL)
SELECT 'group' AS level, employee_type, sum(contract_gross) AS contract_gross, sum(advance) AS advance, sum(loan) AS loan,
       sum(epf_8) AS epf_8, sum(etf_3) AS etf_3
FROM typed GROUP BY employee_type
UNION ALL
SELECT 'company', NULL, coalesce(sum(contract_gross), 0), coalesce(sum(advance), 0), coalesce(sum(loan), 0),
       coalesce(sum(epf_8), 0), coalesce(sum(etf_3), 0)
FROM typed
"""

CONTRACT_COST_TREND_SQL = "WITH " + COST_CTE.split("june AS")[0] + r"""
ded AS (
    SELECT employee_name, make_date(year, list_position([""" + MONTHS + r"""], month), 1) AS period,
           seq, coalesce(advance, 0) AS advance, coalesce(loan, 0) AS loan
    FROM pay_deductions WHERE list_position([""" + MONTHS + r"""], month) IS NOT NULL
),
per_month AS (
    SELECT v.employee_name, v.department, v.contract_gross, v.epf_8, v.etf_3,
           CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS period
    FROM vals v WHERE v.department IS NOT NULL
),
cost AS (
    SELECT m.period, m.department, m.contract_gross, m.epf_8, m.etf_3,
           coalesce(d.advance, 0) AS advance, coalesce(d.loan, 0) AS loan
    FROM per_month m
    LEFT JOIN ded d ON d.employee_name = m.employee_name AND d.period = m.period
)
SELECT period, department,
       CAST(sum(contract_gross) AS DECIMAL(18,2)) AS contract_gross,
       CAST(sum(advance) AS DECIMAL(18,2)) AS advance, CAST(sum(loan) AS DECIMAL(18,2)) AS loan,
       CAST(sum(epf_8) AS DECIMAL(18,4)) AS epf_8, CAST(sum(etf_3) AS DECIMAL(18,4)) AS etf_3
FROM cost GROUP BY period, department
"""

MANUAL_PAYROLL_SQL = r"""
WITH ok AS (
    SELECT entry_id, employee_name, designation, epf_no,
           coalesce(basic_salary, 0) AS basic_salary, coalesce(bra, 0) AS bra,
           coalesce(normal_rate, 0) AS normal_rate, coalesce(ot_hourly, 0) AS ot_hourly,
           coalesce(sunday_rate, 0) AS sunday_rate, coalesce(attendance_bonus, 0) AS attendance_bonus,
           coalesce(other_allowances, 0) AS other_allowances, coalesce(meal_allowance, 0) AS meal_allowance,
           coalesce(advance, 0) AS advance, coalesce(loan, 0) AS loan
    FROM manual_slips
    WHERE employee_name IS NOT NULL AND trim(employee_name) <> ''
      AND NOT coalesce(basic_salary < 0 OR bra < 0 OR normal_rate < 0 OR ot_hourly < 0 OR sunday_rate < 0
                       OR attendance_bonus < 0 OR other_allowances < 0 OR meal_allowance < 0
                       OR advance < 0 OR loan < 0, false)
)
SELECT entry_id, employee_name, designation, epf_no,
       CAST(normal_rate AS DECIMAL(18,2)) AS normal_rate, CAST(ot_hourly AS DECIMAL(18,2)) AS ot_hourly,
       CAST(sunday_rate AS DECIMAL(18,2)) AS sunday_rate,
       CAST(basic_salary + bra AS DECIMAL(18,2)) AS salary_for_epf,
       CAST(basic_salary + bra AS DECIMAL(18,2)) AS base_pay,
       CAST(attendance_bonus AS DECIMAL(18,2)) AS bonus,
       CAST(other_allowances AS DECIMAL(18,2)) AS other_allowances,
       CAST(meal_allowance AS DECIMAL(18,2)) AS meal_allowance,
       CAST(basic_salary + bra + attendance_bonus + other_allowances + meal_allowance AS DECIMAL(18,2)) AS gross,
       CAST(advance AS DECIMAL(18,2)) AS advance, CAST(loan AS DECIMAL(18,2)) AS loan,
       CAST(round_even((basic_salary + bra) * 0.08, 2) AS DECIMAL(18,2)) AS epf_8,
       CAST(basic_salary + bra + attendance_bonus + other_allowances + meal_allowance - advance - loan
            - round_even((basic_salary + bra) * 0.08, 2) AS DECIMAL(18,2)) AS net,
       CAST(round_even((basic_salary + bra) * 0.12, 2) AS DECIMAL(18,2)) AS epf_12,
       CAST(round_even((basic_salary + bra) * 0.03, 2) AS DECIMAL(18,2)) AS etf_3
FROM ok
"""

INPUT_VALIDATION_SQL = r"""
WITH types AS (SELECT type_name FROM staff_types)
SELECT DISTINCT 'staff' AS table_name, seq AS row_id, 'unknown_type' AS reason FROM staff
WHERE employee_type IS NULL OR employee_type NOT IN (SELECT type_name FROM types)
UNION
SELECT 'staff', seq, 'negative_amount' FROM staff
WHERE coalesce(basic_salary < 0, false) OR coalesce(bra < 0, false) OR coalesce(normal_rate < 0, false)
   OR coalesce(sunday_rate < 0, false) OR coalesce(attendance_bonus < 0, false)
   OR coalesce(other_allowances < 0, false) OR coalesce(meal_allowance < 0, false)
UNION
SELECT 'staff_changes', change_id, 'unknown_type' FROM staff_changes
WHERE employee_type IS NOT NULL AND employee_type NOT IN (SELECT type_name FROM types)
UNION
SELECT 'staff_changes', change_id, 'negative_amount' FROM staff_changes
WHERE coalesce(basic_salary < 0, false) OR coalesce(bra < 0, false) OR coalesce(normal_rate < 0, false)
   OR coalesce(sunday_rate < 0, false) OR coalesce(attendance_bonus < 0, false)
   OR coalesce(other_allowances < 0, false) OR coalesce(meal_allowance < 0, false)
UNION
SELECT 'loan_requests', request_id, 'end_before_start' FROM loan_requests WHERE end_date < start_date
UNION
SELECT 'loan_requests', request_id, 'missing_amount' FROM loan_requests WHERE instalment IS NULL
UNION
SELECT 'loan_requests', request_id, 'negative_amount' FROM loan_requests WHERE instalment < 0
UNION
SELECT 'manual_slips', entry_id, 'empty_name' FROM manual_slips
WHERE employee_name IS NULL OR trim(employee_name) = ''
UNION
SELECT 'manual_slips', entry_id, 'negative_amount' FROM manual_slips
WHERE coalesce(basic_salary < 0, false) OR coalesce(bra < 0, false) OR coalesce(normal_rate < 0, false)
   OR coalesce(ot_hourly < 0, false) OR coalesce(sunday_rate < 0, false)
   OR coalesce(attendance_bonus < 0, false) OR coalesce(other_allowances < 0, false)
   OR coalesce(meal_allowance < 0, false) OR coalesce(advance < 0, false) OR coalesce(loan < 0, false)
"""

STAFF_DUPLICATES_SQL = r"""
SELECT employee_name, count(*) AS rows, min(seq) AS kept_seq,
       list_sort(list(seq))[2:] AS ignored_seqs,
       count(DISTINCT (employee_type, epf_no, basic_salary, bra, normal_rate, sunday_rate,
                       attendance_bonus, other_allowances, meal_allowance, department)) > 1 AS differs
FROM staff GROUP BY employee_name HAVING count(*) >= 2
"""

_MONEY = ("basic_salary", "bra", "normal_rate", "sunday_rate", "attendance_bonus",
          "other_allowances", "meal_allowance")


def _staff_upsert_sql() -> str:
    negative = " OR ".join(f"coalesce({c} < 0, false)" for c in _MONEY)
    latest = ",\n           ".join(
        f"arg_max({c}, change_id) FILTER (WHERE {c} IS NOT NULL) AS n_{c}"
        for c in ("employee_type", "epf_no", *_MONEY, "department"))
    money = ",\n           ".join(f"coalesce(l.n_{c}, c.{c}, t.{c}) AS {c}" for c in _MONEY)
    return r"""
WITH ok AS (
    SELECT * FROM staff_changes
    WHERE (employee_type IS NULL OR employee_type IN (SELECT type_name FROM staff_types))
      AND NOT (""" + negative + r""")
),
latest AS (
    SELECT employee_name,
           """ + latest + r"""
    FROM ok GROUP BY employee_name
),
cur AS (SELECT * FROM staff QUALIFY row_number() OVER (PARTITION BY employee_name ORDER BY seq) = 1),
typed AS (
    SELECT l.*, coalesce(l.n_employee_type, c.employee_type, 'Floor Staff (Unit K)') AS resolved
    FROM latest l LEFT JOIN cur c USING (employee_name)
),
changed AS (
    SELECT l.employee_name, l.resolved AS employee_type, coalesce(l.n_epf_no, c.epf_no) AS epf_no,
           """ + money + r""",
           coalesce(l.n_department, c.department) AS department
    FROM typed l LEFT JOIN cur c USING (employee_name)
    LEFT JOIN staff_types t ON t.type_name = l.resolved
),
merged AS (
    SELECT employee_name, employee_type, epf_no, """ + ", ".join(_MONEY) + r""", department
    FROM staff WHERE employee_name NOT IN (SELECT employee_name FROM latest)
    UNION ALL
    SELECT employee_name, employee_type, epf_no, """ + ", ".join(_MONEY) + r""", department FROM changed
)
SELECT employee_name, employee_type, epf_no, basic_salary, bra,
       CAST(basic_salary + bra AS DECIMAL(18,2)) AS salary_for_epf, normal_rate,
       CAST(ceil(normal_rate / 8) AS DECIMAL(18,2)) AS normal_hourly,
       CAST(ceil(ceil(normal_rate / 8) * 1.5) AS DECIMAL(18,2)) AS ot_hourly,
       sunday_rate, attendance_bonus, other_allowances, meal_allowance,
       CAST(round_even((basic_salary + bra) * 0.08, 2) AS DECIMAL(18,2)) AS epf_8,
       CAST(round_even((basic_salary + bra) * 0.12, 2) AS DECIMAL(18,2)) AS epf_12,
       CAST(round_even((basic_salary + bra) * 0.03, 2) AS DECIMAL(18,2)) AS etf_3,
       department
FROM merged
"""


STAFF_UPSERT_SQL = _staff_upsert_sql()

STAFF_UPSERT_REJECTS_SQL = r"""
SELECT change_id, employee_name, reason FROM (
    SELECT change_id, employee_name,
           concat_ws(',',
               CASE WHEN employee_type IS NOT NULL
                         AND employee_type NOT IN (SELECT type_name FROM staff_types)
                    THEN 'unknown_type' END,
               CASE WHEN """ + " OR ".join(f"coalesce({c} < 0, false)" for c in _MONEY) + r"""
                    THEN 'negative_amount' END) AS reason
    FROM staff_changes)
WHERE reason <> ''
"""
