"""Plain SQL statements of what the attendance jobs return.

Written for DuckDB over the input tables registered as views under their
own names (``punches``, ``public_holidays``, ...).  The tests run them next
to the Spark jobs and compare the results row for row.
"""

# Common steps: date check, rejected uploads, copies removed, and the newest
# accepted upload holding each employee-month.
KEPT_ROWS_CTE = r"""
checked AS (
    SELECT *,
           (work_date IS NULL OR trim(work_date) IN ('', 'nan', 'NaN')) AS date_blank,
           CASE WHEN regexp_full_match(work_date, '\d{1,2}/\d{1,2}/\d{4}')
                THEN CAST(try_strptime(work_date, '%d/%m/%Y') AS DATE) END AS day
    FROM punches
),
rejected AS (
    SELECT DISTINCT upload_id FROM checked WHERE NOT date_blank AND day IS NULL
),
clean AS (
    SELECT *, CAST(date_trunc('month', day) AS DATE) AS period
    FROM checked
    WHERE upload_id NOT IN (SELECT upload_id FROM rejected)
      AND NOT date_blank AND employee_name IS NOT NULL
),
once AS (
    SELECT * FROM clean
    QUALIFY row_number() OVER (PARTITION BY upload_id, row_no ORDER BY upload_id) = 1
),
owner AS (
    SELECT employee_name, period, upload_id FROM (
        SELECT DISTINCT employee_name, period, upload_id, uploaded_at FROM once)
    QUALIFY row_number() OVER (PARTITION BY employee_name, period
                               ORDER BY uploaded_at DESC, upload_id DESC) = 1
),
kept AS (
    SELECT o.* FROM once o JOIN owner w USING (employee_name, period, upload_id)
)
"""

# Export-mode derived columns over ``kept``.
EXPORT_FACTS_CTE = r"""
filled AS (
    SELECT *,
           CASE WHEN clock_in IS NULL OR clock_in IN ('', 'nan', 'NaN') THEN '08:00' ELSE clock_in END AS in1,
           CASE WHEN clock_out IS NULL OR clock_out IN ('', 'nan', 'NaN') THEN '17:00' ELSE clock_out END AS out1
    FROM kept
),
imputed AS (
    SELECT *,
           trim(in1) IN ('', 'nan', 'NaN') AS in_missing,
           trim(out1) IN ('', 'nan', 'NaN') AS out_missing
    FROM filled
),
facts AS (
    SELECT upload_id, row_no, employee_name, day AS work_date, dayname(day) AS day_name,
           coalesce(work_time, '0:00') AS work_time,
           CASE WHEN in_missing AND out_missing THEN '00:00' WHEN in_missing THEN '08:00'
                ELSE trim(in1) END AS clock_in,
           CASE WHEN in_missing AND out_missing THEN '00:00' WHEN out_missing THEN '17:00'
                ELSE trim(out1) END AS clock_out,
           coalesce(lower(trim(absent)) = 'true', false) AS absent,
           CASE WHEN regexp_full_match(trim(work_time), '([+-]?\d+):([+-]?\d+)')
                THEN round_even((60 * CAST(split_part(trim(work_time), ':', 1) AS BIGINT)
                                 + CAST(split_part(trim(work_time), ':', 2) AS BIGINT)) / 60.0, 2)
                ELSE 0.0 END AS att_hours,
           period, uploaded_at
    FROM imputed
),
facts2 AS (
    SELECT *,
           CAST(round_even(att_hours, 0) AS INTEGER) AS att_rounded,
           CASE WHEN regexp_full_match(clock_out, '([01]?\d|2[0-3]):([0-5]?\d)')
                THEN CAST(round_even(greatest(60 * CAST(split_part(clock_out, ':', 1) AS INTEGER)
                                              + CAST(split_part(clock_out, ':', 2) AS INTEGER) - 1020, 0)
                                     / 60.0, 0) AS INTEGER)
                ELSE 0 END AS ot_hours,
           CASE WHEN att_hours > 6.5 THEN 1.0 WHEN att_hours > 0 THEN 0.5 ELSE 0.0 END AS day_credit
    FROM facts
)
"""

ATTENDANCE_EXPORT_SQL = "WITH " + KEPT_ROWS_CTE + "," + EXPORT_FACTS_CTE + r"""
SELECT upload_id, row_no, employee_name, work_date, day_name, work_time, clock_in, clock_out,
       absent, att_hours, att_rounded, ot_hours, CAST(day_credit AS DOUBLE) AS day_credit,
       CAST(year(work_date) AS INTEGER) AS year, CAST(month(work_date) AS INTEGER) AS month
FROM facts2
"""

# Monthly report: rounded-basis credit, calendar and holiday counts.
MONTHLY_REPORT_CTE = KEPT_ROWS_CTE + "," + EXPORT_FACTS_CTE + r""",
hdays AS (
    SELECT DISTINCT holiday_date FROM public_holidays WHERE holiday_date IS NOT NULL
),
hcount AS (
    SELECT CAST(date_trunc('month', holiday_date) AS DATE) AS period,
           count(*) FILTER (WHERE dayofweek(holiday_date) BETWEEN 1 AND 5) AS mf_holidays,
           count(*) FILTER (WHERE dayofweek(holiday_date) IN (0, 6)) AS weekend_holidays
    FROM hdays GROUP BY 1
),
days AS (
    SELECT f.*,
           CASE WHEN att_rounded > 6.5 THEN 1.0 WHEN att_rounded > 0 THEN 0.5 ELSE 0.0 END AS credit,
           dayofweek(work_date) = 0 AS sunday,
           absent AND work_date NOT IN (SELECT holiday_date FROM hdays) AS absence
    FROM facts2 f
),
tallies AS (
    SELECT employee_name, period,
           count(*) FILTER (WHERE credit = 1.0 AND NOT sunday) AS weekday_full,
           count(*) FILTER (WHERE credit = 0.5 AND NOT sunday) AS weekday_half,
           count(*) FILTER (WHERE credit = 1.0 AND sunday) AS sunday_full,
           count(*) FILTER (WHERE credit = 0.5 AND sunday) AS sunday_half,
           count(*) FILTER (WHERE credit > 0) AS worked_days,
           sum(att_rounded) AS hours_rounded,
           sum(ot_hours) AS ot_hours_all,
           coalesce(sum(ot_hours) FILTER (WHERE NOT sunday), 0) AS ot_hours_paid,
           count(*) FILTER (WHERE absence) AS absences
    FROM days GROUP BY employee_name, period
),
cal AS (
    SELECT p.period, CAST(day(last_day(p.period)) AS INTEGER) AS days_in_month,
           CAST(count(*) FILTER (WHERE dayofweek(g.d) = 0) AS INTEGER) AS sundays
    FROM (SELECT DISTINCT period FROM tallies) p,
         LATERAL (SELECT unnest(generate_series(p.period, last_day(p.period), INTERVAL 1 DAY)) AS d) g
    GROUP BY p.period
),
report AS (
SELECT t.employee_name, t.period, c.days_in_month, c.sundays,
       CAST(c.days_in_month - c.sundays AS INTEGER) AS working_days,
       CAST(coalesce(h.mf_holidays, 0) AS INTEGER) AS mf_holidays,
       CAST(coalesce(h.weekend_holidays, 0) AS INTEGER) AS weekend_holidays,
       CAST(t.weekday_full AS BIGINT) AS weekday_full, CAST(t.weekday_half AS BIGINT) AS weekday_half,
       CAST(t.sunday_full AS BIGINT) AS sunday_full, CAST(t.sunday_half AS BIGINT) AS sunday_half,
       CAST(t.worked_days AS BIGINT) AS worked_days, CAST(t.hours_rounded AS BIGINT) AS hours_rounded,
       CAST(t.ot_hours_all AS BIGINT) AS ot_hours_all, CAST(t.ot_hours_paid AS BIGINT) AS ot_hours_paid,
       CAST(t.absences AS BIGINT) AS absences
FROM tallies t JOIN cal c USING (period) LEFT JOIN hcount h USING (period)
)
"""

MONTHLY_ATTENDANCE_REPORT_SQL = "WITH " + MONTHLY_REPORT_CTE + "SELECT * FROM report\n"


def _as_of(cte: str, cutoff: str) -> str:
    """The same steps over the punches that had arrived by ``cutoff``."""
    return cte.replace("FROM punches", f"FROM (SELECT * FROM punches WHERE uploaded_at <= TIMESTAMP '{cutoff}')")


DAILY_FACTS_AS_OF_SQL = "WITH " + _as_of(KEPT_ROWS_CTE, "2025-01-01 00:00:00") + "," + EXPORT_FACTS_CTE + r"""
SELECT upload_id, row_no, employee_name, work_date, att_hours, att_rounded, ot_hours,
       CAST(day_credit AS DOUBLE) AS day_credit
FROM facts2
"""

# Dashboard-mode view over the kept rows (without row numbers).
DASHBOARD_CTE = KEPT_ROWS_CTE + r""",
hdays AS (
    SELECT holiday_date, arg_min(holiday_name, seq) AS holiday_name
    FROM public_holidays WHERE holiday_date IS NOT NULL GROUP BY holiday_date
),
dimp AS (
    SELECT *,
           (clock_in IS NULL OR trim(clock_in) IN ('', 'nan', 'NaN')) AS in_missing,
           (clock_out IS NULL OR trim(clock_out) IN ('', 'nan', 'NaN')) AS out_missing,
           coalesce(work_time, '0:00') AS wt
    FROM kept
),
dash0 AS (
    SELECT upload_id, row_no, uploaded_at, period, employee_name, day AS work_date,
           dayname(day) AS day_name, wt AS work_time,
           CASE WHEN in_missing AND out_missing THEN '00:00' WHEN in_missing THEN '08:00'
                ELSE trim(clock_in) END AS clock_in,
           CASE WHEN in_missing AND out_missing THEN '00:00' WHEN out_missing THEN '17:00'
                ELSE trim(clock_out) END AS clock_out,
           coalesce(lower(trim(absent)) = 'true', false) AS absent,
           CASE WHEN regexp_full_match(trim(wt), '([+-]?\d+):([+-]?\d+)')
                THEN round_even((60 * CAST(split_part(trim(wt), ':', 1) AS BIGINT)
                                 + CAST(split_part(trim(wt), ':', 2) AS BIGINT)) / 60.0, 2)
                ELSE 0.0 END AS att_hours,
           day IN (SELECT holiday_date FROM hdays) AS is_holiday
    FROM dimp
),
dash AS (
    SELECT *,
           CAST(round_even(att_hours, 0) AS INTEGER) AS att_rounded,
           CASE WHEN regexp_full_match(clock_in, '([01]?\d|2[0-3]):([0-5]?\d)')
                THEN round_even(greatest(60 * CAST(split_part(clock_in, ':', 1) AS INTEGER)
                                         + CAST(split_part(clock_in, ':', 2) AS INTEGER) - 480, 0) / 60.0, 2)
                ELSE 0.0 END AS late_hours,
           CASE WHEN clock_out IN ('0', '00:00') THEN 0.0
                WHEN regexp_full_match(clock_out, '([01]?\d|2[0-3]):([0-5]?\d)')
                THEN round_even(greatest(1020 - 60 * CAST(split_part(clock_out, ':', 1) AS INTEGER)
                                         - CAST(split_part(clock_out, ':', 2) AS INTEGER), 0) / 60.0, 2)
                ELSE 0.0 END AS early_hours,
           CASE WHEN regexp_full_match(clock_out, '([01]?\d|2[0-3]):([0-5]?\d)')
                THEN CAST(round_even(greatest(60 * CAST(split_part(clock_out, ':', 1) AS INTEGER)
                                              + CAST(split_part(clock_out, ':', 2) AS INTEGER) - 1020, 0)
                                     / 60.0, 0) AS INTEGER)
                ELSE 0 END AS ot_hours,
           CASE WHEN is_holiday THEN 'holiday' WHEN absent THEN 'absent' ELSE 'present' END AS status
    FROM dash0
),
dashboard AS (
    SELECT *,
           CASE WHEN att_rounded > 6.5 THEN 1.0 WHEN att_rounded > 0 THEN 0.5 ELSE 0.0 END AS day_credit
    FROM dash
)
"""

ATTENDANCE_DASHBOARD_SQL = "WITH " + DASHBOARD_CTE + r"""
SELECT upload_id, row_no, employee_name, work_date, day_name, work_time, clock_in, clock_out,
       absent, att_hours, att_rounded, late_hours, early_hours, ot_hours,
       CAST(day_credit AS DOUBLE) AS day_credit, status,
       CAST(row_number() OVER (PARTITION BY employee_name, period
                               ORDER BY uploaded_at, upload_id, row_no) AS INTEGER) AS row_in_month
FROM dashboard
"""

LATE_EARLY_SUMMARY_SQL = "WITH " + DASHBOARD_CTE + r"""
SELECT employee_name, period,
       count(*) FILTER (WHERE late_hours > 0) AS late_days,
       CAST(sum(CAST(late_hours AS DECIMAL(18,2))) AS DOUBLE) AS late_hours,
       count(*) FILTER (WHERE early_hours > 0) AS early_days,
       CAST(sum(CAST(early_hours AS DECIMAL(18,2))) AS DOUBLE) AS early_hours
FROM dashboard GROUP BY employee_name, period
"""

LATE_ARRIVAL_RANKING_SQL = "WITH " + DASHBOARD_CTE + r""",
per_name AS (
    SELECT employee_name, period, CAST(sum(CAST(late_hours AS DECIMAL(18,2))) AS DOUBLE) AS late_hours,
           count(*) FILTER (WHERE late_hours > 0) AS late_days
    FROM dashboard GROUP BY employee_name, period HAVING sum(late_hours) > 0
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY period ORDER BY late_hours DESC,
                                      employee_name COLLATE "C" ASC) AS INTEGER) AS rank
    FROM per_name
)
SELECT period, rank, employee_name, late_hours, CAST(late_days AS BIGINT) AS late_days
FROM ranked WHERE rank <= 10
"""

DAILY_HEADCOUNT_SQL = "WITH " + DASHBOARD_CTE + r"""
SELECT work_date,
       count(*) FILTER (WHERE status = 'present' AND day_credit > 0) AS present_rows,
       count(*) FILTER (WHERE absent) AS absent_rows,
       count(DISTINCT employee_name) AS names,
       bool_or(is_holiday) AS is_holiday
FROM dashboard GROUP BY work_date
"""

ABSENCES_LIST_SQL = "WITH " + DASHBOARD_CTE + r"""
SELECT upload_id, row_no, employee_name, work_date FROM dashboard WHERE absent AND NOT is_holiday
"""

HOLIDAY_WORK_DAYS_SQL = "WITH " + DASHBOARD_CTE + r"""
SELECT d.upload_id, d.row_no, d.employee_name, d.work_date, h.holiday_name,
       CAST(d.day_credit AS DOUBLE) AS day_credit
FROM dashboard d JOIN hdays h ON h.holiday_date = d.work_date
WHERE d.day_credit > 0
"""

MONTH_EXPORT_EXTRACT_SQL = "WITH " + DASHBOARD_CTE + r"""
SELECT upload_id, row_no, employee_name, work_date, day_name, work_time, clock_in, clock_out,
       absent, att_hours, att_rounded, ot_hours, CAST(day_credit AS DOUBLE) AS day_credit,
       replace(employee_name, ' ', '_') || '_' || monthname(work_date) || '_'
           || strftime(work_date, '%Y') || '.csv' AS export_file
FROM dashboard WHERE period = DATE '2025-06-01'
"""

DAY_CREDIT_BASIS_DIFF_SQL = "WITH " + KEPT_ROWS_CTE + "," + EXPORT_FACTS_CTE + r"""
SELECT upload_id, row_no, employee_name, work_date, att_hours, att_rounded,
       CAST(day_credit AS DOUBLE) AS exact_credit,
       CAST(CASE WHEN att_rounded > 6.5 THEN 1.0 WHEN att_rounded > 0 THEN 0.5 ELSE 0.0 END
            AS DOUBLE) AS rounded_credit
FROM facts2
WHERE day_credit <> CASE WHEN att_rounded > 6.5 THEN 1.0 WHEN att_rounded > 0 THEN 0.5 ELSE 0.0 END
"""

OVERNIGHT_PUNCHES_SQL = "WITH " + KEPT_ROWS_CTE + "," + EXPORT_FACTS_CTE + r""",
mins AS (
    SELECT k.upload_id, k.row_no,
           60 * CAST(split_part(trim(k.clock_in), ':', 1) AS INTEGER)
               + CAST(split_part(trim(k.clock_in), ':', 2) AS INTEGER) AS in_minutes,
           60 * CAST(split_part(trim(k.clock_out), ':', 1) AS INTEGER)
               + CAST(split_part(trim(k.clock_out), ':', 2) AS INTEGER) AS out_minutes
    FROM kept k
    WHERE regexp_full_match(trim(k.clock_in), '([01]?\d|2[0-3]):([0-5]?\d)')
      AND regexp_full_match(trim(k.clock_out), '([01]?\d|2[0-3]):([0-5]?\d)')
)
SELECT f.upload_id, f.row_no, f.employee_name, f.work_date, m.in_minutes, m.out_minutes, f.ot_hours
FROM facts2 f JOIN mins m USING (upload_id, row_no)
WHERE m.out_minutes < m.in_minutes
"""

SHARED_NAME_DAYS_SQL = "WITH " + KEPT_ROWS_CTE + "," + EXPORT_FACTS_CTE + r"""
SELECT employee_name, work_date, count(*) AS rows,
       count(*) FILTER (WHERE att_hours > 0) AS worked_rows
FROM facts2 GROUP BY employee_name, work_date HAVING count(*) > 1
"""

DAILY_FACTS_BACKFILL_SQL = "WITH " + KEPT_ROWS_CTE + "," + EXPORT_FACTS_CTE + r"""
SELECT upload_id, row_no, employee_name, work_date, att_hours, att_rounded, ot_hours,
       CAST(CASE WHEN att_rounded > 6.5 THEN 1.0 WHEN att_rounded > 0 THEN 0.5 ELSE 0.0 END
            AS DOUBLE) AS day_credit
FROM facts2
"""

CORRECTION_DIFF_SQL = "WITH " + KEPT_ROWS_CTE.replace(
    "kept AS (\n    SELECT o.* FROM once o JOIN owner w USING (employee_name, period, upload_id)\n)",
    "kept AS (SELECT * FROM once)") + "," + EXPORT_FACTS_CTE + r""",
per_upload AS (
    SELECT employee_name, period, upload_id, uploaded_at, count(*) AS rows,
           count(*) FILTER (WHERE att_rounded > 6.5) AS full_days, sum(ot_hours) AS ot_hours
    FROM facts2 GROUP BY employee_name, period, upload_id, uploaded_at
),
ordered AS (
    SELECT *,
           row_number() OVER (PARTITION BY employee_name, period ORDER BY uploaded_at, upload_id) AS first_rank,
           row_number() OVER (PARTITION BY employee_name, period ORDER BY uploaded_at DESC, upload_id DESC) AS last_rank,
           count(*) OVER (PARTITION BY employee_name, period) AS uploads
    FROM per_upload
)
SELECT f.employee_name, f.period, f.upload_id AS first_upload_id, l.upload_id AS last_upload_id,
       f.rows AS rows_before, l.rows AS rows_after,
       f.full_days AS full_days_before, l.full_days AS full_days_after,
       CAST(f.ot_hours AS BIGINT) AS ot_hours_before, CAST(l.ot_hours AS BIGINT) AS ot_hours_after
FROM ordered f JOIN ordered l USING (employee_name, period)
WHERE f.first_rank = 1 AND l.last_rank = 1 AND f.uploads >= 2
"""

UPLOAD_DATE_REJECTS_SQL = r"""
WITH once AS (
    SELECT DISTINCT upload_id, row_no, uploaded_at, work_date FROM punches
),
checked AS (
    SELECT *,
           NOT (work_date IS NULL OR trim(work_date) IN ('', 'nan', 'NaN'))
           AND (NOT regexp_full_match(work_date, '\d{1,2}/\d{1,2}/\d{4}')
                OR try_strptime(work_date, '%d/%m/%Y') IS NULL) AS bad
    FROM once
)
SELECT upload_id, max(uploaded_at) AS uploaded_at, count(*) AS rows_total,
       count(*) FILTER (WHERE bad) AS bad_rows,
       arg_min(work_date, row_no) FILTER (WHERE bad) AS first_bad_value
FROM checked GROUP BY upload_id HAVING count(*) FILTER (WHERE bad) > 0
"""

ROSTER_SQL = r"""
SELECT employee_name, count(DISTINCT (upload_id, row_no)) AS rows
FROM punches WHERE employee_name IS NOT NULL GROUP BY employee_name
"""

UNMATCHED_CLOCK_NAMES_SQL = r"""
WITH names AS (
    SELECT employee_name AS clock_name, count(DISTINCT (upload_id, row_no)) AS rows
    FROM punches WHERE employee_name IS NOT NULL GROUP BY employee_name
),
loose AS (
    SELECT lower(trim(employee_name)) AS fold, arg_min(employee_name, seq) AS suggested_name
    FROM staff GROUP BY 1
)
SELECT n.clock_name, n.rows, l.suggested_name
FROM names n LEFT JOIN loose l ON l.fold = lower(trim(n.clock_name))
WHERE n.clock_name NOT IN (SELECT employee_name FROM staff)
"""

ATTENDANCE_QUALITY_REPORT_SQL = "WITH " + KEPT_ROWS_CTE + r""",
raw AS (SELECT upload_id, count(*) AS raw_rows FROM punches GROUP BY upload_id),
dist AS (
    SELECT * FROM checked
    QUALIFY row_number() OVER (PARTITION BY upload_id, row_no ORDER BY upload_id) = 1
),
flags AS (
    SELECT d.*, CAST(date_trunc('month', d.day) AS DATE) AS period,
           d.upload_id IN (SELECT upload_id FROM rejected) AS is_rejected
    FROM dist d
),
owner_all AS (SELECT employee_name, period, upload_id AS owner FROM owner)
SELECT f.upload_id, max(f.uploaded_at) AS uploaded_at, count(*) AS rows,
       max(r.raw_rows) - count(*) AS repeated_deliveries,
       count(*) FILTER (WHERE f.employee_name IS NULL) AS blank_names,
       count(*) FILTER (WHERE NOT (f.work_time IS NULL OR trim(f.work_time) IN ('', 'nan', 'NaN'))
                          AND NOT regexp_full_match(trim(f.work_time), '\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*'))
           AS bad_work_time,
       count(*) FILTER (WHERE f.clock_in IS NULL OR trim(f.clock_in) IN ('', 'nan', 'NaN')) AS missing_clock_in,
       count(*) FILTER (WHERE f.clock_out IS NULL OR trim(f.clock_out) IN ('', 'nan', 'NaN')) AS missing_clock_out,
       count(*) FILTER (WHERE f.employee_name IS NOT NULL
                          AND f.employee_name NOT IN (SELECT employee_name FROM staff)) AS unknown_names,
       NOT bool_or(f.is_rejected) AS accepted,
       count(*) FILTER (WHERE NOT f.is_rejected AND NOT f.date_blank AND f.employee_name IS NOT NULL
                          AND o.owner <> f.upload_id) AS superseded_rows
FROM flags f JOIN raw r USING (upload_id)
LEFT JOIN owner_all o ON o.employee_name = f.employee_name AND o.period = f.period
GROUP BY f.upload_id
"""

FILTER_OPTIONS_SQL = "WITH " + KEPT_ROWS_CTE + r""",
opts AS (
    SELECT DISTINCT 'year' AS kind, CAST(year(day) AS VARCHAR) AS value, year(day) AS n FROM kept
    UNION ALL
    SELECT DISTINCT 'employee_type', employee_type, NULL FROM staff WHERE employee_type IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'department', department, NULL FROM staff WHERE department IS NOT NULL
)
SELECT kind, value,
       CAST(row_number() OVER (PARTITION BY kind ORDER BY n, value COLLATE "C") AS INTEGER) AS position
FROM opts
"""

UNRECORDED_DAYS_SQL = "WITH " + KEPT_ROWS_CTE + r""",
span AS (SELECT employee_name, min(day) AS first, max(day) AS last FROM kept GROUP BY employee_name),
days AS (
    SELECT employee_name, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM span
),
months AS (SELECT employee_name, period, count(*) AS month_rows FROM kept GROUP BY employee_name, period)
SELECT d.employee_name, missing_date, coalesce(month_rows, 0) AS month_rows
FROM days d LEFT JOIN months m ON m.employee_name = d.employee_name AND m.period = date_trunc('month', missing_date)
WHERE dayofweek(missing_date) <> 0
  AND missing_date NOT IN (SELECT holiday_date FROM public_holidays WHERE holiday_date IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM kept k WHERE k.employee_name = d.employee_name AND k.day = missing_date)
"""

DASHBOARD_MONTH_SUMMARY_SQL = "WITH " + DASHBOARD_CTE + r""",
shown AS (
    SELECT *, dayofweek(work_date) = 0 AS sunday, unnest([true, false]) AS include_sundays
    FROM dashboard WHERE period = DATE '2025-06-01'
)
SELECT employee_name, include_sundays, count(*) AS rows, count(*) FILTER (WHERE day_credit > 0) AS worked_days,
       count(*) FILTER (WHERE day_credit = 1 AND NOT sunday) AS weekday_full,
       count(*) FILTER (WHERE day_credit = 0.5 AND NOT sunday) AS weekday_half,
       count(*) FILTER (WHERE day_credit = 1 AND sunday) AS sunday_full,
       count(*) FILTER (WHERE day_credit = 0.5 AND sunday) AS sunday_half,
       count(*) FILTER (WHERE absent AND NOT is_holiday) AS absences,
       CAST(sum(att_rounded) AS BIGINT) AS hours_rounded, CAST(sum(ot_hours) AS BIGINT) AS ot_hours_all
FROM shown WHERE include_sundays OR NOT sunday
GROUP BY employee_name, include_sundays
"""
