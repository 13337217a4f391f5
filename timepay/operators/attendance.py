"""From time-clock uploads to daily work facts and monthly attendance.

Pipeline, all lazy and set-based over every upload at once:

``check_dates`` -> ``rejected_uploads`` -> ``clean_rows`` -> ``kept_rows``
-> ``export_facts`` (stored daily facts) or ``dashboard_facts`` (display view)
-> ``monthly_attendance`` (one row per employee-month).

An upload holding any malformed work date is rejected whole.  Rows with a
blank date or no name are dropped, a row delivered twice counts once, and
each employee-month keeps only the rows of the newest accepted upload that
holds it (newest by ``uploaded_at``, then ``upload_id``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepay.functions import columns as C
from timepay.operators.joins import spread
from timepay.policy import DEFAULT_POLICY, PayPolicy

DELIVERY_KEY = ["upload_id", "row_no"]
EMPLOYEE_MONTH = ["employee_name", "period"]
#: An employee-month with the one upload that holds its kept rows.
OWNED_MONTH = [*EMPLOYEE_MONTH, "upload_id"]

EXPORT_COLUMNS = [
    "upload_id", "row_no", "employee_name", "work_date", "day_name", "work_time",
    "clock_in", "clock_out", "absent", "att_hours", "att_rounded", "ot_hours",
    "day_credit", "year", "month",
]


def check_dates(punches: DataFrame) -> DataFrame:
    """Adds ``day`` (parsed date), ``date_blank`` and ``date_bad`` to raw punches."""
    return (punches
            .withColumn("date_blank", C.is_blank("work_date"))
            .withColumn("day", C.parse_day_first("work_date"))
            .withColumn("date_bad", ~F.col("date_blank") & F.col("day").isNull()))


def rejected_uploads(checked: DataFrame) -> DataFrame:
    """Distinct ``upload_id`` of uploads holding at least one malformed date."""
    return checked.where("date_bad").select("upload_id").distinct()


def accepted_punches(punches: DataFrame) -> DataFrame:
    """Raw punches of accepted uploads, with ``day`` parsed; nothing else dropped."""
    checked = check_dates(punches)
    return checked.join(rejected_uploads(checked), "upload_id", "left_anti")


def clean_rows(punches: DataFrame) -> DataFrame:
    """Accepted rows with a date and a name, with ``period``; copies not yet removed."""
    return (accepted_punches(punches)
            .where(~F.col("date_blank") & F.col("employee_name").isNotNull())
            .withColumn("period", C.period_of_date("day")))


def month_owners(clean: DataFrame) -> DataFrame:
    """The newest upload holding each employee-month: (employee_name, period, upload_id).

    Built from the distinct (employee-month, upload) triples, so the
    aggregation is partial on the map side and never sees single rows twice.
    """
    triples = clean.select("employee_name", "period", "upload_id", "uploaded_at").distinct()
    return (triples.groupBy(*EMPLOYEE_MONTH)
            .agg(F.max_by("upload_id", F.struct("uploaded_at", "upload_id")).alias("upload_id")))


def upload_month_index(punches: DataFrame) -> DataFrame:
    """Distinct (upload, employee-month) pairs with ``has_bad``: the upload holds a malformed date.

    One small pre-pass over the punches (partial aggregation on the map
    side) from which both the rejected uploads and the month owners follow.
    """
    checked = check_dates(punches).withColumn("period", C.period_of_date("day"))
    return (checked.groupBy("upload_id", "uploaded_at", "employee_name", "period")
            .agg(F.max("date_bad").alias("has_bad")))


def owners_from_index(index: DataFrame) -> DataFrame:
    """Newest accepted upload per employee-month, from ``upload_month_index``.

    Every task gets the rejected uploads, one number each, so that no row is shuffled to find them.
    """
    bad = index.groupBy("upload_id").agg(F.max("has_bad").alias("_bad")).where("_bad").select("upload_id")
    clean = (index.join(F.broadcast(bad), "upload_id", "left_anti")
             .where(F.col("employee_name").isNotNull() & F.col("period").isNotNull()))
    return month_owners(clean)


#: What the clock recorded of a day, and what a day's work is worked out from.
RECORDED = ("uploaded_at", "work_time", "clock_in", "clock_out", "absent")
WORKED = RECORDED[1:]


def month_owner_index(punches: DataFrame) -> DataFrame:
    """The employee-months that have kept rows, with the upload that holds them; reads only names and dates."""
    return owners_from_index(upload_month_index(punches))


def kept_rows(punches: DataFrame, periods: list[str] | None = None, columns: Sequence[str] = RECORDED) -> DataFrame:
    """The punch rows that stored daily facts are built from.

    The owners (newest accepted upload per employee-month) come from a small
    pre-pass; the join to them also drops rejected uploads, blank dates
    and nameless rows, because none of those has an owner.  It is keyed on
    (employee_name, period, upload_id), so a clock name shared by many
    people is spread over all its uploads rather than sent to one task.
    Copies are removed, and the rows of an employee-month numbered later, in that
    same partitioning: rows are shuffled once.  Nothing is cached, so every run sees
    the uploads that are there when it starts.

    ``periods`` ('yyyy-mm-01') limits the result to those months.  Rejection
    still looks at every row: a malformed date has no month, so those rows
    stay in the pre-pass whatever months are chosen.

    Each row has its key, name, ``day``, ``period`` and the chosen ``columns``.
    """
    index = upload_month_index(punches)
    if periods is not None:
        chosen = [F.to_date(F.lit(p)) for p in periods]
        index = index.where(F.col("period").isNull() | F.col("period").isin(*chosen))
    owners = owners_from_index(index)
    rows = (punches.withColumn("day", C.parse_day_first("work_date")).withColumn("period", C.period_of_date("day"))
            .select(*DELIVERY_KEY, "employee_name", "day", "period", *columns))
    if periods is not None:
        rows = rows.where(F.col("period").isin(*[F.to_date(F.lit(p)) for p in periods]))
    return spread(rows, OWNED_MONTH, like=punches).join(owners, OWNED_MONTH).select(*rows.columns).distinct()


ROW_BUCKET = "_row_bucket"
ROW_BUCKET_SIZE = 65536


def drop_copies(rows: DataFrame) -> DataFrame:
    """Count a row delivered twice once.

    Copies share (upload_id, row_no) and are equal in every column.  Rows
    are hash-partitioned on the upload and a bucket of 65,536 consecutive row
    numbers, which already satisfies the distinct over all columns: the
    de-duplication runs as a hash aggregate inside the shuffled partitions, and
    no task holds more than one bucket of a key.
    """
    bucketed = rows.withColumn(ROW_BUCKET, F.floor(F.col("row_no") / F.lit(ROW_BUCKET_SIZE)))
    return bucketed.repartition("upload_id", ROW_BUCKET).distinct().drop(ROW_BUCKET)


def impute_punches(clock_in: Column, clock_out: Column, fill_first: bool,
                   policy: PayPolicy = DEFAULT_POLICY) -> tuple[Column, Column]:
    """Clock-in and clock-out with missing times filled in.

    Missing means null or, after trimming, empty, 'nan' or 'NaN'.  Both
    missing gives 00:00/00:00; otherwise a missing clock-in is the shift
    start and a missing clock-out the shift end.  With ``fill_first`` (the
    stored facts), values that are exactly null, empty, 'nan' or 'NaN' are
    first replaced by the shift times, so only space-only values still
    count as missing.
    """
    start, end = F.lit(policy.shift_start_text), F.lit(policy.shift_end_text)
    if fill_first:
        clock_in = F.when(clock_in.isNull() | clock_in.isin(*C.BLANK_TOKENS), start).otherwise(clock_in)
        clock_out = F.when(clock_out.isNull() | clock_out.isin(*C.BLANK_TOKENS), end).otherwise(clock_out)
    tin, tout = F.trim(clock_in), F.trim(clock_out)
    in_missing = C.is_blank(clock_in)
    out_missing = C.is_blank(clock_out)
    both = in_missing & out_missing
    zero = F.lit("00:00")
    new_in = F.when(both, zero).when(in_missing, start).otherwise(tin)
    new_out = F.when(both, zero).when(out_missing, end).otherwise(tout)
    return new_in, new_out


def overtime_hours(clock_out: Column, policy: PayPolicy = DEFAULT_POLICY) -> Column:
    """Whole hours after the shift end, half-even per day; 0 for invalid times."""
    mins = C.clock_minutes(clock_out)
    return F.coalesce(
        C.round_even_int(F.greatest(mins - policy.shift_end, F.lit(0)).cast("double") / 60.0),
        F.lit(0))


def late_hours(clock_in: Column, policy: PayPolicy = DEFAULT_POLICY) -> Column:
    mins = C.clock_minutes(clock_in)
    return F.coalesce(
        F.bround(F.greatest(mins - policy.shift_start, F.lit(0)).cast("double") / 60.0, 2),
        F.lit(0.0))


def early_hours(clock_out: Column, policy: PayPolicy = DEFAULT_POLICY) -> Column:
    mins = C.clock_minutes(clock_out)
    early = F.coalesce(
        F.bround(F.greatest(F.lit(policy.shift_end) - mins, F.lit(0)).cast("double") / 60.0, 2),
        F.lit(0.0))
    return F.when(clock_out.isin("0", "00:00"), F.lit(0.0)).otherwise(early)


def export_facts(kept: DataFrame, policy: PayPolicy = DEFAULT_POLICY) -> DataFrame:
    """Stored daily facts: one narrow projection, day credit on exact hours; a missing work time is 0:00."""
    cin, cout = impute_punches(F.col("clock_in"), F.col("clock_out"), True, policy)
    att = C.hours_from_duration(F.col("work_time"))
    return (kept
            .withColumns({"clock_in": cin, "clock_out": cout, "att_hours": att})
            .select(
                "upload_id", "row_no", "employee_name",
                F.col("day").alias("work_date"),
                C.day_name("day").alias("day_name"),
                F.coalesce("work_time", F.lit("0:00")).alias("work_time"), "clock_in", "clock_out",
                C.is_absent("absent").alias("absent"),
                "att_hours",
                C.round_even_int(F.col("att_hours")).alias("att_rounded"),
                overtime_hours(F.col("clock_out"), policy).alias("ot_hours"),
                C.day_credit(F.col("att_hours"), policy.full_day_hours).alias("day_credit"),
                F.year("day").alias("year"),
                F.month("day").alias("month"),
            ))


def holiday_date_set(holidays: DataFrame) -> DataFrame:
    """Distinct non-null holiday dates with the name of the lowest-seq row.

    At most one row per calendar day, so the set is bounded by the calendar
    span and safe to broadcast.
    """
    return (holidays.where(F.col("holiday_date").isNotNull())
            .groupBy("holiday_date")
            .agg(F.min_by("holiday_name", C.stored_order("seq")).alias("holiday_name")))


def dashboard_facts(kept: DataFrame, holidays: DataFrame,
                    policy: PayPolicy = DEFAULT_POLICY, with_row_numbers: bool = True) -> DataFrame:
    """Daily view with lateness, early leaving, status and row numbers.

    Day credit uses rounded hours here, as payroll does.  Status is
    'holiday' on a public holiday, else 'absent' when flagged, else 'present'.
    """
    cin, cout = impute_punches(F.col("clock_in"), F.col("clock_out"), False, policy)
    work_time = F.coalesce(F.col("work_time"), F.lit("0:00"))
    hdays = F.broadcast(holiday_date_set(holidays).select(
        F.col("holiday_date").alias("day"), F.lit(True).alias("is_holiday")))
    df = (kept
          .withColumns({"clock_in": cin, "clock_out": cout, "work_time": work_time})
          .withColumn("att_hours", C.hours_from_duration(F.col("work_time")))
          .withColumn("att_rounded", C.round_even_int(F.col("att_hours")))
          .join(hdays, "day", "left")
          .withColumn("absent", C.is_absent("absent")))
    df = df.select(
        "upload_id", "row_no", "uploaded_at", "period", "employee_name",
        F.col("day").alias("work_date"),
        C.day_name("day").alias("day_name"),
        "work_time", "clock_in", "clock_out", "absent", "att_hours", "att_rounded",
        late_hours(F.col("clock_in"), policy).alias("late_hours"),
        early_hours(F.col("clock_out"), policy).alias("early_hours"),
        overtime_hours(F.col("clock_out"), policy).alias("ot_hours"),
        C.day_credit(F.col("att_rounded"), policy.full_day_hours).alias("day_credit"),
        F.when(F.col("is_holiday").isNotNull(), F.lit("holiday"))
         .when(F.col("absent"), F.lit("absent"))
         .otherwise(F.lit("present")).alias("status"),
    )
    if with_row_numbers:
        # One upload holds all kept rows of an employee-month, so a group is never larger than a file.
        df = df.withColumn("row_in_month", F.row_number().over(Window.partitionBy(*OWNED_MONTH).orderBy("row_no")))
    return df


DASHBOARD_COLUMNS = [
    "upload_id", "row_no", "employee_name", "work_date", "day_name", "work_time",
    "clock_in", "clock_out", "absent", "att_hours", "att_rounded", "late_hours",
    "early_hours", "ot_hours", "day_credit", "status", "row_in_month",
]


def payroll_day_inputs(kept: DataFrame, holidays: DataFrame,
                       policy: PayPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per kept row: rounded hours, OT, rounded-basis credit, Sunday and absence flags."""
    hdays = F.broadcast(holiday_date_set(holidays).select(
        F.col("holiday_date").alias("day"), F.lit(True).alias("is_holiday")))
    att = C.hours_from_duration(F.col("work_time"))
    cin, cout = impute_punches(F.col("clock_in"), F.col("clock_out"), True, policy)
    return (kept
            .join(hdays, "day", "left")
            .select(
                "employee_name", "period", "day",
                C.round_even_int(att).alias("att_rounded"),
                overtime_hours(cout, policy).alias("ot_hours"),
                C.is_sunday("day").alias("sunday"),
                (C.is_absent("absent") & F.col("is_holiday").isNull()).alias("absence"),
            )
            .withColumn("credit", C.day_credit(F.col("att_rounded"), policy.full_day_hours)))


def monthly_tallies(days: DataFrame) -> DataFrame:
    """One aggregate per employee-month over ``payroll_day_inputs`` rows.

    Partial aggregation runs before the shuffle, so even a clock name that
    holds a large share of all rows only sends one partial row per task.
    """
    full, half, sun = F.col("credit") == 1.0, F.col("credit") == 0.5, F.col("sunday")
    return days.groupBy(*EMPLOYEE_MONTH).agg(
        F.count_if(full & ~sun).alias("weekday_full"),
        F.count_if(half & ~sun).alias("weekday_half"),
        F.count_if(full & sun).alias("sunday_full"),
        F.count_if(half & sun).alias("sunday_half"),
        F.count_if(F.col("credit") > 0).alias("worked_days"),
        F.sum(F.col("att_rounded").cast("bigint")).alias("hours_rounded"),
        F.sum(F.col("ot_hours").cast("bigint")).alias("ot_hours_all"),
        F.sum(F.when(~sun, F.col("ot_hours")).otherwise(0).cast("bigint")).alias("ot_hours_paid"),
        F.count_if("absence").alias("absences"),
        F.count(F.lit(1)).alias("attendance_rows"),
    )


REPORT_COLUMNS = [
    "employee_name", "period", "days_in_month", "sundays", "working_days", "mf_holidays",
    "weekend_holidays", "weekday_full", "weekday_half", "sunday_full", "sunday_half",
    "worked_days", "hours_rounded", "ot_hours_all", "ot_hours_paid", "absences",
]


def monthly_attendance(kept: DataFrame, holidays: DataFrame,
                       policy: PayPolicy = DEFAULT_POLICY) -> DataFrame:
    """Monthly attendance report: calendar, day tallies, hours, OT and absences."""
    from timepay.operators.calendar import with_calendar

    tallies = monthly_tallies(payroll_day_inputs(kept, holidays, policy))
    return with_calendar(tallies, holidays, policy)


def summary_of_days(days: DataFrame) -> DataFrame:
    """Totals of dashboard rows for each name, with and without Sundays, in one aggregation."""
    days = days.withColumn("sunday", C.is_sunday("work_date"))
    days = days.withColumn("include_sundays", F.explode(F.when(F.col("sunday"), F.array(F.lit(True))).otherwise(F.array(F.lit(True), F.lit(False)))))
    full, half, sun = F.col("day_credit") == 1.0, F.col("day_credit") == 0.5, F.col("sunday")
    return days.groupBy("employee_name", "include_sundays").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("day_credit") > 0).alias("worked_days"),
        F.count_if(full & ~sun).alias("weekday_full"), F.count_if(half & ~sun).alias("weekday_half"),
        F.count_if(full & sun).alias("sunday_full"), F.count_if(half & sun).alias("sunday_half"),
        F.count_if(F.col("absent") & (F.col("status") != "holiday")).alias("absences"),
        F.sum("att_rounded").alias("hours_rounded"), F.sum("ot_hours").alias("ot_hours_all"))


def unrecorded_days(kept: DataFrame, holidays: DataFrame) -> DataFrame:
    """Working days between a name's first and last recorded day that have no row.

    A month's recorded days are the bits of one number, so a name has one row for each of its months however many
    rows it has.  The gaps are the bits that are missing; months without any row follow from the month after them.
    Sundays and holidays aren't working days, Saturdays are.
    """
    months = kept.groupBy(*EMPLOYEE_MONTH).agg(
        F.bit_or(F.expr("shiftleft(1, day(day) - 1)")).alias("recorded"), F.count(F.lit(1)).alias("month_rows"),
        F.min("day").alias("first"), F.max("day").alias("last"))
    name = Window.partitionBy("employee_name")
    until = F.add_months(F.lead("period").over(name.orderBy("period")), -1)
    months = months.withColumns({"first": F.min("first").over(name), "last": F.max("last").over(name), "until": F.coalesce(until, F.col("period"))})
    months = months.select("*", F.explode(F.sequence("period", "until", F.expr("interval 1 month"))).alias("month"))
    own = F.col("month") == F.col("period")
    free = (holidays.where("holiday_date is not null").groupBy(F.trunc("holiday_date", "month").alias("month"))
            .agg(F.bit_or(F.expr("shiftleft(1, day(holiday_date) - 1)")).alias("holidays")))
    months = months.join(F.broadcast(free), "month", "left").select(
        "employee_name", F.when(own, F.col("month_rows")).otherwise(0).alias("month_rows"),
        F.coalesce("holidays", F.lit(0)).bitwiseOR(F.when(own, F.col("recorded")).otherwise(0)).alias("taken"),
        F.sequence(F.greatest("month", "first"), F.least(F.last_day("month"), F.col("last"))).alias("days"))
    return months.select("employee_name", F.explode(F.expr(
        "filter(days, d -> dayofweek(d) > 1 and (taken & shiftleft(1, day(d) - 1)) = 0)")).alias("missing_date"), "month_rows")


def filter_attendance(facts: DataFrame, employees: list[str] | None = None,
                      period: str | None = None, include_sundays: bool = True) -> DataFrame:
    """Daily facts of chosen names and one month ('yyyy-mm-01'), optionally without Sundays.

    Dropping Sundays also changes every total built on the result.
    """
    out = facts
    if employees is not None:
        out = out.where(F.col("employee_name").isin(list(employees)) if employees else F.lit(False))
    if period is not None:
        out = out.where(C.period_of_date("work_date") == F.to_date(F.lit(period)))
    if not include_sundays:
        out = out.where(~C.is_sunday("work_date"))
    return out


def day_inputs_from_facts(facts: DataFrame, holidays: DataFrame,
                          policy: PayPolicy = DEFAULT_POLICY) -> DataFrame:
    """The per-day inputs of the monthly tallies, from stored daily facts.

    Stored hours, rounded hours and OT are trusted (missing ones are filled
    in first); the day credit is always recomputed from rounded hours.
    """
    from timepay.operators.backfill import backfill_daily

    hdays = F.broadcast(holiday_date_set(holidays).select(
        F.col("holiday_date").alias("work_date"), F.lit(True).alias("is_holiday")))
    full = backfill_daily(facts, policy)
    return (full.join(hdays, "work_date", "left")
            .select("employee_name", C.period_of_date("work_date").alias("period"),
                    F.col("work_date").alias("day"), "att_rounded", "ot_hours",
                    C.is_sunday("work_date").alias("sunday"),
                    (F.col("absent") & F.col("is_holiday").isNull()).alias("absence"),
                    F.col("day_credit").alias("credit")))


def monthly_attendance_from_facts(facts: DataFrame, holidays: DataFrame,
                                  policy: PayPolicy = DEFAULT_POLICY) -> DataFrame:
    """Monthly attendance report from the stored daily facts table."""
    from timepay.operators.calendar import with_calendar

    tallies = monthly_tallies(day_inputs_from_facts(facts, holidays, policy))
    return with_calendar(tallies, holidays, policy)
