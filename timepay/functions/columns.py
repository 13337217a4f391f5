"""Column expressions shared by the jobs.

All of them are native Spark expressions, so they run inside whole-stage
codegen; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from timepay.policy import MONTH_NAMES

# A duration such as "7:30": two integers around a colon, each optionally
# signed, spaces allowed around either part.  No range check, so "7:90" is 8.5 h.
DURATION_PATTERN = r"^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$"
# A clock time: hour 0-23 and minute 0-59, one or two digits each.
CLOCK_PATTERN = r"^([01]?\d|2[0-3]):([0-5]?\d)$"
# A work date written day first: d/m/yyyy with one- or two-digit day and month.
DAY_FIRST_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"
# Text the time-clock export uses for "no value".
BLANK_TOKENS = ("", "nan", "NaN")
# Absent-flag text that means "absent" after trimming and lower-casing.
ABSENT_TOKEN = "true"


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """Null, or text that is empty, 'nan' or 'NaN' after trimming."""
    c = col_or(c)
    return c.isNull() | F.trim(c).isin(*BLANK_TOKENS)


def parse_day_first(c: str | Column) -> Column:
    """Strict d/m/yyyy parse; null for anything else, impossible dates included."""
    c = col_or(c)
    return F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(c, "d/M/yyyy"))


def parse_iso_date(c: str | Column) -> Column:
    """Trimmed yyyy-mm-dd text as a date; null for other or impossible text."""
    t = F.trim(col_or(c))
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


#: Durations from here on are taken for typing errors: a million hours are more than a century.
MOST_HOURS = 1_000_000


def duration_minutes(c: str | Column) -> Column:
    """Minutes in an H:MM duration, or null when the text is not integer:integer or too large.

    One regular-expression match per row: the hour group is empty exactly
    when the text does not match, and the minutes are then the part after
    the colon (a cast that accepts the sign and surrounding spaces).
    """
    c = col_or(c)
    hour = F.regexp_extract(c, DURATION_PATTERN, 1)
    minute = F.split_part(c, F.lit(":"), F.lit(2))
    minutes = F.try_add(F.try_multiply(hour.try_cast("bigint"), F.lit(60)), minute.try_cast("bigint"))
    return F.when(hour != "", minutes)


def hours_from_duration(c: str | Column) -> Column:
    """Worked hours to two places, half-even; 0 when the text does not parse or names MOST_HOURS or more."""
    hours = F.bround(duration_minutes(c).cast("double") / 60.0, 2)
    return F.coalesce(F.when(F.abs(hours) < MOST_HOURS, hours), F.lit(0.0))


def clock_minutes(c: str | Column) -> Column:
    """Minutes after midnight of an H:MM clock time, or null when invalid.

    One regular-expression match per row, as in ``duration_minutes``.
    """
    c = col_or(c)
    hour = F.regexp_extract(c, CLOCK_PATTERN, 1)
    minute = F.split_part(c, F.lit(":"), F.lit(2))
    return F.when(hour != "", F.try_add(F.try_multiply(hour.try_cast("int"), F.lit(60)), minute.try_cast("int")))


def round_even_int(c: Column) -> Column:
    """Half-even rounding to a whole number, as an int."""
    return F.bround(c, 0).cast("int")


def day_credit(hours: Column, full_day_hours: float = 6.5) -> Column:
    """1.0 above the full-day cut-off, 0.5 for any positive time, else 0."""
    return (F.when(hours > full_day_hours, F.lit(1.0))
            .when(hours > 0, F.lit(0.5))
            .otherwise(F.lit(0.0)))


def is_absent(c: str | Column) -> Column:
    """True only for text equal to 'true' after trimming, in any case."""
    return F.coalesce(F.lower(F.trim(col_or(c))) == ABSENT_TOKEN, F.lit(False))


def month_name(d: str | Column) -> Column:
    """Full English month name of a date."""
    return F.date_format(col_or(d), "MMMM")


def day_name(d: str | Column) -> Column:
    """Full English weekday name of a date."""
    return F.date_format(col_or(d), "EEEE")


def month_number(name: str | Column) -> Column:
    """1-12 for an English month name, null otherwise."""
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), col_or(name))
    return F.when(pos > 0, pos.cast("int"))


def period_of(year: str | Column, month_text: str | Column) -> Column:
    """First day of the month named by an integer year and an English month name."""
    return F.make_date(col_or(year), month_number(month_text), F.lit(1))


def period_of_date(d: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(col_or(d), "month")


def is_sunday(d: str | Column) -> Column:
    return F.dayofweek(col_or(d)) == 1


def is_weekend(d: str | Column) -> Column:
    return F.dayofweek(col_or(d)).isin(1, 7)


def money(c: str | Column) -> Column:
    """Amount with comma thousands separators and two decimals, half-even."""
    return F.format_number(col_or(c), 2)


HTML_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;"))


def html_escape(c: str | Column) -> Column:
    """Escape the five HTML special characters of a text column."""
    c = col_or(c)
    for ch, rep in HTML_ESCAPES:
        c = F.replace(c, F.lit(ch), F.lit(rep))
    return c


def html_unescape(c: str | Column) -> Column:
    """The text that ``html_escape`` was given."""
    c = col_or(c)
    for ch, rep in reversed(HTML_ESCAPES):
        c = F.replace(c, F.lit(rep), F.lit(ch))
    return c


def stored_order(seq: str | Column) -> Column:
    """A row's place in stored order; rows added since, which have none yet, come last."""
    return F.coalesce(col_or(seq), F.lit((1 << 63) - 1))


def money_type(scale: int = 2) -> str:
    return f"decimal(18,{scale})"


def as_money(c: Column, scale: int = 2) -> Column:
    return c.cast(money_type(scale))
