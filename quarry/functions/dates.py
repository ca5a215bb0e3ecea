"""Date parsing and calendar features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_two_digit_date(col: Column | str, pivot: int = 20) -> Column:
    """Parse ``MM/dd/yy`` text; years ``pivot``-99 are 19yy, 00 to ``pivot``-1 are 20yy.

    Anything that is not a real calendar date (``00/00/00``, ``31/12/88``,
    ``unknown``, empty) gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    pattern = r"^(\d{2})/(\d{2})/(\d{2})$"
    ok = c.rlike(pattern)
    mm = F.regexp_extract(c, pattern, 1)
    dd = F.regexp_extract(c, pattern, 2)
    yy = F.regexp_extract(c, pattern, 3).cast("int")
    year = F.when(yy >= pivot, yy + 1900).otherwise(yy + 2000)
    text = F.format_string("%04d-%s-%s", year, mm, dd)
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def age_in_years(birth: Column, as_of: str) -> Column:
    """Difference of calendar years between a birth date and ``as_of``."""
    return (F.lit(int(as_of[:4])) - F.year(birth)).cast("int")


def weekday_monday0(col: Column | str) -> Column:
    """Day of week with Monday 0 up to Sunday 6."""
    return F.weekday(F.col(col) if isinstance(col, str) else col)


def weekend_flag(weekday: Column) -> Column:
    """The project's weekend: weekday above 3, so Friday, Saturday and Sunday."""
    return weekday > 3


def epoch_seconds_to_date(seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds value, independent of the session zone."""
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def epoch_micros_to_date(micros: Column) -> Column:
    return F.date_from_unix_date(F.floor(micros / F.lit(86400 * 1_000_000)).cast("int"))


def iso_week_monday(date: Column) -> Column:
    """The Monday that starts the ISO week of a date."""
    return F.date_sub(date, F.weekday(date))
