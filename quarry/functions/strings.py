"""String cleaning and parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(_c(first), F.lit(" "), _c(last))


def clean_numeric(col: Column | str, strip_chars: str = "") -> Column:
    """Delete marker characters, trim, and cast to double; unparsable text is NULL."""
    c = _c(col)
    if strip_chars:
        c = F.translate(c, strip_chars, "")
    return F.trim(c).try_cast("double")


YEAR_GROUP = r"\((\d{4})\)"


def title_year(title: Column | str) -> Column:
    """First parenthesised group of exactly four digits, such as ``(1994)``, as an int."""
    return F.nullif(F.regexp_extract(_c(title), YEAR_GROUP, 1), F.lit("")).cast("int")


def title_without_years(title: Column | str) -> Column:
    """The title with every ``(YYYY)`` group removed and the ends trimmed."""
    return F.trim(F.regexp_replace(_c(title), YEAR_GROUP, ""))


NO_GENRES = "(no genres listed)"


def split_genres(genres: Column | str) -> Column:
    """``|``-joined genres as a list; the no-genre marker gives an empty list."""
    g = _c(genres)
    return F.when(g == F.lit(NO_GENRES), F.array().cast("array<string>")).otherwise(
        F.split(g, r"\|"))
