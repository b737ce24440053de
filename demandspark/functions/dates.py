"""Date parsing and calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandspark.functions.text import strip_space

# Day/month/four-digit year, day and month with or without a leading zero.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_day_first(col: Column | str, strip: bool = True) -> Column:
    """Parse ``d/M/yyyy`` text strictly; anything else (including impossible days
    such as 30/02) gives NULL instead of failing the job.

    The shape is checked with a regular expression first, so that the lenient
    width rules of the date formatter cannot accept, say, a five-digit year.
    """
    c = F.col(col) if isinstance(col, str) else col
    if strip:
        c = strip_space(c)
    return F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(c, "d/M/yyyy"))


def month_of(date: Column | str) -> Column:
    """Month 1-12 as a tinyint."""
    c = F.col(date) if isinstance(date, str) else date
    return F.month(c).cast("tinyint")


def day_of_week(date: Column | str) -> Column:
    """Weekday with Monday 0 to Sunday 6, as a tinyint."""
    c = F.col(date) if isinstance(date, str) else date
    return F.weekday(c).cast("tinyint")
