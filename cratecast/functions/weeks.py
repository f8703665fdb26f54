"""Week keys and time differences. All timestamps are wall-clock times, so the session time zone has no effect."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    datediff,
    expr,
    extract,
    floor,
    lit,
    weekofyear,
    when,
)

# Sales year boundaries: the Monday of week 1, and the cutoff after which everything is assigned to week 53.
FIRST_MONDAY = date(2024, 1, 1)
YEAR_END = "2024-12-29 00:00:00"
YEAR_END_WEEK = 53

SECONDS_PER_DAY = 86_400


def calendar_week(time: Column) -> Column:
    """Return the week used in sales year reports: the ISO week, or 53 after the year-end cutoff."""
    after_year_end = time > lit(YEAR_END).cast("timestamp_ntz")
    return when(after_year_end, YEAR_END_WEEK).otherwise(weekofyear(time.cast("date")))


def running_week(time: Column) -> Column:
    """Return the week index used for forecasting. Weeks run Monday to Sunday and do not reset at year end."""
    return (floor(datediff(time.cast("date"), lit(FIRST_MONDAY)) / 7) + 1).cast("int")


def iso_year_week(time: Column) -> Column:
    """Return ISO year * 100 + ISO week, a week key that is unique across years."""
    date_col = time.cast("date")
    return extract(lit("YEAROFWEEK"), date_col) * 100 + weekofyear(date_col)


def week_start_date(week: Column) -> Column:
    """Return the Monday of a running week."""
    return date_add(lit(FIRST_MONDAY), (week - 1) * 7)


def week_array(weeks: Iterable[int]) -> Column:
    """Return the weeks as an array literal."""
    return expr(f"array({', '.join(f'{week:d}' for week in weeks)})").cast("array<int>")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds as an exact decimal, ignoring daylight saving transitions."""
    return (end - start).cast("decimal(18,6)")
