"""Date parsing and date part extraction."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    dayofmonth,
    dayofweek,
    dayofyear,
    floor,
    lit,
    month,
    quarter,
    trunc,
    when,
    year,
)

from landfall.functions.casts import cast_int

# Day 0 of the day counts in arrival records.
DAY_COUNT_EPOCH = date(1960, 1, 1)

ISO_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"


def date_from_epoch_days(days: Column, epoch: date = DAY_COUNT_EPOCH) -> Column:
    """Add ``days``, rounded half away from zero, to ``epoch``; null outside years 1 to 9999."""
    rounded_days = cast_int(days, (date.min - epoch).days, (date.max - epoch).days)
    return date_add(lit(epoch.isoformat()), rounded_days)


def parse_iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date; null if ``text`` is malformed or not a valid date.

    Spark's cast alone would also accept '2012', '2012-1-1' and dates with anything after a space.
    """
    text = text.cast("string")
    return when(text.rlike(rf"\A{ISO_DATE}\z"), text.try_cast("date"))


def sunday_week(date_col: Column) -> Column:
    """Return the Sunday-based week of the year, 0 to 53. Days before the first Sunday are week 0.

    ``F.weekofyear`` returns the ISO week, which differs on more than half of all days.
    """
    return floor((dayofyear(date_col) + 7 - dayofweek(date_col)) / 7)


def calendar_parts(date_col: Column) -> dict[str, Column]:
    """Return a date's six calendar attributes, keyed by column name. Sunday is weekday 1."""
    parts = {
        "day": dayofmonth(date_col),
        "month": month(date_col),
        "year": year(date_col),
        "quarter": quarter(date_col),
        "dayofweek": dayofweek(date_col),
        "weekofyear": sunday_week(date_col),
    }
    return {name: part.cast("bigint") for name, part in parts.items()}


def calendar_year(date_col: Column) -> Column:
    """Return a date's year as a bigint, matching the warehouse's other computed integers."""
    return year(date_col).cast("bigint")


def month_start(date_col: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_number(date_col: Column) -> Column:
    """Return a sequential month index that increases by one each calendar month."""
    return year(date_col) * 12 + month(date_col) - 1
