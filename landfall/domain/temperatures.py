"""Temperature readings, and the monthly and yearly aggregates that most jobs build on."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_count, bit_or, col, count, expr, when

from landfall.functions.casts import is_finite
from landfall.functions.dates import calendar_year, parse_iso_date

# Composite key of a site. All four columns are compared as strings, with null-safe equality.
SITE_KEY = ("city", "country", "latitude", "longitude")
SITE_YEAR_KEY = ("year", *SITE_KEY)
MONTHS = range(1, 13)

HOME_COUNTRY = "United States"
READINGS_SCHEMA = (
    "dt string, averagetemperature double, uncertainty double, "
    "city string, country string, latitude string, longitude string"
)


def with_reading_year(temperatures: DataFrame) -> DataFrame:
    """Add ``year``, which is null if ``dt`` is not a valid date."""
    return temperatures.withColumn("year", calendar_year(parse_iso_date(col("dt"))))


def valid_readings(temperatures: DataFrame) -> DataFrame:
    """Return site, ``day`` and ``temperature`` for readings with a valid date and finite value."""
    return temperatures.select(
        *SITE_KEY,
        parse_iso_date(col("dt")).alias("day"),
        col("averagetemperature").alias("temperature"),
    ).where(is_finite(col("temperature")) & col("day").isNotNull())


def pivot_monthly_stats(
    temperatures: DataFrame, **agg_funcs: Callable[[Column], Column]
) -> DataFrame:
    """Pivot valid readings to one row per site and ``year``, with a column per aggregate and month.

    ``mean=F.avg`` produces ``mean_1`` to ``mean_12``. Sites report about once a month, so grouping
    by month would shuffle every reading, whereas pivoting shuffles a twelfth as many rows.
    """
    by_month = {
        month: when(col("month") == month, col("temperature")) for month in MONTHS
    }
    agg_exprs = [
        agg_func(readings).alias(f"{name}_{month}")
        for name, agg_func in agg_funcs.items()
        for month, readings in by_month.items()
    ]
    return (
        valid_readings(temperatures)
        .withColumn("month", F.month("day"))
        .groupBy(*SITE_KEY, calendar_year(col("day")).alias("year"))
        .agg(*agg_exprs)
    )


def aggregate_site_years(temperatures: DataFrame) -> DataFrame:
    """Compute the count (``readings``) and ``mean`` of valid readings per site and ``year``.

    ``months`` is a bitmask in which bit m is set if month m has a reading.
    """
    return (
        valid_readings(temperatures)
        .groupBy(*SITE_KEY, calendar_year(col("day")).alias("year"))
        .agg(
            count("*").alias("readings"),
            avg("temperature").alias("mean"),
            bit_or(expr("shiftleft(1, month(day))")).alias("months"),
        )
    )


def complete_site_years(temperatures: DataFrame) -> DataFrame:
    """Return the ``mean`` for each site and ``year`` that has readings in all twelve months."""
    complete = aggregate_site_years(temperatures).where(bit_count("months") == 12)
    return complete.select(*SITE_KEY, "year", "mean")
