"""Link arrivals to temperatures in their countries of origin."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from landfall.domain.arrivals import dated_arrivals
from landfall.domain.lookups import country_names
from landfall.domain.temperatures import valid_readings
from landfall.functions.dates import month_start
from landfall.functions.text import match_form
from landfall.workspace import checkpoint

# A series with a smaller range than this is treated as constant, so its correlation is undefined.
MIN_SPAN = 1e-6


def correlate_origin_climate(
    arrivals: DataFrame,
    country_codes: DataFrame,
    temperatures: DataFrame,
    min_months: int = 12,
) -> DataFrame:
    """Compute the correlation between monthly arrivals and mean temperature per origin country.

    Countries are matched by name, ignoring case and padding. A month is included if the country has
    readings for it and there were arrivals from any origin. Both sides are aggregated by month
    before the join.
    """
    origin = col("i94res").alias("country_of_origin")
    month = month_start(col("arrival_date"))
    monthly_arrivals = checkpoint(
        dated_arrivals(arrivals).groupBy(origin, month.alias("month")).count()
    )
    normalized_name = match_form(col("country")).alias("name")
    monthly_temperatures = (
        valid_readings(temperatures)
        .groupBy(normalized_name, month_start(col("day")).alias("month"))
        .agg(avg("temperature").alias("temperature"))
        .join(monthly_arrivals.select("month").distinct(), "month")
    )
    temperature = col("temperature")
    count = coalesce("count", lit(0))
    spans = [F.max(series) - F.min(series) for series in (temperature, count)]
    pearson = try_divide(
        covar_pop(temperature, count), stddev_pop(temperature) * stddev_pop(count)
    )
    return (
        country_names(country_codes)
        .withColumn("name", match_form(col("country_name")))
        .join(monthly_temperatures, "name")
        .join(monthly_arrivals, ["country_of_origin", "month"], "left")
        .groupBy("country_of_origin", "country_name")
        .agg(
            F.count("*").alias("months"),
            F.sum(count).alias("arrivals"),
            avg(temperature).alias("avg_temperature"),
            when(least(*spans) >= MIN_SPAN, pearson).alias("correlation"),
        )
        .where(col("months") >= min_months)
    )
