"""Country-level aggregates of site temperatures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from landfall.domain.temperatures import SITE_KEY, complete_site_years
from landfall.operators.alternating import Effect, fit_alternating_effects


def country_means(yearly_means: DataFrame) -> DataFrame:
    """Average the staged site means by year and country, weighting all sites equally."""
    return yearly_means.groupBy(
        col("year").cast("bigint").alias("year"), "country"
    ).agg(
        count("*").alias("sites"),
        count("averagetemperature").alias("sites_with_mean"),
        avg("averagetemperature").alias("avg_temperature"),
    )


def adjusted_means(temperatures: DataFrame, steps: int = 10) -> DataFrame:
    """Compute each country's yearly temperature, adjusted for which sites reported that year.

    The mean of each complete site-year is modelled as a country-year level plus a fixed site
    offset. Adding a warm site therefore doesn't look like warming, as it does in ``plain_mean``.
    """
    mean = col("mean")
    level = Effect("level", ["country", "year"], avg(mean - col("offset")))
    offset = Effect(
        "offset", SITE_KEY, avg(mean - col("level")).over(Window.partitionBy(*SITE_KEY))
    )
    fitted = fit_alternating_effects(
        complete_site_years(temperatures), level, offset, start=0.0, steps=steps
    )
    return fitted.groupBy("country", "year").agg(
        count("*").alias("sites"),
        avg(mean).alias("plain_mean"),
        F.max("level").alias("adjusted_mean"),
    )
