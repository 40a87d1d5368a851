"""Per-site temperature time series: gaps, seasonal normals and trends.

Readings are first aggregated to one row per site and year, which bounds window partition sizes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_append,
    array_compact,
    arrays_zip,
    avg,
    bit_count,
    bit_get,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    lead,
    lit,
    make_date,
    regr_slope,
    sequence,
    struct,
    try_divide,
    when,
)

from landfall.domain.temperatures import (
    MONTHS,
    SITE_KEY,
    complete_site_years,
    pivot_monthly_stats,
    aggregate_site_years,
)
from landfall.functions.text import true_condition_names


def incomplete_years(temperatures: DataFrame) -> DataFrame:
    """Return the incomplete years in each site's date range, along with their missing months.

    Each observed year is exploded to cover the gap up to the next one, avoiding a calendar join.
    """
    next_year = lead("year").over(Window.partitionBy(*SITE_KEY).orderBy("year"))
    is_observed = col("step") == 0
    month_mask = when(is_observed, col("months")).otherwise(0)
    missing_flags = {
        str(month): bit_get(month_mask, lit(month)) == 0 for month in MONTHS
    }
    return (
        aggregate_site_years(temperatures)
        .withColumn("gap", coalesce(next_year - col("year"), lit(1)))
        .withColumn("step", explode(sequence(lit(0), col("gap") - 1)))
        .select(
            *SITE_KEY,
            (col("year") + col("step")).alias("year"),
            bit_count(month_mask).alias("months_present"),
            when(is_observed, col("readings")).otherwise(0).alias("readings"),
            true_condition_names(missing_flags).alias("missing_months"),
        )
        .where(col("months_present") < 12)
    )


def _observed_months(temperatures: DataFrame) -> DataFrame:
    """Pair each site's successive observed months as ``this`` and ``next`` (year, month, mean)."""
    observations = []
    for month in MONTHS:
        mean = col(f"mean_{month}")
        observation = struct("year", lit(month).alias("month"), mean.alias("mean"))
        observations.append(when(mean.isNotNull(), observation))
    site_window = Window.partitionBy(*SITE_KEY).orderBy("year")
    return (
        pivot_monthly_stats(temperatures, mean=avg)
        .withColumn("next_years_first", lead(coalesce(*observations)).over(site_window))
        .withColumn("this", array_compact(array(*observations)))
        .withColumn(
            "next", array_append(F.slice("this", 2, 11), col("next_years_first"))
        )
        .select(*SITE_KEY, inline(arrays_zip("this", "next")))
    )


def interpolate_missing_months(temperatures: DataFrame) -> DataFrame:
    """Return every month in each site's date range, filling gaps by linear interpolation.

    Each observed month is exploded to cover the gap up to the next one, avoiding a calendar join.
    """
    gap = expr("coalesce((next.year - this.year) * 12 + next.month - this.month, 1)")
    step, mean = col("step"), col("this.mean")
    month_start = add_months(make_date("this.year", "this.month", lit(1)), step)
    interpolated_mean = mean + (col("next.mean") - mean) * step / gap
    return (
        _observed_months(temperatures)
        .withColumn("step", explode(sequence(lit(0), gap.cast("int") - 1)))
        .select(
            *SITE_KEY,
            month_start.alias("month_start"),
            when(step == 0, mean).otherwise(interpolated_mean).alias("temperature"),
            (step > 0).alias("interpolated"),
        )
    )


def yearly_anomalies(temperatures: DataFrame) -> DataFrame:
    """Compute the mean and maximum anomaly per site and year, relative to monthly normals."""
    site_window = Window.partitionBy(*SITE_KEY)
    normals = {
        f"normal_{m}": try_divide(
            F.sum(f"total_{m}").over(site_window), F.sum(f"count_{m}").over(site_window)
        )
        for m in MONTHS
    }
    reading_count = sum(col(f"count_{m}") for m in MONTHS)
    anomaly_sum = sum(
        expr(f"coalesce(total_{m} - normal_{m} * count_{m}, 0)") for m in MONTHS
    )
    max_anomalies = [expr(f"warmest_{m} - normal_{m}") for m in MONTHS]
    return (
        pivot_monthly_stats(temperatures, count=count, total=F.sum, warmest=F.max)
        .withColumns(normals)
        .select(
            *SITE_KEY,
            "year",
            reading_count.alias("readings"),
            (anomaly_sum / reading_count).alias("mean_anomaly"),
            greatest(*max_anomalies).alias("max_anomaly"),
        )
    )


def warming_trends(temperatures: DataFrame, min_years: int = 5) -> DataFrame:
    """Fit a least-squares trend for each site with at least ``min_years`` complete years."""
    return (
        complete_site_years(temperatures)
        .groupBy(*SITE_KEY)
        .agg(
            count("*").alias("complete_years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            avg("mean").alias("avg_temperature"),
            (10 * regr_slope("mean", "year")).alias("degrees_per_decade"),
        )
        .where(col("complete_years") >= min_years)
    )
