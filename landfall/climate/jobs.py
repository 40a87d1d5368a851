"""Temperature jobs that read from a directory of source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from landfall.climate import countries, series
from landfall.domain.temperatures import SITE_YEAR_KEY, with_reading_year
from landfall.operators.ordering import with_global_row_number
from landfall.operators.reshape import group_avg, sort_by_position
from landfall.plans.staging import yearly_temperatures
from landfall.source_tables import read_source
from landfall.sources.parquet import dataset_path, write_parquet
from landfall.workspace import generate_temp_path


def _read_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "city_temperatures")


def sorted_temperature_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sort_positions: Sequence[int] = (1, 2, 3, 4, 5),
) -> DataFrame:
    """Export all yearly site means with row numbers, globally sorted in file name order.

    ``sort_positions`` are ordinals into year, city, country, latitude, longitude and the mean.
    """
    readings = with_reading_year(_read_temperatures(spark, data_dir))
    means = group_avg(readings, SITE_YEAR_KEY, "averagetemperature", "avg_temperature")
    path = dataset_path(
        out_dir or generate_temp_path(spark, "export"), "yearly_temperature"
    )
    return write_parquet(
        with_global_row_number(sort_by_position(means, sort_positions)), path
    )


def country_year_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted mean of site means per country and year.

    Sites are weighted equally, so one that reports often doesn't dominate its country's mean.
    """
    return countries.country_means(
        yearly_temperatures(_read_temperatures(spark, data_dir))
    )


def country_temperature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's yearly temperature, adjusted for site openings and closures.

    The unadjusted mean rises when a warm site opens. Use ``adjusted_mean`` to compare years.
    """
    return countries.adjusted_means(_read_temperatures(spark, data_dir))


def temperature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find site-years with fewer than twelve months of data and list their missing months.

    Their yearly means are unreliable: a year with no winter readings is biased warm.
    """
    return series.incomplete_years(_read_temperatures(spark, data_dir))


def fill_temperature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous monthly series for each site by interpolating missing months.

    Charts and seasonal models need evenly spaced values. Interpolated months are flagged, and
    nothing is extrapolated before a site's first reading or after its last.
    """
    return series.interpolate_missing_months(_read_temperatures(spark, data_dir))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's yearly temperature anomaly relative to its seasonal normals.

    Each reading is compared with its own month's normal, so missing months don't bias a year.
    """
    return series.yearly_anomalies(_read_temperatures(spark, data_dir))


def site_warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's warming trend in degrees per decade from its complete years.

    Incomplete years are excluded because they would bias the regression. Sites with fewer than
    five complete years are also excluded.
    """
    return series.warming_trends(_read_temperatures(spark, data_dir))
