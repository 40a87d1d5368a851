"""Small jobs that each apply one relational operation to a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayofweek

from landfall.domain.cities import RACE_COLUMNS
from landfall.domain.temperatures import (
    HOME_COUNTRY,
    SITE_KEY,
    SITE_YEAR_KEY,
    with_reading_year,
)
from landfall.functions.dates import date_from_epoch_days
from landfall.functions.text import case_map
from landfall.operators.reshape import (
    group_avg,
    pivot_sum,
    select_with_aliases,
    regroup_avg,
    sort_by_position,
)
from landfall.source_tables import read_source

ARRIVAL_COLUMN_RENAMES = {
    "i94res": "country_of_origin",
    "i94port": "port_id",
    "i94mode": "arrival_mode",
    "i94addr": "destination_state",
    "i94bir": "age",
    "i94visa": "visa_category",
}


def site_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the temperature reading columns needed for yearly averages."""
    readings = read_source(spark, data_dir, "city_temperatures")
    return readings.select(*SITE_KEY, "dt", "averagetemperature")


def readings_with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature readings with a year column derived from the date."""
    return with_reading_year(read_source(spark, data_dir, "city_temperatures"))


def home_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings whose country is exactly 'United States'."""
    return read_source(spark, data_dir, "city_temperatures").where(
        col("country") == HOME_COUNTRY
    )


def yearly_site_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average temperature per year and site."""
    readings = readings_with_year(spark, data_dir)
    return group_avg(readings, SITE_YEAR_KEY, "averagetemperature", "avg_temperature")


def long_run_site_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each site's yearly means, weighting every year equally."""
    yearly_means = yearly_site_means(spark, data_dir)
    return regroup_avg(yearly_means, [2, 3, 4, 5], "avg_temperature", "avg_temperature")


def routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each arrival's record ID, origin, port and destination with readable aliases."""
    aliases = {
        "record": "cicid",
        "origin": "i94res",
        "port": "i94port",
        "destination": "i94addr",
    }
    return select_with_aliases(read_source(spark, data_dir, "arrivals"), aliases)


def readable_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all arrival columns, renaming those in ``ARRIVAL_COLUMN_RENAMES``."""
    return read_source(spark, data_dir, "arrivals").withColumnsRenamed(
        ARRIVAL_COLUMN_RENAMES
    )


def arrival_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct arrival dates, including null."""
    arrival_date = date_from_epoch_days(col("arrdate")).alias("date")
    return read_source(spark, data_dir, "arrivals").select(arrival_date).distinct()


def weekend_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weekend arrival dates, using a subquery to evaluate each distinct date once."""
    is_weekend = dayofweek("date").isin(1, 7).alias("is_weekend")
    return arrival_dates(spark, data_dir).select("*", is_weekend)


def population_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each demographics row's race to its dimension column name, or null if unmapped."""
    group = case_map(col("race"), RACE_COLUMNS).alias("population_group")
    demographics = read_source(spark, data_dir, "city_demographics")
    return demographics.select("city", "state_code", group, "race_count")


def state_group_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum city populations by state code, pivoted to one column per race."""
    groups = population_groups(spark, data_dir).drop("city")
    return pivot_sum(
        groups, "population_group", "race_count", list(RACE_COLUMNS.values())
    )


def demographics_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demographics rows sorted by state, then city."""
    return sort_by_position(read_source(spark, data_dir, "city_demographics"), [2, 1])
