"""Short jobs that each apply one column function to a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from landfall.functions.casts import cast_int, cast_numeric, cast_string
from landfall.functions.dates import calendar_parts, date_from_epoch_days
from landfall.functions.text import normalize_name
from landfall.source_tables import read_source


def day_counts_as_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each record's arrival and departure day counts to integers."""
    days = [cast_int(col(name)).alias(name) for name in ("arrdate", "depdate")]
    return read_source(spark, data_dir, "arrivals").select("cicid", *days)


def codes_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each record's origin, mode and visa codes to the strings used as dimension keys."""
    codes = [
        cast_string(col(name)).alias(name) for name in ("i94res", "i94mode", "i94visa")
    ]
    return read_source(spark, data_dir, "arrivals").select("cicid", *codes)


def ages_as_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each record's age and year of birth to decimals."""
    decimals = [cast_numeric(col(name)).alias(name) for name in ("i94bir", "biryear")]
    return read_source(spark, data_dir, "arrivals").select("cicid", *decimals)


def travel_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record's arrival and departure day counts to dates."""
    return read_source(spark, data_dir, "arrivals").select(
        "cicid",
        date_from_epoch_days(col("arrdate")).alias("arrival_date"),
        date_from_epoch_days(col("depdate")).alias("departure_date"),
    )


def _count_arrivals_by(spark: SparkSession, data_dir: str, part: str) -> DataFrame:
    period = calendar_parts(date_from_epoch_days(col("arrdate")))[part].alias(part)
    arrivals = read_source(spark, data_dir, "arrivals")
    return arrivals.groupBy(period).agg(count("*").alias("arrivals"))


def arrivals_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per calendar year."""
    return _count_arrivals_by(spark, data_dir, "year")


def arrivals_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per quarter of the year, across all years."""
    return _count_arrivals_by(spark, data_dir, "quarter")


def arrivals_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per month of the year, across all years."""
    return _count_arrivals_by(spark, data_dir, "month")


def arrivals_per_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per day of the month, across all months."""
    return _count_arrivals_by(spark, data_dir, "day")


def arrivals_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per day of the week, where Sunday is 1."""
    return _count_arrivals_by(spark, data_dir, "dayofweek")


def arrivals_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per week of the year, with weeks starting on Sunday."""
    return _count_arrivals_by(spark, data_dir, "weekofyear")


def normalized_object_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed object's name, both as is and normalized like a table name."""
    normalized = normalize_name(col("object_name")).alias("normalized_name")
    return read_source(spark, data_dir, "input_files").select("object_name", normalized)
