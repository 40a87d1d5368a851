"""Audit demographics for data quality issues that affect the city dimension's pivot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from landfall.domain.cities import RACE_COLUMNS

CITY_KEY_COLUMNS = ("city", "state", "state_code")
PIVOT_GROUPING_METRICS = (
    "median_age",
    "male_population",
    "female_population",
    "foreign_born",
)


def find_pivot_issues(demographics: DataFrame) -> DataFrame:
    """Return the cities that the pivot splits into multiple rows, double-counts or undercounts."""
    race = col("race")
    is_unmapped_race = race.isNull() | ~race.isin(*RACE_COLUMNS)
    pivot_groups_df = demographics.groupBy(
        *CITY_KEY_COLUMNS, *PIVOT_GROUPING_METRICS
    ).agg(
        *[count_if(race == label).alias(name) for label, name in RACE_COLUMNS.items()],
        count_if(is_unmapped_race).alias("unlisted_rows"),
        F.sum(when(is_unmapped_race, col("race_count"))).alias("dropped_people"),
    )
    duplicate_race_count = sum(
        (F.sum(name) > 1).cast("bigint") for name in RACE_COLUMNS.values()
    )
    return (
        pivot_groups_df.groupBy(*CITY_KEY_COLUMNS)
        .agg(
            count("*").alias("dimension_rows"),
            duplicate_race_count.alias("repeated_races"),
            F.sum("unlisted_rows").alias("unlisted_rows"),
            coalesce(F.sum("dropped_people"), lit(0)).alias("dropped_people"),
        )
        .where("dimension_rows > 1 OR repeated_races > 0 OR unlisted_rows > 0")
    )
