"""City demographics. The source has one row per city and race."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

CITY_KEY = ("city", "state_code")

# Maps each race included in the city dimension to its column name.
RACE_COLUMNS = {
    "White": "white_population",
    "Black or African-American": "black_population",
    "Asian": "asian_population",
    "Hispanic or Latino": "latino_population",
    "American Indian and Alaska Native": "native_population",
}


def filter_valid_city_keys(demographics: DataFrame) -> DataFrame:
    """Drop rows with a null ``city`` or ``state_code``."""
    return demographics.where(col("city").isNotNull() & col("state_code").isNotNull())


def city_populations(demographics: DataFrame) -> DataFrame:
    """Return one row per city with its maximum ``residents`` and ``foreign_born`` counts."""
    return (
        filter_valid_city_keys(demographics)
        .groupBy(*CITY_KEY)
        .agg(
            F.max("total_population").cast("bigint").alias("residents"),
            F.max("foreign_born").cast("bigint").alias("foreign_born"),
        )
    )
