"""Cluster cities into demographic segments with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, struct, when

from landfall.domain.cities import CITY_KEY, filter_valid_city_keys
from landfall.functions.casts import is_finite
from landfall.workspace import checkpoint

DEMOGRAPHIC_COLUMNS = (
    "median_age",
    "average_household_size",
    "foreign_born",
    "total_population",
)
FEATURES = ("median_age", "average_household_size", "foreign_share")


def build_city_features(demographics: DataFrame) -> DataFrame:
    """Return one row per populated city with complete data, using each column's finite maximum."""
    max_values = [
        F.max(when(is_finite(col(name)), col(name))).alias(name)
        for name in DEMOGRAPHIC_COLUMNS
    ]
    return (
        filter_valid_city_keys(demographics)
        .groupBy(*CITY_KEY)
        .agg(*max_values)
        .dropna(subset=list(DEMOGRAPHIC_COLUMNS))
        .where(col("total_population") > 0)
        .withColumn("foreign_share", col("foreign_born") / col("total_population"))
        .select(*CITY_KEY, *FEATURES)
    )


def segment_cities(
    demographics: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each city's features and ``segment``, clustering on z-scores for equal weighting."""
    cities = checkpoint(build_city_features(demographics))
    city_count, *feature_stats = cities.agg(
        count("*"), *[struct(avg(name), stddev_pop(name)) for name in FEATURES]
    ).first()
    if not city_count:
        return cities.withColumn("segment", lit(0))
    scaled_features = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    ]
    vectorised = cities.withColumn("features", array_to_vector(array(*scaled_features)))
    model = KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment").fit(
        vectorised
    )
    return model.transform(vectorised).drop("features")


def compute_segment_centroids(segmented: DataFrame) -> DataFrame:
    """Return each segment's city count and centroid, in the original feature units."""
    feature_means = [avg(name).alias(name) for name in FEATURES]
    return segmented.groupBy("segment").agg(count("*").alias("cities"), *feature_means)
