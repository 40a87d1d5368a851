"""Modelling jobs that read from a directory of source tables.

Jobs that save a model or table write it under ``out_dir``, which defaults to a new directory in the
shared workspace.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landfall.domain.arrivals import with_travel_dates
from landfall.models import (
    destination,
    flows,
    forecast,
    late_filings,
    segments,
    stay_length,
    suspects,
)
from landfall.source_tables import read_source, read_sources
from landfall.sources.catalog import Database
from landfall.sources.parquet import dataset_path, write_parquet
from landfall.workspace import generate_temp_path, generate_unique_name

# Models train on arrivals before this date; the rest are held out for evaluation.
TRAINING_END = date(2017, 1, 1)

# Early enough that its late filings have since arrived, so estimates can be backtested.
DEFAULT_AS_OF_DATE = date(2017, 6, 30)


def balance_port_state_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return port-to-state flows, scaled up to include arrivals with an unknown destination.

    Excluding those arrivals would undercount ports with poor destination data. Each port's
    estimates sum to its total arrivals.
    """
    return flows.balance_flows(
        *read_sources(spark, data_dir, "arrivals", "state_codes")
    )


def forecast_port_arrivals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    history_start: date = forecast.HISTORY_START,
) -> DataFrame:
    """Save each port's six-month forecast alongside the actual counts.

    The model trains on the thirty months starting at ``history_start``. The actual counts and a
    flat baseline show how reliable the forecast is for staffing.
    """
    arrivals, port_codes = read_sources(spark, data_dir, "arrivals", "port_codes")
    forecasts = forecast.port_forecasts(arrivals, port_codes, history_start)
    warehouse = Database.in_folder(spark, "warehouse", out_dir)
    return warehouse.replace(
        "port_forecasts", forecasts, "Forecast monthly arrivals per port"
    )


def estimate_unfiled_arrivals(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return recent daily counts of arrivals filed by ``as_of``, adjusted for late filings.

    The most recent days are undercounted because of late-arriving records. Without this correction,
    every report ends with a spurious decline.
    """
    return late_filings.estimate_final_counts(
        read_source(spark, data_dir, "arrivals"), as_of
    )


def predict_stay_length(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Fit and save a length-of-stay model, then score arrivals from ``training_end`` onwards.

    Only features known at entry are used, so departures can be planned before they are recorded.
    """
    arrivals = with_travel_dates(read_source(spark, data_dir, "arrivals"))
    in_training_period = col("arrival_date") < training_end
    model_dir = f"{out_dir or generate_temp_path(spark, 'models')}/{generate_unique_name('stay_length')}"
    stay_length.fit_stay_model(arrivals.where(in_training_period), model_dir)
    return stay_length.predict_stays(
        arrivals.where(~in_training_period), model_dir
    ).select(
        "cicid", "arrival_date", col("stay_days").alias("actual_days"), "predicted_days"
    )


def impute_destination_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Fit and save destination rules, then predict the state for all rows outside the training set.

    This imputes missing and invalid states. Held-out rows with a known state also get a prediction,
    so accuracy can be measured.
    """
    arrivals, state_codes = read_sources(spark, data_dir, "arrivals", "state_codes")
    records = destination.with_known_state(with_travel_dates(arrivals), state_codes)
    in_training_period = (col("arrival_date") < training_end).eqNullSafe(True)
    is_training = in_training_period & col("known_state").isNotNull()
    path = dataset_path(
        out_dir or generate_temp_path(spark, "models"), "destination_rules"
    )
    rules = write_parquet(
        destination.fit_destination_rules(records.where(is_training)), path
    )
    return destination.predict_destinations(records.where(~is_training), rules).select(
        "cicid", "arrival_date", "known_state", "predicted_state"
    )


def cluster_cities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster cities into five demographic segments, and save each segment's centroid and size.

    Cities are clustered by age, household size and foreign-born share, so that each can be compared
    with similar cities.
    """
    cities = segments.segment_cities(read_source(spark, data_dir, "city_demographics"))
    warehouse = Database.in_folder(spark, "warehouse", out_dir)
    warehouse.replace(
        "city_segments", segments.compute_segment_centroids(cities), "Types of city"
    )
    return cities


def score_suspect_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all arrival records by how likely they are to contain a data entry error.

    Fixed validation rules miss unlikely combinations of valid values. The ranking prioritises
    records for manual review, and ``oddest`` names the most anomalous feature or feature pair.
    """
    return suspects.rank_anomalies(read_source(spark, data_dir, "arrivals"))
