"""Streaming aggregation of temperature readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from landfall.domain.temperatures import HOME_COUNTRY
from landfall.incremental.yearly_means import combine_yearly_sums, yearly_sums
from landfall.sources.catalog import Database
from landfall.streaming.runtime import StreamSettings, start_stream
from landfall.streaming.sinks import FoldingSink

LIVE_WEATHER_TABLE = "d_weather_live"


def track_weather(
    temperatures: DataFrame,
    warehouse: Database,
    settings: StreamSettings,
    table: str = LIVE_WEATHER_TABLE,
    country: str = HOME_COUNTRY,
) -> StreamingQuery:
    """Incrementally update the weather dimension. Read the result with ``current_weather``.

    Late readings are included for any past year. Each micro-batch appends its partial sums per
    year and site to the table, which is the only state.
    """
    readings_df = temperatures.where(col("country") == country)
    description = (
        "Sums of readings per year and site, which add up to the weather dimension"
    )
    sink = FoldingSink(
        warehouse,
        table,
        yearly_sums(readings_df).schema,
        description,
        _aggregate_partial_sums,
    )
    return start_stream(
        readings_df,
        lambda batch_df, token: sink(yearly_sums(batch_df), token),
        settings,
    )


def current_weather(warehouse: Database, table: str = LIVE_WEATHER_TABLE) -> DataFrame:
    """Return the weather dimension, including the ``readings`` count for each mean."""
    return combine_yearly_sums(warehouse.table(table)).drop("total")


def _aggregate_partial_sums(sums: DataFrame) -> DataFrame:
    return combine_yearly_sums(sums).drop("avg_temperature")
