"""Incrementally update yearly mean temperatures without reprocessing earlier readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from landfall.domain.temperatures import SITE_YEAR_KEY, with_reading_year
from landfall.operators.reshape import group_sum, union_all
from landfall.sources.catalog import Database

TABLE = "yearly_temperature"
DESCRIPTION = (
    "Mean temperature per year and site, with the sums that new readings are added to"
)


def yearly_sums(temperatures: DataFrame) -> DataFrame:
    """Return the count (``readings``) and sum (``total``) of non-null readings per year and site."""
    temperature = col("averagetemperature")
    by_site_year = with_reading_year(temperatures).groupBy(*SITE_YEAR_KEY)
    return by_site_year.agg(
        count(temperature).alias("readings"), F.sum(temperature).alias("total")
    )


def combine_yearly_sums(
    *partial_sums: DataFrame, counts: Sequence[str] = ("readings",)
) -> DataFrame:
    """Merge partial aggregates from ``yearly_sums`` and compute the mean over all their readings."""
    sums = group_sum(union_all(partial_sums), SITE_YEAR_KEY, [*counts, "total"])
    return sums.withColumn("avg_temperature", try_divide("total", "readings"))


def merge_readings(
    database: Database, temperatures: DataFrame, delivery_id: str, table: str = TABLE
) -> DataFrame:
    """Merge a delivery into the yearly means table, creating it if needed, and return the table.

    The table stores each group's ``total`` and ``readings``, so the result matches a full rebuild.
    ``first_readings`` is the reading count from the initial load. The delivery ID is committed
    together with its rows, which makes the merge idempotent.
    """
    merged_ids = database.notes(table).get("deliveries", [])
    if delivery_id in merged_ids:
        return database.table(table)

    existing_sums = [database.table(table)] if merged_ids else []
    first_readings = lit(0) if merged_ids else col("readings")
    new_sums = yearly_sums(temperatures).withColumn("first_readings", first_readings)
    means = combine_yearly_sums(
        *existing_sums, new_sums, counts=["first_readings", "readings"]
    )
    return database.replace(
        table, means, DESCRIPTION, {"deliveries": [*merged_ids, delivery_id]}
    )
