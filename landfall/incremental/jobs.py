"""Correction jobs that run on a directory of source tables.

Tables are written under ``out_dir``, which defaults to a new subdirectory of the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from landfall.incremental import corrections, restatements
from landfall.plans.star_schema import arrivals_fact
from landfall.plans.warehouse import FACT
from landfall.source_tables import read_source, read_sources
from landfall.sources.catalog import Database


def upsert_fact_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the fact table, merge the corrections into it and return it.

    A record's latest correction replaces all its rows, inserts it or deletes it. The merge is
    idempotent, so a failed run is safe to retry.
    """
    arrivals, updates = read_sources(spark, data_dir, "arrivals", "arrival_updates")
    warehouse = Database.in_folder(spark, "warehouse", out_dir)
    fact = corrections.repartition_by_id_range(arrivals_fact(arrivals))
    warehouse.replace(FACT.name, fact, FACT.description)
    return corrections.apply_corrections(warehouse, updates)


def fact_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the corrections would add to or remove from the fact table.

    This is a dry run of the merge. The fact table has no reliable key, so whole rows are compared
    and each is returned with its occurrence count before and after.
    """
    arrivals, updates = read_sources(spark, data_dir, "arrivals", "arrival_updates")
    return corrections.correction_diff(arrivals_fact(arrivals), updates)


def arrival_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every version of every corrected record, with its validity period.

    The fact table keeps only the latest version. This table supports point-in-time queries.
    """
    history = corrections.version_history(
        read_source(spark, data_dir, "arrival_updates")
    )
    warehouse = Database.in_folder(spark, "warehouse", out_dir)
    return warehouse.replace(
        "arrival_versions", history, "Versions of corrected arrival records"
    )


def monthly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's originally published arrival count with its current count.

    When a figure in an old report no longer matches the warehouse, this shows how much of the
    difference comes from late filings and how much from corrections.
    """
    arrivals, updates = read_sources(spark, data_dir, "arrivals", "arrival_updates")
    return restatements.restated_months(arrivals, updates)
