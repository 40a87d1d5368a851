"""Data quality jobs that run on a directory of source tables.

Output datasets are written under ``out_dir``, which defaults to a new shared temporary directory.
"""

from pyspark.sql import DataFrame, SparkSession

from landfall.domain.arrivals import with_travel_dates
from landfall.operators.profile import profile_columns
from landfall.plans.extracts import load_extracts
from landfall.plans.star_schema import arrivals_fact
from landfall.quality import demographics, drift, keys, masking, reconciliation, records
from landfall.session import limit_task_size
from landfall.source_tables import read_source, read_sources
from landfall.sources.catalog import Database
from landfall.sources.parquet import (
    dataset_path,
    write_datasets,
    write_low_cardinality_partitions,
)
from landfall.workspace import generate_temp_path


def _read_arrivals_and_codes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    arrivals, *lookup_tables = read_sources(
        spark, data_dir, "arrivals", "country_codes", "port_codes", "state_codes"
    )
    return arrivals, keys.listed_codes(*lookup_tables)


def validate_arrivals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate arrivals and return the quarantined records with their failure reasons.

    Records with a missing ID or date, or with invalid dates or ages, distort every report. A single
    pass writes ``checked_arrivals``, partitioned into ``outcome=clean`` and ``outcome=quarantine``.
    Together the partitions contain every input row in full, so validation loses no data.
    """
    validated_df = records.validate_records(read_source(spark, data_dir, "arrivals"))
    path = dataset_path(
        out_dir or generate_temp_path(spark, "checked"), "checked_arrivals"
    )
    written_df = write_low_cardinality_partitions(validated_df, path, by="outcome")
    return with_travel_dates(written_df.where("outcome = 'quarantine'")).select(
        "cicid", "arrival_date", "departure_date", "i94bir", "biryear", "reasons"
    )


def dedupe_arrivals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each record's latest filing to ``latest``, and rows with no ID to ``unidentified``.

    A record is refiled whenever it changes, so raw row counts overstate arrivals.
    """
    arrivals = read_source(spark, data_dir, "arrivals")
    latest_df, missing_id_df = records.deduplicate_filings(arrivals)
    out_dir = out_dir or generate_temp_path(spark, "filings")
    with limit_task_size(arrivals):
        return write_datasets(out_dir, latest=latest_df, unidentified=missing_id_df)[
            "latest"
        ]


def release_masked_arrivals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write arrivals to ``released`` with identifiers removed and rare quasi-identifiers masked.

    Port, month, age, gender and origin together could re-identify a traveller. They are masked in
    that order until at least five admission numbers share the remaining values. ``release_report``
    counts the rows at each mask level, with suppressed rows under a null level.
    """
    arrivals = read_source(spark, data_dir, "arrivals")
    out_dir = out_dir or generate_temp_path(spark, "release")
    with limit_task_size(arrivals):
        masked_df = masking.apply_masking(masking.with_mask_levels(arrivals))
        released_df = write_datasets(out_dir, released=masked_df)["released"]
    write_datasets(
        out_dir, release_report=masking.release_report(arrivals, released_df)
    )
    return released_df


def profile_arrival_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each arrivals column: nulls, distinct values, range and maximum string length.

    Returns one row of exact statistics per column. Useful as a first check on unfamiliar data;
    a high ``top_count`` indicates a value that would skew a join.
    """
    return profile_columns(read_source(spark, data_dir, "arrivals"))


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lookup codes that are unsafe to join on, with the number of fact rows each affects.

    These codes are null, duplicated or missing a name. The result is empty if all codes are valid.
    """
    return keys.find_invalid_codes(*_read_arrivals_and_codes(spark, data_dir))


def fact_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country, port and state codes in the arrivals that have no matching dimension row.

    An inner join drops rows with these codes. Each code is reported with its share of fact rows,
    to show its impact, and a suggested lookup code if there is one.
    """
    return keys.find_orphan_codes(*_read_arrivals_and_codes(spark, data_dir))


def demographics_pivot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities that the city dimension misrepresents.

    The pivot silently splits cities with conflicting rows, sums duplicate races and drops unmapped
    ones. The result has one row per affected city, showing which issues occurred.
    """
    return demographics.find_pivot_issues(
        read_source(spark, data_dir, "city_demographics")
    )


def repair_arrival_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Correct malformed port and state codes, and write the arrivals to ``repaired``.

    A code with surrounding spaces or the wrong case fails the lookup join, and splits the metrics
    for its port or state in every report.
    """
    repaired_df = keys.with_repaired_codes(*_read_arrivals_and_codes(spark, data_dir))
    return write_datasets(
        out_dir or generate_temp_path(spark, "repaired"), repaired=repaired_df
    )["repaired"]


def complete_dimensions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``d_code``, with one row per country, port and state code in the lookups or arrivals.

    Reporting tools use inner joins, which drop rows with orphan codes and fan out on duplicate
    codes. Joining to this table avoids both. Inner joins also drop null codes, so the fact table is
    written alongside it as ``f_immigration_keyed``, with three non-null foreign keys.
    """
    arrivals, lookup_codes = _read_arrivals_and_codes(spark, data_dir)
    code_dimension_df = keys.build_code_dimension(arrivals, lookup_codes)
    keyed_fact_df = keys.with_code_keys(arrivals_fact(arrivals))
    warehouse = Database.in_folder(spark, "warehouse", out_dir)
    warehouse.replace(
        "f_immigration_keyed", keyed_fact_df, "The fact with its keys into d_code"
    )
    return warehouse.replace(
        "d_code", code_dimension_df, "Every country, port and state code, once"
    )


def arrival_code_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution drift of each code column between consecutive filing months.

    Row-level validation does not catch an upstream source that renumbers its codes or stops
    populating a column. Such changes show up here as an outlier month.
    """
    return drift.compute_code_drift(read_source(spark, data_dir, "arrivals"))


def reconcile_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the warehouse and reconcile its control totals against staging.

    This is the sign-off check for a load: it accounts for dropped rows, dates and population.
    """
    return reconciliation.compute_control_totals(
        *load_extracts(spark, data_dir, out_dir)
    )
