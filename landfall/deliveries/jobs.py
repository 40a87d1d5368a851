"""Delivery jobs that read from a directory of source tables.

Datasets are written under ``out_dir``, which defaults to a new path in the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from landfall.deliveries import arrival_files, schemas
from landfall.domain.arrivals import RECORD_COLUMNS
from landfall.source_tables import read_source, read_sources
from landfall.sources.discovery import resolve_csv_inputs
from landfall.sources.parquet import (
    dataset_path,
    write_datasets,
    write_low_cardinality_partitions,
)
from landfall.workspace import generate_temp_path


def _read_delivery(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_sources(spark, data_dir, "input_files", "input_lines")


def discover_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the raw CSV files in the object listing and resolve their target table names.

    Names that differ only in case or hyphens map to the same table, so one file would silently
    overwrite the other. ``collides`` flags these collisions before anything is staged.
    """
    listing = read_source(spark, data_dir, "input_files")
    return resolve_csv_inputs(listing.select("object_name", "size_bytes"))


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each delivered CSV file from all of its rows.

    A single non-numeric value causes a numeric column to be staged as a string. This identifies
    the affected file and column, for any number of files in one pass.
    """
    return schemas.file_schemas(*_read_delivery(spark, data_dir))


def arrival_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each arrival file's header differs from the expected one.

    Returns one row per file. Run it before loading: a column that the sender dropped or renamed
    would otherwise silently load as nulls.
    """
    return arrival_files.detect_header_drift(*_read_delivery(spark, data_dir))


def read_arrival_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all arrival files permissively into one typed dataset, ``arrival_records``.

    Each file is parsed using its own header, so columns and their order can vary between files.
    Every row keeps its file id and line number for lineage.
    """
    records = arrival_files.parse_arrival_records(*_read_delivery(spark, data_dir))
    out_dir = out_dir or generate_temp_path(spark, "delivery")
    return write_datasets(out_dir, arrival_records=records)["arrival_records"]


def quarantine_arrival_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load arrival files with strict validation and return the status of every line.

    ``arrival_lines`` is written in a single pass, so every line is in exactly one partition.
    ``outcome=accepted`` holds valid lines as typed records. ``outcome=quarantined`` holds invalid
    lines as raw text only, with the error in ``status``, for the sender to fix.
    """
    validated = arrival_files.validate_lines(*_read_delivery(spark, data_dir))
    outcome = when(col("status") == "ok", "accepted").otherwise("quarantined")
    path = dataset_path(
        out_dir or generate_temp_path(spark, "delivery"), "arrival_lines"
    )
    written = write_low_cardinality_partitions(
        validated.withColumn("outcome", outcome), path, by="outcome"
    )
    return written.drop(*RECORD_COLUMNS, "outcome")


def find_resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new and previously delivered records in each arrival file.

    The load does not deduplicate, so a file resent under a different name silently doubles its
    arrivals. Such a file is reported here with zero new records.
    """
    return arrival_files.count_resent_records(*_read_delivery(spark, data_dir))
