"""Load the jobs' source tables from a directory of extracts, staged datasets or raw files."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace
from pyspark.sql.types import IntegralType, StructField, StructType

from landfall.concurrency import run_concurrently
from landfall.domain.schemas import SCHEMAS
from landfall.functions.casts import cast_string
from landfall.functions.text import column
from landfall.plans import staging
from landfall.sources import storage
from landfall.sources.csv_files import read_csv
from landfall.sources.parquet import dataset_path, read_table

# Staged dataset name for each source table. Temperatures are staged only as yearly means.
STAGED_DATASETS = {
    "arrivals": staging.ARRIVALS,
    "country_codes": staging.COUNTRIES,
    "port_codes": staging.PORTS,
    "state_codes": staging.STATES,
    "city_demographics": staging.DEMOGRAPHICS,
    "airport_codes": staging.AIRPORTS,
    "orders": staging.ORDERS,
}

# Raw file stem for each source table.
RAW_STEMS = STAGED_DATASETS | {
    "city_temperatures": staging.TEMPERATURES_STEM,
    "city_demographics": staging.DEMOGRAPHICS_STEM,
    "airport_codes": "airport-codes_csv",
}


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the extract ``<name>.parquet``, falling back to the staged dataset, then the raw file.

    The fallbacks are conformed to the table's schema; values that can't be cast become null.
    """
    if storage.exists(spark, dataset_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    staged_name = STAGED_DATASETS.get(name, name)
    stem = RAW_STEMS.get(name, name)
    if storage.exists(spark, dataset_path(data_dir, staged_name)):
        return _conform_to_schema(
            read_table(spark, data_dir, staged_name), SCHEMAS[name]
        )
    if storage.exists(spark, path := f"{data_dir}/{stem}.csv"):
        sep = staging.STAGING_RULES.get(stem, staging.DEFAULT_STAGING_RULE).sep
        return _conform_to_schema(
            read_csv(spark, path, sep, infer=False), SCHEMAS[name]
        )
    raise FileNotFoundError(f"{data_dir} holds neither {name}.parquet nor {stem}.csv")


def read_sources(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several source tables from one directory concurrently."""
    return run_concurrently(
        spark, lambda name: read_source(spark, data_dir, name), names
    )


def _conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the schema columns found in ``df``, ignoring case and separators in names."""

    def normalize(name: str) -> str:
        return re.sub(r"[^a-z0-9]", "", name.lower())

    df = df.withColumnRenamed("Count", "race_count")
    source_fields = {normalize(field.name): field for field in df.schema}

    def cast_column(target_field: StructField) -> Column:
        source_field = source_fields[normalize(target_field.name)]
        if source_field.dataType == target_field.dataType:
            return column(source_field.name)
        string_col = cast_string(column(source_field.name))
        if isinstance(target_field.dataType, IntegralType):
            # Source files may format an integer as '7' or '7.0'.
            string_col = regexp_replace(string_col, r"\.0*$", "")
        return string_col.try_cast(target_field.dataType)

    matched_fields = [
        field
        for field in StructType.fromDDL(schema)
        if normalize(field.name) in source_fields
    ]
    return df.select(
        *[cast_column(field).alias(field.name) for field in matched_fields]
    )
