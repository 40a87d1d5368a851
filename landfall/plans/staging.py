"""Staging layer: convert each raw CSV file to Parquet and register it as an external table."""

import logging
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    month,
    struct,
    when,
)
from pyspark.sql.types import StructType

from landfall.concurrency import batches, run_concurrently
from landfall.domain.schemas import SCHEMAS
from landfall.functions.dates import date_from_epoch_days, parse_iso_date
from landfall.functions.text import column
from landfall.operators.reshape import group_avg, union_in_batches
from landfall.sources import storage
from landfall.sources.catalog import Database
from landfall.sources.csv_files import (
    STRING_TYPE,
    infer_schema_from_sample,
    has_line_breaks,
    is_malformed_line_error,
    read_csv,
)
from landfall.sources.discovery import resolve_csv_inputs, list_folder
from landfall.sources.parquet import (
    dataset_path,
    list_committed_datasets,
    replace_parquet,
    write_parquet,
)

log = logging.getLogger(__name__)

# The staging tables of a full load.
ARRIVALS = "immigration_data_sample"
COUNTRIES = "uscountry"
PORTS = "usport"
STATES = "usstate"
TEMPERATURES = "globallandtemperaturesbycity"
DEMOGRAPHICS = "us_cities_demographics"
AIRPORTS = "airport_codes_csv"
ORDERS = "orders"
STAGING_TABLES = (
    ARRIVALS,
    COUNTRIES,
    PORTS,
    STATES,
    TEMPERATURES,
    DEMOGRAPHICS,
    AIRPORTS,
    ORDERS,
)

# Stems of the two files that are transformed during staging.
TEMPERATURES_STEM = "GlobalLandTemperaturesByCity"
DEMOGRAPHICS_STEM = "us-cities-demographics"

# Maps demographics CSV headers to staging column names.
DEMOGRAPHICS_RENAMES = {
    "Median Age": "MedianAge",
    "Male Population": "MalePopulation",
    "Female Population": "FemalePopulation",
    "Total Population": "TotalPopulation",
    "Number of Veterans": "NumberOfVeterans",
    "Foreign-born": "ForeignBorn",
    "Average Household Size": "AverageHouseholdSize",
    "State Code": "StateCode",
}

LISTING_PAGE_SIZE = 10_000


def yearly_temperatures(readings: DataFrame) -> DataFrame:
    """Average temperatures by year and site. Readings without a valid date get a null year."""
    year = F.year(parse_iso_date(col("dt")))
    temperature = col("AverageTemperature").try_cast("double")
    parsed_df = readings.withColumns({"year": year, "degrees": temperature})
    group_keys = ["year", "City", "Country", "Latitude", "Longitude"]
    return group_avg(parsed_df, group_keys, "degrees", "AverageTemperature")


def rename_demographics(rows: DataFrame) -> DataFrame:
    """Rename demographics columns to remove spaces and hyphens. Missing columns are ignored."""
    return rows.withColumnsRenamed(DEMOGRAPHICS_RENAMES)


@dataclass(frozen=True)
class StagingRule:
    """Read options (see ``read_csv``), transform and partitioning for one source file.

    With ``ragged``, missing fields are padded with nulls and extra fields are dropped.
    """

    sep: str = ","
    schema: str | None = None
    infer: bool = True
    multiline: bool | None = None
    transform: Callable[[DataFrame], DataFrame] | None = None
    partition_by: Sequence[str] = ()
    ragged: bool = False

    def signature(self) -> list:
        """Return the rule as JSON-serializable values, used to detect rule changes between runs."""
        transform_id = getattr(self.transform, "__qualname__", bool(self.transform))
        read_options = [self.sep, self.schema, self.infer, self.multiline, self.ragged]
        return [*read_options, transform_id, *self.partition_by]


DEFAULT_STAGING_RULE = StagingRule()

# Rules keyed by exact file stem; other files are staged as is. Dates and coordinates stay strings
# because schema inference would parse '2012-1' as a date and merge '7.0' with '7.00'.
STAGING_RULES = {
    TEMPERATURES_STEM: StagingRule(infer=False, transform=yearly_temperatures),
    DEMOGRAPHICS_STEM: StagingRule(sep=";", transform=rename_demographics),
}

# Expected schemas of the warehouse's source files, keyed by file stem.
EXPECTED_TYPES = {
    ARRIVALS: SCHEMAS["arrivals"],
    COUNTRIES: SCHEMAS["country_codes"],
    PORTS: SCHEMAS["port_codes"],
    STATES: SCHEMAS["state_codes"],
    DEMOGRAPHICS_STEM: (
        "City string, State string, `Median Age` double, `Male Population` int, "
        "`Female Population` int, `Total Population` int, `Number of Veterans` int, "
        "`Foreign-born` int, `Average Household Size` double, `State Code` string, Race string, "
        "Count int"
    ),
}


def build_staging_rules(
    overrides: Mapping[str, Mapping] | None = None,
) -> dict[str, StagingRule]:
    """Build the staging rules with explicit schemas, then apply ``overrides`` by file stem.

    Explicit schemas save a pass over each file, preserve leading zeros in codes, and prevent a
    column from switching between int and bigint depending on the values in a given load.
    """
    rules = dict(STAGING_RULES)
    schema_overrides = {
        stem: {"schema": schema} for stem, schema in EXPECTED_TYPES.items()
    }
    for stem, fields in [*schema_overrides.items(), *(overrides or {}).items()]:
        rules[stem] = replace(rules.get(stem, DEFAULT_STAGING_RULE), **fields)
    return rules


@dataclass(frozen=True)
class RawFile:
    """A CSV file, or a directory of CSV part files, in the raw directory."""

    path: str
    stem: str
    table_name: str
    fingerprint: int


def find_raw_files(
    spark: SparkSession, raw_dir: str, only: str | None = None
) -> Iterator[RawFile]:
    """Yield the CSV files under ``raw_dir``, largest first. Raise if their table names collide.

    ``only`` selects a single file by name, with or without its extension. The listing is paginated.
    """
    files_df = resolve_csv_inputs(list_folder(spark, raw_dir), prefix="")
    if only is not None:
        files_df = files_df.where(lit(only).isin(col("stem"), col("object_name")))
    has_unique_name = ~col("collides")
    sort_key = struct(
        has_unique_name, when(has_unique_name, -col("size_bytes")), "object_name"
    )
    remaining_df = files_df
    while page := remaining_df.orderBy(sort_key).take(LISTING_PAGE_SIZE):
        if collisions := [row.object_name for row in page if row.collides]:
            raise ValueError(
                f"These files would overwrite each other: {', '.join(collisions)}"
            )
        for row in page:
            yield RawFile(
                f"{raw_dir}/{row.object_name}",
                row.stem,
                row.table_name,
                row.fingerprint,
            )
        if len(page) < LISTING_PAGE_SIZE:
            return
        cursor = lit(True), lit(-row.size_bytes).cast("bigint"), lit(row.object_name)
        remaining_df = files_df.where(sort_key > struct(*cursor))


def convert_csv(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    rule: StagingRule = DEFAULT_STAGING_RULE,
) -> DataFrame:
    """Convert a CSV file to Parquet, overwriting existing output, and return the written dataset.

    Each row is validated during conversion against the rule's schema, or one inferred from a
    sample. On a mismatch, the conversion is retried with non-string column types inferred from the
    whole file, or fails if the rule disables inference. No value is lost to a type mismatch, and a
    file that matches the schema is read only once.

    A line with too many or too few fields fails the conversion and is included in the error, unless
    the rule allows ``ragged`` lines. A failed conversion leaves the existing dataset unchanged.
    """
    if rule.infer and not rule.schema:
        rule = replace(
            rule, schema=infer_schema_from_sample(spark, source_path, rule.sep)
        )

    def convert(
        schema: StructType | str | None, multiline: bool | None, strict: bool
    ) -> DataFrame:
        raw_df = read_csv(
            spark,
            source_path,
            rule.sep,
            schema,
            rule.infer,
            multiline,
            strict,
            scan_ahead=False,
        )
        staged_df = rule.transform(raw_df) if rule.transform else raw_df
        return replace_parquet(staged_df, target_path, rule.partition_by)

    try:
        return convert(
            rule.schema, rule.multiline, strict=bool(rule.schema) or not rule.ragged
        )
    except (Py4JJavaError, PySparkException) as error:
        if not is_malformed_line_error(error):
            raise
        if rule.multiline is None and has_line_breaks(spark, source_path, rule.sep):
            log.warning(
                "%s has line breaks in values; declaring 'multiline' saves a pass",
                source_path,
            )
            return convert_csv(
                spark, source_path, target_path, replace(rule, multiline=True)
            )
        if not (rule.schema and rule.infer):
            raise
        log.warning("Inferring the types of %s, after: %.300s", source_path, error)
    string_fields = [
        field
        for field in StructType.fromDDL(rule.schema)
        if field.dataType == STRING_TYPE
    ]
    return convert(
        StructType(string_fields), bool(rule.multiline), strict=not rule.ragged
    )


def stage_file(
    spark: SparkSession,
    raw_file: RawFile,
    staging_dir: str,
    rules: Mapping[str, StagingRule] = STAGING_RULES,
) -> DataFrame:
    """Stage one file as ``<table name>.parquet`` using its rule, and return the staged dataset."""
    target_path = dataset_path(staging_dir, raw_file.table_name)
    return convert_csv(
        spark,
        raw_file.path,
        target_path,
        rules.get(raw_file.stem, DEFAULT_STAGING_RULE),
    )


def stage_folder(
    spark: SparkSession,
    raw_dir: str,
    staging_dir: str,
    only: str | None = None,
    rules: Mapping[str, StagingRule] = STAGING_RULES,
) -> dict[str, DataFrame]:
    """Stage every CSV file under ``raw_dir``, and return the staged datasets by table name.

    ``only`` selects a single file by name, with or without its extension.
    """

    def stage(raw_file: RawFile) -> tuple[str, DataFrame]:
        return raw_file.table_name, stage_file(spark, raw_file, staging_dir, rules)

    staged_datasets = {}
    for batch in batches(find_raw_files(spark, raw_dir, only)):
        staged_datasets.update(run_concurrently(spark, stage, batch))
    if not staged_datasets:
        raise FileNotFoundError(f"{raw_dir} holds no {only or 'CSV file'}")
    return staged_datasets


def schema_report(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per dataset column with its position, type, row count and null count."""

    def summarize_columns(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            struct(
                lit(table_name).alias("table_name"),
                lit(position).alias("position"),
                lit(name).alias("column_name"),
                lit(data_type).alias("data_type"),
                count("*").alias("row_count"),
                count_if(column(name).isNull()).alias("null_count"),
            )
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        ]
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    return union_in_batches(
        summarize_columns(name, df) for name, df in datasets.items()
    )


def get_catalog_names(table_names: Iterable[str]) -> dict[str, str]:
    """Map dataset names to catalog table names, which cannot contain spaces, dots or slashes."""
    catalog_names = {
        name: re.sub(r"[^a-z0-9_]", "_", name.lower()) for name in table_names
    }
    if len(set(catalog_names.values())) < len(catalog_names):
        raise ValueError(
            f"These datasets don't all get a table name of their own: {catalog_names}"
        )
    return catalog_names


def register_staged(
    staging: Database,
    staging_dir: str,
    table_names: Iterable[str] | None = None,
    schemas: Mapping[str, StructType] | None = None,
) -> list[str]:
    """Register staged datasets as external tables, and return the table names.

    Defaults to all committed datasets directly under ``staging_dir``. No data is copied.
    Each dataset missing from ``schemas`` triggers a Spark job to read the schema from its files.
    """
    if table_names is None:
        table_names = list_committed_datasets(staging.spark, staging_dir)
    catalog_names = get_catalog_names(table_names)

    def register_dataset(dataset_name: str) -> None:
        path = dataset_path(staging_dir, dataset_name)
        schema = (schemas or {}).get(dataset_name)
        staging.register(
            catalog_names[dataset_name],
            path,
            schema,
            _discover_partition_columns(staging.spark, path),
        )

    run_concurrently(staging.spark, register_dataset, catalog_names)
    return list(catalog_names.values())


def _discover_partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the partition columns found in ``column=value`` directory names, outermost first."""
    subdir = storage.find_first_match(spark, path, "*=*")
    return (
        [
            subdir.partition("=")[0],
            *_discover_partition_columns(spark, f"{path}/{subdir}"),
        ]
        if subdir
        else []
    )


def stage_by_month(
    arrivals: DataFrame,
    staging: Database,
    table_name: str = ARRIVALS,
    day_count: str = "arrdate",
) -> DataFrame:
    """Stage arrivals partitioned by ``year`` and ``month``, overwriting all existing partitions.

    Returns the external table, which supports partition pruning on those two columns.
    """
    partition_date = date_from_epoch_days(col(day_count))
    output_df = arrivals.withColumns(
        {"year": F.year(partition_date), "month": month(partition_date)}
    )
    path = dataset_path(staging.folder, table_name)
    staging.drop(table_name)
    staged_df = write_parquet(output_df, path, partition_by=["year", "month"])
    return staging.register(
        table_name, path, staged_df.schema, partition_by=["year", "month"]
    )


def month_partition_report(partitioned_df: DataFrame) -> DataFrame:
    """Return the row count and arrival date range per partition of a ``stage_by_month`` table."""
    arrival_date = date_from_epoch_days(col("arrdate"))
    return partitioned_df.groupBy("year", "month").agg(
        count("*").alias("row_count"),
        F.min(arrival_date).alias("first_arrival"),
        F.max(arrival_date).alias("last_arrival"),
    )
