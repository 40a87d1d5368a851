"""Warehouse jobs that read from a directory of source tables.

Jobs write their tables under ``out_dir``, which defaults to a new path in the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from landfall.plans import star_schema, warehouse
from landfall.plans.extracts import load_extracts
from landfall.plans.warehouse import WAREHOUSE_TABLES, WarehouseTable, table_report
from landfall.source_tables import read_sources


def _build_and_read_last(
    spark: SparkSession, data_dir: str, out_dir: str | None, *tables: WarehouseTable
) -> DataFrame:
    """Build the given tables and return the last one as a DataFrame."""
    _, warehouse_db = load_extracts(spark, data_dir, out_dir, tables)
    return tables[-1].read(warehouse_db)


def build_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the fact table and all six dimensions, and return a report on each table.

    This is the second half of a refresh, for when the source tables are already in Parquet. The
    report's row and null counts are a quick way to compare two loads.
    """
    _, warehouse_db = load_extracts(spark, data_dir, out_dir)
    return table_report(warehouse_db, [table.name for table in WAREHOUSE_TABLES]).drop(
        "is_external"
    )


def fact_immigration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the fact table: one row per filing, with dates decoded.

    Nothing is filtered or deduplicated, so the table can always be reconciled with its source.
    """
    return _build_and_read_last(spark, data_dir, out_dir, warehouse.FACT)


def dim_country(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the country of origin dimension.

    The country code is cast to string. All source rows are kept, including duplicate codes.
    """
    return _build_and_read_last(spark, data_dir, out_dir, warehouse.COUNTRY)


def dim_port(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the port of entry dimension.

    Maps the fact table's ``port_name``, which holds a code, to a name. All source rows are kept.
    """
    return _build_and_read_last(spark, data_dir, out_dir, warehouse.PORT)


def dim_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the destination state dimension.

    Maps the fact table's ``destination_state`` to a state name. All source rows are kept.
    """
    return _build_and_read_last(spark, data_dir, out_dir, warehouse.STATE)


def dim_time(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the fact table, then derive the date dimension from its arrival dates.

    The dimension has one row per distinct date, sorted, and gives all reports the same definition
    of week and quarter. Use ``complete_calendar`` to include the dates in between.
    """
    return _build_and_read_last(
        spark, data_dir, out_dir, warehouse.FACT, warehouse.TIME
    )


def dim_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the dimension of yearly mean temperatures at United States sites.

    One row per year and site, in order of year and city, for setting arrivals against climate.
    """
    return _build_and_read_last(spark, data_dir, out_dir, warehouse.WEATHER)


def dim_city_demographics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the city dimension, with one population column per race.

    The source repeats city-level figures for every race, so summing them overcounts. The dimension
    stores them once, sorted by state and city.
    """
    return _build_and_read_last(spark, data_dir, out_dir, warehouse.CITY)


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalise the fact table with country, port, state and calendar attributes.

    The lookup tables have duplicate and missing codes, so a naive join duplicates or drops
    arrivals. This returns exactly one row per filing.
    """
    arrivals, countries, ports, states = read_sources(
        spark, data_dir, "arrivals", "country_codes", "port_codes", "state_codes"
    )
    return star_schema.denormalise_arrivals(
        star_schema.arrivals_fact(arrivals),
        star_schema.country_dimension(countries),
        star_schema.port_dimension(ports),
        star_schema.state_dimension(states),
    )
