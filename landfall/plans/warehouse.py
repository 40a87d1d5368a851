"""Materialize the star schema: table definitions, dependencies and build order."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from landfall.concurrency import run_concurrently
from landfall.functions.text import column
from landfall.operators.reshape import union_in_batches
from landfall.plans import staging, star_schema
from landfall.sources.catalog import Database, scan_table


@dataclass(frozen=True)
class WarehouseTable:
    """A warehouse table. Its ``source`` is a staging table unless ``from_warehouse`` is set.

    Row order is not preserved across files, so ``order`` is applied on read rather than on write.
    """

    name: str
    description: str
    source: str
    transform: Callable[[DataFrame], DataFrame]
    order: Sequence[str] = ()
    from_warehouse: bool = False

    def build(
        self, staging_db: str, warehouse: Database, notes: dict | None = None
    ) -> None:
        """Rebuild the table from its source, overwriting all existing data."""
        source_db = warehouse.name if self.from_warehouse else staging_db
        df = self.transform(scan_table(warehouse.spark, source_db, self.source))
        warehouse.replace(self.name, df, self.description, notes)

    def read(self, warehouse: Database) -> DataFrame:
        """Read the table, sorted by ``order`` (nulls first) if set."""
        df = warehouse.table(self.name)
        return df.orderBy(*self.order) if self.order else df


# The warehouse's table names, descriptions and sort orders.
FACT = WarehouseTable(
    "f_immigration_data",
    "Fact table IMMIGRATION_DATA",
    staging.ARRIVALS,
    star_schema.arrivals_fact,
)
COUNTRY = WarehouseTable(
    "d_country",
    "Dimension table COUNTRY",
    staging.COUNTRIES,
    star_schema.country_dimension,
)
PORT = WarehouseTable(
    "d_port", "Dimension table PORT", staging.PORTS, star_schema.port_dimension
)
STATE = WarehouseTable(
    "d_state", "Dimension table STATE", staging.STATES, star_schema.state_dimension
)
TIME = WarehouseTable(
    "d_time",
    "Dimension table TIME",
    FACT.name,
    star_schema.time_dimension,
    order=("date",),
    from_warehouse=True,
)
WEATHER = WarehouseTable(
    "d_weather",
    "Dimension table WEATHER",
    staging.TEMPERATURES,
    star_schema.weather_dimension,
    order=("year", "city"),
)
CITY = WarehouseTable(
    "d_city_demo",
    "Dimension table CITY_DEMO",
    staging.DEMOGRAPHICS,
    star_schema.city_dimension,
    order=("state_name", "city_name"),
)
WAREHOUSE_TABLES = (FACT, COUNTRY, PORT, STATE, TIME, WEATHER, CITY)


def group_by_dependency_level(
    tables: Sequence[WarehouseTable],
) -> list[list[WarehouseTable]]:
    """Split tables into two levels: those sourced from staging, then their downstream tables.

    Tables in the same level can be built concurrently.
    """
    return [
        [table for table in tables if table.from_warehouse == is_downstream]
        for is_downstream in (False, True)
    ]


def build_tables(
    spark: SparkSession,
    staging_db: str,
    warehouse_db: str,
    warehouse_dir: str | None = None,
    tables: Sequence[WarehouseTable] = WAREHOUSE_TABLES,
) -> Database:
    """Rebuild the warehouse tables from a staging database, and return the warehouse."""
    warehouse = Database(spark, warehouse_db, warehouse_dir)
    for level_tables in group_by_dependency_level(tables):
        run_concurrently(
            spark, lambda table: table.build(staging_db, warehouse), level_tables
        )
    return warehouse


def compact_fact(warehouse: Database) -> DataFrame:
    """Compact the fact table into evenly sized files sorted by arrival date, and return it.

    Each streaming micro-batch writes small files. Compaction reduces the file count and enables
    data skipping for date filters. Stop the stream first: concurrent writers are not supported.
    """
    notes = warehouse.notes(FACT.name)
    rebalanced_df = warehouse.table(FACT.name).hint("rebalance", "arrival_date")
    sorted_df = rebalanced_df.sortWithinPartitions("arrival_date")
    return warehouse.replace(FACT.name, sorted_df, FACT.description, notes)


def table_report(database: Database, table_names: Sequence[str]) -> DataFrame:
    """Return one row per table with its catalog metadata, row count and null cell count.

    Counting null cells scans every column, so drop ``null_cells`` if it isn't needed.
    """

    def summarize_table(table_name: str) -> DataFrame:
        df = database.table(table_name)
        metadata = database.describe(table_name)
        null_count = sum(count_if(column(name).isNull()) for name in df.columns)
        return df.agg(
            lit(table_name).alias("table_name"),
            lit(metadata.description).cast("string").alias("description"),
            lit(metadata.tableType == "EXTERNAL").alias("is_external"),
            lit(len(df.columns)).alias("column_count"),
            count("*").alias("row_count"),
            null_count.alias("null_cells"),
        )

    return union_in_batches(
        run_concurrently(database.spark, summarize_table, table_names)
    )
