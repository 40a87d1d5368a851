"""Load the warehouse from a directory of source tables, without full-refresh bookkeeping."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from landfall.concurrency import run_concurrently
from landfall.operators.reshape import select_with_aliases
from landfall.plans import staging
from landfall.plans.warehouse import WAREHOUSE_TABLES, WarehouseTable, build_tables
from landfall.source_tables import STAGED_DATASETS, read_source
from landfall.sources import storage
from landfall.sources.catalog import Database
from landfall.sources.parquet import dataset_path, write_parquet
from landfall.workspace import generate_temp_path

# Maps each staging table to its source table.
SOURCE_TABLES = {
    **{staged: source for source, staged in STAGED_DATASETS.items()},
    staging.TEMPERATURES: "city_temperatures",
}


def staged_demographics(demographics: DataFrame) -> DataFrame:
    """Rename demographics columns for the staging schema, e.g. ``median_age`` to ``MedianAge``."""
    aliases = {name.title().replace("_", ""): name for name in demographics.columns}
    return select_with_aliases(demographics, aliases).withColumnRenamed(
        "RaceCount", "Count"
    )


TRANSFORMS = {
    staging.TEMPERATURES: staging.yearly_temperatures,
    staging.DEMOGRAPHICS: staged_demographics,
}


def stage_extracts(database: Database, data_dir: str, tables: Iterable[str]) -> None:
    """Register staging tables from ``data_dir``. Extracts that need no changes are not copied."""

    def stage_table(table: str) -> None:
        source = SOURCE_TABLES[table]
        transform = TRANSFORMS.get(table)
        df = read_source(database.spark, data_dir, source)
        path = dataset_path(data_dir, source)
        if transform or not storage.exists(database.spark, path):
            path = dataset_path(database.folder, table)
            df = write_parquet(transform(df) if transform else df, path)
        database.register(table, path, df.schema)

    run_concurrently(database.spark, stage_table, tables)


def load_extracts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: Sequence[WarehouseTable] = WAREHOUSE_TABLES,
) -> tuple[Database, Database]:
    """Stage the required sources, build ``tables`` and return the staging and warehouse databases."""
    out_dir = out_dir or generate_temp_path(spark, "load")
    staging_db = Database.in_folder(spark, "staging", f"{out_dir}/staging")
    warehouse_db = Database.in_folder(spark, "warehouse", f"{out_dir}/warehouse")
    stage_extracts(
        staging_db,
        data_dir,
        [table.source for table in tables if not table.from_warehouse],
    )
    return staging_db, build_tables(
        spark, staging_db.name, warehouse_db.name, warehouse_db.folder, tables
    )
