"""Example jobs that each demonstrate one source or sink on a directory of source tables.

Jobs that write output use ``out_dir``, which defaults to a new path in the checkpoint directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, year

from landfall.source_tables import read_source
from landfall.sources.catalog import Database, run_templated_sql, scan_table
from landfall.sources.parquet import dataset_path, read_parquet_glob, write_parquet
from landfall.sources.storage import escape_glob
from landfall.workspace import generate_temp_path


def _copy_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return dataset_path(out_dir or generate_temp_path(spark, "copies"), name)


def _register_external_table(spark: SparkSession, data_dir: str, name: str) -> Database:
    database = Database.in_folder(spark, "staging")
    database.register(name, dataset_path(data_dir, name))
    return database


def arrivals_by_filing_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the arrivals to Parquet, partitioned by filing year."""
    arrivals_df = read_source(spark, data_dir, "arrivals").withColumn(
        "filing_year", year("dtadfile")
    )
    return write_parquet(
        arrivals_df, _copy_path(spark, out_dir, "arrivals"), ["filing_year"]
    )


def order_part_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the orders to Parquet and read them back with a glob that matches only part files."""
    path = _copy_path(spark, out_dir, "orders")
    write_parquet(read_source(spark, data_dir, "orders"), path)
    return read_parquet_glob(spark, f"{escape_glob(path)}/part*")


def external_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the orders extract in place as an external table and return the table."""
    return _register_external_table(spark, data_dir, "orders").table("orders")


def readings_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the temperature readings by database and table name."""
    database = _register_external_table(spark, data_dir, "city_temperatures")
    return scan_table(spark, database.name, "city_temperatures")


def visa_type_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save arrival counts per visa type as a table with a description."""
    arrivals_df = read_source(spark, data_dir, "arrivals")
    counts_df = arrivals_df.groupBy("visatype").agg(count("*").alias("arrivals"))
    warehouse = Database.in_folder(spark, "warehouse", out_dir)
    return warehouse.replace("visa_types", counts_df, "Arrivals by visa type")


def orders_per_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per status using SQL parameterized by database name."""
    return run_templated_sql(
        spark,
        "SELECT o_orderstatus, count(*) AS orders "
        "FROM IDENTIFIER(:staging || '.orders') GROUP BY 1",
        staging=_register_external_table(spark, data_dir, "orders").name,
    )
