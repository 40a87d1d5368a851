"""Helpers for building inputs and comparing results, shared by all tests."""

import math
import os
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error

from landfall.sources.catalog import Database
from landfall.sources.swaps import SWAPS_DIR
from landfall.workspace import generate_unique_name

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
INJECTED_FAILURE_MESSAGE = "failure planted by the test"


def to_arrow(rows: list[tuple | dict], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    columns = dict(column.split() for column in schema.split(", "))
    fields = [(column, ARROW_TYPES[dtype]) for column, dtype in columns.items()]
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def create_df(spark: SparkSession, rows: list[tuple | dict], schema: str) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(to_arrow(rows, schema))


def inject_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same columns that raises an error when a row is evaluated."""
    name, dtype = df.dtypes[0]
    return df.repartition(2).withColumn(
        name, raise_error(INJECTED_FAILURE_MESSAGE).cast(dtype)
    )


def create_database(spark: SparkSession, location: str) -> Database:
    """Create a database with an empty catalog, as in a new application. The location may hold data."""
    return Database(spark, generate_unique_name("test"), location)


def get_data_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Return modification times of active Parquet files under a directory, keyed by relative path."""
    directory = Path(str(directory).removeprefix("file:"))
    files = (
        path
        for path in directory.rglob("part-*.parquet")
        if SWAPS_DIR not in path.parts
    )
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in files}


def get_test_data_dir(name: str) -> str:
    """Return the path of the named source dataset under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = f"read_parquet('{path}', can_have_nan = true)"
        connection.execute(f"CREATE VIEW {path.stem} AS FROM {source}")
    return connection


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | None)]
    rounded_floats = [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]
    return [value is None for value in row], exact_values, rounded_floats


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples, preserving their order."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def assert_rows_equal(found: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    rows = collect_rows(found)
    assert len(rows) == len(expected), f"{len(rows)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(rows, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of running the SQL in DuckDB."""
    found = result_df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (found, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    sort_keys = [(name, "ascending") for name in found.column_names]
    is_identical = (
        found.sort_by(sort_keys).columns == expected.sort_by(sort_keys).columns
    )
    if not is_identical:
        assert_rows_equal(found, collect_rows(expected))


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = generate_unique_name("counted")
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan without truncation."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
        "formatted"
    )
    return df._jdf.queryExecution().explainString(mode)
