"""Helpers for materializing intermediate tables and joining results back to documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from landfall.functions.text import column
from landfall.operators.joins import join_lookup
from landfall.session import session_settings
from landfall.workspace import materialize, generate_unique_name

MAX_ID = 2**63 - 1

# Spark otherwise keeps a finished query's shuffle files until the next garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Parquet otherwise buffers 100 rows before checking the page size, and each row can be megabytes.
LARGE_ROW_OPTIONS = {"parquet.page.size.row.check.min": "1"}


def store(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame in the shared scratch directory and clean up its shuffle files.

    Returns the materialized DataFrame and its row count.
    """
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF | LARGE_ROW_OPTIONS):
        return materialize(df)


def id_nulls_last(name: str) -> Column:
    """Cast an id column to bigint, replacing nulls with ``MAX_ID`` so that they sort last."""
    return coalesce(column(name).cast("bigint"), lit(MAX_ID))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_name = generate_unique_name("fields")
    struct_df = df.withColumn(temp_name, struct)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def attach(
    df: DataFrame,
    keys: Mapping[str, Column],
    lookup: DataFrame,
    how: str = "left",
    salted: bool = False,
) -> DataFrame:
    """Join a lookup's non-key columns onto ``df``, replacing existing columns with the same names.

    The lookup must have one row per key. ``keys`` maps each of its join keys to an expression over
    ``df``. The input columns are renamed by position during the join to avoid name collisions.

    If the keys identify a document, only duplicate rows can cause a hot key, and adaptive query
    execution (AQE) splits the skewed partition. AQE cannot do so if the lookup's plan ends in an
    aggregation on the keys, so ``store`` such a lookup first. Set ``salted`` for keys shared by
    different rows. This costs an extra pass over the rows, unless the lookup is measured to be
    small enough to broadcast.
    """
    value_columns = [name for name in lookup.columns if name not in keys]
    original_names = {f"_{index}": name for index, name in enumerate(df.columns)}
    keyed = df.select("*", *keys.values()).toDF(*original_names, *keys)
    passthrough_columns = [
        col(alias).alias(name)
        for alias, name in original_names.items()
        if name.lower() not in value_columns
    ]
    join_keys = list(keys)
    joined = (
        join_lookup(keyed, lookup, join_keys, how)
        if salted
        else keyed.join(lookup, join_keys, how)
    )
    return joined.select(*passthrough_columns, *value_columns)
