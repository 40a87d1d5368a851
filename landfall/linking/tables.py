"""Infer foreign key relationships between tables from column values alone."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    inline,
    lit,
    posexplode,
    when,
)

from landfall.functions.text import column
from landfall.operators.reshape import union_all
from landfall.session import limit_task_size, session_settings
from landfall.workspace import materialize

KEY_TYPES = ("string", "int", "bigint")

# AQE coalesces partitions by shuffle size, but the value counts are far larger in memory.
SMALL_PARTITIONS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m"}


def infer_foreign_keys(
    tables: Mapping[str, DataFrame], min_share: float = 0.5
) -> DataFrame:
    """Find columns where at least ``min_share`` of the rows match a column in another table.

    Values are compared as strings, ignoring nulls and empty strings. Each column is first aggregated
    to value counts, so even a heavily skewed value has at most one row per column to pair up. Columns
    are identified by integer IDs until the final step to keep rows small, and the number of tasks
    scales with the row count.
    """
    candidates = [
        (table, name)
        for table, df in tables.items()
        for name, dtype in df.dtypes
        if dtype in KEY_TYPES
    ]
    table_names = lit([table for table, _ in candidates]).cast("array<string>")
    column_names = lit([name for _, name in candidates]).cast("array<string>")

    def unpivot(table: str, df: DataFrame) -> DataFrame:
        names_by_id = {
            col_id: name
            for col_id, (col_table, name) in enumerate(candidates)
            if col_table == table
        }
        values = array(*[column(name).cast("string") for name in names_by_id.values()])
        exploded = df.select(
            posexplode(values.cast("array<string>")).alias("place", "value")
        )
        return exploded.select(
            (col("place") + min(names_by_id, default=0)).alias("id"), "value"
        )

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.toDF(*[f"{prefix}_{name}" for name in df.columns])

    unpivoted = union_all(unpivot(*item) for item in tables.items()).where(
        col("value") != ""
    )
    all_rows = union_all(df.select() for df in tables.values())
    with limit_task_size(all_rows), session_settings(
        unpivoted.sparkSession, SMALL_PARTITIONS
    ):
        overlaps, _ = materialize(
            _column_overlaps(unpivoted.groupBy("id", "value").count(), table_names)
        )

    column_stats = overlaps.where(col("from_id") == col("to_id")).select(
        col("from_id").alias("id"),
        table_names[col("from_id")].alias("table"),
        column_names[col("from_id")].alias("column"),
        col("shared_values").alias("values"),
        col("found_rows").alias("rows"),
    )
    from_cols = ["from_table", "from_column"]
    to_cols = ["to_table", "to_column"]
    row_share = (col("found_rows") / col("from_rows")).alias("row_share")
    return (
        overlaps.join(prefix_columns(column_stats, "from"), "from_id")
        .join(prefix_columns(column_stats, "to"), "to_id")
        .where(col("from_table") != col("to_table"))
        .select(
            *from_cols,
            *to_cols,
            "from_values",
            "to_values",
            "shared_values",
            row_share,
            "joined_rows",
        )
        .where(col("row_share") >= min_share)
    )


def _column_overlaps(counts: DataFrame, table_names: Column) -> DataFrame:
    """Given per-column value counts, return one row per ordered pair of columns sharing a value.

    Each column is also paired with itself, which gives its own totals. The window sorts the counts
    once, whereas a self-join would hold two sorted copies in every task.
    """
    value_window = Window.partitionBy("value")
    window_cols = {
        "ids": collect_list("from_id").over(value_window),
        "counts": collect_list("from_count").over(value_window),
    }
    pairs = (
        counts.withColumnsRenamed({"id": "from_id", "count": "from_count"})
        .withColumns(window_cols)
        .select("*", inline(arrays_zip("ids", "counts")).alias("to_id", "to_count"))
    )
    # Skip the product for same-table pairs: it isn't needed and could overflow for frequent values.
    is_cross_table = table_names[col("from_id")] != table_names[col("to_id")]
    return pairs.groupBy("from_id", "to_id").agg(
        count("*").alias("shared_values"),
        F.sum("from_count").alias("found_rows"),
        F.sum(when(is_cross_table, col("from_count") * col("to_count"))).alias(
            "joined_rows"
        ),
    )
