"""Deduplication to the latest record per key, and multiset comparison of tables without a key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from landfall.operators.reshape import union_all


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with the key's row count if ``count_as`` is set.

    Nulls sort lowest. Ties are broken by the greatest values in the remaining columns, so the
    result is independent of input order. Using an aggregation instead of a window means each task
    shuffles only one row per key, even for hot keys.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    counts = [count("*").alias(count_as)] if count_as else []
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_by, *other_cols)).alias("_latest"), *counts)
        .select("*", "_latest.*")
        .select(*df.columns, *([count_as] if count_as else []))
    )


def count_row_occurrences(**tables: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row in tables that have the same columns.

    Each table gets a count column named after its keyword argument.
    """
    tagged_dfs = [
        df.withColumn("_table", lit(i)) for i, df in enumerate(tables.values())
    ]
    counts = [count_if(col("_table") == i).alias(name) for i, name in enumerate(tables)]
    return (
        union_all(tagged_dfs)
        .groupBy(*tagged_dfs[0].drop("_table").columns)
        .agg(*counts)
    )


def multiset_diff(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ, with ``old_copies`` and ``new_copies``."""
    counts = count_row_occurrences(old_copies=old_df, new_copies=new_df)
    return counts.where(col("old_copies") != col("new_copies"))
