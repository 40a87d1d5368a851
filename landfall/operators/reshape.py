"""Selecting, grouping, pivoting and sorting."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, when

from landfall.concurrency import batches
from landfall.functions.text import column
from landfall.session import get_shuffle_partitions
from landfall.workspace import checkpoint


def select_with_aliases(
    df: DataFrame, columns: Mapping[str, Column | str]
) -> DataFrame:
    """Select expressions or case-insensitive column names under the given aliases."""
    return df.select(
        *[
            (column(source) if isinstance(source, str) else source).alias(name)
            for name, source in columns.items()
        ]
    )


def get_columns_by_position(df: DataFrame, positions: Sequence[int]) -> list[str]:
    """Return the column names at the given 1-based positions."""
    names = df.columns
    if not all(1 <= position <= len(names) for position in positions):
        raise ValueError(
            f"Positions {list(positions)} are not all within 1 to {len(names)}"
        )
    return [names[position - 1] for position in positions]


def group_avg(
    df: DataFrame, keys: Sequence[str], value_col: str, alias: str
) -> DataFrame:
    """Average the non-null values per key, including null keys. All-null groups return null."""
    return df.groupBy(*map(column, keys)).agg(avg(column(value_col)).alias(alias))


def group_sum(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Sum each value column per key, keeping its name so the result can be re-aggregated."""
    sums = [F.sum(column(name)).alias(name) for name in value_cols]
    return df.groupBy(*map(column, keys)).agg(*sums)


def regroup_avg(
    df: DataFrame, key_positions: Sequence[int], value_col: str, alias: str
) -> DataFrame:
    """Compute an unweighted average of averages, grouped by the columns at ``key_positions``."""
    return group_avg(df, get_columns_by_position(df, key_positions), value_col, alias)


def pivot_sum(
    df: DataFrame, pivot_col: str, value_col: str, labels: Sequence[str]
) -> DataFrame:
    """Pivot to one column per label, summing ``value_col`` and grouping by all other columns.

    Cells without values are null. Unlisted labels are not summed, but their groups still get a row.
    Conditional aggregation needs one shuffle, whereas ``GroupedData.pivot`` needs two.
    """
    keys = [
        name
        for name in df.columns
        if name.lower() not in (pivot_col.lower(), value_col.lower())
    ]
    sums = [
        F.sum(when(column(pivot_col) == name, column(value_col))).alias(name)
        for name in labels
    ]
    return df.groupBy(*map(column, keys)).agg(*sums)


def sort_by_position(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Sort ascending, nulls first, by the columns at the given 1-based positions."""
    return df.orderBy(*map(column, get_columns_by_position(df, positions)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_in_batches(dfs: Iterable[DataFrame]) -> DataFrame:
    """Like ``union_all`` for many small DataFrames, checkpointing in batches to bound plan size."""
    unions = [union_all(batch) for batch in batches(dfs)]
    return (
        union_in_batches(map(checkpoint, unions))
        if len(unions) > 1
        else union_all(unions)
    )


def repartition_for_fanout(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    Spark sizes partitions by their input, so it would otherwise run that step in very few tasks.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def repartition_if_few_partitions(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a scan before an expensive step if it would leave at least half the cores idle.

    Spark splits files by size, so highly compressed text yields a few partitions with many rows
    each. An input that already has enough partitions is not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_underpartitioned = 2 * df.rdd.getNumPartitions() <= cores
    return df.repartition(cores, *keys) if is_underpartitioned else df
