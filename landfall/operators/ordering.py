"""Row numbering and window functions that avoid moving a large group or table to one partition."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from landfall.operators.joins import fits_broadcast, join_lookup, join_null_safe
from landfall.operators.reshape import union_all
from landfall.session import get_shuffle_partitions
from landfall.workspace import checkpoint, materialize

MAX_WINDOW_ROWS_SETTING = "spark.landfall.maxWindowRows"
DEFAULT_MAX_WINDOW_ROWS = 100_000
SLICE_COLUMN = "_slice"
CARRY_COLUMN = "_carried"

# monotonically_increasing_id stores the row's index within its partition in this many low bits.
ROW_INDEX_BITS = 33


def with_global_row_number(sorted_df: DataFrame, name: str = "position") -> DataFrame:
    """Prepend a 1-based row number column to a globally sorted DataFrame, preserving its order.

    Each partition numbers its own rows, offset by the row count of the preceding partitions. The
    input is checkpointed because a sort picks new partition boundaries each time it runs.
    """
    indexed_df = checkpoint(sorted_df.withColumn("_id", monotonically_increasing_id()))
    partition_id = shiftright("_id", ROW_INDEX_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset = lit(list(offsets)).cast("array<bigint>")[partition_id]
    row_number = offset + col("_id").bitwiseAND((1 << ROW_INDEX_BITS) - 1)
    return indexed_df.select(row_number.alias(name), "*").drop("_id")


@dataclass(frozen=True)
class OrderedGroups:
    """Window functions over groups of any size.

    Groups above the row limit are range-partitioned into slices that are windowed independently.
    Values carried across slice boundaries are computed from one summary row per slice. If no group
    exceeds the limit, the methods use plain window functions. Only exact duplicates may tie on the
    ordering columns.
    """

    sliced_rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_slices: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Group ``df`` by ``keys``, including null keys, in ascending ``order_by`` order."""
        spark = df.sparkSession
        limit = int(
            spark.conf.get(MAX_WINDOW_ROWS_SETTING, str(DEFAULT_MAX_WINDOW_ROWS))
        )
        hot_keys = (
            df.groupBy(*keys).agg(count("*").alias("_rows")).where(col("_rows") > limit)
        )
        hot_keys = checkpoint(hot_keys)
        hot_row_count = hot_keys.agg(F.sum("_rows")).first()[0]
        if not hot_row_count:
            return cls(df, keys, order_by, has_slices=False)

        hot_keys = hot_keys.drop("_rows")
        can_broadcast = fits_broadcast(hot_keys)
        num_slices = min(
            math.ceil(hot_row_count / limit), get_shuffle_partitions(spark)
        )
        hot_df = join_lookup(
            df, hot_keys, keys, "semi", null_safe=True, small=can_broadcast
        )
        sliced_df = cls.in_slices(hot_df, keys, order_by, num_slices).sliced_rows
        unsliced_df = join_lookup(
            df, hot_keys, keys, "anti", null_safe=True, small=can_broadcast
        )
        return cls(union_all([sliced_df, unsliced_df]), keys, order_by, has_slices=True)

    @classmethod
    def in_slices(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        num_slices: int | None = None,
    ) -> "OrderedGroups":
        """Like ``of``, but slice every group without checking sizes. Use for low-cardinality keys."""
        num_slices = num_slices or get_shuffle_partitions(df.sparkSession)
        # Break ties by input partition ID so that even duplicate rows can be split across slices.
        sliced_df, _ = materialize(
            df.withColumn("_input", spark_partition_id())
            .repartitionByRange(num_slices, *keys, *order_by, "_input")
            .select(*df.columns, spark_partition_id().alias(SLICE_COLUMN))
        )
        return cls(sliced_df, keys, order_by, has_slices=True)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with any added columns, excluding the internal slice column."""
        return self.sliced_rows.drop(SLICE_COLUMN)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows that subsequent operations apply to."""
        return replace(self, sliced_rows=self.sliced_rows.where(condition))

    def with_previous(self, name: str, *columns: str) -> "OrderedGroups":
        """Add a struct of the previous row's columns; null on a group's first row."""
        return self._with_neighbour(name, struct(*columns), lag, max_by)

    def with_next(self, name: str, *columns: str) -> "OrderedGroups":
        """Add a struct of the next row's columns; null on a group's last row."""
        return self._with_neighbour(name, struct(*columns), lead, min_by)

    def with_running_total(self, name: str, value: Column) -> "OrderedGroups":
        """Add the cumulative sum of a non-null value per group, including the current row."""
        running_window = self._within_slice().rowsBetween(Window.unboundedPreceding, 0)
        total = F.sum(value).over(running_window)
        df = self.sliced_rows
        if self.has_slices:
            preceding_slices = self._across_slices().rowsBetween(
                Window.unboundedPreceding, -1
            )
            df = self._with_carried(
                F.sum(value), F.sum(CARRY_COLUMN).over(preceding_slices)
            )
            total = total + coalesce(CARRY_COLUMN, lit(0))
        return replace(self, sliced_rows=df.withColumn(name, total).drop(CARRY_COLUMN))

    def _with_neighbour(
        self, name: str, value: Column, offset_fn: Callable, boundary_agg: Callable
    ) -> "OrderedGroups":
        neighbour = offset_fn(value).over(self._within_slice())
        df = self.sliced_rows
        if self.has_slices:
            boundary = boundary_agg(value, struct(*self.order))
            df = self._with_carried(
                boundary, offset_fn(CARRY_COLUMN).over(self._across_slices())
            )
            neighbour = coalesce(neighbour, CARRY_COLUMN)
        return replace(
            self, sliced_rows=df.withColumn(name, neighbour).drop(CARRY_COLUMN)
        )

    def _with_carried(self, summary_expr: Column, carry_expr: Column) -> DataFrame:
        """Add each slice's carry-over value, computed from the summaries of the other slices."""
        join_keys = [*self.keys, SLICE_COLUMN]
        carry_df = (
            self.sliced_rows.where(col(SLICE_COLUMN).isNotNull())
            .groupBy(*join_keys)
            .agg(summary_expr.alias(CARRY_COLUMN))
            .withColumn(CARRY_COLUMN, carry_expr)
            .where(col(CARRY_COLUMN).isNotNull())
        )
        # At most one group spans each boundary, so carry_df has fewer rows than shuffle partitions.
        return join_null_safe(self.sliced_rows, broadcast(carry_df), join_keys, "left")

    def _within_slice(self) -> WindowSpec:
        keys = [*self.keys, SLICE_COLUMN] if self.has_slices else self.keys
        return Window.partitionBy(*keys).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
