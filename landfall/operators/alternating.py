"""Alternating optimisation of two sets of effects, updating one while the other is held fixed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from landfall.operators.joins import fits_broadcast, join_lookup
from landfall.workspace import checkpoint


@dataclass(frozen=True)
class Effect:
    """A per-group effect: its output column name, grouping keys and update expression."""

    name: str
    keys: Sequence[str]
    update: Column


def fit_alternating_effects(
    df: DataFrame, shared: Effect, local: Effect, start: float, steps: int
) -> DataFrame:
    """Update ``shared`` then ``local`` for ``steps`` iterations and add both as columns.

    The local effect is initialised to ``start``. Its groups must be bounded in size because its
    update is a window over its keys; the input is partitioned and sorted by those keys only once.
    The shared effect's update is an aggregation that shuffles only partial sums, so its groups
    can be any size.
    """
    cached_df = df.repartition(*local.keys).sortWithinPartitions(*local.keys).persist()
    try:
        fitted, can_broadcast = cached_df.withColumn(local.name, lit(start)), None
        for _ in range(steps):
            effects = checkpoint(
                fitted.groupBy(*shared.keys).agg(shared.update.alias(shared.name))
            )
            can_broadcast = (
                fits_broadcast(effects) if can_broadcast is None else can_broadcast
            )
            joined = join_lookup(
                cached_df, effects, shared.keys, null_safe=True, small=can_broadcast
            )
            fitted = joined.withColumn(local.name, local.update)
        return checkpoint(fitted)
    finally:
        cached_df.unpersist()
