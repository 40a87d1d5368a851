"""Anonymize arrivals for release by suppressing quasi-identifiers to achieve k-anonymity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    lit,
    row_number,
    when,
)

from landfall.concurrency import run_concurrently
from landfall.domain.arrivals import admission_number, age_band, with_travel_dates
from landfall.functions.dates import month_start
from landfall.operators.joins import fits_broadcast, join_lookup
from landfall.operators.reshape import union_all
from landfall.workspace import materialize

# Listed in suppression order.
QUASI_IDENTIFIERS = (
    "port_id",
    "arrival_month",
    "age_band",
    "gender",
    "country_of_origin",
)
MIN_GROUP_SIZE = 5


def with_mask_levels(
    arrivals: DataFrame, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Return each row's quasi-identifiers, visa type, stay length and ``mask_level``.

    ``mask_level`` is the number of quasi-identifiers to suppress. At each level, the remaining rows
    are released if their group has at least ``min_group_size`` distinct admission numbers. The
    level is null for rows that must be withheld.
    """
    quasi_id_cols = [
        col("i94port"),
        month_start(col("arrival_date")),
        age_band(),
        "gender",
        "i94res",
    ]
    records = with_travel_dates(arrivals).select(
        *quasi_id_cols, "visatype", "stay_days", admission_number()
    )
    records = records.toDF(*QUASI_IDENTIFIERS, "visa_type", "stay_days", "person")

    # Each level processes only the people whose groups were too small at the previous level.
    remaining = records.withColumn("everyone", lit(True))
    groups_by_level = []
    for level in range(len(QUASI_IDENTIFIERS) + 1):
        group_keys = ["everyone", *QUASI_IDENTIFIERS[level:]]
        capped_groups, _ = materialize(
            _limit_people_per_group(remaining, group_keys, min_group_size)
        )
        mask_level = when(col("is_enough"), level).alias("mask_level")
        groups_by_level.append(
            capped_groups.where("turn = 1").select(*group_keys, mask_level)
        )
        remaining = capped_groups.where("NOT is_enough")

    # An undersized group inherits the mask level of the parent group it was merged into.
    can_broadcast = run_concurrently(
        records.sparkSession, fits_broadcast, groups_by_level
    )
    levels = groups_by_level.pop()
    while groups_by_level:
        parent_levels = levels.withColumnRenamed("mask_level", "later")
        group_keys = parent_levels.drop("later").columns
        joined = join_lookup(
            groups_by_level.pop(),
            parent_levels,
            group_keys,
            null_safe=True,
            small=can_broadcast.pop(),
        )
        levels = joined.withColumn("mask_level", coalesce("mask_level", "later")).drop(
            "later"
        )
    levels = (levels if can_broadcast[0] else levels.hint("shuffle_hash")).drop(
        "everyone"
    )
    return join_lookup(
        records.drop("person"),
        levels,
        QUASI_IDENTIFIERS,
        null_safe=True,
        small=can_broadcast[0],
    )


def _limit_people_per_group(
    people: DataFrame, group_keys: list[str], min_group_size: int
) -> DataFrame:
    """Keep one row per group that meets the minimum size, and one per person in smaller groups.

    ``is_enough`` flags groups that meet the minimum, and ``turn`` is the row number in the group.
    Each task emits only the first few people per group, which bounds the window partition size.
    """
    # Sort by hash first to avoid comparing the group keys, whose leading values are often equal.
    distinct_people = (
        people.select(*group_keys, "person")
        .distinct()
        .withColumn("hash", F.hash(*group_keys))
    )
    group_window = Window.partitionBy("hash", *group_keys)
    return (
        distinct_people.withColumn(
            "turn", row_number().over(group_window.orderBy(asc_nulls_last("person")))
        )
        .where(col("turn") <= min_group_size)
        .withColumn("is_enough", count("person").over(group_window) >= min_group_size)
        .where("turn = 1 OR NOT is_enough")
        .drop("hash")
    )


def apply_masking(records: DataFrame) -> DataFrame:
    """Drop withheld rows from ``with_mask_levels`` output and null out suppressed columns."""
    level = col("mask_level")

    def mask_column(index: int, name: str) -> Column:
        return when(level <= index, col(name)).alias(name)

    masked_cols = [
        mask_column(*indexed_name) for indexed_name in enumerate(QUASI_IDENTIFIERS)
    ]
    return records.where(level.isNotNull()).select(
        *masked_cols, level, "visa_type", "stay_days"
    )


def release_report(arrivals: DataFrame, released: DataFrame) -> DataFrame:
    """Count released rows per ``mask_level``, reporting any withheld rows under a null level."""
    level_counts = released.groupBy("mask_level").count()
    signed_counts = union_all(
        [arrivals.groupBy().count(), level_counts.selectExpr("-count AS count")]
    )
    withheld = signed_counts.agg(F.sum("count").alias("count")).where(col("count") > 0)
    return union_all([level_counts, withheld])
