"""Estimate arrivals that have occurred but have not been filed yet."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from landfall.domain.arrivals import dated_arrivals
from landfall.operators.reshape import group_sum, union_all
from landfall.workspace import checkpoint


def estimate_final_counts(
    arrivals: DataFrame, as_of: date, settle_days: int = 180
) -> DataFrame:
    """Return each recent arrival date's count ``filed`` by ``as_of`` and final count ``estimate``.

    A date is settled once it is ``settle_days`` old. Rows for settled dates that were filed by
    ``as_of`` give the cumulative distribution of filing lag, which determines a recent date's
    ``completeness``. Rows with a null filing date never count as filed, so the estimate adjusts for
    those too. ``eventual`` is a date's actual row count, regardless of filing lag, and is not used
    in the estimate.
    """
    age = col("age")
    lag = col("lag")
    count = col("count")
    clamped_lag = greatest(least(lag, lit(settle_days)), lit(0))
    counts = checkpoint(
        dated_arrivals(arrivals)
        .select(
            datediff(lit(as_of), "arrival_date").alias("age"),
            datediff("dtadfile", "arrival_date").alias("lag"),
        )
        .where((age >= 0) & ((age < settle_days) | lag.isNull() | (lag <= age)))
        .groupBy(least(age, lit(settle_days)).alias("age"), clamped_lag.alias("lag"))
        .count()
    )
    settled = counts.where(age == settle_days).select(
        lag.alias("age"), count.alias("settled")
    )
    recent = counts.where(age < settle_days).select(
        "age",
        when(lag <= age, count).otherwise(0).alias("filed"),
        count.alias("eventual"),
    )
    # Unpartitioned windows are safe here: one row per day of lag, so at most settle_days + 1.
    cumulative_settled = coalesce(F.sum("settled").over(Window.orderBy("age")), lit(0))
    total_settled = F.sum("settled").over(Window.partitionBy())
    return (
        group_sum(
            union_all([settled, recent]), ["age"], ["settled", "filed", "eventual"]
        )
        .withColumn("completeness", cumulative_settled / total_settled)
        .where(col("eventual").isNotNull())
        .select(
            date_sub(lit(as_of), age).alias("arrival_date"),
            "filed",
            "completeness",
            try_divide("filed", "completeness").alias("estimate"),
            "eventual",
        )
    )
