"""Restatements of published monthly arrival counts, broken down by cause."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, date_add, expr, last_day, lit, when

from landfall.domain.arrivals import with_travel_dates
from landfall.functions.dates import month_start
from landfall.incremental.corrections import correction_rows
from landfall.operators.reshape import union_all
from landfall.plans.star_schema import arrivals_fact

CAUSES = ("published", "filed_late", "removed", "added")


def restated_months(
    arrivals: DataFrame, updates: DataFrame, closing_days: int = 7
) -> DataFrame:
    """Reconcile each arrival month's ``published`` count with its ``restated`` count.

    ``published`` counts rows filed up to ``closing_days`` after month end. All other rows, including
    those with a missing date, are ``filed_late``. ``removed`` counts all rows of the records affected
    by corrections, and ``added`` counts their replacements.
    """
    cutoff_date = date_add(last_day("arrival_date"), closing_days)
    filing_status = when(col("dtadfile") <= cutoff_date, "published").otherwise(
        "filed_late"
    )
    removed, added = correction_rows(arrivals_fact(arrivals), updates)
    changes = [
        with_travel_dates(arrivals).select(
            "arrival_date", filing_status.alias("cause")
        ),
        removed.select("arrival_date", lit("removed").alias("cause")),
        added.select("arrival_date", lit("added").alias("cause")),
    ]
    return (
        union_all(changes)
        .groupBy(month_start(col("arrival_date")).alias("arrival_month"))
        .agg(*[count_if(col("cause") == cause).alias(cause) for cause in CAUSES])
        .withColumn("restated", expr("published + filed_late - removed + added"))
    )
