"""Reports on stay length and repeat visits.

Window functions run over counts pre-aggregated by day or stay length. The date range bounds the
partition size, so even a hot key with a third of all arrivals does not skew the windows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    lag,
    lead,
    least,
    lit,
    posexplode,
    product,
    row_number,
    try_divide,
    unix_date,
    when,
)

from landfall.domain.arrivals import (
    admission_number,
    dated_arrivals,
    valid_visits,
    with_travel_dates,
)
from landfall.functions.dates import month_start
from landfall.operators.joins import join_lookup

OBSERVATION_END = date(2017, 12, 31)


def _stay_histogram(arrivals: DataFrame, **group_keys: str) -> GroupedData:
    """Build a cumulative histogram of stay lengths per group, grouped for use with ``_percentile``.

    ``group_keys`` maps each grouping column's alias to its source column in ``arrivals``.
    """
    cumulative_window = Window.partitionBy(*group_keys).orderBy("stay_days")
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        with_travel_dates(arrivals)
        .groupBy(
            *[col(source).alias(name) for name, source in group_keys.items()],
            "stay_days",
        )
        .agg(count("*").alias("rows"), count("stay_days").alias("stays"))
        .withColumn("stays_so_far", F.sum("stays").over(cumulative_window))
        .withColumn("all_stays", F.sum("stays").over(unbounded_window))
        .groupBy(*group_keys)
    )


def _percentile(percent: int) -> Column:
    """Return the shortest stay length whose cumulative share of the group reaches ``percent``."""
    meets_threshold = col("stays_so_far") * 100 >= col("all_stays") * percent
    return F.min(when(meets_threshold, col("stay_days")))


def stay_statistics(arrivals: DataFrame) -> DataFrame:
    """Compute the mean, maximum and exact percentiles of stay length per origin and visa type."""
    return _stay_histogram(
        arrivals, country_of_origin="i94res", visa_type="visatype"
    ).agg(
        F.sum("rows").alias("arrivals"),
        F.sum("stays").alias("stays"),
        try_divide(F.sum(expr("stay_days * stays")), F.sum("stays")).alias("mean_days"),
        _percentile(50).alias("median_days"),
        _percentile(90).alias("p90_days"),
        F.max("stay_days").alias("max_days"),
    )


def stay_quantiles(
    arrivals: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute stay length quantiles for each port with at least one completed stay.

    Stay lengths are whole days, so a histogram is as compact and mergeable as a quantile sketch
    while giving exact results.
    """
    quantiles = [
        _percentile(percent).alias(f"p{percent}_days") for percent in percentiles
    ]
    by_port = _stay_histogram(arrivals, port_id="i94port")
    return by_port.agg(F.sum("stays").alias("stays"), *quantiles).where(
        col("stays") > 0
    )


def visitors_present(arrivals: DataFrame) -> DataFrame:
    """Count arrivals, departures and end-of-day visitors for each state and date with traffic."""
    cumulative_window = Window.partitionBy("destination_state").orderBy("date")
    return (
        valid_visits(arrivals)
        .select(
            col("i94addr").alias("destination_state"),
            posexplode(array("arrival_date", "departure_date")).alias("leg", "date"),
        )
        .where(col("date").isNotNull())
        .groupBy("destination_state", "date")
        .agg(
            count_if(col("leg") == 0).alias("arrived"),
            count_if(col("leg") == 1).alias("departed"),
        )
        .withColumn(
            "present", F.sum(col("arrived") - col("departed")).over(cumulative_window)
        )
    )


def survival_curves(arrivals: DataFrame, end: date = OBSERVATION_END) -> DataFrame:
    """Compute a Kaplan-Meier survival curve of stay length for each visa type.

    Visits still open at ``end`` are right-censored: they count as at risk while observed.
    """
    has_departed = col("departure_date") <= end
    observed_days = datediff(least("departure_date", lit(end)), "arrival_date")
    visa_window = Window.partitionBy("visa_type")
    survival_rate = 1 - col("departures") / col("at_risk")
    return (
        valid_visits(arrivals)
        .where(col("arrival_date") <= end)
        .groupBy(col("visatype").alias("visa_type"), observed_days.alias("stay_days"))
        .agg(count("*").alias("at_risk"), count_if(has_departed).alias("departures"))
        .withColumn(
            "at_risk", F.sum("at_risk").over(visa_window.orderBy(desc("stay_days")))
        )
        .where(col("departures") > 0)
        .withColumn(
            "still_present",
            product(survival_rate).over(visa_window.orderBy("stay_days")),
        )
    )


def overstay_rates(
    arrivals: DataFrame, visa_classes: DataFrame, end: date = OBSERVATION_END
) -> DataFrame:
    """Compute overstay rates per origin and visa type among visitors ``due`` to leave before ``end``.

    Visa classes are deduplicated by taking the minimum purpose and the maximum permitted stay.
    """
    permitted_days = col("permitted_days")
    visa_lookup = visa_classes.groupBy("visatype").agg(
        F.min("purpose").alias("purpose"),
        F.max(when(permitted_days >= 0, permitted_days)).alias("permitted_days"),
    )
    is_due = datediff(lit(end), "arrival_date") > permitted_days
    has_departed = (col("departure_date") <= end).eqNullSafe(True)
    due_count = count_if(is_due)
    no_departure_count = count_if(is_due & ~has_departed)
    overstay_count = count_if(
        is_due & has_departed & (col("stay_days") > permitted_days)
    )
    group_keys = col("i94res").alias("country_of_origin"), col("visatype").alias(
        "visa_type"
    )
    return (
        join_lookup(
            valid_visits(arrivals).where(col("arrival_date") <= end),
            visa_lookup,
            ["visatype"],
        )
        .groupBy(*group_keys, "purpose", permitted_days)
        .agg(
            count("*").alias("visits"),
            due_count.alias("due"),
            overstay_count.alias("left_late"),
            no_departure_count.alias("no_departure"),
            try_divide(overstay_count, due_count).alias("overstay_rate"),
            try_divide(overstay_count + no_departure_count, due_count).alias(
                "possible_rate"
            ),
        )
    )


def repeat_visits(arrivals: DataFrame) -> DataFrame:
    """Number the visits of each admission number with multiple visits, and compute the gaps."""
    visit_window = Window.partitionBy("admnum").orderBy("day_number")
    return (
        dated_arrivals(arrivals)
        .where(admission_number().isNotNull())
        .groupBy("admnum", "arrival_date")
        .agg(F.max("departure_date").alias("departure_date"))
        .withColumn("day_number", unix_date("arrival_date"))
        .withColumns(
            {
                "visit_no": row_number().over(visit_window),
                "days_away": datediff(
                    "arrival_date", lag("departure_date").over(visit_window)
                ),
                "visits_prior_year": count("*").over(
                    visit_window.rangeBetween(-365, -1)
                ),
                "next_visit": lead("day_number").over(visit_window),
            }
        )
        .where((col("visit_no") > 1) | col("next_visit").isNotNull())
        .drop("day_number", "next_visit")
    )


def return_rates(
    arrivals: DataFrame, horizons: Sequence[int] = (90, 180, 365)
) -> DataFrame:
    """Count admission numbers per first-visit month, and those that returned within each horizon.

    Counts are incomplete for cohorts that have been observed for less than the full horizon.
    """
    visit_window = Window.partitionBy("admnum").orderBy("arrival_date")
    days_to_next_visit = datediff(
        lead("arrival_date").over(visit_window), "arrival_date"
    )
    return_counts = [
        count_if(col("gap") <= days).alias(f"back_in_{days}_days") for days in horizons
    ]
    return (
        dated_arrivals(arrivals)
        .where(admission_number().isNotNull())
        .select("admnum", "arrival_date")
        .distinct()
        .withColumns(
            {"visit_no": row_number().over(visit_window), "gap": days_to_next_visit}
        )
        .where(col("visit_no") == 1)
        .groupBy(month_start(col("arrival_date")).alias("first_month"))
        .agg(count("*").alias("travellers"), *return_counts)
    )
