"""Reports on arrivals by origin, port, route and traveller type.

Each report first counts arrivals per group, so map-side aggregation absorbs skew from hot ports or
countries. Lookup joins and window functions then run on those aggregates, whose size depends on
code cardinality and the date range rather than on input volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dayofweek,
    desc,
    grouping_id,
    lit,
    month,
    row_number,
    struct,
    try_divide,
    unix_date,
    when,
)

from landfall.domain.arrivals import AIR_MODE, age_band, dated_arrivals, plausible_age
from landfall.domain.lookups import country_names, port_names, state_names
from landfall.functions.casts import cast_string
from landfall.functions.dates import calendar_year, sunday_week
from landfall.functions.text import match_form
from landfall.operators.similarity import cosine_similarities

WEEKDAYS = (
    "sunday",
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
)


def monthly_origins(arrivals: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Count arrivals per country and month, with monthly share and year-over-year growth."""
    counts = (
        dated_arrivals(arrivals)
        .groupBy(
            col("i94res").alias("country_of_origin"),
            calendar_year(col("arrival_date")).alias("year"),
            month("arrival_date").cast("bigint").alias("month"),
        )
        .agg(count("*").alias("arrivals"))
    )
    month_totals = counts.groupBy("year", "month").agg(F.sum("arrivals").alias("total"))
    prior_year_window = (
        Window.partitionBy("country_of_origin", "month")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    return (
        counts.join(month_totals, ["year", "month"])
        .join(country_names(country_codes), "country_of_origin", "left")
        .select(
            "country_of_origin",
            "year",
            "month",
            "country_name",
            "arrivals",
            (col("arrivals") / col("total")).alias("month_share"),
            coalesce(F.sum("arrivals").over(prior_year_window), lit(0)).alias(
                "prior_year_arrivals"
            ),
        )
        .withColumn("growth_factor", try_divide("arrivals", "prior_year_arrivals"))
    )


def top_origins(
    arrivals: DataFrame,
    state_codes: DataFrame,
    country_codes: DataFrame,
    top_n: int = 5,
) -> DataFrame:
    """Return each listed state's ``top_n`` origins by arrivals, breaking ties by lowest country code.

    The ranking is the only window function, so Spark shuffles just each task's top rows to it.
    """
    counts = (
        arrivals.where(col("i94res").isNotNull() & col("i94addr").isNotNull())
        .groupBy(
            col("i94addr").alias("state_id"), col("i94res").alias("country_of_origin")
        )
        .agg(count("*").alias("arrivals"))
    )
    state_totals = counts.groupBy("state_id").agg(F.sum("arrivals").alias("total"))
    rank_window = Window.partitionBy("state_id").orderBy(
        desc("arrivals"), "country_of_origin"
    )
    return (
        counts.withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .join(state_totals, "state_id")
        .join(state_names(state_codes), "state_id")
        .join(country_names(country_codes), "country_of_origin", "left")
        .select(
            "state_id",
            "place",
            "state_name",
            "country_of_origin",
            "country_name",
            "arrivals",
            (col("arrivals") / col("total")).alias("state_share"),
        )
    )


def traveller_cube(arrivals: DataFrame) -> DataFrame:
    """Compute arrivals and mean age by visa category, arrival mode and gender, with all subtotals.

    ``totalled`` is the grouping ID bitmask: 4, 2 and 1 mark the respective dimensions as rolled up.
    The input is pre-aggregated to the finest grain, so the cube's eightfold expansion applies to
    groups rather than raw arrivals.
    """
    age = plausible_age()
    return (
        arrivals.groupBy("i94visa", "i94mode", "gender")
        .agg(
            count("*").alias("rows"),
            F.sum(age).alias("years"),
            count(age).alias("ages"),
        )
        .withColumn("visa_category", cast_string(col("i94visa")))
        .withColumn("arrival_mode", cast_string(col("i94mode")))
        .cube("visa_category", "arrival_mode", "gender")
        .agg(
            grouping_id().cast("int").alias("totalled"),
            F.sum("rows").alias("arrivals"),
            try_divide(F.sum("years"), F.sum("ages")).alias("avg_age"),
        )
        .select(
            "totalled", "visa_category", "arrival_mode", "gender", "arrivals", "avg_age"
        )
    )


def age_pyramids(arrivals: DataFrame) -> DataFrame:
    """Count arrivals by gender per origin and ten-year age band, with each band's country share."""
    gender = match_form(col("gender"))
    country_total = F.sum("rows").over(Window.partitionBy("country_of_origin"))
    return (
        arrivals.groupBy(
            col("i94res").alias("country_of_origin"), age_band().alias("age_band")
        )
        .agg(
            count_if(gender == "F").alias("female"),
            count_if(gender == "M").alias("male"),
            count("*").alias("rows"),
        )
        .withColumn("other_or_unknown", col("rows") - col("female") - col("male"))
        .withColumn("country_share", col("rows") / country_total)
        .drop("rows")
    )


def _daily_port_arrivals(arrivals: DataFrame) -> DataFrame:
    return (
        dated_arrivals(arrivals)
        .groupBy(col("i94port").alias("port_id"), "arrival_date")
        .agg(count("*").alias("arrivals"))
    )


def pivot_arrivals_by_weekday(arrivals: DataFrame) -> DataFrame:
    """Count arrivals per port and time dimension week, with one column per weekday."""
    arrival_date = col("arrival_date")
    weekday_counts = [
        count_if(dayofweek(arrival_date) == day_of_week).alias(name)
        for day_of_week, name in enumerate(WEEKDAYS, start=1)
    ]
    return (
        dated_arrivals(arrivals)
        .groupBy(
            col("i94port").alias("port_id"),
            calendar_year(arrival_date).alias("year"),
            sunday_week(arrival_date).alias("weekofyear"),
        )
        .agg(*weekday_counts, count("*").alias("arrivals"))
    )


def daily_surges(
    arrivals: DataFrame, min_arrivals: int = 10, factor: int = 3
) -> DataFrame:
    """Count daily arrivals per port, with rolling 7-day and prior 28-day totals, and flag surges.

    A surge is a day with at least ``min_arrivals`` and over ``factor`` times the prior 28-day mean.
    """
    port_window = Window.partitionBy("port_id").orderBy("day_number")
    daily_count = col("arrivals")
    prior_total = coalesce(
        F.sum(daily_count).over(port_window.rangeBetween(-28, -1)), lit(0)
    )
    is_surge = (daily_count >= min_arrivals) & (
        28 * daily_count > factor * col("prior_28_days")
    )
    return (
        _daily_port_arrivals(arrivals)
        .withColumn("day_number", unix_date("arrival_date"))
        .withColumns(
            {
                "last_7_days": F.sum(daily_count).over(port_window.rangeBetween(-6, 0)),
                "prior_28_days": prior_total,
            }
        )
        .withColumn("is_surge", is_surge)
        .drop("day_number")
    )


def frequent_routes(arrivals: DataFrame, support_denominator: int = 1000) -> DataFrame:
    """Find the (origin, port, state) routes with support of at least ``1 / support_denominator``.

    Support is the route's share of arrivals with a complete route. Counts are exact: routes are few
    relative to rows and are aggregated map-side, so a frequent-items sketch would add error while
    saving little shuffle.
    """
    route_cols = {
        "i94res": "country_of_origin",
        "i94port": "port_id",
        "i94addr": "destination_state",
    }
    counts = (
        arrivals.where(" AND ".join(f"{name} IS NOT NULL" for name in route_cols))
        .groupBy(*route_cols)
        .agg(count("*").alias("estimated_rows"))
        .withColumnsRenamed(route_cols)
    )
    counts_with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("estimated_rows")).scalar()
    )
    return counts_with_total.where(
        col("estimated_rows") * support_denominator >= col("total_rows")
    )


def air_traffic(arrivals: DataFrame, airports: DataFrame) -> DataFrame:
    """Count yearly air arrivals per port, with its airport and the share bound for another state.

    If multiple airports share a port code, the one with the lowest identifier is used.
    """
    airport_lookup = (
        airports.where(col("ident").isNotNull() & col("state_code").isNotNull())
        .groupBy(col("port_code").alias("port_id"))
        .agg(F.min(struct("ident", "state_code")).alias("airport"))
        .select("port_id", "airport.*")
        .toDF("port_id", "airport_ident", "airport_state")
    )
    is_onward = col("i94addr") != col("airport_state")
    onward_count = F.sum(is_onward.cast("int") * col("count"))
    known_state_count = F.sum(when(is_onward.isNotNull(), col("count")))
    return (
        dated_arrivals(arrivals)
        .where((col("i94mode") == AIR_MODE) & col("i94port").isNotNull())
        .groupBy(
            col("i94port").alias("port_id"),
            calendar_year(col("arrival_date")).alias("year"),
            "i94addr",
        )
        .count()
        .join(airport_lookup, "port_id", "left")
        .groupBy("port_id", "year", "airport_ident", "airport_state")
        .agg(
            F.sum("count").alias("arrivals"),
            (onward_count / known_state_count).alias("onward_share"),
        )
    )


def port_similarities(arrivals: DataFrame, port_codes: DataFrame) -> DataFrame:
    """Compute the cosine similarity of origin counts for each pair of listed ports sharing an origin.

    The port lookup table bounds the output size, regardless of the number of arrivals.
    """
    origin_counts = (
        arrivals.where(col("i94res").isNotNull())
        .groupBy(col("i94port").alias("port_id"), "i94res")
        .count()
        .join(port_names(port_codes), "port_id", "semi")
    )
    return cosine_similarities(origin_counts).toDF(
        "port_a", "port_b", "shared_countries", "similarity"
    )
