"""Reports on city and state demographics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from landfall.domain.cities import CITY_KEY, city_populations, filter_valid_city_keys
from landfall.domain.lookups import state_names
from landfall.operators.joins import join_lookup
from landfall.operators.ordering import OrderedGroups
from landfall.workspace import checkpoint


def arrivals_per_resident(
    arrivals: DataFrame, state_codes: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Compute arrivals per 1,000 city residents for each listed state, counting each city once."""
    state_populations = (
        city_populations(demographics)
        .groupBy(col("state_code").alias("state_id"))
        .agg(
            count("*").alias("cities"),
            F.sum("residents").alias("residents"),
            F.sum("foreign_born").alias("foreign_born"),
        )
    )
    by_state = arrivals.groupBy(col("i94addr").alias("state_id"))
    arrival_counts = by_state.agg(count("*").alias("arrivals"))
    rate = when(col("residents") > 0, 1000 * col("arrivals") / col("residents"))
    return (
        state_names(state_codes)
        .join(state_populations, "state_id", "left")
        .join(arrival_counts, "state_id", "left")
        .fillna({"cities": 0, "arrivals": 0})
        .withColumn("arrivals_per_1000", rate)
    )


def race_population_shares(demographics: DataFrame) -> DataFrame:
    """Compute each race's share of each city and of the state's cities, with the city's state rank.

    Cities may be skewed towards one state, so state totals use aggregations rather than windows,
    and ranks come from a running total over distinct population counts.
    """
    group_keys = ["state_code", "race"]
    populated_cities = (
        city_populations(demographics).where(col("residents") > 0).drop("foreign_born")
    )
    race_counts = checkpoint(
        filter_valid_city_keys(demographics)
        .where(col("race").isNotNull() & col("race_count").isNotNull())
        .groupBy(*CITY_KEY, "race")
        .agg(F.max("race_count").cast("bigint").alias("people"))
        .join(populated_cities, list(CITY_KEY))
    )
    tie_counts = (
        race_counts.groupBy(*group_keys, "people")
        .count()
        .withColumn("descending", -col("people"))
    )
    state_shares = race_counts.groupBy(*group_keys).agg(
        (F.sum("people") / F.sum("residents")).alias("state_share")
    )
    state_ranks = (
        OrderedGroups.of(tie_counts, group_keys, ["descending"])
        .with_running_total("last_rank", col("count"))
        .rows.select(
            *group_keys, "people", expr("last_rank - count + 1").alias("state_rank")
        )
    )
    shares = race_counts.withColumn("city_share", col("people") / col("residents"))
    shares = join_lookup(shares, state_shares, group_keys)
    return join_lookup(shares, checkpoint(state_ranks), [*group_keys, "people"])
