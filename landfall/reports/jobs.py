"""Reporting jobs that run on a directory of source tables.

Jobs that write tables use ``out_dir``, which defaults to a new folder in the shared directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from landfall.reports import periods, population, stays, traffic
from landfall.source_tables import read_source, read_sources
from landfall.sources.catalog import Database


def monthly_arrivals_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per origin and month, with market share and year-over-year growth.

    Growth is measured against the same month of the prior year to control for seasonality.
    """
    return traffic.monthly_origins(
        *read_sources(spark, data_dir, "arrivals", "country_codes")
    )


def top_origins_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top five origin countries by arrivals.

    Returns one row per state and rank. Each country's share of the state's arrivals shows which
    markets the state depends on.
    """
    tables = read_sources(spark, data_dir, "arrivals", "state_codes", "country_codes")
    return traffic.top_origins(*tables)


def visa_mode_gender_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of arrivals and mean age by visa category, arrival mode and gender.

    All subtotals are included, so a dashboard can drill down without querying the fact table.
    """
    return traffic.traveller_cube(read_source(spark, data_dir, "arrivals"))


def age_gender_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an age and gender pyramid for each origin.

    Returns one row per country and ten-year age band, which helps distinguish family, student and
    business travel markets.
    """
    return traffic.age_pyramids(read_source(spark, data_dir, "arrivals"))


def weekly_port_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per port and week, pivoted by weekday for staff planning.

    Weeks follow the time dimension, so a week that spans a year boundary produces two rows.
    """
    return traffic.pivot_arrivals_by_weekday(read_source(spark, data_dir, "arrivals"))


def port_daily_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each port's daily arrivals with a trailing baseline and flag surges.

    A surge indicates either a real event or a duplicate file load. The baseline uses only earlier
    days, so a row never changes when later dates are loaded.
    """
    return traffic.daily_surges(read_source(spark, data_dir, "arrivals"))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for at least 0.1% of arrivals.

    A route is a combination of origin country, port and destination state. The threshold narrows
    the many routes down to the few that matter for planning.
    """
    return traffic.frequent_routes(read_source(spark, data_dir, "arrivals"))


def airport_arrival_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yearly air arrivals per port, with its airport and the share of onward travellers.

    A high ``onward_share`` indicates a transit hub for visitors bound for another state.
    """
    return traffic.air_traffic(
        *read_sources(spark, data_dir, "arrivals", "airport_codes")
    )


def port_origin_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise similarity of ports by their distribution of origin countries.

    Returns one row per pair of listed ports with an origin in common. Similar ports make fair
    benchmarks for each other and are likely to compete for traffic.
    """
    return traffic.port_similarities(
        *read_sources(spark, data_dir, "arrivals", "port_codes")
    )


def complete_calendar(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a date spine covering all arrival and departure dates, with daily traffic counts.

    The time dimension contains only dates with arrivals, so charts and daily averages built on it
    omit days without any.
    """
    date_spine = periods.build_date_spine(read_source(spark, data_dir, "arrivals"))
    warehouse = Database.in_folder(spark, "warehouse", out_dir)
    return warehouse.replace(
        "d_calendar", date_spine, "Every day with its arrivals and departures"
    )


def arrivals_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up arrivals and exact distinct counts by month, quarter, year and overall.

    Distinct counts are not additive: a traveller who visits in two months counts once for the year.
    They are therefore computed at every level.
    """
    return periods.calendar_rollup(read_source(spark, data_dir, "arrivals"))


def approx_distinct_admissions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write HLL sketches per port and year, and estimate distinct admissions at every level.

    Sketches are mergeable, so distinct travellers for any set of ports and years can later be
    estimated to about 1% without rescanning the arrivals.
    """
    sketches = periods.build_admission_sketches(
        read_source(spark, data_dir, "arrivals")
    )
    warehouse = Database.in_folder(spark, "warehouse", out_dir)
    stored_sketches = warehouse.replace(
        "admission_sketches", sketches, "Admission numbers by port and year"
    )
    return periods.estimate_distinct_admissions(stored_sketches)


def stay_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stay length statistics per origin and visa type, with exact percentiles.

    A few mistyped departure dates can heavily skew the mean, so the median and 90th percentile are
    also reported.
    """
    return stays.stay_statistics(read_source(spark, data_dir, "arrivals"))


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and upper quantiles of stay length per port.

    These distinguish day-trip ports from long-stay ports. Returns one row per port with at least
    one completed stay.
    """
    return stays.stay_quantiles(read_source(spark, data_dir, "arrivals"))


def visitors_present_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visitors present in each state over time.

    Demand for accommodation and services depends on visitors present rather than on arrivals.
    Visitors with no recorded departure remain in the count.
    """
    return stays.visitors_present(read_source(spark, data_dir, "arrivals"))


def visa_overstay_rates(
    spark: SparkSession, data_dir: str, observed_until: date = stays.OBSERVATION_END
) -> DataFrame:
    """Compute the share of visitors who overstayed their visa, per origin and visa class.

    A missing departure may be an overstay or just a missing record, so the report includes both the
    confirmed rate and the maximum possible rate.
    """
    tables = read_sources(spark, data_dir, "arrivals", "visa_classes")
    return stays.overstay_rates(*tables, observed_until)


def departure_survival_curve(
    spark: SparkSession, data_dir: str, observed_until: date = stays.OBSERVATION_END
) -> DataFrame:
    """Estimate the share of visitors still present by days since arrival, per visa type.

    Statistics on completed stays exclude the longest-staying visitors. This report includes them as
    right-censored observations.
    """
    return stays.survival_curves(
        read_source(spark, data_dir, "arrivals"), observed_until
    )


def repeat_visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the visits of each admission number in sequence, with the gaps between them.

    Returns one row per visit for admission numbers with multiple visits. Short gaps and many visits
    in a year indicate commuters; a negative gap indicates a data entry error.
    """
    return stays.repeat_visits(read_source(spark, data_dir, "arrivals"))


def return_visit_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's first-time visitors who returned within 90, 180 and 365 days.

    This separates growth from new visitors and growth from repeat visitors.
    """
    return stays.return_rates(read_source(spark, data_dir, "arrivals"))


def state_arrivals_per_resident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's arrivals per 1,000 residents of its cities.

    Normalizing by population makes large and small states comparable. Returns one row per listed
    state, counting each city once.
    """
    tables = read_sources(
        spark, data_dir, "arrivals", "state_codes", "city_demographics"
    )
    return population.arrivals_per_resident(*tables)


def city_group_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each demographic group's share of a city with its share across the state.

    Returns one row per city and race, with the city's rank in its state, to show where a group is
    concentrated.
    """
    return population.race_population_shares(
        read_source(spark, data_dir, "city_demographics")
    )
