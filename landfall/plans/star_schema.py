"""Star schema transforms that derive each warehouse table from a single source table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from landfall.domain.cities import RACE_COLUMNS
from landfall.domain.temperatures import HOME_COUNTRY, SITE_KEY
from landfall.functions.casts import cast_numeric, cast_string
from landfall.functions.dates import calendar_parts, date_from_epoch_days
from landfall.functions.text import case_map
from landfall.operators.joins import Dimension, star_join
from landfall.operators.reshape import pivot_sum, select_with_aliases, regroup_avg


def arrivals_fact(arrivals: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Build the arrivals fact table, with one row per staged row.

    Converts SAS dates to dates, mode and visa codes to strings, and age and birth year to decimals.
    The ``carried`` columns are appended unchanged.
    """
    return select_with_aliases(
        arrivals,
        {
            "cicid": "cicid",
            "country_of_origin": "i94res",
            "port_name": "i94port",
            "arrival_date": date_from_epoch_days(col("arrdate")),
            "arrival_mode": cast_string(col("i94mode")),
            "destination_state": "i94addr",
            "departure_date": date_from_epoch_days(col("depdate")),
            "age": cast_numeric(col("i94bir")),
            "visa_category": cast_string(col("i94visa")),
            "gender": "gender",
            "birth_year": cast_numeric(col("biryear")),
            "visa_type": "visatype",
            **{name: name for name in carried},
        },
    )


def country_dimension(countries: DataFrame) -> DataFrame:
    """Build the country dimension from all lookup rows, casting the code to a string."""
    columns = {"country_id": cast_string(col("code")), "country_name": "i94ctry"}
    return select_with_aliases(countries, columns)


def port_dimension(ports: DataFrame) -> DataFrame:
    """Build the port dimension from all lookup rows."""
    return select_with_aliases(ports, {"port_id": "id", "port_name": "port"})


def state_dimension(states: DataFrame) -> DataFrame:
    """Build the state dimension from all lookup rows."""
    return select_with_aliases(states, {"state_id": "code", "state_name": "state"})


def time_dimension(fact: DataFrame, date_column: str = "arrival_date") -> DataFrame:
    """Derive calendar attributes for each distinct date, including null. Gaps are not filled."""
    dates_df = fact.select(col(date_column).alias("date")).distinct()
    return dates_df.withColumns(calendar_parts(col("date")))


def weather_dimension(yearly: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Compute the mean temperature per year and site for rows that match ``country`` exactly."""
    temperatures_df = yearly.where(col("country") == country).select(
        col("year").cast("bigint"), *SITE_KEY, "averagetemperature"
    )
    return regroup_avg(
        temperatures_df, [1, 2, 3, 4, 5], "averagetemperature", "avg_temperature"
    )


def city_dimension(demographics: DataFrame) -> DataFrame:
    """Pivot demographics to one row per city with a population column per race.

    A city with conflicting age, sex or foreign-born metrics gets one row per distinct combination.
    """
    race_counts_df = select_with_aliases(
        demographics,
        {
            "city_name": "City",
            "state_name": "State",
            "state_id": "StateCode",
            "median_age": "MedianAge",
            "male_population": cast_numeric(col("MalePopulation")),
            "female_population": cast_numeric(col("FemalePopulation")),
            "foreign_born": cast_numeric(col("ForeignBorn")),
            "group": case_map(col("Race"), RACE_COLUMNS),
            "people": col("Count").cast("bigint"),
        },
    )
    return pivot_sum(race_counts_df, "group", "people", list(RACE_COLUMNS.values()))


def denormalise_arrivals(
    fact: DataFrame, countries: DataFrame, ports: DataFrame, states: DataFrame
) -> DataFrame:
    """Add dimension names and arrival calendar attributes without dropping or duplicating rows.

    The fact table's ``port_name`` holds a code, so it joins to ``port_id``. Calendar attributes are
    derived from the date, which is cheaper than joining the time dimension.
    """
    country_key = cast_string(col("country_of_origin"))
    enriched_df = star_join(
        fact,
        [
            Dimension(
                countries, "country_id", country_key, {"country_name": "country_name"}
            ),
            Dimension(
                ports, "port_id", col("port_name"), {"port_full_name": "port_name"}
            ),
            Dimension(
                states,
                "state_id",
                col("destination_state"),
                {"state_name": "state_name"},
            ),
        ],
    )
    date_parts = calendar_parts(col("arrival_date"))
    column_order = ("year", "quarter", "month", "day", "dayofweek", "weekofyear")
    return enriched_df.withColumns(
        {f"arrival_{name}": date_parts[name] for name in column_order}
    )
