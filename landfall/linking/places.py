"""Link ports, cities and airports to each other and to weather data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, rint, struct, when

from landfall.domain.arrivals import dated_arrivals
from landfall.domain.cities import CITY_KEY, city_populations, filter_valid_city_keys
from landfall.domain.lookups import port_places
from landfall.domain.temperatures import (
    HOME_COUNTRY,
    SITE_KEY,
    aggregate_site_years,
    valid_readings,
)
from landfall.functions.dates import month_start
from landfall.functions.geo import is_on_earth, parse_latitude, parse_longitude
from landfall.functions.text import match_form
from landfall.operators.joins import join_lookup
from landfall.operators.nearest import asof_join, edit_distance_join, geo_distance_join
from landfall.workspace import checkpoint


def _filter_home_country(temperatures: DataFrame) -> DataFrame:
    return temperatures.where(col("country") == HOME_COUNTRY)


def city_climates(demographics: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Match cities to weather sites by name, adding the long-term mean temperature if unambiguous.

    Sites have no state, so a name is ambiguous if multiple sites or multiple cities share it.
    """
    cities = city_populations(demographics)
    city_name_counts = cities.groupBy("city").agg(count("*").alias("namesakes"))
    site_stats = (
        aggregate_site_years(_filter_home_country(temperatures))
        .groupBy(*SITE_KEY)
        .agg(avg("mean").alias("mean"))
        .groupBy("city")
        .agg(count("*").alias("sites"), F.max("mean").alias("mean"))
    )
    is_unique = (col("sites") == 1) & (col("namesakes") == 1)
    status = (
        when(col("sites") == 0, "none").when(is_unique, "unique").otherwise("ambiguous")
    )
    name_stats = city_name_counts.join(site_stats, "city", "left").fillna({"sites": 0})
    return cities.join(name_stats, "city").select(
        *CITY_KEY,
        "residents",
        "sites",
        "namesakes",
        status.alias("status"),
        when(is_unique, col("mean")).alias("avg_temperature"),
    )


def match_ports_to_cities(
    port_codes: DataFrame, demographics: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Match each port to the closest city name in its state, if within ``max_edits`` edits."""
    ports = port_places(port_codes)
    cities = (
        filter_valid_city_keys(demographics)
        .select(match_form(col("state_code")).alias("port_state"), "city")
        .distinct()
        .withColumn("city_form", match_form(col("city")))
    )
    best_matches = (
        edit_distance_join(
            ports, cities, ["port_state"], "port_city", "city_form", max_edits
        )
        .groupBy("port_id")
        .agg(F.min(struct("distance", "city")).alias("match"))
        .select("port_id", col("match.city").alias("matched_city"), "match.distance")
    )
    return ports.join(best_matches, "port_id", "left")


def port_weather(
    arrivals: DataFrame, port_codes: DataFrame, temperatures: DataFrame
) -> DataFrame:
    """Join each port's monthly arrivals to its city's latest monthly temperature as of that month."""
    monthly_arrivals = (
        dated_arrivals(arrivals)
        .where(col("i94port").isNotNull())
        .groupBy(
            col("i94port").alias("port_id"),
            month_start(col("arrival_date")).alias("arrival_month"),
        )
        .agg(count("*").alias("arrivals"))
    )
    ports = port_places(port_codes).drop("port_state")
    weather = (
        valid_readings(_filter_home_country(temperatures))
        .withColumn("port_city", match_form(col("city")))
        .transform(join_lookup, ports.select("port_city"), ["port_city"], "semi")
        .groupBy("port_city", month_start(col("day")).alias("weather_month"))
        .agg(avg("temperature").alias("temperature"))
    )
    with_city = monthly_arrivals.join(ports, "port_id", "left")
    matched = asof_join(
        with_city, weather, by="port_city", at="arrival_month", since="weather_month"
    )
    return matched.select(
        "port_id", "arrival_month", "arrivals", "weather_month", "temperature"
    )


def nearest_grid_points(
    airports: DataFrame, temperatures: DataFrame, radius_km: float = 200.0
) -> DataFrame:
    """Match each airport to the nearest weather grid point, if one is within ``radius_km``."""
    coord_cols = ["latitude_deg", "longitude_deg"]
    key_cols = ["ident", *coord_cols]
    valid_airports = (
        airports.where(col("ident").isNotNull() & is_on_earth(*map(col, coord_cols)))
        .select(*key_cols)
        .distinct()
    )
    points = (
        temperatures.select("latitude", "longitude")
        .distinct()
        .withColumn("north", parse_latitude(col("latitude")))
        .withColumn("east", parse_longitude(col("longitude")))
    )
    # Checkpoint to block predicate pushdown, which would parse the coordinates of every reading.
    points = checkpoint(points).where(is_on_earth(col("north"), col("east")))
    # Round distances to a micrometre so that floating-point error doesn't act as the tie-breaker.
    sort_key = struct(
        rint(col("distance_km") * 1e9), "latitude", "longitude", "distance_km"
    )
    nearest = (
        geo_distance_join(
            valid_airports, points, coord_cols, ["north", "east"], radius_km
        )
        .groupBy(*key_cols)
        .agg(F.min(sort_key).alias("point"))
        .select(*key_cols, "point.latitude", "point.longitude", "point.distance_km")
    )
    return valid_airports.join(nearest, key_cols, "left")
