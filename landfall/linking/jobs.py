"""Record linkage jobs that run on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from landfall.linking import origins, places, travellers
from landfall.linking.tables import infer_foreign_keys
from landfall.source_tables import RAW_STEMS, read_source, read_sources


def city_weather_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each city's long-term mean temperature by name, flagging ambiguous names.

    Weather sites have no state, so a plain join could match a different city with the same name.
    The temperature is set only when the name identifies exactly one site and one city.
    """
    tables = read_sources(spark, data_dir, "city_demographics", "city_temperatures")
    return places.city_climates(*tables)


def port_city_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each port's free-text name to a city.

    Ports and demographics share no join key, so this builds a mapping: one row per port, with the
    best-matching city in its state if the edit distance is at most two.
    """
    return places.match_ports_to_cities(
        *read_sources(spark, data_dir, "port_codes", "city_demographics")
    )


def arrival_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each port's monthly arrivals to its city's latest known temperature.

    Readings have gaps, so a month without any uses the most recent earlier month.
    ``weather_month`` shows which month was used.
    """
    tables = read_sources(
        spark, data_dir, "arrivals", "port_codes", "city_temperatures"
    )
    return places.port_weather(*tables)


def airport_nearest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest weather grid point within 200 km of each airport.

    Matching on coordinates avoids ambiguous city names. Airports with no grid point in range are
    kept, with nulls.
    """
    tables = read_sources(spark, data_dir, "airport_codes", "city_temperatures")
    return places.nearest_grid_points(*tables)


def link_admission_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group admission numbers by traveller, using records filed under multiple numbers.

    This avoids double-counting travellers who were issued a new number. Returns one row per
    admission number, with a ``traveller_id`` shared by all of that traveller's numbers.
    """
    return travellers.traveller_groups(read_source(spark, data_dir, "arrivals"))


def discover_table_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer foreign keys between the eight source tables from their values alone.

    The source files declare no keys. Each candidate includes the fraction of rows that match and
    the row count of the resulting join, which reveals join fan-out.
    """
    return infer_foreign_keys(
        dict(zip(RAW_STEMS, read_sources(spark, data_dir, *RAW_STEMS)))
    )


def origin_climate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate monthly arrivals from each origin country with that country's temperature.

    This distinguishes markets that peak in their own summer from those that peak in their winter.
    Countries with fewer than twelve months of readings are excluded.
    """
    tables = read_sources(
        spark, data_dir, "arrivals", "country_codes", "city_temperatures"
    )
    return origins.correlate_origin_climate(*tables)
