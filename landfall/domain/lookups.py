"""Lookup tables, deduplicated to one row per code to avoid join fan-out.

A duplicated code takes its minimum non-null name. Null codes are dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index, when

from landfall.functions.text import match_form


def _build_name_lookup(codes: DataFrame, code_col: str, name_col: str) -> DataFrame:
    return codes.where(col(code_col).isNotNull()).groupBy(code_col).agg(F.min(name_col))


def country_names(country_codes: DataFrame) -> DataFrame:
    """Build the lookup from ``country_of_origin`` to ``country_name``."""
    return _build_name_lookup(country_codes, "code", "i94ctry").toDF(
        "country_of_origin", "country_name"
    )


def port_names(port_codes: DataFrame) -> DataFrame:
    """Build the lookup from ``port_id`` to ``port_full_name``."""
    return _build_name_lookup(port_codes, "id", "port").toDF(
        "port_id", "port_full_name"
    )


def state_names(state_codes: DataFrame) -> DataFrame:
    """Build the lookup from ``state_id`` to ``state_name``."""
    return _build_name_lookup(state_codes, "code", "state").toDF(
        "state_id", "state_name"
    )


def port_places(port_codes: DataFrame) -> DataFrame:
    """Parse ``port_city`` and ``port_state`` for each ``port_id`` from a name like 'CITY, ST'.

    Both are uppercased and trimmed, and null if the name has no comma.
    """
    name = when(col("port_full_name").contains(","), col("port_full_name"))
    return port_names(port_codes).select(
        "port_id",
        match_form(substring_index(name, ",", 1)).alias("port_city"),
        match_form(substring_index(name, ",", -1)).alias("port_state"),
    )
