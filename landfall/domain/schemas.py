"""Source table schemas. Files enforce no constraints, so any value may be null or duplicated."""

from landfall.domain.arrivals import ARRIVALS_SCHEMA, UPDATES_SCHEMA
from landfall.domain.temperatures import READINGS_SCHEMA

SCHEMAS = {
    "arrivals": ARRIVALS_SCHEMA,
    "arrival_updates": UPDATES_SCHEMA,
    "country_codes": "code bigint, i94ctry string",
    "port_codes": "id string, port string",
    "state_codes": "code string, state string",
    "visa_classes": "visatype string, purpose string, permitted_days int",
    "city_temperatures": READINGS_SCHEMA,
    "city_demographics": (
        "city string, state string, median_age double, male_population int, "
        "female_population int, total_population int, number_of_veterans int, foreign_born int, "
        "average_household_size double, state_code string, race string, race_count int"
    ),
    "airport_codes": (
        "ident string, airport_type string, airport_name string, elevation_ft int, "
        "continent string, country string, state_code string, municipality string, "
        "port_code string, local_code string, latitude_deg double, longitude_deg double"
    ),
    "input_files": (
        "file_id bigint, object_name string, size_bytes bigint, modified_at timestamp_ntz"
    ),
    "input_lines": "file_id bigint, line_no bigint, line_text string",
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
}
