"""Independent DuckDB reference queries used to verify job results in tests.

A job's query is in ``<function name>.sql`` next to its module and reads the source tables by name.
``$name`` expands to one of the subqueries below, falling back to the SQL file with that name.
"""

import inspect
from collections.abc import Callable
from pathlib import Path
from string import Template

from landfall.domain.cities import RACE_COLUMNS


def _date_sql(days: str) -> str:
    return (
        f"CASE WHEN round({days}) BETWEEN -715509 AND 2936549 "
        f"THEN DATE '1960-01-01' + round({days})::INT END"
    )


def _code_sql(number: str) -> str:
    return (
        f"CASE WHEN isnan({number}) THEN 'NaN' "
        f"WHEN isinf({number}) THEN replace({number}::VARCHAR, 'inf', 'Infinity') "
        f"WHEN {number} = floor({number}) THEN {number}::HUGEINT::VARCHAR "
        f"ELSE {number}::VARCHAR END"
    )


FACT_COLUMNS = f"""
    cicid, i94res AS country_of_origin, i94port AS port_name,
    {_date_sql("arrdate")} AS arrival_date, {_code_sql("i94mode")} AS arrival_mode,
    i94addr AS destination_state, {_date_sql("depdate")} AS departure_date,
    TRY_CAST(i94bir::VARCHAR AS DECIMAL(38, 9)) AS age, {_code_sql("i94visa")} AS visa_category,
    gender, TRY_CAST(biryear::VARCHAR AS DECIMAL(38, 9)) AS birth_year, visatype AS visa_type"""

FACT = f"(SELECT {FACT_COLUMNS} FROM arrivals)"

TRIPS = f"""(
    SELECT *, {_date_sql("arrdate")} AS arrival_date, {_date_sql("depdate")} AS departure_date,
        CASE WHEN departure_date >= arrival_date
            THEN (departure_date - arrival_date)::INT END AS stay_days,
        {_code_sql("i94mode")} AS arrival_mode, {_code_sql("i94visa")} AS visa_category
    FROM arrivals)"""

CALENDAR_COLUMNS = """
    day(date) AS day, month(date) AS month, year(date) AS year, quarter(date) AS quarter,
    dayofweek(date) + 1 AS dayofweek, strftime(date, '%U')::BIGINT AS weekofyear"""

LATEST_UPDATES = """(
    SELECT * FROM arrival_updates
    QUALIFY row_number() OVER (PARTITION BY cicid ORDER BY reported_at DESC, update_id DESC) = 1)"""

UPDATED_FACT = f"""(
    SELECT * FROM {FACT} f WHERE NOT EXISTS (FROM arrival_updates u WHERE u.cicid = f.cicid)
    UNION ALL
    SELECT {FACT_COLUMNS} FROM {LATEST_UPDATES} WHERE NOT withdrawn)"""

DATED_TEMPERATURES = r"""(
    SELECT *,
        CASE WHEN regexp_full_match(dt, '\d{4}-\d\d-\d\d') AND dt >= '0001'
            THEN TRY_CAST(dt AS DATE) END AS reading_date,
        year(reading_date) AS year
    FROM city_temperatures)"""

READINGS = f"""(
    SELECT * FROM {DATED_TEMPERATURES}
    WHERE reading_date IS NOT NULL AND isfinite(averagetemperature))"""

YEARLY_MEANS = f"""(
    SELECT year, city, country, latitude, longitude, avg(averagetemperature) AS avg_temperature
    FROM {DATED_TEMPERATURES} GROUP BY ALL)"""

COMPLETE_YEARS = f"""(
    SELECT city, country, latitude, longitude, year, avg(averagetemperature) AS mean
    FROM {READINGS} GROUP BY ALL HAVING count(DISTINCT month(reading_date)) = 12)"""

CITIES = """(
    SELECT city, state_code,
        max(total_population)::BIGINT AS residents, max(foreign_born)::BIGINT AS foreign_born
    FROM city_demographics WHERE city IS NOT NULL AND state_code IS NOT NULL GROUP BY ALL)"""

RACES = """(
    FROM (VALUES {}) listed (race, population_group))""".format(
    ", ".join(f"('{race}', '{name}')" for race, name in RACE_COLUMNS.items())
)

PORT_LOCATIONS = """(
    SELECT id AS port_id,
        CASE WHEN len(parts) > 1 THEN upper(trim(parts[1], ' ')) END AS port_city,
        CASE WHEN len(parts) > 1 THEN upper(trim(parts[-1], ' ')) END AS port_state
    FROM (SELECT id, string_split(min(port), ',') AS parts FROM port_codes GROUP BY id)
    WHERE id IS NOT NULL)"""

DIMENSION_CODES = """(
    SELECT 'd_country' AS dimension, code::VARCHAR AS code, i94ctry AS name FROM country_codes
    UNION ALL SELECT 'd_port', id, port FROM port_codes
    UNION ALL SELECT 'd_state', code, state FROM state_codes)"""

USED_CODES = """(
    SELECT dimension, code, count(*) AS fact_rows
    FROM (
        SELECT 'd_country' AS dimension, i94res::VARCHAR AS code FROM arrivals
        UNION ALL SELECT 'd_port', i94port FROM arrivals
        UNION ALL SELECT 'd_state', i94addr FROM arrivals)
    GROUP BY ALL)"""

SPLIT_LINES = """(
    SELECT file_id, object_name, line_no, line_text,
        regexp_full_match(line_text || sep, '(' || field || ')+') AS well_quoted,
        list_transform(
            regexp_extract_all(line_text || sep, field, 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM (
        SELECT *, CASE WHEN contains(object_name, 'demographics') AND $mixed THEN ';' ELSE ',' END
                AS sep,
            '("(?:[^"]|"")*"|[^"' || sep || ']*)' || sep AS field
        FROM input_lines JOIN input_files USING (file_id) WHERE object_name LIKE '$names'))"""

SUBQUERIES = {
    "fact": FACT,
    "trips": TRIPS,
    "calendar_columns": CALENDAR_COLUMNS,
    "winning_updates": LATEST_UPDATES,
    "updated_fact": UPDATED_FACT,
    "dated_temperatures": DATED_TEMPERATURES,
    "readings": READINGS,
    "yearly_means": YEARLY_MEANS,
    "complete_years": COMPLETE_YEARS,
    "cities": CITIES,
    "countries": "(SELECT code, min(i94ctry) AS name FROM country_codes GROUP BY code)",
    "ports": "(SELECT id AS code, min(port) AS name FROM port_codes GROUP BY id)",
    "states": "(SELECT code, min(state) AS name FROM state_codes GROUP BY code)",
    "races": RACES,
    "port_places": PORT_LOCATIONS,
    "listed_codes": DIMENSION_CODES,
    "used_codes": USED_CODES,
    "csv_lines": Template(SPLIT_LINES).substitute(names="input/%.csv", mixed="true"),
    "arrival_lines": Template(SPLIT_LINES).substitute(
        names="input/arrivals-%.csv", mixed="false"
    ),
    "number_pattern": r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'",
}


def sql_path(job: Callable) -> Path:
    """Return the path of a job's reference SQL file, which may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def duckdb_sql(job: Callable) -> str:
    """Return a job's reference SQL with all placeholders expanded."""
    return _expand_sql_template(sql_path(job))


def _expand_sql_template(path: Path) -> str:
    template = Template(path.read_text(encoding="utf-8"))
    return template.substitute(
        {
            name: SUBQUERIES.get(name)
            or f"({_expand_sql_template(path.with_stem(name))})"
            for name in template.get_identifiers()
        }
    )
