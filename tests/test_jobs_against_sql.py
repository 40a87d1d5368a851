"""Tests that jobs with a SQL equivalent match DuckDB on typical, edge-case and empty tables."""

import pytest

from landfall.crosscheck import duckdb_sql
from landfall.registry import available_jobs
from landfall.session import session_settings
from tests.support import assert_matches_sql

JOBS = available_jobs()

# Jobs that choose their execution plan based on input size.
SIZE_DEPENDENT_JOBS = [
    "star_join",
    "infer_file_schemas",
    "read_arrival_files",
    "quarantine_arrival_lines",
    "find_resent_records",
    "repair_arrival_codes",
    "release_masked_arrivals",
    "visa_overstay_rates",
    "upsert_fact_updates",
    "fact_refresh_diff",
    "monthly_restatements",
    "arrival_version_history",
    "city_group_shares",
    "port_origin_similarity",
    "sorted_temperature_export",
    "country_temperature_index",
    "port_city_match",
    "arrival_weather_asof",
    "airport_nearest_weather",
    "link_admission_numbers",
]


def assert_job_matches_sql(spark, job_name: str, data_dir: str) -> None:
    assert_matches_sql(
        JOBS[job_name](spark, data_dir), duckdb_sql(JOBS[job_name]), data_dir
    )


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_large_input_plans_match_sql(spark, name, awkward_dir, as_if_huge):
    assert_job_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "star_join",
        "infer_file_schemas",
        "fill_temperature_gaps",
        "arrival_version_history",
    ],
)
def test_results_are_independent_of_session_settings(spark, name, awkward_dir):
    conf_overrides = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.session.timeZone": "Pacific/Apia",
    }
    with session_settings(spark, conf_overrides):
        assert_job_matches_sql(spark, name, awkward_dir)
