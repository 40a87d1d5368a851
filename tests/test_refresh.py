"""Tests for staging and the full refresh, from raw files to the persisted star schema."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from landfall.plans import staging, warehouse
from landfall.plans.jobs import dim_state
from landfall.plans.refresh import STAGED_MARKER, refresh_warehouse
from landfall.plans.star_schema import denormalise_arrivals
from landfall.plans.warehouse import FACT, TIME, WAREHOUSE_TABLES
from landfall.reports.jobs import state_arrivals_per_resident
from landfall.session import session_settings
from landfall.settings import Settings
from landfall.source_tables import read_source
from landfall.sources import catalog
from landfall.sources.catalog import Database, scan_table
from landfall.sources.parquet import read_table
from landfall.workspace import generate_unique_name
from tests.raw_files import ARRIVALS_HEADER, write_raw_files
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    assert_rows_equal,
    get_data_file_mtimes,
    inject_failure,
    collect_rows,
)

NEW_ARRIVALS = ARRIVALS_HEADER + "9,101,AAA,21184,1,OH,,30,2,F,1987,LA\n"


@pytest.fixture
def env(tmp_path) -> Settings:
    raw_dir = write_raw_files(tmp_path / "raw")
    db_names = generate_unique_name("staging"), generate_unique_name("warehouse")
    return Settings(*db_names, str(tmp_path / "out"), str(raw_dir))


def refresh(spark, env, **options):
    return refresh_warehouse(
        spark,
        env.raw_dir,
        env.out_dir,
        env.staging_db,
        env.warehouse_db,
        retry_delay=0,
        **options,
    )


def make_flaky_tables(attempts: list, failures: int) -> list:
    """Return the warehouse tables, with the fact table failing its first `failures` builds."""

    def transform(arrivals):
        attempts.append(1)
        fact_df = FACT.transform(arrivals)
        return inject_failure(fact_df) if len(attempts) <= failures else fact_df

    return [replace(FACT, transform=transform), *WAREHOUSE_TABLES[1:]]


def assert_staging_tables_match_datasets(spark, env) -> None:
    for name in staging.STAGING_TABLES:
        expected_df = read_table(spark, env.staging_dir, name)
        assert scan_table(spark, env.staging_db, name).dtypes == expected_df.dtypes
        assert_rows_equal(
            scan_table(spark, env.staging_db, name), collect_rows(expected_df)
        )


def test_refresh_builds_star_schema(spark, env):
    counts = {name: count for _, name, count in collect_rows(refresh(spark, env))}
    assert [counts[name] for name in staging.STAGING_TABLES] == [4, 2, 1, 2, 6, 8, 1, 1]
    assert [counts[table.name] for table in WAREHOUSE_TABLES] == [4, 2, 1, 2, 3, 4, 3]

    warehouse_db = Database(spark, env.warehouse_db)
    assert (
        warehouse_db.describe("d_city_demo").description == "Dimension table CITY_DEMO"
    )
    assert collect_rows(TIME.read(warehouse_db)) == [
        (None,) * 7,
        (date(1959, 12, 31), 31, 12, 1959, 4, 5, 52),
        (date(2016, 4, 3), 3, 4, 2016, 2, 1, 14),
    ]
    assert collect_rows(
        warehouse.WEATHER.read(warehouse_db).select("year", "city", "avg_temperature")
    ) == [
        (None, "Alder", 7.0),
        (1850, "Alder", None),
        (2012, "Acorn", 30.0),
        (2012, "Alder", 13.5),
    ]
    assert [
        row[:2] + row[7:] for row in collect_rows(warehouse.CITY.read(warehouse_db))
    ] == [
        ("Alder", "Iowa", None, None, 8, None, None),
        ("Birch", "Iowa", None, None, None, None, None),
        ("Alder", "Ohio", 120, 40, 15, 30, 5),
    ]

    # The country join key is 101.0 in the fact's source file and 101 in the lookup table.
    denormalised_df = denormalise_arrivals(
        *[table.read(warehouse_db) for table in WAREHOUSE_TABLES[:4]]
    )
    expected = [("Land, North", 'ALDER "OLD", OH', "Ohio"), (None, None, None)] * 2
    assert_rows_equal(
        denormalised_df.select("country_name", "port_full_name", "state_name"), expected
    )


def test_repeated_refresh_leaves_no_stale_data(spark, env):
    first_result = collect_rows(refresh(spark, env))
    assert_rows_equal(refresh(spark, env), first_result)
    Path(env.raw_dir, "immigration_data_sample.csv").write_text(NEW_ARRIVALS)
    refresh(spark, env)
    assert collect_rows(
        scan_table(spark, env.staging_db, staging.ARRIVALS).select("cicid")
    ) == [(9,)]
    assert collect_rows(scan_table(spark, env.warehouse_db, TIME.name)) == [
        (date(2017, 12, 31), 31, 12, 2017, 4, 1, 53)
    ]


def test_refresh_writes_nothing_on_missing_file_or_name_collision(spark, env, tmp_path):
    with pytest.raises(FileNotFoundError, match="visa_codes"):
        refresh(spark, env, required=[*staging.STAGING_TABLES, "visa_codes"])
    Path(env.raw_dir, "USPort.csv").write_text("id\n1\n")
    with pytest.raises(ValueError, match="USPort.csv, usport.csv"):
        refresh(spark, env)
    assert not Path(env.out_dir).exists() and not spark.catalog.databaseExists(
        env.staging_db
    )


def test_refresh_succeeds_when_step_recovers_within_two_retries(spark, env):
    assert refresh(spark, env, tables=make_flaky_tables([], failures=2)).count() == 15


def test_failed_run_resumes_without_restaging(spark, env):
    attempts = []
    tables = make_flaky_tables(attempts, failures=3)
    with pytest.raises(PySparkException, match=INJECTED_FAILURE_MESSAGE):
        refresh(spark, env, tables=tables)
    incomplete_db = Database(spark, env.warehouse_db)
    assert len(attempts) == 3
    assert not incomplete_db.attach(FACT.name) and not incomplete_db.attach(TIME.name)

    # Use new database names to simulate a new application with an empty catalog.
    mtimes_before = get_data_file_mtimes(env.out_dir)
    env = replace(
        env,
        staging_db=generate_unique_name("staging"),
        warehouse_db=generate_unique_name("warehouse"),
    )
    assert refresh(spark, env, tables=tables).count() == 15
    assert mtimes_before.items() <= get_data_file_mtimes(env.out_dir).items()
    added_tables = {
        path.split("/")[1]
        for path in get_data_file_mtimes(env.out_dir).keys() - mtimes_before.keys()
    }
    assert added_tables == {FACT.name, TIME.name}


def test_initial_and_resumed_runs_register_datasets_without_reading_them(
    spark, env, monkeypatch
):
    monkeypatch.setattr(
        catalog, "read_parquet", lambda _, path: pytest.fail(f"opened {path}")
    )
    Path(env.raw_dir, "usport.csv").write_text("id,port\n")
    Path(env.raw_dir, "orders.csv").write_text(
        "id,a.b,\n" + "1,2016-02-29 10:00:00,\n,,\n" * 2
    )
    with pytest.raises(PySparkException, match=INJECTED_FAILURE_MESSAGE):
        refresh(spark, env, tables=make_flaky_tables([], failures=1), retries=0)
    env = replace(
        env,
        staging_db=generate_unique_name("staging"),
        warehouse_db=generate_unique_name("warehouse"),
    )
    refresh(spark, env)
    assert_staging_tables_match_datasets(spark, env)


def test_registration_infers_schema_from_files_when_not_recorded(spark, env):
    rules = staging.build_staging_rules({"uscountry": {"partition_by": ["code"]}})
    with pytest.raises(PySparkException, match=INJECTED_FAILURE_MESSAGE):
        refresh(
            spark, env, rules=rules, tables=make_flaky_tables([], failures=1), retries=0
        )
    marker = Path(env.staging_dir, "usstate.parquet", STAGED_MARKER)
    metadata = json.loads(marker.read_text())
    marker.write_text(json.dumps({"run": metadata["run"], "input": metadata["input"]}))
    marker.with_name(f".{STAGED_MARKER}.crc").unlink()
    mtimes_before = get_data_file_mtimes(env.staging_dir)
    refresh(spark, env, rules=rules)
    assert get_data_file_mtimes(env.staging_dir) == mtimes_before
    assert_staging_tables_match_datasets(spark, env)


@pytest.mark.parametrize("resume", [True, False])
def test_rerun_restages_changed_files_on_resume_and_all_files_otherwise(
    spark, env, resume
):
    with pytest.raises(PySparkException, match=INJECTED_FAILURE_MESSAGE):
        refresh(spark, env, tables=make_flaky_tables([], failures=1), retries=0)
    mtimes_before = get_data_file_mtimes(env.staging_dir)
    Path(env.raw_dir, "usstate.csv").write_text("code,state\nIA,Iowa\n")
    refresh(spark, env, resume=resume)
    restaged = {
        path.split("/")[0]
        for path in get_data_file_mtimes(env.staging_dir).keys() - mtimes_before.keys()
    }
    assert len(restaged) == (1 if resume else 8)
    assert collect_rows(scan_table(spark, env.warehouse_db, "d_state")) == [
        ("IA", "Iowa")
    ]


def test_resumed_run_restages_file_after_rule_is_fixed(spark, env):
    Path(env.raw_dir, "usstate.csv").write_text("code|state\nIA|Iowa\n")
    with pytest.raises(PySparkException, match="UNRESOLVED_COLUMN"):
        refresh(spark, env, retries=0)
    refresh(spark, env, rules=staging.build_staging_rules({"usstate": {"sep": "|"}}))
    assert collect_rows(scan_table(spark, env.warehouse_db, "d_state")) == [
        ("IA", "Iowa")
    ]


def test_keep_unchanged_reuses_datasets_from_completed_run(spark, env):
    refresh(spark, env)
    mtimes_before = get_data_file_mtimes(env.staging_dir)
    Path(env.raw_dir, "immigration_data_sample.csv").write_text(NEW_ARRIVALS)
    refresh(spark, env, keep_unchanged=True)
    restaged = {
        path.split("/")[0]
        for path in get_data_file_mtimes(env.staging_dir).keys() - mtimes_before.keys()
    }
    assert restaged == {"immigration_data_sample.parquet"}
    assert collect_rows(
        scan_table(spark, env.warehouse_db, FACT.name).select("cicid")
    ) == [(9,)]


def test_stages_single_file_and_matches_rules_by_exact_stem(spark, env):
    Path(env.raw_dir, "sub").mkdir()
    Path(env.raw_dir, "sub", "US-cities-demographics.csv").write_text(
        "Median Age,a.b\n1,\n1,\n"
    )
    staged = staging.stage_folder(
        spark, env.raw_dir, env.staging_dir, "sub/US-cities-demographics"
    )
    name = "sub/us_cities_demographics"
    expected = [(name, 1, "Median Age", "int", 2, 0), (name, 2, "a.b", "string", 2, 2)]
    assert_rows_equal(staging.schema_report(staged), expected)
    assert [path.name for path in Path(env.staging_dir).iterdir()] == ["sub"]


def test_lists_large_directory_and_stages_selected_file(spark, tmp_path):
    raw_dir = tmp_path / "many"
    stems = [f"file{i}" for i in range(10_001)]
    raw_dir.mkdir()
    for stem in stems:
        (raw_dir / f"{stem}.csv").write_text(f"name\n{stem}\n")
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        listed_stems = [
            raw_file.stem for raw_file in staging.find_raw_files(spark, str(raw_dir))
        ]
        staged = staging.stage_folder(
            spark, str(raw_dir), str(tmp_path / "staging"), "file7.csv"
        )
    assert sorted(listed_stems) == sorted(stems)
    assert {name: collect_rows(df) for name, df in staged.items()} == {
        "file7": [("file7",)]
    }


def test_partially_written_dataset_is_not_registered(spark, env, database):
    for stem in ("usstate", "usport"):
        staging.stage_folder(spark, env.raw_dir, env.staging_dir, stem)
    Path(env.staging_dir, "usport.parquet", "_temporary").mkdir()
    Path(env.staging_dir, "orders.parquet").mkdir()
    assert staging.register_staged(database, env.staging_dir) == ["usstate"]


def test_jobs_read_same_tables_from_raw_and_staging_dirs(spark, env):
    staging.stage_folder(spark, env.raw_dir, env.staging_dir)
    for name in ("arrivals", "city_demographics", "country_codes"):
        raw_df, staged_df = (
            read_source(spark, data_dir, name)
            for data_dir in (env.raw_dir, env.staging_dir)
        )
        assert raw_df.dtypes == staged_df.dtypes
        assert_rows_equal(raw_df, collect_rows(staged_df))
    expected_row = ("OH", "Ohio", 1, 999, 20, 2, 2000 / 999)
    assert_rows_equal(
        state_arrivals_per_resident(spark, env.staging_dir), [expected_row]
    )
    assert_rows_equal(
        dim_state(spark, env.raw_dir), [("OH", "Ohio"), (None, "Nowhere")]
    )

    readings_df = read_source(spark, env.raw_dir, "city_temperatures").where(
        "dt = '2012-7'"
    )
    assert_rows_equal(readings_df.select("averagetemperature"), [(7.0,)])
    with pytest.raises(FileNotFoundError, match="city_temperatures"):
        read_source(spark, env.staging_dir, "city_temperatures")


def test_partitioned_dataset_is_registered_with_its_partitions(spark, env, database):
    rules = {"usstate": staging.StagingRule(partition_by=["code"])}
    staging.stage_folder(spark, env.raw_dir, env.staging_dir, "usstate.csv", rules)
    assert staging.register_staged(database, env.staging_dir) == ["usstate"]
    assert_rows_equal(database.table("usstate"), [("Ohio", "OH"), ("Nowhere", None)])


def test_month_filter_prunes_other_partitions(table, database, tmp_path):
    sas_dates = (20454.0, 20513.0, None)
    arrivals_df = table(
        "arrivals", [{"arrdate": sas_date, "depdate": 0.0} for sas_date in sas_dates]
    )
    staging.stage_by_month(arrivals_df, database, day_count="depdate")
    partitioned_df = staging.stage_by_month(arrivals_df, database)
    assert_rows_equal(
        partitioned_df.select("year", "month"), [(2016, 1), (2016, 2), (None, None)]
    )
    assert not list(tmp_path.rglob("year=1960"))
    for file in tmp_path.rglob("month=1/part-*"):
        file.write_text(
            "Deliberately corrupted for the test: reading this file would fail."
        )
    assert collect_rows(
        partitioned_df.where("year = 2016 AND month = 2").select("arrdate")
    ) == [(20513.0,)]
