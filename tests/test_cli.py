"""Tests for the command-line interface."""

import json

import pyarrow.parquet as pq
import pytest

from landfall.cli import main
from landfall.domain.schemas import SCHEMAS
from landfall.workspace import generate_unique_name
from tests.raw_files import RAW_FILES, write_raw_files
from tests.support import to_arrow


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that uses new database names per call to simulate an empty catalog."""
    dir_settings = {
        "raw_dir": str(write_raw_files(tmp_path / "raw")),
        "out_dir": str(tmp_path / "out"),
    }

    def run_command(*args: str) -> str:
        db_settings = {
            "staging_db": generate_unique_name("staging"),
            "warehouse_db": generate_unique_name("warehouse"),
        }
        (tmp_path / "settings.json").write_text(json.dumps(dir_settings | db_settings))
        main([*args, "--settings", str(tmp_path / "settings.json")])
        return capsys.readouterr().out

    return run_command


def test_append_stream_state_is_queryable(run, tmp_path):
    landing_dir = tmp_path / "landing" / "city_temperatures"
    landing_dir.mkdir(parents=True)
    for value in (1.0, 4.0):
        reading = {"country": "United States", "averagetemperature": value}
        pq.write_table(
            to_arrow([reading], SCHEMAS[landing_dir.name]),
            landing_dir / f"{value}.parquet",
        )
        run("stream", "weather", "--landing", str(landing_dir.parent))
    assert " 2.5|" in run("sql", "SELECT avg_temperature FROM current_weather")


def test_adding_deliveries_is_idempotent(run, tmp_path):
    deliveries = {
        "add-arrivals": ("arrivals", {"arrdate": 0.0}, "1960-01-01|    1|"),
        "add-readings": ("city_temperatures", {"averagetemperature": 2.5}, " 1|  2.5|"),
    }
    for command, (source, row, expected_output) in deliveries.items():
        pq.write_table(to_arrow([row], SCHEMAS[source]), tmp_path / source)
        for _ in range(2):
            assert expected_output in run(
                command, str(tmp_path / source), "--delivery", "first"
            )
    query = "SELECT delivery FROM IDENTIFIER(:warehouse || '.f_immigration_monthly')"
    assert run("sql", query).count("first") == 1


def test_captures_raw_files_for_delivery_jobs(run, tmp_path, capsys):
    data_dir = str(tmp_path / "data")
    (tmp_path / "raw" / "arrivals-1.csv").write_text(
        RAW_FILES["immigration_data_sample.csv"]
    )
    assert "input/usport.csv" in run("capture", "--data", data_dir)
    assert "1959-12-31" in run("load-landed", "--data", data_dir)
    assert "|    1|" in run("compact", "--table", "f_immigration_landed")
    main(["run", "infer_file_schemas", "--data", data_dir])
    assert "Median Age" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["run", "infer_file_schemas", "--data", data_dir, "--out", data_dir])


def test_job_is_listed_and_writes_output(spark, sample_dir, tmp_path, capsys):
    main(["jobs"])
    assert "dim_state" in capsys.readouterr().out
    main(["run", "dim_state", "--data", sample_dir, "--out", str(tmp_path)])
    assert pq.read_table(tmp_path / "dim_state.parquet").column_names == [
        "state_id",
        "state_name",
    ]


def test_job_options_are_listed_applied_and_validated(
    spark, sample_dir, tmp_path, capsys
):
    main(["jobs", "estimate_unfiled_arrivals"])
    assert "Option as_of" in capsys.readouterr().out
    command = [
        "run",
        "estimate_unfiled_arrivals",
        "--data",
        sample_dir,
        "--out",
        str(tmp_path),
    ]
    main([*command, "--set", "as_of=2016-12-31"])
    arrival_dates = pq.read_table(tmp_path / "estimate_unfiled_arrivals.parquet")[
        "arrival_date"
    ]
    assert {day.year for day in arrival_dates.to_pylist()} == {2016}
    for invalid_option in ("as_of=soon", "until=2016-12-31"):
        with pytest.raises(SystemExit):
            main([*command, "--set", invalid_option])


@pytest.mark.parametrize(
    "mistake", [{"raw_folder": "raw"}, {"files": {"orders": {"comma": ";"}}}]
)
def test_unknown_setting_fails_fast(tmp_path, capsys, mistake):
    settings = {
        "staging_db": "staging",
        "warehouse_db": "warehouse",
        "out_dir": str(tmp_path),
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings | mistake))
    with pytest.raises(SystemExit):
        main(["build", "--settings", str(tmp_path / "settings.json")])
    assert "unexpected keyword argument" in capsys.readouterr().err
