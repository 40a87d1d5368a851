"""Tests for external tables, safe table replacement and SQL parameterized by database name."""

import pytest
from pyspark.errors import PySparkException

from landfall.plans.marts import build_state_mart
from landfall.plans.staging import ARRIVALS
from landfall.settings import Settings
from landfall.sources.catalog import Database, run_templated_sql
from landfall.sources.parquet import write_parquet
from landfall.workspace import generate_unique_name
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    assert_rows_equal,
    get_data_file_mtimes,
    inject_failure,
    create_df,
    create_database,
)


def test_external_table_register_and_drop_leave_files_unchanged(
    spark, database, tmp_path
):
    path = str(tmp_path / "it's [staged]")
    write_parquet(spark.range(9, numPartitions=3).toDF("Odd `name`; --"), path)
    original_mtimes = get_data_file_mtimes(tmp_path)
    for _ in range(2):
        assert database.register("t", path).count() == 9
    assert database.describe("t").tableType == "EXTERNAL"
    assert database.table("t").columns == ["Odd `name`; --"]
    database.drop("t")
    assert not database.has("t") and get_data_file_mtimes(tmp_path) == original_mtimes


def test_reregistering_table_picks_up_new_files(spark, database, tmp_path):
    path = str(tmp_path / "data")
    for count in (3, 5):
        write_parquet(spark.range(count), path)
        assert database.register("t", path).count() == count


def test_replace_rejects_managed_table(spark, database):
    spark.range(3).write.saveAsTable(f"{database.name}.kept")
    with pytest.raises(ValueError, match="not external"):
        database.replace("kept", spark.range(1).toDF("other"))
    assert database.table("kept").count() == 3


def test_replace_updates_rows_schema_and_description(spark, database):
    database.replace("t", spark.range(2), "First")
    database.replace(
        "t", database.table("t").selectExpr("id + 10 AS id"), "It's second"
    )
    assert_rows_equal(database.table("t"), [(10,), (11,)])
    assert database.describe("t").description == "It's second"
    database.replace(
        "t", create_df(spark, [("a", 1)], "Location string, n int"), "Third"
    )
    assert_rows_equal(database.table("t"), [("a", 1)])
    assert database.describe("t").description == "Third"
    assert [path[-2:] for path in database.superseded("t")] == ["01", "02"]


def test_failed_replace_preserves_table_across_sessions(spark, database):
    database.replace("t", spark.range(2), "Sound", notes={"load": 1})
    with pytest.raises(PySparkException, match=INJECTED_FAILURE_MESSAGE):
        database.replace(
            "t", inject_failure(spark.range(5).toDF("n")), "Broken", notes={"load": 2}
        )
    for db in (database, create_database(spark, database.folder)):
        assert db.attach_all() == ["t"] and db.notes("t") == {"load": 1}
        assert_rows_equal(db.table("t"), [(0,), (1,)])
        assert db.describe("t").description == "Sound"
    assert database.replace("t", spark.range(7)).count() == 7


def test_database_without_folder_uses_default_location(spark):
    database = Database(spark, generate_unique_name("plain"))
    database.replace("t", spark.range(2))
    assert f"/{database.name}.db/t/" in database.location("t")


def test_append_rejects_mismatched_columns(spark, database):
    database.replace("t", spark.range(2))
    with pytest.raises(ValueError, match="columns"):
        database.append_once("t", spark.range(2).toDF("other"), "token")


@pytest.mark.parametrize("name", ["a; DROP TABLE b", "a.b", "a`b", "a b", "", "a\n"])
def test_database_name_validation_prevents_sql_injection(spark, name):
    with pytest.raises(ValueError, match="not a name"):
        run_templated_sql(spark, "SELECT * FROM IDENTIFIER(:db || '.t')", db=name)
    with pytest.raises(ValueError, match="not a name"):
        Database(spark, name)


def test_templated_sql_runs_in_separate_environments(spark, table, tmp_path):
    marts = []
    for env_name, states in (("test", ["OH", "OH", None]), ("live", ["IA"])):
        settings = Settings(
            generate_unique_name("staging"),
            generate_unique_name("warehouse"),
            str(tmp_path / env_name),
        )
        arrivals_df = table("arrivals", [{"i94addr": state} for state in states])
        Database(spark, settings.staging_db, settings.staging_dir).replace(
            ARRIVALS, arrivals_df
        )
        marts.append(build_state_mart(spark, settings))
    assert_rows_equal(marts[0], [("OH", 2), (None, 1)])
    assert_rows_equal(marts[1], [("IA", 1)])
