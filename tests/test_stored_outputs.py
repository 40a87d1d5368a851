"""Tests for the files and tables that batch jobs write to disk."""

from contextlib import ExitStack
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from landfall.climate.jobs import sorted_temperature_export
from landfall.deliveries.jobs import quarantine_arrival_lines
from landfall.incremental.corrections import apply_corrections
from landfall.incremental.monthly_fact import load_delivery, compare_monthly_counts
from landfall.incremental.yearly_means import merge_readings
from landfall.plans.warehouse import FACT, TIME, compact_fact
from landfall.quality.jobs import dedupe_arrivals, validate_arrivals
from landfall.quality.records import deduplicate_filings
from landfall.session import ROWS_PER_TASK_SETTING, session_settings
from landfall.sources.parquet import CONCURRENT_WRITERS_CONF, read_parquet, read_table
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    assert_rows_equal,
    get_data_file_mtimes,
    inject_failure,
    create_database,
    collect_rows,
)


def test_clean_and_quarantined_rows_reconcile_with_input(spark, awkward_dir, tmp_path):
    validate_arrivals(spark, awkward_dir, str(tmp_path))
    clean_df, quarantined_df = (
        read_parquet(spark, f"{tmp_path}/checked_arrivals.parquet/outcome={outcome}")
        for outcome in ("clean", "quarantine")
    )
    assert not clean_df.isEmpty() and not quarantined_df.isEmpty()
    combined_df = clean_df.unionByName(quarantined_df).drop("reasons")
    assert_rows_equal(
        combined_df, collect_rows(read_table(spark, awkward_dir, "arrivals"))
    )


def test_validated_rows_are_written_without_a_sort(spark, awkward_dir, tmp_path):
    validate_arrivals(spark, awkward_dir, str(tmp_path))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    write_execution = (
        spark._jsparkSession.sharedState().statusStore().executionsList().last()
    )
    plan = write_execution.physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan


def test_session_settings_persist_until_last_overlapping_context_exits(spark):
    ((key, value),) = CONCURRENT_WRITERS_CONF.items()
    with ExitStack() as first_context:
        first_context.enter_context(session_settings(spark, CONCURRENT_WRITERS_CONF))
        with session_settings(spark, CONCURRENT_WRITERS_CONF):
            first_context.close()
            assert spark.conf.get(key) == value
    assert spark.conf.get(key, None) is None


def test_every_line_is_either_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    statuses = collect_rows(quarantine_arrival_lines(spark, awkward_dir, str(tmp_path)))
    accepted_df, quarantined_df = (
        read_parquet(spark, f"{tmp_path}/arrival_lines.parquet/outcome={outcome}")
        for outcome in ("accepted", "quarantined")
    )
    assert len({row[3] for row in statuses}) == 7
    assert_rows_equal(
        quarantined_df, [row + (None,) * 12 for row in statuses if row[3] != "ok"]
    )
    assert_rows_equal(
        accepted_df.select("file_id", "line_no"),
        [r[:2] for r in statuses if r[3] == "ok"],
    )
    assert dict(accepted_df.dtypes)["arrdate"] == "double"


def test_deduplication_accounts_for_every_row_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    latest_df = dedupe_arrivals(spark, awkward_dir, str(tmp_path))
    filing_count = sum(count for (count,) in collect_rows(latest_df.select("filings")))
    unidentified_count = read_table(spark, str(tmp_path), "unidentified").count()
    assert (
        filing_count + unidentified_count
        == read_table(spark, awkward_dir, "arrivals").count()
    )
    rerun_df, _ = deduplicate_filings(latest_df.drop("filings"))
    assert_rows_equal(rerun_df.drop("filings"), collect_rows(latest_df.drop("filings")))


def test_deduplication_parallelism_scales_with_input_size(
    spark, table, tmp_path, as_if_huge
):
    num_files = 3 * max(spark.sparkContext.defaultParallelism, 8)
    rows = [{"cicid": n} for n in range(50 * num_files)] + [{}] * (50 * num_files)
    table("arrivals", rows).repartition(num_files).write.parquet(
        f"{tmp_path}/arrivals.parquet"
    )
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "100"}):
        latest_df = dedupe_arrivals(spark, str(tmp_path), str(tmp_path))
    assert_rows_equal(
        latest_df.select("cicid", "filings"), [(n, 1) for n in range(50 * num_files)]
    )
    # Scan tasks write the unidentified dataset; post-shuffle tasks write the latest dataset.
    assert len(get_data_file_mtimes(tmp_path / "unidentified.parquet")) >= num_files
    assert len(get_data_file_mtimes(tmp_path / "latest.parquet")) >= num_files


def test_export_is_globally_sorted_in_filename_order(
    spark, sample_dir, tmp_path, as_if_huge
):
    sorted_temperature_export(spark, sample_dir, str(tmp_path), sort_positions=[2, 1])
    files = sorted(tmp_path.rglob("part-*.parquet"))
    rows = [row for file in files for row in collect_rows(pq.read_table(file))]
    assert len(files) > 1 and [row[0] for row in rows] == list(range(1, len(rows) + 1))
    sort_keys = [(city or "", year or 0) for _, year, city, *_ in rows]
    assert sort_keys == sorted(sort_keys)


def test_corrections_are_atomic_and_idempotent_and_refresh_time_dimension(
    table, database
):
    ids = [1, 1, 2, 3, 3, None]
    fact_df = FACT.transform(
        table("arrivals", [{"cicid": n, "arrdate": 0.0} for n in ids])
    )
    database.replace(FACT.name, fact_df)
    database.replace(TIME.name, TIME.transform(fact_df))

    def make_update(update_id, day, cicid, withdrawn=False, **record):
        metadata = {"update_id": update_id, "reported_at": datetime(2016, 1, day)}
        return {**metadata, "cicid": cicid, "withdrawn": withdrawn, **record}

    update_rows = [
        make_update(1, 9, 1, arrdate=1.0),
        make_update(2, 1, 1, True),
        make_update(3, 1, 2, True),
    ]
    updates_df = table(
        "arrival_updates",
        [*update_rows, *update_rows, make_update(4, 1, 8), make_update(5, 1, 9, True)],
    )
    with pytest.raises(PySparkException, match=INJECTED_FAILURE_MESSAGE):
        apply_corrections(database, inject_failure(updates_df))
    assert_rows_equal(database.table(FACT.name), collect_rows(fact_df))

    old_date = date(1960, 1, 1)
    new_date = date(1960, 1, 2)
    for _ in range(2):
        merged_df = apply_corrections(database, updates_df).select(
            "cicid", "arrival_date"
        )
        assert_rows_equal(
            merged_df,
            [(1, new_date), (3, old_date), (3, old_date), (None, old_date), (8, None)],
        )
    assert_rows_equal(
        database.table(TIME.name).select("date"), [(old_date,), (new_date,), (None,)]
    )


def test_load_delivery_is_idempotent_and_append_only(table, tmp_path):
    def make_delivery(*days):
        return table("arrivals", [{"arrdate": day} for day in days])

    before_df = load_delivery(make_delivery(0.0, 31.0, None), str(tmp_path), "first")
    initial_mtimes = get_data_file_mtimes(tmp_path)
    load_delivery(make_delivery(31.0, 31.0, 60.0), str(tmp_path), "late/../batch=1")
    mtimes_before_rerun = get_data_file_mtimes(tmp_path)
    after_df = load_delivery(
        make_delivery(31.0, 31.0, 60.0), str(tmp_path), "late/../batch=1"
    )
    assert (
        initial_mtimes.items() < mtimes_before_rerun.items()
        and get_data_file_mtimes(tmp_path) == mtimes_before_rerun
    )
    months = [date(1960, month, 1) for month in (1, 2, 3)]
    expected = zip(
        [*months, None], [1, 1, 0, 1], [1, 3, 1, 1], [False, True, True, False]
    )
    assert_rows_equal(compare_monthly_counts(before_df, after_df), list(expected))


def test_merge_readings_weights_means_by_count_and_is_idempotent(
    spark, table, database
):
    def make_delivery(*readings):
        rows = [
            {"dt": day, "averagetemperature": temperature}
            for day, temperature in readings
        ]
        return table("city_temperatures", rows)

    merge_readings(
        database, make_delivery(("2012-01-01", 0.0), ("2013-01-01", None)), "a"
    )
    second_delivery_df = make_delivery(
        ("2012-06-01", 3.0), ("2012-07-01", 6.0), ("no date", 1.0)
    )
    for db in (database, database, create_database(spark, database.folder)):
        merged_df = merge_readings(db, second_delivery_df, "b")
        assert_rows_equal(
            merged_df.select("year", "first_readings", "readings", "avg_temperature"),
            [(2012, 1, 3, 3.0), (2013, 0, 0, None), (None, 0, 1, 1.0)],
        )


def test_compaction_preserves_rows_in_fewer_files_sorted_by_date(
    spark, awkward_dir, database
):
    fact_df = FACT.transform(read_table(spark, awkward_dir, "arrivals"))
    uncompacted_files = database.replace(
        FACT.name, fact_df.repartition(12)
    ).inputFiles()
    compacted_df = compact_fact(database)
    assert_rows_equal(compacted_df, collect_rows(fact_df))
    assert len(compacted_df.inputFiles()) == 1 < len(uncompacted_files)
    arrival_dates = [
        day for (day,) in collect_rows(compacted_df.select("arrival_date")) if day
    ]
    assert arrival_dates == sorted(arrival_dates)
