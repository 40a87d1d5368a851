"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re
from types import SimpleNamespace

import pytest

from landfall.climate.series import yearly_anomalies
from landfall.linking import tables
from landfall.models.jobs import score_suspect_records
from landfall.plans import jobs, star_schema
from landfall.plans.extracts import staged_demographics
from landfall.plans.staging import yearly_temperatures
from landfall.quality.records import validate_records, deduplicate_filings
from landfall.reports import periods, stays, traffic
from landfall.session import ROWS_PER_TASK_SETTING, session_settings
from landfall.sources.parquet import read_table
from landfall.workspace import checkpoint, materialize, get_checkpoint_dir
from tests.support import get_physical_plan


def count_shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(df), re.MULTILINE))


def test_fact_table_and_star_join_do_not_shuffle_arrivals(spark, sample_dir):
    assert (
        count_shuffles(
            star_schema.arrivals_fact(read_table(spark, sample_dir, "arrivals"))
        )
        == 0
    )
    plan = get_physical_plan(jobs.star_join(spark, sample_dir))
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", plan, re.MULTILINE)) == 3
    assert not re.search(r"Exchange\nInput \[\d+\]: \[cicid", plan)


def test_country_filter_is_pushed_down_through_both_aggregations(spark, sample_dir):
    readings_df = read_table(spark, sample_dir, "city_temperatures")
    weather_df = star_schema.weather_dimension(yearly_temperatures(readings_df))
    assert "EqualTo(country,United States)" in get_physical_plan(weather_df)
    assert "uncertainty" not in get_physical_plan(weather_df)


def test_pivot_uses_one_shuffle(spark, sample_dir):
    staged_df = staged_demographics(read_table(spark, sample_dir, "city_demographics"))
    assert count_shuffles(star_schema.city_dimension(staged_df)) == 1


def test_rollup_validation_and_anomaly_scoring_avoid_redundant_scans(spark, sample_dir):
    def count_scans(df) -> int:
        return len(
            re.findall(r"^\(\d+\) Scan parquet", get_physical_plan(df), re.MULTILINE)
        )

    arrivals_df = read_table(spark, sample_dir, "arrivals")
    assert (
        count_scans(rollup_df := periods.calendar_rollup(arrivals_df)),
        count_shuffles(rollup_df),
    ) == (2, 5)
    assert (
        count_scans(validated_df := validate_records(arrivals_df)),
        count_shuffles(validated_df),
    ) == (1, 0)
    scored_df = score_suspect_records(spark, sample_dir)
    assert count_scans(scored_df) == 1 and "Join" not in get_physical_plan(scored_df)


def test_deduplicate_filings_uses_partial_aggregation_without_window(spark, sample_dir):
    latest_df, _ = deduplicate_filings(read_table(spark, sample_dir, "arrivals"))
    assert "partial_max" in get_physical_plan(
        latest_df
    ) and "Window" not in get_physical_plan(latest_df)


@pytest.mark.parametrize(
    ("report", "source"),
    [
        (traffic.daily_surges, "arrivals"),
        (traffic.age_pyramids, "arrivals"),
        (stays.stay_statistics, "arrivals"),
        (stays.visitors_present, "arrivals"),
        (stays.survival_curves, "arrivals"),
        (stays.repeat_visits, "arrivals"),
        (yearly_anomalies, "city_temperatures"),
    ],
)
def test_windows_run_after_column_pruning_and_aggregation(
    spark, sample_dir, report, source
):
    plan = get_physical_plan(report(read_table(spark, sample_dir, source)))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("Window")
    )
    assert not re.search("SinglePartition|Python|occup|uncertainty", plan)


def test_foreign_key_inference_sorts_once_and_scales_partitions_with_row_count(
    spark, monkeypatch
):
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(tables, "materialize", materialize_spy)
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "100"}):
        foreign_keys_df = tables.infer_foreign_keys(
            {"fact": spark.range(3000), "codes": spark.range(1000)}
        )
    # Only column pairs are materialized and joined, not their values.
    assert spark.read.parquet(*foreign_keys_df.inputFiles()).count() == 4
    (plan,) = plans
    assert (
        len(re.findall(r"^\(\d+\) Sort", plan, re.MULTILINE)) == 1
        and "Join" not in plan
    )
    assert set(re.findall(r"hashpartitioning\(.*, (\d+)\)", plan)) == {"40"}


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    df, count = materialize(spark.range(5))
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert count == 5 and all(checkpoint_dir in path for path in df.inputFiles())
    assert b"ReliableCheckpointRDD" in checkpoint(spark.range(5)).rdd.toDebugString()


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
