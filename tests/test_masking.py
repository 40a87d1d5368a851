"""Tests for the masking levels of released arrivals and the cost of computing them."""

from landfall.quality import masking
from landfall.quality.jobs import release_masked_arrivals
from landfall.sources.parquet import read_table
from landfall.workspace import materialize
from tests.support import assert_rows_equal


def test_released_records_are_excluded_from_later_mask_levels(
    spark, table, tmp_path, monkeypatch
):
    common_port_rows = [{"i94port": f"P{n % 20}", "admnum": n} for n in range(1, 201)]
    unique_port_rows = [{"i94port": f"Q{n}", "admnum": n} for n in range(6)]
    single_person_rows = [{"i94res": 7, "admnum": 1}] * 9
    table(
        "arrivals", common_port_rows + unique_port_rows + single_person_rows
    ).write.parquet(f"{tmp_path}/arrivals.parquet")
    materialized_results = []

    def materialize_spy(df):
        materialized_results.append(materialize(df))
        return materialized_results[-1]

    monkeypatch.setattr(masking, "materialize", materialize_spy)
    released_df = release_masked_arrivals(spark, str(tmp_path), str(tmp_path))
    expected = [(row["i94port"], 0) for row in common_port_rows] + [(None, 1)] * 6
    assert_rows_equal(released_df.select("port_id", "mask_level"), expected)
    assert_rows_equal(
        read_table(spark, str(tmp_path), "release_report"),
        [(0, 200), (1, 6), (None, 9)],
    )
    assert [count for _, count in materialized_results] == [27, 2, 1, 1, 1, 1]


def test_report_omits_null_level_when_no_rows_are_suppressed(spark):
    released_df = spark.range(5).selectExpr("0 AS mask_level")
    assert_rows_equal(masking.release_report(spark.range(5), released_df), [(0, 5)])
    assert_rows_equal(masking.release_report(spark.range(0), released_df.limit(0)), [])
