"""Tests for estimates and fitted models: holdout error and behaviour on edge-case rows."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from landfall.crosscheck import TRIPS
from landfall.domain.arrivals import with_travel_dates
from landfall.models import jobs
from landfall.models.forecast import port_forecasts
from landfall.models.late_filings import estimate_final_counts
from landfall.models.segments import FEATURES, segment_cities
from landfall.models.stay_length import fit_stay_model, predict_stays
from landfall.models.suspects import rank_anomalies
from landfall.reports.jobs import approx_distinct_admissions, approx_stay_quantiles
from landfall.session import session_settings
from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.conftest import LARGE_SCALE_SETTINGS
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    get_test_data_dir,
    create_database,
    collect_rows,
)


@pytest.fixture(scope="module")
def larger_dir() -> str:
    return get_test_data_dir("sf0.01")


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.mark.parametrize(
    "job",
    [
        approx_distinct_admissions,
        approx_stay_quantiles,
        jobs.balance_port_state_flows,
        jobs.forecast_port_arrivals,
        jobs.predict_stay_length,
        jobs.impute_destination_state,
        jobs.cluster_cities,
        jobs.score_suspect_records,
    ],
)
def test_empty_input_returns_no_rows(spark, job, empty_dir):
    assert job(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("folder", ["larger_dir", "awkward_dir"])
def test_approx_distinct_admissions_error_is_within_five_percent(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT i94port, year(arrival_date) AS year, count(*), count(DISTINCT admnum) FROM {TRIPS}
        WHERE i94port IS NOT NULL AND arrival_date IS NOT NULL AND admnum <> 0
        GROUP BY CUBE (i94port, year)""")
    exact_counts = {(port, year): counts for port, year, *counts in exact.fetchall()}
    estimates = collect_rows(approx_distinct_admissions(spark, data_dir))
    assert len(estimates) == len(exact_counts)
    for level, port, year, arrivals, admissions in estimates:
        row_count, distinct_count = exact_counts[port, year]
        assert (
            level
            == [["port_year", "port"], ["year", "all"]][port is None][year is None]
        )
        assert arrivals == row_count and abs(admissions - distinct_count) <= max(
            2, 0.05 * distinct_count
        )


@pytest.mark.parametrize("folder", ["larger_dir", "awkward_dir"])
def test_approx_stay_quantiles_rank_error_is_within_one_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    query = f"SELECT i94port, list(stay_days) FROM {TRIPS} WHERE stay_days >= 0 GROUP BY ALL"
    stays_by_port = {
        port: sorted(stays)
        for port, stays in connect_duckdb(data_dir).sql(query).fetchall()
    }
    estimates = collect_rows(approx_stay_quantiles(spark, data_dir))
    assert len(estimates) == len(stays_by_port)
    for port, count, *quantiles in estimates:
        assert count == len(stays_by_port[port]) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.01) * count), 1)
            assert (
                estimate
                in stays_by_port[port][
                    min_rank - 1 : math.ceil((probability + 0.01) * count)
                ]
            )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_balanced_flows_match_ten_proportional_fitting_iterations(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    query = """
        SELECT i94port AS port, i94addr AS state, count(*) AS observed,
            sum(count(*)) OVER (PARTITION BY i94port) AS port_target
        FROM arrivals WHERE i94port IS NOT NULL GROUP BY i94port, i94addr
        QUALIFY i94addr IN (SELECT code FROM state_codes)"""
    cells = connect_duckdb(data_dir).sql(query).df()
    scale_factor = cells.groupby("port").port_target.max().sum() / cells.observed.sum()
    cells["state_target"] = (
        cells.groupby("state")["observed"].transform("sum") * scale_factor
    )
    cells["estimate"] = cells.observed.astype(float)
    for margin in ["state", "port"] * 10:
        cells["estimate"] *= cells[f"{margin}_target"] / cells.groupby(
            margin
        ).estimate.transform("sum")
    expected = cells[["port", "state", "observed", "estimate"]].itertuples(index=False)
    assert_rows_equal(jobs.balance_port_state_flows(spark, data_dir), list(expected))


def test_forecasts_outperform_monthly_mean_baseline(spark, larger_dir):
    result = to_pandas(jobs.forecast_port_arrivals(spark, larger_dir))
    assert set(result.groupby("port_id").size()) == {6}
    assert set(result.month_start) == {date(2017, month, 1) for month in range(7, 13)}
    errors = {
        name: np.linalg.norm(result[name] - result.actual)
        for name in ("forecast", "baseline")
    }
    assert errors["forecast"] <= 0.7 * errors["baseline"]


def test_forecasts_capture_seasonality_without_data_leakage(table):
    def make_arrivals(year, month, count, port="AAA"):
        sas_date = float((date(year, month, 15) - date(1960, 1, 1)).days)
        return [{"i94port": port, "arrdate": sas_date}] * count

    seasonal_counts = {
        m: int(300 + 200 * math.cos((m - 8) * math.pi / 6)) for m in range(1, 13)
    }
    history = [
        r
        for n in range(30)
        for r in make_arrivals(2015 + n // 12, n % 12 + 1, seasonal_counts[n % 12 + 1])
    ]
    history += (
        make_arrivals(2014, 12, 50)
        + make_arrivals(2016, 1, 1, "BBB")
        + make_arrivals(2016, 1, 9, "unlisted")
    )
    ports_df = table(
        "port_codes", [("AAA", "x"), ("AAA", "y"), ("BBB", None), ("NEW", None)]
    )
    history_only_df = port_forecasts(table("arrivals", history), ports_df)
    holdout = make_arrivals(2017, 8, 900) + make_arrivals(2017, 8, 5, "NEW")
    with_holdout_df = port_forecasts(table("arrivals", history + holdout), ports_df)
    assert_rows_equal(
        with_holdout_df.drop("actual"), collect_rows(history_only_df.drop("actual"))
    )
    for port, month_start, actual, baseline, forecast in collect_rows(with_holdout_df):
        assert actual == (900 if (port, month_start.month) == ("AAA", 8) else 0)
        if port == "AAA":
            assert forecast == pytest.approx(
                seasonal_counts[month_start.month], rel=0.02
            )
        else:
            assert baseline == pytest.approx(1 / 30) and 0 <= forecast < 0.1


def test_unfiled_arrival_estimates_at_least_halve_undercount(spark, larger_dir):
    result = to_pandas(jobs.estimate_unfiled_arrivals(spark, larger_dir)).dropna(
        subset="estimate"
    )
    final_count = result.eventual.sum()
    assert abs(result.estimate.sum() - final_count) <= 0.5 * (
        final_count - result.filed.sum()
    )


def test_forecast_growth_is_not_capped(table):
    rows = [
        {
            "i94port": "AAA",
            "arrdate": float((date(2015 + year, month, 15) - date(1960, 1, 1)).days),
        }
        for year in range(2)
        for month in range(1, 13)
        for _ in range(5**year)
    ]
    ports_df = table("port_codes", [("AAA", "x")])
    result_df = port_forecasts(
        table("arrivals", rows), ports_df, history_months=24, horizon_months=13
    )
    first_forecast, *_, next_year_forecast = (
        row.forecast for row in result_df.orderBy("month_start").collect()
    )
    assert next_year_forecast / first_forecast == pytest.approx(5)


def test_final_count_includes_all_rows_regardless_of_filing_lag(table):
    def make_filings(arrival_day: int, *lags: int | None) -> list[dict]:
        filing_dates = [
            lag and date(1960, 1, 1) + timedelta(arrival_day + lag) for lag in lags
        ]
        return [
            {"arrdate": float(arrival_day), "dtadfile": filing_date}
            for filing_date in filing_dates
        ]

    # The as-of date is day 366, so the mature cohort's row with a 400-day lag is not yet filed.
    rows = make_filings(0, -2, 1, 30, 200, None, 400) + make_filings(
        360, -3, 2, 7, 200, None
    )
    result_df = estimate_final_counts(table("arrivals", rows), as_of=date(1961, 1, 1))
    assert_rows_equal(result_df, [(date(1960, 12, 26), 2, 0.4, 5.0, 5)])


@pytest.mark.parametrize("ports", [600, 4200])
def test_rarest_category_affects_prediction(table, tmp_path, ports):
    def make_stay(port: str, days: float) -> dict:
        return {"i94port": port, "arrdate": 0.0, "depdate": days}

    history = [make_stay(f"P{i}", 5.0) for i in range(ports)] * 2 + [
        make_stay("RARE", 300.0)
    ]
    fit_stay_model(
        with_travel_dates(table("arrivals", history)), str(tmp_path / "model")
    )
    scored_df = predict_stays(table("arrivals", history[-2:]), str(tmp_path / "model"))
    predicted_days = [
        row.predicted_days for row in scored_df.orderBy("i94port").collect()
    ]
    assert predicted_days[0] == pytest.approx(5, rel=0.05) and predicted_days[1] > 100


@pytest.mark.parametrize(
    "job",
    [
        jobs.balance_port_state_flows,
        jobs.impute_destination_state,
        jobs.score_suspect_records,
    ],
)
def test_large_scale_settings_produce_same_estimates(spark, awkward_dir, job):
    expected = collect_rows(job(spark, awkward_dir))
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        assert_rows_equal(job(spark, awkward_dir), expected)


def test_stay_predictions_outperform_median_baseline(spark, larger_dir, tmp_path):
    result = to_pandas(jobs.predict_stay_length(spark, larger_dir, str(tmp_path)))
    query = f"""SELECT median(stay_days) FILTER (arrival_date < '2017-01-01'),
        count(*) FILTER (arrival_date >= '2017-01-01') FROM {TRIPS}"""
    [(median, holdout_count)] = connect_duckdb(larger_dir).sql(query).fetchall()
    assert len(result) == holdout_count and list(tmp_path.glob("stay_length*"))
    log_actual = np.log1p(result.actual_days)
    error = (log_actual - np.log1p(result.predicted_days)).abs().mean()
    assert error <= 0.6 * (log_actual - np.log1p(median)).abs().mean()


def test_destination_imputation_outperforms_majority_class_baseline(spark, larger_dir):
    result = to_pandas(jobs.impute_destination_state(spark, larger_dir))
    assert result.predicted_state.notna().all() and result.known_state.isna().any()
    labelled = result.dropna(subset="known_state")
    baseline_accuracy = labelled.known_state.value_counts(normalize=True).max()
    assert (
        labelled.known_state == labelled.predicted_state
    ).mean() >= baseline_accuracy + 0.4


def test_predictions_handle_edge_cases_without_target_leakage(
    spark, awkward_dir, tmp_path
):
    def write_modified_holdout(name: str, column_index: int, value) -> str:
        rows = generate_edge_case_rows()
        rows["arrivals"] = [
            (
                (*row[:column_index], value, *row[column_index + 1 :])
                if (row[3] or 0) >= 20820
                else row
            )
            for row in rows["arrivals"]
        ]
        return write_tables(tmp_path / name, **rows)

    stays = collect_rows(
        jobs.predict_stay_length(spark, awkward_dir).drop("actual_days")
    )
    assert stays and all(0 <= days < math.inf for *_, days in stays)
    modified_df = jobs.predict_stay_length(
        spark, write_modified_holdout("departed", 6, 30000.0)
    )
    assert_rows_equal(modified_df.drop("actual_days"), stays)

    states = collect_rows(
        jobs.impute_destination_state(spark, awkward_dir).drop("known_state")
    )
    assert states and {state for *_, state in states} <= {"OH", "IA", "UT", "07"}
    modified_df = jobs.impute_destination_state(
        spark, write_modified_holdout("moved", 5, "NV")
    )
    assert_rows_equal(modified_df.drop("known_state"), states)


@pytest.mark.parametrize("folder", ["larger_dir", "awkward_dir"])
def test_segments_explain_at_least_half_of_variance(spark, request, folder, tmp_path):
    result = to_pandas(
        jobs.cluster_cities(spark, request.getfixturevalue(folder), str(tmp_path))
    )
    features = result[list(FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(result.segment).transform("mean")
    assert set(result.segment) == set(range(5))
    assert (
        np.square(residuals.to_numpy()).sum()
        <= 0.5 * np.square(scaled.to_numpy()).sum()
    )

    output_db = create_database(spark, str(tmp_path))
    centroids = (
        to_pandas(output_db.table(*output_db.attach_all()))
        .set_index("segment")
        .sort_index()
    )
    assert list(centroids.cities) == list(result.groupby("segment").size())
    assert np.allclose(
        centroids[list(FEATURES)], features.groupby(result.segment).mean()
    )


def test_cities_with_identical_features_share_a_segment(table):
    demographics = {"median_age": 0.1, "average_household_size": 2.0, "foreign_born": 1}
    rows = [
        {"city": city, "state_code": "OH", "total_population": 3, **demographics}
        for city in "ABC"
    ]
    result_df = segment_cities(
        table("city_demographics", [*rows, rows[0], {"city": "D"}])
    )
    assert_rows_equal(
        result_df.select("city", "segment"), [("A", 0), ("B", 0), ("C", 0)]
    )


def test_anomalous_combinations_of_valid_values_rank_first(table):
    rng = random.Random(6)
    visa_profiles = [("LW", 2.0, (5, 80)), ("BW", 1.0, (30, 59)), ("SA", 3.0, (20, 29))]

    def make_record(cicid, visa_type, purpose, age_range):
        age = float(rng.randint(*age_range))
        values = {
            "cicid": cicid,
            "visatype": visa_type,
            "i94visa": purpose,
            "i94bir": age,
        }
        date_fields = {"arrdate": 20500.0, "depdate": 20505.0, "biryear": 2016 - age}
        return {
            **values,
            **date_fields,
            "i94port": rng.choice("ABC"),
            "i94res": rng.randint(1, 9),
        }

    rows = [make_record(cicid, *rng.choice(visa_profiles)) for cicid in range(3000)]
    # Inject synthetic data-entry errors: the wrong purpose for a visa class, and a student aged 70.
    rows += [make_record(-1, "LW", 1.0, (30, 59)), make_record(-2, "SA", 3.0, (70, 70))]
    top_df = rank_anomalies(table("arrivals", rows)).where(col("suspect_rank") <= 2)
    anomalies = {
        row[0]: row[1:]
        for row in collect_rows(top_df.select("cicid", "oddest", "breaks_rule"))
    }
    assert anomalies.keys() == {-1, -2} and anomalies[-1] == (
        "i94visa with visatype",
        False,
    )


def test_all_edge_case_rows_are_scored_and_ranked_by_score(spark, awkward_dir):
    result = to_pandas(jobs.score_suspect_records(spark, awkward_dir))
    assert (
        len(result) == len(generate_edge_case_rows()["arrivals"])
        and np.isfinite(result.score).all()
    )
    assert list(result.suspect_rank) == list(
        result.score.rank(method="min", ascending=False)
    )
