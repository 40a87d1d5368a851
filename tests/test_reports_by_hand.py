"""Boundary-case tests for reports, using small inputs and hand-calculated expected results."""

from datetime import date, datetime, timedelta

from landfall.climate.countries import adjusted_means
from landfall.climate.series import interpolate_missing_months
from landfall.incremental.restatements import restated_months
from landfall.linking.origins import correlate_origin_climate
from landfall.linking.tables import infer_foreign_keys
from landfall.quality.masking import apply_masking, with_mask_levels
from landfall.reports.periods import calendar_rollup
from landfall.reports.stays import overstay_rates, return_rates, survival_curves
from landfall.reports.traffic import daily_surges
from tests.support import assert_rows_equal, create_df

END = date(2017, 12, 31)
START = date(2016, 1, 1)


def to_sas_date(day: date) -> float:
    return float((day - date(1960, 1, 1)).days)


def make_arrival_record(arrival_date: date, stay: int | None = None, **record) -> dict:
    departure_date = None if stay is None else to_sas_date(arrival_date) + stay
    return {"arrdate": to_sas_date(arrival_date), "depdate": departure_date, **record}


def make_temperature_record(
    day: str, temperature: float | None, city: str = "Alder", country: str = "Land"
) -> dict:
    return {
        "dt": day,
        "averagetemperature": temperature,
        "city": city,
        "country": country,
    }


def test_survival_curves_count_censored_stays_at_risk_while_observed(table):
    week_before_end = END - timedelta(7)
    completed = [
        make_arrival_record(START, 0),
        make_arrival_record(START, 7),
        make_arrival_record(week_before_end, 7),
        make_arrival_record(START, 9),
    ]
    censored = [
        make_arrival_record(week_before_end, 8),
        make_arrival_record(week_before_end),
        make_arrival_record(END),
    ]
    excluded = [
        make_arrival_record(START, -1),
        make_arrival_record(END + timedelta(1), 0),
        {},
    ]
    result_df = survival_curves(table("arrivals", completed + censored + excluded))
    assert_rows_equal(
        result_df,
        [(None, 0, 7, 1, 6 / 7), (None, 7, 5, 2, 18 / 35), (None, 9, 1, 1, 0.0)],
    )


def test_daily_surge_requires_ten_arrivals_and_over_three_times_the_mean(table):
    counts_by_day = {0: 103, 6: 9, 7: 12, 28: 14, 29: 10}
    rows = [
        make_arrival_record(START + timedelta(day))
        for day, count in counts_by_day.items()
        for _ in range(count)
    ]
    result_df = daily_surges(
        table("arrivals", rows + [make_arrival_record(START, i94port="B")] * 9 + [{}])
    )
    expected = [
        (None, date(2016, 1, 1), 103, 103, 0, True),
        (None, date(2016, 1, 7), 9, 112, 103, False),
        (None, date(2016, 1, 8), 12, 21, 112, False),
        (None, date(2016, 1, 29), 14, 14, 124, True),
        (None, date(2016, 1, 30), 10, 24, 35, True),
        ("B", date(2016, 1, 1), 9, 9, 0, False),
    ]
    assert_rows_equal(result_df, expected)


def test_calendar_rollup_computes_distinct_counts_per_period(table):
    rows = [
        *[make_arrival_record(date(2016, 3, 31), cicid=1, admnum=1, i94port="A")] * 2,
        make_arrival_record(date(2016, 4, 1), cicid=1, admnum=0, i94port="a"),
        make_arrival_record(date(2016, 6, 30), cicid=2, admnum=1),
        make_arrival_record(date(2017, 1, 1), cicid=1, i94port="A"),
        {"cicid": 9, "admnum": 9, "i94port": "Z"},
    ]
    expected = [
        ("month", 2016, 1, 3, 2, 1, 1, 1),
        ("month", 2016, 2, 4, 1, 1, 0, 1),
        ("month", 2016, 2, 6, 1, 1, 1, 0),
        ("month", 2017, 1, 1, 1, 1, 0, 1),
        ("quarter", 2016, 1, None, 2, 1, 1, 1),
        ("quarter", 2016, 2, None, 2, 2, 1, 1),
        ("quarter", 2017, 1, None, 1, 1, 0, 1),
        ("year", 2016, None, None, 4, 2, 1, 2),
        ("year", 2017, None, None, 1, 1, 0, 1),
        ("all", None, None, None, 5, 2, 1, 2),
    ]
    assert_rows_equal(calendar_rollup(table("arrivals", rows)), expected)


def test_interpolates_by_whole_months_without_extrapolating(table):
    rows = [
        make_temperature_record("2011-11-01", 1.0),
        make_temperature_record("2011-11-30", 3.0),
        make_temperature_record("2012-02-29", 11.0),
    ]
    rows += [
        make_temperature_record("2011-10-01", None),
        make_temperature_record("2012-01-01", float("nan")),
    ]
    rows += [
        make_temperature_record("2012-04-31", 50.0),
        make_temperature_record("2012-01-01", None, "Birch"),
    ]
    result_df = interpolate_missing_months(table("city_temperatures", rows))
    expected = [
        (date(2011, 11, 1), 2.0, False),
        (date(2011, 12, 1), 5.0, True),
        (date(2012, 1, 1), 8.0, True),
        (date(2012, 2, 1), 11.0, False),
    ]
    assert_rows_equal(
        result_df.select("month_start", "temperature", "interpolated"), expected
    )


def test_adjusted_means_correct_for_bias_from_a_new_warm_site(table):
    def make_monthly_readings(
        year: int, temperature: float, city: str, months: int = 12
    ) -> list[dict]:
        return [
            make_temperature_record(f"{year}-{month + 1:02d}-01", temperature, city)
            for month in range(months)
        ]

    rows = (
        make_monthly_readings(2000, 10.0, "Cold")
        + make_monthly_readings(2001, 10.0, "Cold")
        + make_monthly_readings(2001, 30.0, "Warm")
    )
    result_df = adjusted_means(
        table("city_temperatures", rows + make_monthly_readings(2000, 99.0, "Warm", 11))
    )
    # The yearly means start 10 degrees apart. Each of the next nine iterations raises the first by
    # half the gap and lowers the second by a quarter, leaving a quarter of the previous gap.
    gap_reduction = 10 * (1 - 0.25**9)
    mean_2000 = 10 + gap_reduction * 2 / 3
    mean_2001 = 20 - gap_reduction / 3
    assert_rows_equal(
        result_df,
        [("Land", 2000, 1, 10.0, mean_2000), ("Land", 2001, 2, 20.0, mean_2001)],
    )


def test_late_filings_and_corrections_restate_monthly_counts(table):
    filing_dates = {1: date(2016, 2, 7), 2: date(2016, 2, 8), 3: None}
    rows = [
        make_arrival_record(
            date(2016, 1, 31), cicid=cicid, dtadfile=filing_dates[cicid]
        )
        for cicid in (1, 1, 2, 3)
    ]
    metadata = {"reported_at": datetime(2016, 3, 1)}
    date_correction = make_arrival_record(
        date(2016, 2, 1), cicid=1, update_id=1, withdrawn=False, **metadata
    )
    withdrawal = make_arrival_record(
        START, cicid=2, update_id=2, withdrawn=True, **metadata
    )
    updates_df = table(
        "arrival_updates", [date_correction, date_correction, withdrawal]
    )
    result_df = restated_months(table("arrivals", rows), updates_df)
    assert_rows_equal(
        result_df,
        [(date(2016, 1, 1), 2, 2, 3, 0, 1), (date(2016, 2, 1), 0, 0, 0, 1, 1)],
    )


def test_return_rates_include_the_last_day_of_each_horizon(table):
    gaps_by_admnum = {
        1: [0],
        2: [90, 100],
        3: [91],
        4: [180],
        5: [365],
        6: [366],
        0: [1],
        None: [1],
    }
    rows = [
        make_arrival_record(START + timedelta(gap), admnum=n)
        for n, gaps in gaps_by_admnum.items()
        for gap in [0, *gaps]
    ]
    assert_rows_equal(return_rates(table("arrivals", rows)), [(START, 6, 1, 3, 4)])


def test_overstay_rates_only_consider_visitors_whose_allowed_stay_expired(table):
    stays = [(START, 10), (START, 11), (START, None), (END - timedelta(11), 12)]
    stays += [(END - timedelta(10), None), (START, -1), (END + timedelta(1), 0)]
    rows = [make_arrival_record(*stay, visatype="A") for stay in stays] + [
        make_arrival_record(START, 99)
    ]
    visa_classes_df = table(
        "visa_classes", [("A", "b", 3), ("A", "a", 10), (None, "none", 1)]
    )
    expected = [
        (None, "A", "a", 10, 5, 4, 1, 2, 0.25, 0.75),
        (*[None] * 4, 1, 0, 0, 0, None, None),
    ]
    assert_rows_equal(
        overstay_rates(table("arrivals", rows), visa_classes_df), expected
    )


def test_masks_quasi_identifiers_until_five_people_share_them(table):
    def make_arrivals(admission_numbers, port: str, origin: int = 1) -> list[dict]:
        return [
            make_arrival_record(
                START, i94port=port, i94bir=39.9, i94res=origin, admnum=n
            )
            for n in admission_numbers
        ]

    unmasked_rows = make_arrivals([1, 2, 3, 4, 5, None], "A")
    port_masked_rows = make_arrivals([1, 2, 3], "B") + make_arrivals([3, 4, 5], "C")
    suppressed_rows = make_arrivals([6, 7, 8, 9, 9, 9, 0, None], "D", origin=2)
    mask_levels_df = with_mask_levels(
        table("arrivals", unmasked_rows + port_masked_rows + suppressed_rows)
    )
    masked_df = apply_masking(mask_levels_df).select(
        "port_id", "arrival_month", "age_band", "mask_level"
    )
    assert_rows_equal(masked_df, [("A", START, 30, 0)] * 6 + [(None, START, 30, 1)] * 6)
    assert mask_levels_df.where("mask_level IS NULL").count() == len(suppressed_rows)


def test_foreign_key_inference_compares_values_as_strings(spark):
    fact_df = create_df(
        spark, [(7, 7.0), (7, 7.0), (8, 7.0), (9, 7.0), (None, 7.0)], "id int, x double"
    )
    codes_df = create_df(
        spark, list(zip(["7", "7", "007", "", "a", "b"])), "code string"
    )
    result_df = infer_foreign_keys({"fact": fact_df, "codes": codes_df})
    assert_rows_equal(result_df, [("fact", "id", "codes", "code", 3, 4, 1, 0.5, 4)])


def test_foreign_key_inference_counts_duplicates_and_skips_tables_without_key_values(
    spark,
):
    tables_without_keys = {
        "no rows": create_df(spark, [], "id bigint"),
        "nulls": create_df(spark, [(None, ""), (None, None)], "id int, name string"),
        "no keys": create_df(spark, [(1.0,)], "x double"),
    }
    trips_df = create_df(
        spark,
        [(1, "1"), (1, "1"), (-2, "1 "), (None, None)],
        "a.b bigint, value string",
    )
    codes_df = create_df(spark, [(1,), (1,), (1,), (-2,), (3,)], "count int")
    expected = [
        ("trips", "a.b", "codes", "count", 2, 3, 2, 1.0, 7),
        ("trips", "value", "codes", "count", 2, 3, 1, 2 / 3, 6),
        ("codes", "count", "trips", "a.b", 3, 2, 2, 0.8, 7),
        ("codes", "count", "trips", "value", 3, 2, 1, 0.6, 6),
    ]
    tables = {"trips": trips_df, **tables_without_keys, "codes": codes_df}
    assert_rows_equal(infer_foreign_keys(tables, min_share=0), expected)
    assert_rows_equal(infer_foreign_keys(tables_without_keys), [])
    assert_rows_equal(
        infer_foreign_keys({"no keys": tables_without_keys["no keys"]}), []
    )


def test_correlation_is_negative_when_arrivals_fall_as_temperature_rises(table):
    months = range(1, 13)
    readings = [
        make_temperature_record(f"2016-{month:02d}-01", float(month), country=" ÅLAND")
        for month in months
    ]
    rows = [
        make_arrival_record(date(2016, month, 9), i94res=1)
        for month in months
        for _ in range(12 - month)
    ]
    result_df = correlate_origin_climate(
        table("arrivals", [*rows, make_arrival_record(date(2016, 12, 9))]),
        table(
            "country_codes",
            [(1, "åland"), (2, "Åland "), (3, "Other"), (None, "Åland")],
        ),
        table(
            "city_temperatures",
            [*readings, make_temperature_record("2015-01-01", 99.0, country="Åland")],
        ),
    )
    assert_rows_equal(
        result_df, [(1, "åland", 12, 66, 6.5, -1.0), (2, "Åland ", 12, 0, 6.5, None)]
    )
