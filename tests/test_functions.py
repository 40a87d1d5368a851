"""Tests for column functions against hand-computed values and Python's arithmetic and parsers."""

import csv
import io
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, transform

from landfall.functions import casts, dates, fields, geo, text
from tests.awkward_tables import INF, NAN
from tests.support import collect_rows


def apply_column_function(spark, function, values, dtype=None) -> list:
    df = spark.createDataFrame(pa.table({"x": pa.array(list(values), dtype)}))
    return [value for (value,) in collect_rows(df.select(function(col("x"))))]


def assert_maps_values(spark, function, expected: dict) -> None:
    assert apply_column_function(spark, function, expected) == list(expected.values())


def test_cast_int_rounds_half_away_from_zero(spark):
    expected = {
        1.0: 1,
        2.5: 3,
        -2.5: -3,
        2.7: 3,
        0.49999999999999994: 0,
        2**31 - 0.6: 2**31 - 1,
    }
    assert_maps_values(
        spark, casts.cast_int, expected | dict.fromkeys([2**31 - 0.5, NAN, -INF, None])
    )


@given(st.lists(st.floats(-2e9, 2e9), min_size=20))
def test_cast_int_matches_exact_decimal_rounding(spark, numbers):
    expected = [
        int(Decimal(number).to_integral_value(ROUND_HALF_UP)) for number in numbers
    ]
    assert apply_column_function(spark, casts.cast_int, numbers) == expected


def test_cast_string_drops_decimal_part_only_for_whole_floats(spark):
    float_cases = {
        1.0: "1",
        -0.0: "0",
        2.5: "2.5",
        12345678.0: "12345678",
        12345678.5: "12345678.5",
    }
    float_cases |= {
        -0.0005: "-0.0005",
        1e-7: "1e-7",
        1e20: "1" + "0" * 20,
        NAN: "NaN",
        None: None,
    }
    assert_maps_values(spark, casts.cast_string, float_cases)
    assert_maps_values(
        spark, casts.cast_string, {2**63 - 1: "9223372036854775807", -7: "-7"}
    )
    assert_maps_values(spark, casts.cast_string, {"007": "007", "1.0": "1.0", "x": "x"})


def test_cast_numeric_rounds_to_nine_decimal_places(spark):
    expected = {
        1.5: Decimal("1.5"),
        -0.1234567895: Decimal("-0.12345679"),
        1e28: Decimal("1e28"),
    }
    assert_maps_values(
        spark, casts.cast_numeric, expected | dict.fromkeys([1e29, NAN, INF, None])
    )


def test_date_from_epoch_days_handles_date_range_boundaries(spark):
    expected = {
        0.0: date(1960, 1, 1),
        -0.5: date(1959, 12, 31),
        20546.5: date(2016, 4, 3),
        -715509.49: date.min,
        2936549.49: date.max,
    }
    invalid_cases = dict.fromkeys([-715509.5, 2936549.5, 1e300, NAN, -INF, None])
    assert_maps_values(spark, dates.date_from_epoch_days, expected | invalid_cases)


@given(st.lists(st.dates(), min_size=20), st.dates())
def test_date_from_epoch_days_round_trips_for_any_epoch(spark, days, epoch):
    day_offsets = [(day - epoch).days for day in days]
    assert (
        apply_column_function(
            spark, lambda x: dates.date_from_epoch_days(x, epoch), day_offsets
        )
        == days
    )


def test_parse_iso_date_accepts_only_valid_full_iso_dates(spark):
    valid_cases = {
        day.isoformat(): day for day in (date(2016, 2, 29), date.min, date.max)
    }
    invalid_inputs = [
        "2015-02-29",
        "2012",
        "2012-1-1",
        " 2012-01-01",
        "2012-01-01T00",
        "2012-01-01\n",
    ]
    invalid_inputs += [
        "0000-01-01",
        "+2012-01-1",
        "12012-01-1",
        "2012-1-1 x",
        "-001-01-01",
        "",
        None,
    ]
    assert_maps_values(
        spark, dates.parse_iso_date, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_calendar_parts_match_python_over_full_calendar_cycle(spark):
    days = [date(1999, 12, 25) + timedelta(offset) for offset in range(29 * 366)]
    expected = [
        [
            d.day,
            d.month,
            d.year,
            (d.month + 2) // 3,
            d.isoweekday() % 7 + 1,
            int(d.strftime("%U")),
        ]
        for d in days
    ]
    assert (
        apply_column_function(
            spark, lambda x: array(*dates.calendar_parts(x).values()), days
        )
        == expected
    )


def test_name_normalization_and_label_mapping(spark):
    table_names = {"Airport-Codes_csv": "airport_codes_csv", "Ä b": "ä b"}
    assert_maps_values(spark, text.normalize_name, table_names)
    assert_maps_values(spark, text.match_form, {" é ": "É", "\ta": "\tA"})
    assert_maps_values(
        spark, lambda x: text.case_map(x, {"a": "first"}), {"a": "first", "A": None}
    )


@pytest.mark.parametrize("sep", [",", ";"])
@given(
    records=st.lists(st.lists(st.text('a",; é\\'), min_size=1, max_size=5), min_size=20)
)
def test_split_fields_round_trips_python_csv_output(spark, sep, records):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=sep).writerows(records)
    lines = buffer.getvalue().splitlines()

    def parse_line(line):
        return transform(fields.split_fields(line, sep), fields.field_text)

    assert all(
        apply_column_function(
            spark, lambda line: fields.is_well_quoted(line, sep), lines
        )
    )
    assert apply_column_function(spark, parse_line, lines) == records


def test_detects_malformed_quoting_in_short_and_long_lines(spark):
    # Synthetic test lines, deliberately malformed.
    malformed_lines = [
        'a"b',
        '"a"b',
        '"open',
        'a, "b"',
        '"a" ,b',
        '"""',
        '"' + 'x""' * 100_000,
    ]
    valid_lines = ["", '""', '"a",', '"' + 'x""' * 100_000 + '"', '"",' * 100_000]
    assert not any(apply_column_function(spark, fields.is_well_quoted, malformed_lines))
    assert all(apply_column_function(spark, fields.is_well_quoted, valid_lines))


def test_infers_narrowest_type_for_each_field(spark):
    values_by_type = {
        "int": ["007", "+7", "-2147483648", "0" * 30 + "1"],
        "bigint": ["2147483648", "-9223372036854775808"],
        "double": ["9223372036854775808", "7.0", "7.", ".5", "1e3"],
        "date": ["2016-02-29"],
        "timestamp": ["2016-02-29 23:59:59"],
        "boolean": ["TRUE", "false"],
        "string": [
            " 7",
            "7d",
            "NaN",
            "1e",
            ".",
            "٧",
            "2015-02-29",
            "2016-01-01 24:00:00",
            "truer",
        ],
    }
    expected = {
        value: dtype for dtype, values in values_by_type.items() for value in values
    }
    assert_maps_values(
        spark, lambda x: fields.narrowest_type(fields.compatible_type_mask(x)), expected
    )


def test_coordinate_parsing_and_great_circle_distance(spark):
    invalid_cases = dict.fromkeys(["41.58", "41.N", "41.58n", "-4N", "4E", " 4N", None])
    assert_maps_values(
        spark, geo.parse_latitude, {"41.58N": 41.58, "9S": -9.0} | invalid_cases
    )
    assert_maps_values(spark, geo.parse_longitude, {"97.02W": -97.02, "0.5E": 0.5})

    def compute_distance_from_reference(longitude):
        return geo.great_circle_km(lit(0), lit(179.5), lit(0), longitude)

    distances = apply_column_function(
        spark, compute_distance_from_reference, [179.5, -179.5, -0.5]
    )
    assert distances == pytest.approx([0, 111.1949, 20015.0868], abs=1e-3)
