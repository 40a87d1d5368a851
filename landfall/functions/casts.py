"""Casts that follow the warehouse's rules where Spark's built-in cast would silently differ."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    format_string,
    lower,
    regexp_replace,
    rint,
    typeof,
    when,
)
from pyspark.sql.types import DecimalType

NUMERIC = DecimalType(38, 9)


def is_finite(number: Column) -> Column:
    """Return whether the number is neither NaN nor infinite."""
    return F.abs(number) < float("inf")


def cast_int(
    number: Column, least: int = -(2**31), greatest: int = 2**31 - 1
) -> Column:
    """Round to the nearest integer, half away from zero; null if the result is out of bounds.

    Spark's cast truncates instead. Doubling a float is exact, so the difference of two truncations
    equals ``F.round`` while avoiding that function's per-row decimal conversion.
    """
    number = number.cast("double")
    rounded = (number * 2).cast("bigint") - number.cast("bigint")
    above_min = number > least - 0.5 if least <= 0 else number >= least - 0.5
    below_max = number < greatest + 0.5 if greatest >= 0 else number <= greatest + 0.5
    return when(above_min & below_max, rounded.cast("int"))


def cast_numeric(number: Column) -> Column:
    """Cast to decimal(38, 9); null if the number is not finite or overflows.

    Spark converts floats via strings. Whole numbers, which are nearly all values, skip that step.
    """
    value = number.try_cast("double")
    is_integral = _is_float(number) & (F.abs(value) < 1e9) & (value == rint(value))
    return when(is_integral, value.cast("int").cast(NUMERIC)).otherwise(
        number.try_cast(NUMERIC)
    )


def cast_string(code: Column) -> Column:
    """Cast a code to a string. The float 1.0 becomes '1', matching the result for the integer 1."""
    float_text = _format_float(code.try_cast("double"))
    return when(_is_float(code), float_text).otherwise(code.cast("string"))


def _is_float(number: Column) -> Column:
    """Return whether the column has a floating-point type. Constant-folded by the optimizer."""
    return typeof(number).isin("float", "double")


def _format_float(number: Column) -> Column:
    """Format a whole number as plain digits, and any other as its shortest round-trip string.

    Spark's cast gives the same digits, but uses scientific notation outside 0.001 to 10,000,000.
    """
    abs_val = F.abs(number)
    text = number.cast("string")
    decimal_text = regexp_replace(
        number.cast("decimal(38,20)").cast("string"), "0+$", ""
    )
    return (
        when(
            (abs_val < 1e18) & (number == rint(number)),
            number.cast("bigint").cast("string"),
        )
        .when(abs_val >= 1e18, format_string("%.0f", number))
        .when(abs_val >= 1e-4, decimal_text)
        .otherwise(lower(regexp_replace(text, r"\.0(?=E)", "")))
    )
