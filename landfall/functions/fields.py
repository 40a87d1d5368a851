"""Strict validation of a line of delimited text and its fields.

Spark's CSV reader silently repairs bad quoting and padded numbers. These expressions are for jobs
that need to report such lines. The regexes use possessive quantifiers, so a field of any length is
matched without backtracking.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_get,
    coalesce,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from landfall.functions.dates import ISO_DATE

INTEGER = r"[+-]?\d++"
NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
QUOTED_TEXT = r'(?:[^"]++|"")*+'

# Candidate column types, narrowest first. Each corresponds to one bit of a type mask.
TYPE_NAMES = ("int", "bigint", "double", "date", "timestamp", "boolean")


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def is_well_quoted(line: Column, sep: str = ",") -> Column:
    """Return whether the line's quoting follows RFC 4180."""
    sep = re.escape(sep)
    field_regex = rf'(?>"{QUOTED_TEXT}"|[^"{sep}]*+)'
    return ~line.contains('"') | _full_match(
        line, rf"{field_regex}(?:{sep}{field_regex})*+"
    )


def ends_inside_quotes(line: Column, sep: str = ",") -> Column:
    """Return whether a record starting on this line has a quoted value that continues on the next.

    A stray quote in the middle of an unquoted value does not start a quoted value.
    """
    sep = re.escape(sep)
    field_regex = rf'(?>"{QUOTED_TEXT}"|(?!"))[^{sep}]*+'
    return line.contains('"') & _full_match(
        line, rf'(?:{field_regex}{sep})*+"{QUOTED_TEXT}'
    )


def split_fields(line: Column, sep: str = ",") -> Column:
    """Split a well-quoted line into fields, stripping their outer quotes.

    Inner quotes stay doubled, since they don't affect validation; ``field_text`` unescapes them.
    """
    escaped_sep = re.escape(sep)
    field_regex = rf'\G"?+((?<="){QUOTED_TEXT}|[^"{escaped_sep}]*+)"?+{escaped_sep}'
    extracted_fields = regexp_extract_all(concat(line, lit(sep)), lit(field_regex), 1)
    return when(line.contains('"'), extracted_fields).otherwise(
        split(line, escaped_sep)
    )


def field_text(field: Column) -> Column:
    """Unescape the doubled quotes in a field returned by ``split_fields``."""
    return replace(field, lit('""'), lit('"'))


def is_number(field: Column) -> Column:
    """Return whether the untrimmed field is in decimal or scientific notation."""
    return _full_match(field, NUMBER)


def parse_number(field: Column) -> Column:
    """Parse the field as a double; null for padded values, 'NaN' and any non-numeric text."""
    return when(is_number(field), field.cast("double"))


def compatible_type_mask(field: Column) -> Column:
    """Return a bitmask of the types that can hold the field, to be intersected with ``F.bit_and``.

    The checks are ordered so that a word needs no regex match and a plain number needs only one.
    """

    def type_mask(*type_names: str) -> int:
        return sum(1 << TYPE_NAMES.index(name) for name in type_names)

    def type_mask_if(condition: Column, type_name: str) -> Column:
        return when(condition, type_mask(type_name)).otherwise(0)

    fits_int32 = (octet_length(field) < 10) | field.cast("double").between(
        -(2**31), 2**31 - 1
    )
    integer_mask = (
        when(fits_int32, type_mask("int", "bigint", "double"))
        .when(field.try_cast("bigint").isNotNull(), type_mask("bigint", "double"))
        .otherwise(type_mask("double"))
    )
    temporal_mask = (
        when(substring(field, 1, 10).try_cast("date").isNull(), 0)
        .when(length(field) == 10, type_mask("date", "timestamp"))
        .otherwise(type_mask("timestamp"))
    )
    return (
        when(field >= "A", type_mask_if(lower(field).isin("true", "false"), "boolean"))
        .when(~field.contains(".") & _full_match(field, INTEGER), integer_mask)
        .when(is_number(field), type_mask("double"))
        .when(_full_match(field, rf"{ISO_DATE}(?: {TIME_OF_DAY})?"), temporal_mask)
        .when(field.isNotNull(), 0)
    )


def narrowest_type(mask: Column) -> Column:
    """Return the first type name in a ``compatible_type_mask``, or 'string' if no bit is set."""
    cases = [
        when(bit_get(mask, lit(bit)) == 1, name) for bit, name in enumerate(TYPE_NAMES)
    ]
    return coalesce(*cases, lit("string"))
