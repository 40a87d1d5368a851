"""Parse and validate arrival files, which may have differing headers and malformed lines."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    get,
    lit,
    lower,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from landfall.deliveries.lines import (
    LINE_KEY,
    select_csv_files,
    parse_file_headers,
    line_error,
    line_fields,
    join_lines_to_headers,
)
from landfall.domain.arrivals import RECORD_COLUMNS, RECORD_TYPES
from landfall.functions.dates import date_from_epoch_days
from landfall.functions.fields import parse_number, field_text
from landfall.operators.joins import join_lookup
from landfall.workspace import checkpoint, materialize

ARRIVALS_PREFIX = "input/arrivals-"
NUMBER_COLUMNS = [name for name, dtype in RECORD_TYPES.items() if dtype != "string"]
DAY_COUNT_COLUMNS = ("arrdate", "depdate")


def _header_positions(names: Column) -> Column:
    """Return each record column's first position in the header (1-based), or 0 if it is absent."""
    return array(*[array_position(names, name).cast("int") for name in RECORD_COLUMNS])


def _raw(name: str) -> Column:
    return col(f"raw_{name}")


def _parse_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse each data line into typed record columns, keeping the original text in ``raw_*``."""
    headers = parse_file_headers(select_csv_files(files, ARRIVALS_PREFIX), lines)
    layouts = headers.withColumn("names", transform("names", lower)).withColumns(
        {"width": size("names"), "places": _header_positions(col("names"))}
    )
    raw_columns = {
        f"raw_{name}": get("fields", col("places")[index] - 1)
        for index, name in enumerate(RECORD_COLUMNS)
    }
    typed_columns = {
        name: (
            parse_number(_raw(name))
            if name in NUMBER_COLUMNS
            else when(_raw(name) != "", field_text(_raw(name)))
        )
        for name in RECORD_COLUMNS
    }
    return (
        join_lines_to_headers(lines, checkpoint(layouts.drop("names", "sep")))
        .withColumn("fields", line_fields())
        .withColumns(raw_columns)
        .withColumns(typed_columns)
    )


def parse_arrival_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Permissively parse each record line into a typed row, keeping all parseable fields.

    Columns are matched by header name, regardless of case or position. Columns missing from the
    header or the line, empty fields and invalid numbers become null.
    """
    records = _parse_lines(files, lines).where(line_error().isNull())
    return records.select(*LINE_KEY, *RECORD_COLUMNS)


def validate_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return every data line with a ``status``: 'ok' with its typed record, or its first error.

    The ``line_error`` checks run first, then 'field_count' (differs from the header), 'number'
    (invalid value in a numeric field) and 'date' (day count outside years 1 to 9999).
    """
    invalid_numbers = [
        (_raw(name) != "") & col(name).isNull() for name in NUMBER_COLUMNS
    ]
    invalid_dates = [
        col(name).isNotNull() & date_from_epoch_days(col(name)).isNull()
        for name in DAY_COUNT_COLUMNS
    ]
    status = (
        line_error()
        .when(size("fields") != col("width"), "field_count")
        .when(reduce(or_, invalid_numbers), "number")
        .when(reduce(or_, invalid_dates), "date")
        .otherwise("ok")
    )
    record = [
        when(col("status") == "ok", col(name)).alias(name) for name in RECORD_COLUMNS
    ]
    validated = _parse_lines(files, lines).withColumn("status", status)
    return validated.select(*LINE_KEY, "line_text", "status", *record)


def count_resent_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count each file's ``records``, split into ``new``, ``resent`` and ``repeated`` in that file.

    A record is new in the earliest file containing it, by modification time and then id. Records
    are compared by parsed value, so quoting, column order and '7' versus '7.0' make no difference.
    """
    record_counts, _ = materialize(
        parse_arrival_records(files, lines).groupBy("file_id", *RECORD_COLUMNS).count()
    )
    new_counts = (
        join_lookup(record_counts, files.select("file_id", "modified_at"), ["file_id"])
        .groupBy(*RECORD_COLUMNS)
        .agg(F.min(struct("modified_at", "file_id"))["file_id"].alias("file_id"))
        .groupBy("file_id")
        .agg(count("*").alias("new"))
    )
    return (
        record_counts.groupBy("file_id")
        .agg(F.sum("count").alias("records"), count("*").alias("distinct"))
        .join(files, "file_id")
        .join(new_counts, "file_id", "left")
        .fillna({"new": 0})
        .withColumn("resent", col("distinct") - col("new"))
        .withColumn("repeated", col("records") - col("distinct"))
        .select("file_id", "object_name", "records", "new", "resent", "repeated")
    )


def detect_header_drift(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Report missing, extra and reordered columns for each arrival file.

    Headers are parsed permissively, ignoring quotes and case, so malformed ones are reported too.
    """
    line_no = col("line_no")
    headers = lines.where((line_no == 1) & (col("line_text") != "")).select(
        "file_id", split(lower(replace("line_text", lit('"'))), ",").alias("names")
    )
    data_line_counts = (
        lines.where(line_no > 1).groupBy("file_id").agg(count("*").alias("later_lines"))
    )
    missing = array_except(lit(list(RECORD_COLUMNS)), "names")
    extra = F.filter("names", lambda name: ~name.isin(*RECORD_COLUMNS))
    return (
        select_csv_files(files, ARRIVALS_PREFIX)
        .join(headers, "file_id", "left")
        .join(data_line_counts, "file_id", "left")
        .withColumn("names", coalesce("names", array()))
        .withColumn("places", array_remove(_header_positions(col("names")), 0))
        .select(
            "file_id",
            "object_name",
            array_join(missing, ",").alias("missing_columns"),
            array_join(extra, ",").alias("extra_columns"),
            (col("places") != sort_array("places")).alias("reordered"),
            coalesce("later_lines", lit(0)).alias("later_lines"),
        )
    )
