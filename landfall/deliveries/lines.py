"""Line-level parsing of delivered files, joining each line to its file's header.

``files`` is an object listing (``file_id``, ``object_name``) and ``lines`` holds the objects' text
(``file_id``, 1-based ``line_no``, ``line_text``). Lines are never grouped by file, so one huge file
parallelizes as well as many small ones.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from landfall.functions.fields import is_well_quoted, split_fields
from landfall.operators.joins import join_lookup
from landfall.operators.reshape import repartition_if_few_partitions
from landfall.sources.discovery import CSV_SUFFIX

LINE_KEY = ("file_id", "line_no")


def select_csv_files(
    files: DataFrame, prefix: str, sep: Column | str = ","
) -> DataFrame:
    """Return the id, name and ``sep`` (comma or semicolon) of the CSV files under a prefix."""
    name = col("object_name")
    csv_files = files.where(name.startswith(prefix) & name.endswith(CSV_SUFFIX))
    return csv_files.select("file_id", "object_name", lit(sep).alias("sep"))


def parse_file_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``header`` and ``names`` for ``select_csv_files`` rows with a well-quoted header."""
    headers = lines.where(col("line_no") == 1).select(
        "file_id", col("line_text").alias("header")
    )
    header, sep = col("header"), col("sep")
    return (
        headers.join(files.select("file_id", "sep"), "file_id")
        .where((header != "") & _dispatch_on_separator(is_well_quoted, header, sep))
        .withColumn("names", _dispatch_on_separator(split_fields, header, sep))
    )


def join_lines_to_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join each non-header line to its file's row in ``headers``."""
    data_lines = repartition_if_few_partitions(
        lines.where(col("line_no") > 1), *LINE_KEY
    )
    return join_lookup(data_lines, headers, ["file_id"], "inner")


def line_error(sep: Column | str = ",") -> Column:
    """Return a line's error code ('blank', 'header' or 'quoting'), or null if it is a record."""
    line = col("line_text")
    return (
        when(line == "", "blank")
        .when(line == col("header"), "header")
        .when(~_dispatch_on_separator(is_well_quoted, line, sep), "quoting")
    )


def line_fields(sep: Column | str = ",") -> Column:
    """Split a line into fields. Assumes its ``line_error`` is null."""
    return _dispatch_on_separator(split_fields, col("line_text"), sep)


def _dispatch_on_separator(
    build_expr: Callable[[Column, str], Column], line: Column, sep: Column | str
) -> Column:
    """Build one branch per separator, so each regex is a constant that is compiled only once."""
    if isinstance(sep, str):
        return build_expr(line, sep)
    return when(sep == ";", build_expr(line, ";")).otherwise(build_expr(line, ","))
