"""Read CSV files with a header and RFC 4180 quoting in parallel, including multiline files.

Spark can split a file across tasks only if no quoted value contains a line break. Files with
multiline values are therefore split into records first, regardless of their size.
"""

import csv
import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    lower,
    raise_error,
    replace,
    trim,
    when,
)
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from landfall.concurrency import run_concurrently
from landfall.functions.fields import ends_inside_quotes
from landfall.functions.text import column
from landfall.sources.csv_records import split_records
from landfall.sources.storage import escape_glob, read_first_bytes, write_text
from landfall.workspace import generate_temp_path, generate_unique_name

STRING_TYPE = StringType()
SCHEMA_SAMPLE_LINES = 2000
MAX_HEADERS_TO_COMPARE = 1000
MALFORMED_LINE_MESSAGE = (
    "A CSV line has the wrong number of fields or a value of the wrong type"
)

# Without these, Spark would accept a line with missing fields and parse '2012' as a date.
STRICT_OPTIONS = {"columnPruning": False, "enableDateTimeParsingFallback": False}

# When reading a file, Spark skips lines that contain only spaces and control characters.
NON_BLANK_LINE_PATTERN = r"[^\x00-\x20]"


def read_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    schema: StructType | str | None = None,
    infer: bool = True,
    multiline: bool | None = None,
    strict: bool = False,
    scan_ahead: bool = True,
) -> DataFrame:
    """Read a CSV file, or a directory of part files that share the same header.

    Column names come from the header, and a part file with a different header fails the read.
    Repeated header rows, such as those left by concatenating files, are dropped. Empty fields are
    read as null and values are not trimmed.

    Args:
        schema: Types for some or all columns, matched by name. Names not in the header are ignored.
        infer: Infer the types of the other columns from all rows, which costs an extra pass. If
            false, they are read as strings.
        multiline: Whether quoted values contain line breaks. If omitted, this is detected with
            ``has_line_breaks``.
        strict: Fail on a line with the wrong number of fields or a value of the wrong type (see
            ``is_malformed_line_error``). Otherwise lines are padded or truncated, and invalid
            values become null. Unless the last column is a string, a line break in a value always
            produces a line with missing fields. Multiline detection is then skipped, and a
            multiline file fails unless ``multiline`` is set.
        scan_ahead: If false, a strict read that infers no types may skip multiline detection even
            if the last column is a string. It then validates lines while parsing, and fails on a
            multiline value.
    """
    header = _read_first_line(spark, path)
    if header is None:
        return spark.read.csv(escape_glob(path))
    declared_schema = (
        StructType.fromDDL(schema)
        if isinstance(schema, str)
        else schema or StructType()
    )
    declared_types = {field.name.lower(): field.dataType for field in declared_schema}
    raw_names = _fields(header, sep)
    lines_df = None
    if multiline is None:
        fails_on_multiline = (
            strict
            and declared_types.get(raw_names[-1].lower(), STRING_TYPE) != STRING_TYPE
        )
        needs_inference = infer and any(
            raw_name.lower() not in declared_types for raw_name in raw_names
        )
        if strict and not (scan_ahead or fails_on_multiline or needs_inference):
            lines_df = _read_validated_lines(spark, path, sep, header)
            fails_on_multiline = lines_df is not None
        multiline = not fails_on_multiline and has_line_breaks(spark, path, sep)

    # Spark's header validation would reject any header with an empty or duplicate name.
    source = escape_glob(path)
    is_simple_csv = not multiline and _deduplicate_column_names(raw_names) == raw_names
    if not is_simple_csv:
        header, source = _read_with_shared_header(spark, path, sep)
        raw_names = _fields(header, sep)
    column_names = _deduplicate_column_names(raw_names)
    options = {
        "sep": sep,
        "escape": '"',
        "header": True,
        **(STRICT_OPTIONS if strict else {}),
    }
    fallback_types = [STRING_TYPE] * len(column_names)
    if infer and any(name.lower() not in declared_types for name in column_names):
        inferred_schema = _parse_csv(
            spark.read.options(inferSchema=True, **options), source
        ).schema
        fallback_types = [field.dataType for field in inferred_schema]
    fields = [
        StructField(name, declared_types.get(name.lower(), fallback_type))
        for name, fallback_type in zip(column_names, fallback_types, strict=True)
    ]

    corrupt_record_col = generate_unique_name("misfit")
    options.update(
        enforceSchema=not is_simple_csv, columnNameOfCorruptRecord=corrupt_record_col
    )
    if is_simple_csv and lines_df is not None:
        source, options["header"] = lines_df, False
    reader = spark.read.options(**options).schema(
        StructType(fields).add(corrupt_record_col, STRING_TYPE)
    )
    matches_header = lit(True)
    for name, raw_name in zip(column_names, raw_names):
        matches_header &= column(name).cast(STRING_TYPE).eqNullSafe(raw_name or None)
    is_data_row = (
        when(col(corrupt_record_col).isNull(), ~matches_header)
        .when(col(corrupt_record_col) == header, False)
        .otherwise(
            _raise_malformed_line(path, col(corrupt_record_col)) if strict else True
        )
    )
    return _parse_csv(reader, source).where(is_data_row).drop(corrupt_record_col)


def has_line_breaks(spark: SparkSession, path: str, sep: str = ",") -> bool:
    """Return whether any quoted value spans multiple lines. Each task stops at its first match."""
    lines_df = spark.read.text(escape_glob(path))
    return lines_df.where(ends_inside_quotes(col("value"), sep)).limit(1).count() > 0


def infer_schema_from_sample(
    spark: SparkSession, path: str, sep: str = ","
) -> str | None:
    """Infer a candidate schema for a strict ``read_csv`` from the first lines, avoiding a full pass.

    Further rows can only widen a type, so if all rows match the sampled types, full inference gives
    the same schema. Returns None where that doesn't hold (a column that is all null in the sample,
    or a decimal that could lose precision), or if the file is too short to need sampling.
    """
    lines = [
        line for (line,) in spark.read.text(escape_glob(path)).take(SCHEMA_SAMPLE_LINES)
    ]
    if len(lines) < SCHEMA_SAMPLE_LINES or not lines[0].strip():
        return None
    header = lines[0]
    sample_path = f"{generate_temp_path(spark, 'csv_start')}/start.csv"
    write_text(
        spark,
        sample_path,
        "\n".join([header, *(line for line in lines if line != header)]),
    )
    sample_df = spark.read.csv(
        escape_glob(sample_path),
        sep=sep,
        escape='"',
        header=True,
        multiLine=True,
        inferSchema=True,
    )
    non_null_counts = sample_df.agg(
        *[count(column(name)) for name in sample_df.columns]
    ).first()
    has_decimal = any(
        isinstance(field.dataType, DecimalType) for field in sample_df.schema
    )
    return (
        sample_df.schema.toDDL() if all(non_null_counts) and not has_decimal else None
    )


def is_malformed_line_error(error: Exception) -> bool:
    """Return whether the error was caused by a malformed line in a strict ``read_csv``."""
    return MALFORMED_LINE_MESSAGE in str(error)


def _raise_malformed_line(path: str, line: Column) -> Column:
    return raise_error(concat(lit(f"{MALFORMED_LINE_MESSAGE} in {path}: "), line))


def _read_validated_lines(
    spark: SparkSession, path: str, sep: str, header: str
) -> DataFrame | None:
    """Read the data lines as text, failing the scan on any line that ends inside a quoted value.

    Returns None if Spark's CSV file reader is required, either to validate the headers or to add
    partition columns.
    """
    lines_df = spark.read.text(escape_glob(path))
    line = col("value")
    if lines_df.columns != ["value"] or not _have_same_unquoted_header(
        spark, lines_df.inputFiles(), header
    ):
        return None
    is_data_row = line.rlike(NON_BLANK_LINE_PATTERN) & (line != header)
    has_unclosed_quote = ends_inside_quotes(line, sep)
    return lines_df.where(
        when(has_unclosed_quote, _raise_malformed_line(path, line)).otherwise(
            is_data_row
        )
    )


def _have_same_unquoted_header(
    spark: SparkSession, pieces: list[str], header: str
) -> bool:
    """Return whether all part files start with this unquoted header; False if too many to check."""
    header_bytes = header.encode()

    def has_header(file_uri: str) -> bool:
        return (
            read_first_bytes(spark, unquote(file_uri), len(header_bytes) + 1).rstrip(
                b"\r\n"
            )
            == header_bytes
        )

    if (
        '"' in header
        or not re.search(NON_BLANK_LINE_PATTERN, header)
        or len(pieces) > MAX_HEADERS_TO_COMPARE
    ):
        return False
    return len(pieces) == 1 or all(run_concurrently(spark, has_header, pieces))


def _read_first_line(spark: SparkSession, path: str) -> str | None:
    first_row = spark.read.text(escape_glob(path)).where(trim("value") != "").first()
    return first_row and first_row.value


def _fields(record: str, sep: str) -> list[str]:
    # Python's csv reader requires a single-character delimiter, while Spark allows longer ones.
    fields = next(csv.reader([record.replace(sep, "\x1f")], delimiter="\x1f"))
    return [field.replace("\x1f", sep) for field in fields]


def _deduplicate_column_names(names: list[str]) -> list[str]:
    """Return the column names, appending the column index to any that is empty or duplicated."""
    lowercase_names = [name.lower() for name in names]
    return [
        (
            name
            if name and lowercase_names.count(name.lower()) == 1
            else f"{name or '_c'}{index}"
        )
        for index, name in enumerate(names)
    ]


def _read_with_shared_header(
    spark: SparkSession, path: str, sep: str
) -> tuple[str, DataFrame]:
    """Validate that all part files share a header, and return it and the records, header first."""
    headers_df, records_df = split_records(spark, path, sep)
    normalized_header = lower(replace("value", lit('"')))
    header, *other_headers = (
        text
        for _, text in headers_df.groupBy(normalized_header).agg(F.min("value")).take(2)
    )
    if "\r" in re.sub(r'"[^"]*"', "", header):
        raise ValueError(f"{path} can be read only if its lines end in LF or CRLF")
    if other_headers:
        raise ValueError(
            f"A header does not conform to {header!r} in {path}: {other_headers[0]!r}"
        )
    return header, spark.range(1, numPartitions=1).select(lit(header)).union(records_df)


def _parse_csv(reader: DataFrameReader, source: str | DataFrame) -> DataFrame:
    """Parse CSV from a path or a single-column DataFrame of records.

    DataFrames go directly to the JVM reader, as PySpark would route them through Python workers.
    """
    if isinstance(source, str):
        return reader.csv(source)
    spark = source.sparkSession
    java_dataset = getattr(source._jdf, "as")(spark._jvm.Encoders.STRING())
    return DataFrame(reader._jreader.csv(java_dataset), spark)
