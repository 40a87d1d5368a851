"""Schema inference for any number of delivered files in a single job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_and, coalesce, col, count, lit, posexplode, when

from landfall.deliveries.lines import (
    select_csv_files,
    parse_file_headers,
    line_error,
    line_fields,
    join_lines_to_headers,
)
from landfall.functions.fields import field_text, compatible_type_mask, narrowest_type
from landfall.sources.discovery import INPUT_PREFIX
from landfall.workspace import checkpoint


def file_schemas(
    files: DataFrame, lines: DataFrame, prefix: str = INPUT_PREFIX
) -> DataFrame:
    """Return the column name, value count and inferred type for each file and header position.

    The inferred type is the narrowest that fits every non-empty value. Each value's compatible
    types form a bitmask that is ANDed map-side, so only one row per column and task is shuffled.
    Demographics files are semicolon-delimited; all others are comma-delimited.
    """
    sep = when(col("object_name").contains("demographics"), ";").otherwise(",")
    headers = checkpoint(
        parse_file_headers(select_csv_files(files, prefix, sep), lines)
    )
    column_stats = (
        join_lines_to_headers(lines, headers.drop("names"))
        .where(line_error(col("sep")).isNull())
        .select("file_id", posexplode(line_fields(col("sep"))).alias("place", "value"))
        .where(col("value") != "")
        .groupBy("file_id", "place")
        .agg(
            count("*").alias("values"),
            bit_and(compatible_type_mask(col("value"))).alias("types"),
        )
    )
    columns = headers.select("file_id", posexplode("names").alias("place", "name"))
    return columns.join(column_stats, ["file_id", "place"], "left").select(
        "file_id",
        (col("place") + 1).alias("position"),
        field_text(col("name")).alias("column_name"),
        coalesce("values", lit(0)).alias("value_count"),
        narrowest_type(col("types")).alias("data_type"),
    )
