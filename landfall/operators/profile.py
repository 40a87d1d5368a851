"""Exact column-level data profiling."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, posexplode, when
from pyspark.sql.types import DataType, NumericType, StringType

from landfall.functions.casts import is_finite
from landfall.functions.text import column
from landfall.operators.reshape import union_all


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row, null, distinct and top-value counts, range and maximum length.

    Columns of the same type are unpivoted and counted together, so each column is read once,
    nothing is cast to string, and only distinct values are shuffled.
    """
    cols_by_type = defaultdict(list)
    for field in df.schema:
        cols_by_type[field.dataType].append(field.name)
    value_counts = [
        _value_counts(df, cols, data_type) for data_type, cols in cols_by_type.items()
    ]
    zero_counts = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name"),
        lit(True).alias("is_null"),
        lit(0).alias("count"),
    )
    is_null, count = col("is_null"), col("count")
    return (
        union_all([*value_counts, zero_counts])
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(is_null, count)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.max(when(is_null, 0).otherwise(count)).alias("top_count"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.max("length").alias("max_length"),
        )
    )


def _value_counts(df: DataFrame, cols: list[str], data_type: DataType) -> DataFrame:
    """Count rows per column and distinct value. All ``cols`` must be of type ``data_type``."""
    value = col("value")
    number = (value if isinstance(data_type, NumericType) else lit(None)).cast("double")
    length = (
        F.length(value) if isinstance(data_type, StringType) else lit(None).cast("int")
    )
    return (
        df.select(posexplode(array(*map(column, cols))).alias("place", "value"))
        .groupBy("place", "value")
        .count()
        .select(
            lit(cols)[col("place")].alias("column_name"),
            value.isNull().alias("is_null"),
            "count",
            when(is_finite(number), number).alias("number"),
            length.alias("length"),
        )
    )
