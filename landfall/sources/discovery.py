"""Discover raw CSV files in a listing and map each to its target table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    length,
    lit,
    regexp_replace,
    substr,
    substring,
    substring_index,
    xxhash64,
)

from landfall.functions.text import normalize_name
from landfall.sources import storage

INPUT_PREFIX = "input/"
CSV_SUFFIX = ".csv"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively without opening them. ``name`` is the path relative to ``folder``."""
    root = storage.qualify_path(spark, folder).rstrip("/") + "/"
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    relative_path = substr("path", lit(len(root) + 1))
    return (
        reader.load(storage.escape_glob(root))
        .drop("content")
        .withColumn("name", relative_path)
    )


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the objects under a directory, with their size and fingerprint.

    A subdirectory whose name ends in '.csv' is treated as a single object made up of part files.
    ``fingerprint`` changes when a part file is added, removed, resized or touched.
    """
    return (
        list_files(spark, folder)
        .groupBy(regexp_replace("name", r"(?s)(?<=\.csv)/.*", "").alias("object_name"))
        .agg(
            F.sum("length").alias("size_bytes"),
            bit_xor(xxhash64("path", "length", "modificationTime")).alias(
                "fingerprint"
            ),
        )
    )


def filter_csv_objects(listing_df: DataFrame, prefix: str = INPUT_PREFIX) -> DataFrame:
    """Return the CSV objects under ``prefix``, with ``stem`` and ``table_name`` columns added.

    Empty and hidden objects are excluded, as Spark's readers would skip them.
    """
    name = col("object_name")
    is_hidden = substring(substring_index(name, "/", -1), 1, 1).isin("_", ".")
    stem_length = length(name) - len(prefix) - len(CSV_SUFFIX)
    return (
        listing_df.where(name.startswith(prefix) & name.endswith(CSV_SUFFIX))
        .where((col("size_bytes") != 0) & ~is_hidden)
        .withColumn("stem", substr(name, lit(len(prefix) + 1), stem_length))
        .withColumn("table_name", normalize_name(col("stem")))
    )


def resolve_csv_inputs(listing_df: DataFrame, prefix: str = INPUT_PREFIX) -> DataFrame:
    """Apply ``filter_csv_objects`` and set ``collides`` on objects that map to the same table."""
    inputs_df = filter_csv_objects(listing_df, prefix)
    collisions_df = inputs_df.groupBy("table_name").agg(
        (count("*") > 1).alias("collides")
    )
    return inputs_df.join(collisions_df, "table_name").select(
        *inputs_df.columns, "collides"
    )
