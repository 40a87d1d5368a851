"""Ingest a directory of delivered files into the listing and line tables used by delivery jobs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from landfall.operators.joins import join_lookup
from landfall.sources.discovery import CSV_SUFFIX, INPUT_PREFIX, list_files
from landfall.sources.parquet import write_datasets
from landfall.sources.storage import escape_glob
from landfall.workspace import checkpoint, materialize


def capture_delivery(spark: SparkSession, raw_dir: str, data_dir: str) -> DataFrame:
    """Ingest a directory into the ``input_files`` and ``input_lines`` tables; return the former.

    Object names use 'input/' in place of ``raw_dir``. All files are listed, but only CSVs are read.
    """
    files = list_files(spark, raw_dir).select(
        _file_id(),
        concat(lit(INPUT_PREFIX), "name").alias("object_name"),
        col("length").alias("size_bytes"),
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )
    lines = _read_numbered_lines(spark, raw_dir)
    return write_datasets(data_dir, input_files=files, input_lines=lines)["input_files"]


def _file_id() -> Column:
    return xxhash64("_metadata.file_path").alias("file_id")


def _read_numbered_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read and number each file's lines, offsetting each block by earlier blocks' line counts."""
    text = spark.read.text(
        escape_glob(raw_dir), recursiveFileLookup=True, pathGlobFilter=f"*{CSV_SUFFIX}"
    )
    # Materialize the lines because a second scan could split the files into different blocks.
    lines, _ = materialize(
        text.select(
            _file_id(),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line_text"),
        )
    )
    running_count = F.sum(count("*")).over(
        Window.partitionBy("file_id").orderBy("block")
    )
    offsets = lines.groupBy("file_id", "block").agg(
        (running_count - F.max("place")).alias("shift")
    )
    return join_lookup(lines, checkpoint(offsets), ["file_id", "block"]).select(
        "file_id", (col("place") + col("shift")).alias("line_no"), "line_text"
    )
