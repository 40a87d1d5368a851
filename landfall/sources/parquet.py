"""Read and write Parquet datasets."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from landfall.concurrency import run_concurrently
from landfall.session import session_settings
from landfall.sources import storage
from landfall.sources.swaps import SwapTransaction

WRITTEN_MARKER = "_written.json"

# Sibling directory that stores the previous files of replaced datasets.
BACKUP_DIR = "_replaced"

# Glob matching the file names that Spark's readers don't skip as hidden.
VISIBLE_FILES_GLOB = "[!_.]*"

# By default a task keeps one file open, so it must first buffer and sort its rows by partition.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def read_parquet_glob(
    spark: SparkSession, pattern: str, schema: StructType | None = None
) -> DataFrame:
    """Read all files matching a glob into one DataFrame. Passing a schema avoids a footer read."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(pattern)


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or directory, escaping any glob characters in its path."""
    return read_parquet_glob(spark, storage.escape_glob(path), schema)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the dataset ``<name>.parquet`` from a directory."""
    return read_parquet(spark, dataset_path(data_dir, name))


def dataset_path(folder: str, name: str) -> str:
    """Return the path of the named dataset in a directory."""
    return f"{folder}/{name}.parquet"


def list_committed_datasets(spark: SparkSession, folder: str) -> list[str]:
    """List the dataset names in a directory, excluding in-progress and failed writes."""

    def is_committed(path: str) -> bool:
        has_data = storage.is_file(spark, path) or storage.find_first_match(
            spark, path, VISIBLE_FILES_GLOB
        )
        return bool(has_data) and not storage.find_first_match(
            spark, path, "_temporary*"
        )

    names = [
        name
        for name in storage.list_child_names(spark, folder)
        if name.endswith(".parquet")
    ]
    return [
        name.removesuffix(".parquet")
        for name in names
        if is_committed(f"{folder}/{name}")
    ]


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a dataset, including all its partitions, and read it back.

    Refuses to overwrite anything other than a dataset, so a mistyped path doesn't cause data loss.
    """
    _require_safe_to_overwrite(df.sparkSession, path)
    _build_overwrite_writer(
        _rebalance_for_write(df, partition_by), partition_by, "static"
    ).parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)


def replace_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like ``write_parquet``, but a failed query leaves the existing dataset unchanged.

    The data is written to a temporary directory and swapped in. The previous files are kept under
    ``_replaced``.
    """
    spark = df.sparkSession
    _require_safe_to_overwrite(spark, path)
    path = storage.qualify_path(spark, path)
    parent_dir, _, name = path.rpartition("/")
    swap = SwapTransaction(spark, f"{parent_dir}/{BACKUP_DIR}/{name}")
    write_parquet(df, swap.drafts, partition_by)
    swap.retire([path] if storage.exists(spark, path) else [])
    swap.add(swap.drafts, path)
    swap.commit()
    return read_parquet(spark, path, df.schema)


def write_low_cardinality_partitions(df: DataFrame, path: str, by: str) -> DataFrame:
    """Like ``write_parquet``, but partitioned by a single low-cardinality column.

    Each task writes to all partitions concurrently, so rows are computed once, with no shuffle or
    sort.
    """
    _require_safe_to_overwrite(df.sparkSession, path)
    with session_settings(df.sparkSession, CONCURRENT_WRITERS_CONF):
        _build_overwrite_writer(df, [by], "static").parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)


def write_datasets(folder: str, **datasets: DataFrame) -> dict[str, DataFrame]:
    """Overwrite the named datasets in a directory concurrently, and read each back."""
    spark = next(iter(datasets.values())).sparkSession

    def write_dataset(name: str) -> DataFrame:
        return write_parquet(datasets[name], dataset_path(folder, name))

    return dict(zip(datasets, run_concurrently(spark, write_dataset, datasets)))


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
    _build_overwrite_writer(
        _rebalance_for_write(df, partition_by), partition_by, "dynamic"
    ).parquet(path)


def append_once(
    df: DataFrame,
    path: str,
    transaction_dir: str,
    pre_commit: Callable[[DataFrame], None] | None = None,
) -> bool:
    """Append rows to a dataset exactly once, even if the call is retried or interrupted.

    ``transaction_dir`` identifies the append. All rows are written there first, and the files are
    then moved into the dataset, so a retry only moves the remaining files. Before the move,
    ``pre_commit`` is called with the pending rows. Returns whether this call computed the rows.
    """
    spark = df.sparkSession
    marker_path = f"{transaction_dir}/{WRITTEN_MARKER}"
    marker = storage.read_marker(spark, marker_path)
    is_new = marker is None
    if is_new:
        marker = {"attempt": uuid.uuid4().hex}
        df.write.parquet(f"{transaction_dir}/{marker['attempt']}")
        storage.write_marker(spark, marker_path, marker)
    attempt_dir = f"{transaction_dir}/{marker['attempt']}"
    if pre_commit:
        pre_commit(read_parquet(spark, attempt_dir, df.schema))
    names = storage.list_data_files(spark, attempt_dir)
    run_concurrently(
        spark,
        lambda name: storage.move(spark, f"{attempt_dir}/{name}", f"{path}/{name}"),
        names,
    )
    return is_new


def _require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    has_data = storage.is_file(spark, path) or storage.find_first_match(
        spark, path, VISIBLE_FILES_GLOB
    )
    if has_data and not storage.find_first_match(spark, path, "{part-*.parquet,*=*}"):
        raise FileExistsError(f"{path} holds something other than a Parquet dataset")


def _rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance so that small partitions get one file and large ones are split across tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def _build_overwrite_writer(
    df: DataFrame, partition_by: Sequence[str], overwrite_mode: str
) -> DataFrameWriter:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
    return writer.partitionBy(*partition_by)
