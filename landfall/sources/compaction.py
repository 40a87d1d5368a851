"""Compact the small files that appends leave in a table, partition by partition."""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, regexp_replace

from landfall.concurrency import batches, run_concurrently
from landfall.sources import storage
from landfall.sources.catalog import Database
from landfall.sources.discovery import list_files
from landfall.sources.parquet import read_parquet
from landfall.sources.swaps import SwapTransaction

TARGET_FILE_BYTES = 128 << 20


def get_partition_sizes(database: Database, table: str) -> DataFrame:
    """Count the data ``files`` and ``bytes`` per partition ``folder``; the table root is ''."""
    partition_col = regexp_replace("name", r"/?[^/]*\z", "").alias("folder")
    by_partition = list_files(database.spark, database.location(table)).groupBy(
        partition_col
    )
    return by_partition.agg(count("*").alias("files"), F.sum("length").alias("bytes"))


def compact_table(
    database: Database, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each partition that has more files than its size requires, and return the table.

    Other partitions, the rows and the catalog entry are unchanged. Files are replaced in a single
    swap transaction, so a failure changes nothing. Concurrent writes to a table are not supported.
    """
    spark = database.spark
    location = database.location(table)
    swap = SwapTransaction(spark, database.folder)

    def compact_partition(partition: Row) -> None:
        partition_dir, temp_dir = (
            f"{root}/{partition.folder}" for root in (location, swap.drafts)
        )
        df = read_parquet(spark, partition_dir)
        num_files = math.ceil(partition.bytes / target_bytes)
        (df.repartition(num_files) if num_files > 1 else df.coalesce(1)).write.parquet(
            temp_dir
        )

    sizes_df = get_partition_sizes(database, table)
    fragmented_df = sizes_df.where(col("files") > ceil(col("bytes") / target_bytes))
    for batch in batches(fragmented_df.toLocalIterator()):
        run_concurrently(spark, compact_partition, batch)
        for partition in batch:
            partition_dir = f"{location}/{partition.folder}"
            swap.retire(
                f"{partition_dir}/{name}"
                for name in storage.list_data_files(spark, partition_dir)
            )
            swap.add_files(f"{swap.drafts}/{partition.folder}", partition_dir)
    swap.commit()
    return database.refresh(table)
