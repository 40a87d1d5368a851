"""Helpers for reading a landing directory as a stream and starting streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from landfall.session import session_settings, get_shuffle_partitions
from landfall.sources import storage

# Reader options by format. A CSV header or record that doesn't match the schema fails the stream
# rather than being loaded into the wrong columns. 'csv' splits large files across tasks. Only
# 'multiline-csv' supports line breaks in quoted values, but it reads each file in a single task.
CSV_OPTIONS = {
    "format": "csv",
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "mode": "FAILFAST",
    "columnPruning": False,
}
LANDING_FORMATS = {
    "parquet": {"format": "parquet"},
    "csv": CSV_OPTIONS,
    "multiline-csv": CSV_OPTIONS | {"multiLine": True},
}

# Each task holds its partition of a micro-batch in memory, at up to 50x its Parquet size. The
# number of state partitions cannot be increased later, so the batch size must be capped instead.
BATCH_BYTES_PER_TASK = 4 << 20

# Late data is never dropped, so there is no watermark to evict state. RocksDB keeps state on disk
# instead of on the heap, and changelog checkpointing uploads only each micro-batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted directory, the default checkpoint file manager spawns shell commands for every file.
MOUNTED_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint, trigger and state settings for a streaming query.

    ``progress_dir`` is the shared checkpoint location that a restarted query resumes from.
    ``interval`` sets a processing-time trigger such as '5 minutes'; without it, the query processes
    the available data and stops. ``state_partitions`` is fixed on the first run and defaults to the
    number of shuffle partitions.
    """

    progress_dir: str
    interval: str | None = None
    state_partitions: int | None = None


def read_file_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
    num_tasks: int | None = None,
) -> DataFrame:
    """Stream Parquet or CSV files from a landing directory, oldest first, in bounded micro-batches.

    Each batch is capped at ``num_tasks * BATCH_BYTES_PER_TASK`` bytes but has at least one file.
    ``num_tasks`` defaults to the number of shuffle partitions. Set ``files_per_batch`` to cap the
    file count instead, regardless of file size.
    """
    if files_per_batch is None:
        rate_limit = {
            "maxBytesPerTrigger": (num_tasks or get_shuffle_partitions(spark))
            * BATCH_BYTES_PER_TASK
        }
    else:
        rate_limit = {"maxFilesPerTrigger": files_per_batch}
    options = LANDING_FORMATS[file_format] | rate_limit
    return spark.readStream.load(
        storage.escape_glob(landing_dir), schema=schema, **options
    )


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch and an idempotency token.

    A replayed batch gets the same token.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = storage.read_marker(spark, f"{settings.progress_dir}/metadata")["id"]
        write_batch(batch_df, f"{query_id}-{batch_id}")

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", settings.progress_dir)
        .trigger(**trigger)
    )
    is_mounted = storage.qualify_path(spark, settings.progress_dir).startswith("file:")
    defaults = STATE_SETTINGS | (MOUNTED_FOLDER_SETTINGS if is_mounted else {})
    conf = {
        key: value for key, value in defaults.items() if not spark.conf.get(key, None)
    }
    if settings.state_partitions:
        conf["spark.sql.shuffle.partitions"] = str(settings.state_partitions)
    # The query copies the session configuration when it starts.
    with session_settings(spark, conf):
        return writer.start()
