"""The fact table partitioned by arrival month, so late records affect only their own partitions."""

from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, regexp_extract

from landfall.functions.dates import month_start
from landfall.operators.changes import count_row_occurrences
from landfall.operators.reshape import group_sum, union_all
from landfall.plans.star_schema import arrivals_fact
from landfall.sources import storage
from landfall.sources.catalog import Database
from landfall.sources.compaction import (
    TARGET_FILE_BYTES,
    compact_table,
    get_partition_sizes,
)
from landfall.sources.parquet import read_parquet, overwrite_partitions
from landfall.workspace import checkpoint

MONTH = "arrival_month"
DELIVERY = "delivery"
MONTHLY_TABLE = "f_immigration_monthly"


def _build_delivery_rows(arrivals: DataFrame, delivery_id: str) -> DataFrame:
    partition_cols = {
        MONTH: month_start(col("arrival_date")),
        DELIVERY: lit(delivery_id),
    }
    return arrivals_fact(arrivals).withColumns(partition_cols)


def add_delivery(
    warehouse: Database, arrivals: DataFrame, delivery_id: str
) -> DataFrame:
    """Load a delivery into the monthly fact table, creating it if needed, and return the table."""
    schema = _build_delivery_rows(arrivals, delivery_id).schema
    warehouse.create(
        MONTHLY_TABLE, schema, "The fact by month and delivery", [MONTH, DELIVERY]
    )
    load_delivery(arrivals, warehouse.location(MONTHLY_TABLE), delivery_id)
    warehouse.find_partitions(MONTHLY_TABLE)
    return warehouse.table(MONTHLY_TABLE)


def load_delivery(arrivals: DataFrame, path: str, delivery_id: str) -> DataFrame:
    """Load a delivery into the fact table at ``path`` exactly once, and return the full table.

    Each delivery has its own subpartition within each month. No existing file is read or rewritten,
    so the cost depends only on the delivery. Retrying a failed delivery overwrites its partial
    output; resubmitting one that is already loaded is a no-op.
    """
    spark = arrivals.sparkSession
    delivery_rows = _build_delivery_rows(arrivals, delivery_id)
    marker_path = f"{path}/_deliveries/{quote(delivery_id, safe='')}.json"
    if storage.read_marker(spark, marker_path) is None:
        overwrite_partitions(delivery_rows, path, [MONTH, DELIVERY])
        storage.write_marker(spark, marker_path, {DELIVERY: delivery_id})
    return read_parquet(spark, path, delivery_rows.schema).drop(DELIVERY)


def compare_monthly_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare monthly row counts of two fact table snapshots, flagging the counts that changed."""
    counts = count_row_occurrences(
        rows_before=before.select(MONTH), rows_after=after.select(MONTH)
    )
    return counts.withColumn("touched", col("rows_after") != col("rows_before"))


def compact_months(
    warehouse: Database,
    table: str = MONTHLY_TABLE,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact a monthly fact table; report per-month row counts and before/after file counts."""
    month = (
        regexp_extract("folder", f"^{MONTH}=([^/]*)", 1).try_cast("date").alias(MONTH)
    )
    sizes_before = checkpoint(
        get_partition_sizes(warehouse, table).select(month, "files", "bytes")
    )
    fact = compact_table(warehouse, table, target_bytes)
    row_counts = fact.groupBy(*fact.drop(DELIVERY).columns).agg(
        count("*").alias("row_count")
    )
    metric_dfs = [
        row_counts.select(MONTH, "row_count", lit(1).alias("distinct_rows")),
        sizes_before.toDF(MONTH, "files_before", "bytes_before"),
        get_partition_sizes(warehouse, table).select(
            month, col("files").alias("files_after")
        ),
    ]
    metrics = union_all(metric_dfs)
    return group_sum(metrics, [MONTH], metrics.drop(MONTH).columns)
