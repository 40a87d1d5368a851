"""Merge the corrections feed into the fact table, preview the merge, and build version history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, spark_partition_id, struct

from landfall.domain.arrivals import UPDATE_ORDER
from landfall.operators.changes import latest_per_key, multiset_diff
from landfall.operators.joins import fits_broadcast, join_lookup
from landfall.operators.ordering import OrderedGroups
from landfall.plans.star_schema import arrivals_fact
from landfall.plans.warehouse import FACT, TIME
from landfall.session import limit_task_size
from landfall.sources import storage
from landfall.sources.catalog import Database
from landfall.sources.parquet import write_parquet
from landfall.sources.swaps import SwapTransaction
from landfall.workspace import materialize

# A change in any of these columns starts a new version of a record.
TRACKED_COLUMNS = ("withdrawn", "i94addr", "depdate", "visatype")

# Corrections are matched to files using buckets of this many consecutive record ids.
ID_BUCKET_SIZE = 1024


def winning_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each record, regardless of delivery order."""
    return latest_per_key(updates, ["cicid"], UPDATE_ORDER)


def _ids_and_replacements(
    fact: DataFrame, updates: DataFrame
) -> tuple[DataFrame, bool, DataFrame]:
    """Return the corrected ids, whether they can be broadcast, and the replacement rows.

    The fact schema may have been inferred from a file, so each column is cast to the wider type.
    """
    with limit_task_size(updates):
        latest_updates, update_count = materialize(winning_updates(updates))
    replacements = arrivals_fact(latest_updates.where(~col("withdrawn")))
    widened = fact.unionByName(replacements)
    ids = latest_updates.to(widened.select("cicid").schema)
    return ids, fits_broadcast(ids, update_count), replacements.to(widened.schema)


def repartition_by_id_range(fact: DataFrame) -> DataFrame:
    """Range-partition rows so that each file holds a range of record ids, or part of a hot key."""
    with_partition_id = fact.withColumn("_input", spark_partition_id())
    return with_partition_id.repartitionByRange("cicid", "_input").drop("_input")


def _find_affected_files(fact: DataFrame, ids: DataFrame) -> list[str]:
    """Return the names of the fact files with a record id in the same bucket as any of ``ids``.

    Only the id column is read, and only each file's distinct buckets are shuffled.
    """
    bucket = floor(col("cicid") / ID_BUCKET_SIZE).alias("span")
    file_buckets = fact.select("_metadata.file_name", bucket).distinct()
    affected = file_buckets.join(ids.select(bucket).distinct(), "span", "semi")
    return [row.file_name for row in affected.select("file_name").distinct().collect()]


def apply_corrections(warehouse: Database, updates: DataFrame) -> DataFrame:
    """Merge corrections into the stored fact table and return it. A failed merge changes no rows.

    All rows of a corrected record are replaced by its latest update. New records are inserted and
    withdrawn records are deleted. Only the affected files are joined and rewritten; there are few
    if the table was written with ``repartition_by_id_range``. Corrections can change arrival dates,
    so the time dimension, if present, is rebuilt and committed in the same swap transaction.
    """
    spark = warehouse.spark
    swap = SwapTransaction(warehouse.spark, warehouse.folder)
    warehouse.attach(FACT.name)
    fact = warehouse.refresh(FACT.name)
    ids, can_broadcast, replacements = _ids_and_replacements(fact, updates)
    if fact.dtypes != replacements.dtypes:
        widened = repartition_by_id_range(fact.to(replacements.schema))
        fact = warehouse.replace(FACT.name, widened, FACT.description)

    affected_files = _find_affected_files(fact, ids)
    fact_dir = warehouse.location(FACT.name)
    paths = [storage.escape_glob(f"{fact_dir}/{name}") for name in affected_files]
    affected_rows = (
        spark.read.schema(fact.schema).parquet(*paths) if paths else fact.limit(0)
    )
    unchanged_rows = join_lookup(
        affected_rows, ids, ["cicid"], "anti", small=can_broadcast
    )
    # A broadcast join keeps the unchanged rows clustered by id range, but a shuffle join does not.
    if can_broadcast:
        merged = unchanged_rows.union(repartition_by_id_range(replacements))
    else:
        merged = repartition_by_id_range(unchanged_rows.union(replacements))
    replaced_files = {FACT.name: affected_files}
    staged = write_parquet(merged, f"{swap.drafts}/{FACT.name}")
    if warehouse.attach(TIME.name):
        unaffected_rows = fact.where(~col("_metadata.file_name").isin(affected_files))
        write_parquet(
            TIME.transform(unaffected_rows.union(staged)), f"{swap.drafts}/{TIME.name}"
        )
        replaced_files[TIME.name] = storage.list_data_files(
            spark, warehouse.location(TIME.name)
        )
    for table, file_names in replaced_files.items():
        location = warehouse.location(table)
        swap.retire(f"{location}/{name}" for name in file_names)
        swap.add_files(f"{swap.drafts}/{table}", location)
    swap.commit()
    for table in replaced_files:
        warehouse.refresh(table)
    return warehouse.table(FACT.name)


def correction_rows(fact: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the current fact rows of all corrected records, and their replacement rows."""
    ids, can_broadcast, replacements = _ids_and_replacements(fact, updates)
    current = join_lookup(
        fact.to(replacements.schema), ids, ["cicid"], "semi", small=can_broadcast
    )
    return current, replacements


def correction_diff(fact: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the fact rows that corrections would add or remove, in ``multiset_diff`` format.

    Only corrected records can differ, so the rest of the fact table is not compared.
    """
    return multiset_diff(*correction_rows(fact, updates))


def version_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per record version, with its validity period.

    An update that changes no tracked column does not create a version. This also deduplicates
    redelivered updates, since a duplicate sorts next to its original.
    """
    tracked = updates.select("cicid", *UPDATE_ORDER, *TRACKED_COLUMNS)
    versions = (
        OrderedGroups.of(tracked, ["cicid"], UPDATE_ORDER)
        .with_previous("previous", *TRACKED_COLUMNS)
        .where(~col("previous").eqNullSafe(struct(*TRACKED_COLUMNS)))
        .with_running_total("version", lit(1))
        .with_next("next", "reported_at")
    )
    return versions.rows.select(
        "cicid",
        col("version").cast("int"),
        "update_id",
        *TRACKED_COLUMNS,
        col("reported_at").alias("valid_from"),
        col("next.reported_at").alias("valid_to"),
        col("next").isNull().alias("is_current"),
    )
