"""Full refresh pipeline: raw CSV files to staging datasets, external tables and the star schema."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from landfall.concurrency import run_concurrently
from landfall.operators.reshape import union_all
from landfall.plans.staging import (
    DEFAULT_STAGING_RULE,
    STAGING_TABLES,
    RawFile,
    StagingRule,
    get_catalog_names,
    find_raw_files,
    register_staged,
    stage_file,
    build_staging_rules,
)
from landfall.plans.warehouse import (
    WAREHOUSE_TABLES,
    WarehouseTable,
    group_by_dependency_level,
    table_report,
)
from landfall.settings import Settings
from landfall.sources import storage
from landfall.sources.parquet import dataset_path

log = logging.getLogger(__name__)

STAGED_MARKER = "_staged.json"


def refresh_warehouse(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    staging_db: str,
    warehouse_db: str,
    *,
    rules: Mapping[str, StagingRule] | None = None,
    tables: Sequence[WarehouseTable] = WAREHOUSE_TABLES,
    required: Sequence[str] = STAGING_TABLES,
    resume: bool = True,
    keep_unchanged: bool = False,
    retries: int = 2,
    retry_delay: float = 10.0,
) -> DataFrame:
    """Rebuild staging and the warehouse, and return the row count of every table by layer.

    Nothing is written if a ``required`` staging table has no source file. A failed step is retried
    up to ``retries`` times, ``retry_delay`` seconds apart. If it still fails, the run aborts and
    downstream steps do not run. The next call resumes that run, skipping completed steps whose raw
    files and rules are unchanged. After a completed run, or with ``resume=False``, everything is
    rebuilt, except that ``keep_unchanged`` reuses unchanged staging datasets from any previous run.
    """
    settings = Settings(staging_db, warehouse_db, out_dir, raw_dir)
    rules = build_staging_rules() if rules is None else rules
    raw_files = list(find_raw_files(spark, raw_dir))
    catalog_names = get_catalog_names(raw_file.table_name for raw_file in raw_files)
    if missing := sorted(set(required) - set(catalog_names.values())):
        raise FileNotFoundError(f"{raw_dir} has no CSV file for: {', '.join(missing)}")

    staging = settings.staging(spark)
    warehouse = settings.warehouse(spark)
    if not resume:
        _close_run(spark, out_dir, "abandoned")
    run_id = _get_active_run_id(spark, out_dir)
    input_signatures = {
        raw_file.table_name: [
            raw_file.fingerprint,
            *rules.get(raw_file.stem, DEFAULT_STAGING_RULE).signature(),
        ]
        for raw_file in raw_files
    }

    def stage_and_register(raw_file: RawFile) -> None:
        marker_path = (
            f"{dataset_path(staging.folder, raw_file.table_name)}/{STAGED_MARKER}"
        )
        run_metadata = {"run": run_id, "input": input_signatures[raw_file.table_name]}
        marker = storage.read_marker(spark, marker_path) or {}
        is_unchanged = marker.get("input") == run_metadata["input"]
        is_up_to_date = is_unchanged and (keep_unchanged or marker["run"] == run_id)
        if not is_up_to_date:
            staged_df = stage_file(spark, raw_file, staging.folder, rules)
            # Omit the schema if partitioned: partition column types come from the directory names.
            is_partitioned = bool(
                rules.get(raw_file.stem, DEFAULT_STAGING_RULE).partition_by
            )
            marker = (
                run_metadata
                if is_partitioned
                else {**run_metadata, "schema": staged_df.schema.jsonValue()}
            )
            storage.write_marker(spark, marker_path, marker)
            log.info("Staged %s", raw_file.path)
        known_schemas = (
            {raw_file.table_name: StructType.fromJson(marker["schema"])}
            if "schema" in marker
            else {}
        )
        register_staged(staging, staging.folder, [raw_file.table_name], known_schemas)

    def build_table(table: WarehouseTable) -> None:
        run_metadata = {"run": run_id, "inputs": input_signatures}
        if warehouse.notes(table.name) != run_metadata:
            table.build(staging_db, warehouse, notes=run_metadata)
            log.info("Built %s.%s", warehouse_db, table.name)

    run_concurrently(
        spark, _with_retries(stage_and_register, retries, retry_delay), raw_files
    )
    for level_tables in group_by_dependency_level(tables):
        run_concurrently(
            spark, _with_retries(build_table, retries, retry_delay), level_tables
        )
    _close_run(spark, out_dir, "finished")

    reports_by_layer = {
        "staging": table_report(staging, list(catalog_names.values())),
        "warehouse": table_report(warehouse, [table.name for table in tables]),
    }
    return union_all(
        report_df.select(lit(layer).alias("layer"), "table_name", "row_count")
        for layer, report_df in reports_by_layer.items()
    )


def _get_active_run_id(spark: SparkSession, out_dir: str) -> int:
    """Return the ID of the active run, which stays the same until that run is closed."""
    marker_names = storage.list_child_names(spark, f"{out_dir}/runs")
    closed_run_ids = [
        int(name.removesuffix(".json"))
        for name in marker_names
        if name.endswith(".json")
    ]
    return max(closed_run_ids, default=0) + 1


def _close_run(spark: SparkSession, out_dir: str, outcome: str) -> None:
    marker_path = f"{out_dir}/runs/{_get_active_run_id(spark, out_dir):08d}.json"
    storage.write_marker(
        spark, marker_path, {"outcome": outcome, "closed_at": time.time()}
    )


def _with_retries(step: Callable, retries: int, retry_delay: float) -> Callable:
    """Wrap ``step`` to retry up to ``retries`` times before propagating the exception."""

    def wrapper(item: object) -> None:
        for _ in range(retries):
            try:
                return step(item)
            except Exception as error:
                log.warning("Trying again in %s s after: %.300s", retry_delay, error)
                time.sleep(retry_delay)
        return step(item)

    return wrapper
