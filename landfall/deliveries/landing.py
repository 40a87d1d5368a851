"""Incremental load of arrival files, each exactly once, with a ledger accounting for every line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    sort_array,
    transform,
)

from landfall.deliveries.arrival_files import ARRIVALS_PREFIX, validate_lines
from landfall.deliveries.lines import LINE_KEY, select_csv_files, parse_file_headers
from landfall.domain.arrivals import RECORD_COLUMNS, RECORD_TYPES
from landfall.operators.joins import join_lookup, join_null_safe
from landfall.plans.star_schema import arrivals_fact, time_dimension
from landfall.plans.warehouse import TIME
from landfall.sources import storage
from landfall.sources.catalog import Database
from landfall.sources.parquet import dataset_path, write_datasets
from landfall.sources.swaps import SwapTransaction
from landfall.workspace import materialize

LANDED_FACT = "f_immigration_landed"
QUARANTINE = "quarantined_lines"
LEDGER = "delivery_ledger"
DESCRIPTIONS = {
    TIME.name: TIME.description,
    LANDED_FACT: "The fact, with the file and line of each row",
    QUARANTINE: "Delivered lines that were not loaded, and why",
    LEDGER: "What became of each delivered arrival file",
}


def load_landed(warehouse: Database, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Load the arrival files not yet recorded in the ledger, and return the ledger.

    New fact, quarantine, time dimension and ledger rows are committed in one swap transaction, so a
    failed run leaves no partial writes and is safe to retry. Without new files, no table changes.
    """
    spark = warehouse.spark
    runs_dir = f"{warehouse.folder}/{LEDGER}/_runs"
    swap = SwapTransaction(spark, warehouse.folder)
    run_no = len(storage.list_data_files(spark, runs_dir)) + 1
    is_first_run = not warehouse.attach(LEDGER)
    new_files = (
        files
        if is_first_run
        else files.join(warehouse.refresh(LEDGER), "file_id", "anti")
    )
    validated_files, file_count = materialize(_validate_file_headers(new_files, lines))

    staged = {}
    if file_count or is_first_run:
        staged = write_datasets(
            swap.drafts, **_split_fact_and_quarantine(validated_files, lines)
        )
        dates = time_dimension(staged[LANDED_FACT])
        warehouse.create(TIME.name, dates.schema, TIME.description)
        existing_dates = warehouse.refresh(TIME.name).select("date")
        new_dates = join_null_safe(dates, existing_dates, ["date"], "anti")
        staged |= write_datasets(swap.drafts, **{TIME.name: new_dates})
        calendar_rows = existing_dates.count() + staged[TIME.name].count()
        entries = _build_ledger_entries(validated_files, staged, run_no, calendar_rows)
        staged |= write_datasets(swap.drafts, **{LEDGER: entries})
    for table, df in staged.items():
        warehouse.create(table, df.schema, DESCRIPTIONS[table])
        swap.add_files(dataset_path(swap.drafts, table), warehouse.location(table))
    storage.write_marker(spark, f"{swap.drafts}/run.json", {"files": file_count})
    swap.add(f"{swap.drafts}/run.json", f"{runs_dir}/{run_no:08d}.json")
    swap.commit()
    for table in staged:
        warehouse.refresh(table)
    return warehouse.table(LEDGER)


def _validate_file_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Flag each arrival file as ``accepted`` if its header has every record column exactly once."""
    arrival_files = select_csv_files(files, ARRIVALS_PREFIX)
    matched_names = F.filter(
        transform("names", lower), lambda name: name.isin(*RECORD_COLUMNS)
    )
    accepted = sort_array(matched_names).eqNullSafe(lit(sorted(RECORD_COLUMNS)))
    with_headers = arrival_files.join(
        parse_file_headers(arrival_files, lines), "file_id", "left"
    )
    return with_headers.select("file_id", "object_name", accepted.alias("accepted"))


def _split_fact_and_quarantine(
    files: DataFrame, lines: DataFrame
) -> dict[str, DataFrame]:
    """Split all non-header lines of the validated files into fact rows and quarantine rows."""
    validated, _ = materialize(validate_lines(files.where("accepted"), lines))
    casts = {name: col(name).try_cast(dtype) for name, dtype in RECORD_TYPES.items()}
    invalid = validated.where("status <> 'ok'").select(*LINE_KEY, "line_text", "status")
    rejected_files = files.where("NOT accepted").select("file_id")
    rejected = join_lookup(
        lines.where("line_no > 1"), rejected_files, ["file_id"], "semi"
    )
    quarantined = invalid.union(
        rejected.select(*LINE_KEY, "line_text", lit("refused_file"))
    )
    return {
        LANDED_FACT: arrivals_fact(
            validated.where("status = 'ok'").withColumns(casts), LINE_KEY
        ),
        QUARANTINE: quarantined.withColumnRenamed("status", "reason"),
    }


def _build_ledger_entries(
    validated_files: DataFrame,
    staged: dict[str, DataFrame],
    run_no: int,
    calendar_rows: int,
) -> DataFrame:
    """Build one ledger row per file, with counts taken from the rows actually written."""
    fact_stats = (
        staged[LANDED_FACT]
        .groupBy("file_id")
        .agg(
            count("*").alias("fact_rows"),
            F.min("arrival_date").alias("first_arrival"),
            F.max("arrival_date").alias("last_arrival"),
        )
    )
    quarantine_counts = staged[QUARANTINE].groupBy("file_id").count()
    return (
        validated_files.join(fact_stats, "file_id", "left")
        .join(quarantine_counts, "file_id", "left")
        .select(
            "file_id",
            lit(run_no).alias("run_no"),
            "accepted",
            coalesce("fact_rows", lit(0)).alias("fact_rows"),
            coalesce("count", lit(0)).alias("quarantined_lines"),
            "first_arrival",
            "last_arrival",
            lit(calendar_rows).cast("bigint").alias("calendar_rows"),
        )
    )
