"""Command-line interface. Each command is one Spark application that a scheduler can launch."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from landfall.deliveries.capture import capture_delivery
from landfall.deliveries.landing import load_landed
from landfall.domain.schemas import SCHEMAS
from landfall.incremental.corrections import apply_corrections
from landfall.incremental.monthly_fact import DELIVERY, MONTH, add_delivery
from landfall.incremental.yearly_means import merge_readings
from landfall.plans import staging
from landfall.plans.marts import build_mart
from landfall.plans.refresh import refresh_warehouse
from landfall.plans.warehouse import (
    FACT,
    WAREHOUSE_TABLES,
    build_tables,
    compact_fact,
    table_report,
)
from landfall.quality.reconciliation import compute_control_totals, find_failed_totals
from landfall.registry import (
    STREAM_SOURCES,
    LIVE_VIEWS,
    STREAMS,
    available_jobs,
    get_job_options,
    parse_options,
)
from landfall.session import build_session
from landfall.settings import Settings
from landfall.source_tables import read_source, read_sources
from landfall.sources import storage
from landfall.sources.catalog import Database, run_templated_sql
from landfall.sources.compaction import (
    TARGET_FILE_BYTES,
    compact_table,
    get_partition_sizes,
)
from landfall.sources.parquet import (
    BACKUP_DIR,
    dataset_path,
    read_parquet,
    write_parquet,
)
from landfall.sources.swaps import list_closed_swaps
from landfall.streaming.runtime import LANDING_FORMATS, StreamSettings, read_file_stream
from landfall.workspace import checkpoint


def _staging(spark: SparkSession, settings: Settings) -> Database:
    """Return the staging database, registering all datasets in case the session is new."""
    database = settings.staging(spark)
    staging.register_staged(database, settings.staging_dir)
    return database


def _warehouse(spark: SparkSession, settings: Settings) -> Database:
    """Return the warehouse database, attaching all stored tables in case the session is new."""
    database = settings.warehouse(spark)
    database.attach_all()
    return database


def _refresh_warehouse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    settings = args.settings
    return refresh_warehouse(
        spark,
        settings.raw_dir,
        settings.out_dir,
        settings.staging_db,
        settings.warehouse_db,
        rules=staging.build_staging_rules(settings.files),
        resume=not args.restart,
        keep_unchanged=args.keep_unchanged,
        retries=args.retries,
        retry_delay=args.retry_delay,
    )


def _stage(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    settings = args.settings
    rules = (
        staging.STAGING_RULES
        if args.infer
        else staging.build_staging_rules(settings.files)
    )
    staged = staging.stage_folder(
        spark, settings.raw_dir, settings.staging_dir, args.only, rules
    )
    staging.register_staged(settings.staging(spark), settings.staging_dir, staged)
    return staging.schema_report(staged)


def _build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    staging_db = _staging(spark, args.settings)
    warehouse = _warehouse(spark, args.settings)
    tables = [
        table for table in WAREHOUSE_TABLES if not args.only or table.name in args.only
    ]
    build_tables(spark, staging_db.name, warehouse.name, warehouse.folder, tables)
    return table_report(warehouse, [table.name for table in tables]).drop("null_cells")


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    totals = compute_control_totals(
        _staging(spark, args.settings), _warehouse(spark, args.settings)
    )
    totals = checkpoint(totals)
    totals.orderBy("table_name", "measure").show(args.show)
    if failed := sorted(
        {row.table_name for row in find_failed_totals(totals).collect()}
    ):
        raise SystemExit(
            f"Not the same number of rows or dates as the source: {', '.join(failed)}"
        )


def _apply_corrections(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = args.settings.warehouse(spark)
    apply_corrections(warehouse, read_parquet(spark, args.dataset))
    return table_report(warehouse, [FACT.name]).drop("null_cells")


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = _warehouse(spark, args.settings)
    if args.table:
        compact_table(warehouse, args.table, args.target_mib << 20)
    else:
        compact_fact(warehouse)
    return get_partition_sizes(warehouse, args.table or FACT.name).orderBy("folder")


def _load_landed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    files, lines = read_sources(spark, args.data, "input_files", "input_lines")
    ledger = load_landed(args.settings.warehouse(spark), files, lines)
    return ledger.orderBy(ledger.run_no.desc(), "file_id")


def _add_arrivals(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    arrivals = read_parquet(spark, args.dataset)
    fact = add_delivery(args.settings.warehouse(spark), arrivals, args.delivery)
    return (
        fact.where(fact[DELIVERY] == args.delivery)
        .groupBy(MONTH)
        .count()
        .orderBy(MONTH)
    )


def _add_readings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    readings = read_parquet(spark, args.dataset)
    return merge_readings(args.settings.warehouse(spark), readings, args.delivery)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    staging_db = _staging(spark, args.settings)
    warehouse = _warehouse(spark, args.settings)
    for table, (view, read_view) in LIVE_VIEWS.items():
        if warehouse.has(table):
            read_view(warehouse).createOrReplaceTempView(view)
    if args.into:
        return build_mart(
            spark, args.settings, args.into, args.statement, args.description
        )
    return run_templated_sql(
        spark, args.statement, staging=staging_db.name, warehouse=warehouse.name
    )


def _list_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = args.settings.warehouse(spark)
    paths = [
        path for table in warehouse.attach_all() for path in warehouse.superseded(table)
    ]
    paths += list_closed_swaps(spark, warehouse.folder)
    if storage.exists(spark, backup_dir := f"{args.settings.staging_dir}/{BACKUP_DIR}"):
        paths.append(backup_dir)
    print(*paths, sep="\n")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = args.settings
    start_query, input_names = STREAMS[args.name]

    def read_input(name: str) -> DataFrame:
        if name not in STREAM_SOURCES:
            return read_source(spark, settings.staging_dir, name)
        landing_dir = f"{args.landing}/{name}"
        return read_file_stream(
            spark, landing_dir, SCHEMAS[name], args.files_per_batch, args.format
        )

    stream_settings = StreamSettings(
        f"{settings.out_dir}/streams/{args.name}", args.interval
    )
    start_query(
        *map(read_input, input_names), settings.warehouse(spark), stream_settings
    ).awaitTermination()


def _capture(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return capture_delivery(spark, args.settings.raw_dir, args.data)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = available_jobs()[args.job]
    output_kwargs = (
        {"out_dir": args.out} if "out_dir" in inspect.signature(job).parameters else {}
    )
    result = job(spark, args.data, **output_kwargs, **parse_options(job, args.set))
    return (
        write_parquet(result, dataset_path(args.out, args.job)) if args.out else result
    )


def _load_settings(path: str) -> Settings:
    try:
        settings = Settings.load(path)
        staging.build_staging_rules(settings.files)
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return settings


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "landfall", description="A warehouse of border arrivals."
    )
    parser.add_argument(
        "--show", type=int, default=60, help="rows of the result to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--settings", type=_load_settings, required=True, help="a JSON file"
        )
        subparser.set_defaults(action=action)
        return subparser

    _add_load_commands(add_command)
    _add_maintenance_commands(add_command)
    jobs = subparsers.add_parser(
        "jobs", help="list the jobs that 'run' takes, or describe one"
    )
    jobs.add_argument("job", nargs="?", choices=available_jobs(), metavar="job")
    run = subparsers.add_parser(
        "run", help="run one job over a folder of source tables"
    )
    run.add_argument("job", choices=available_jobs(), metavar="job")
    run.add_argument(
        "--data", required=True, help="a folder of extracts, staged or raw files"
    )
    run.add_argument(
        "--out", help="where to write the result and whatever else the job stores"
    )
    run.add_argument(
        "--set", nargs="+", default=[], metavar="NAME=VALUE", help="the job's options"
    )
    run.set_defaults(action=_run)
    return parser


def _add_load_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    refresh = add_command(
        "refresh", _refresh_warehouse, "stage all raw files and rebuild the warehouse"
    )
    refresh.add_argument(
        "--restart", action="store_true", help="don't resume a run that stopped"
    )
    refresh.add_argument(
        "--keep-unchanged", action="store_true", help="stage only changed files"
    )
    refresh.add_argument(
        "--retries", type=int, default=2, help="further tries of a failing step"
    )
    refresh.add_argument(
        "--retry-delay", type=float, default=10.0, help="seconds between tries"
    )

    capture = add_command(
        "capture", _capture, "store the raw files as tables for the delivery jobs"
    )
    capture.add_argument(
        "--data", required=True, help="the folder of source tables to write to"
    )

    stage = add_command(
        "stage", _stage, "stage raw CSV files as Parquet and register them"
    )
    stage.add_argument("--only", help="the one file to stage")
    stage.add_argument(
        "--infer", action="store_true", help="infer types, whatever is declared"
    )

    build = add_command(
        "build", _build, "rebuild the warehouse from the staged datasets"
    )
    table_names = [table.name for table in WAREHOUSE_TABLES]
    build.add_argument(
        "--only", nargs="+", choices=table_names, help="the tables to rebuild"
    )

    add_command(
        "reconcile", _reconcile, "compare the warehouse's control totals with staging's"
    )

    sql = add_command(
        "sql", _sql, "run SQL with the databases as :staging and :warehouse"
    )
    sql.add_argument("statement")
    sql.add_argument("--into", help="a warehouse table to replace with the result")
    sql.add_argument("--description", default="", help="that table's description")


def _add_maintenance_commands(
    add_command: Callable[..., argparse.ArgumentParser],
) -> None:
    correct = add_command(
        "correct", _apply_corrections, "merge a feed of corrections into the fact table"
    )
    correct.add_argument("dataset", help="a Parquet dataset of corrections")

    for subparser in (
        add_command(
            "add-arrivals", _add_arrivals, "add a delivery to the fact stored by month"
        ),
        add_command(
            "add-readings",
            _add_readings,
            "fold a delivery into the yearly temperature means",
        ),
    ):
        subparser.add_argument("dataset", help="the delivery, as a Parquet dataset")
        subparser.add_argument(
            "--delivery", required=True, help="its id; each id is loaded once"
        )

    stream = add_command(
        "stream", _stream, "keep a table current from the files that land"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--landing", required=True, help=f"the folder above {', '.join(STREAM_SOURCES)}"
    )
    stream.add_argument(
        "--interval", help="like '5 minutes'; without it, catch up and stop"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="by default, bounded by their bytes"
    )
    stream.add_argument("--format", choices=LANDING_FORMATS, default="parquet")

    landed = add_command(
        "load-landed", _load_landed, "load the arrival files that the ledger lacks"
    )
    landed.add_argument(
        "--data", required=True, help="a folder with input_files and input_lines"
    )

    compact = add_command(
        "compact", _compact, "merge the fact's small files, ordered by date"
    )
    compact.add_argument(
        "--table", help="instead, merge only this table's crowded folders"
    )
    compact.add_argument("--target-mib", type=int, default=TARGET_FILE_BYTES >> 20)
    add_command(
        "superseded",
        _list_superseded,
        "list the table versions that are no longer in use",
    )


def _describe_jobs(job_name: str | None) -> str:
    jobs = available_jobs()
    if not job_name:
        return "\n".join(
            f"{name:<29}{job.__doc__.splitlines()[0]}" for name, job in jobs.items()
        )
    defaults = get_job_options(jobs[job_name])
    options = [f"Option {name}, by default {value}" for name, value in defaults.items()]
    return "\n\n".join([inspect.getdoc(jobs[job_name]), *options])


def _validate_arguments(args: argparse.Namespace) -> None:
    """Fail fast on invalid arguments, before any cluster resources are requested."""
    if args.command in ("refresh", "stage", "capture") and not args.settings.raw_dir:
        raise ValueError(f"'{args.command}' needs raw_dir in the settings")
    if args.command == "run":
        parse_options(available_jobs()[args.job], args.set)
        if args.out and args.out.rstrip("/") == args.data.rstrip("/"):
            raise ValueError(
                "--out must differ from --data, or a job could replace its own input"
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        print(_describe_jobs(args.job))
        return
    try:
        _validate_arguments(args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("landfall").setLevel(logging.INFO)
    result = args.action(SparkSession.getActiveSession() or build_session(), args)
    if result is not None:
        result.show(args.show, truncate=40)
