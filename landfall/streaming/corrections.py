"""Streaming jobs that process corrections to arrival records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    floor,
    lit,
    sequence,
    to_date,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from landfall.domain.arrivals import RECORD_COLUMNS
from landfall.incremental.corrections import winning_updates
from landfall.operators.joins import fits_broadcast, join_lookup
from landfall.operators.reshape import union_all
from landfall.sources.catalog import Database
from landfall.streaming.runtime import StreamSettings, start_stream
from landfall.streaming.sinks import FoldingSink

CORRECTED_TABLE = "corrected_records"
MATCHES_TABLE = "departure_matches"


def track_corrections(
    updates: DataFrame,
    warehouse: Database,
    settings: StreamSettings,
    table: str = CORRECTED_TABLE,
) -> StreamingQuery:
    """Maintain the latest update for each record. Read the result with ``current_records``.

    Each micro-batch appends its latest updates to the table, which is the only state. Withdrawals
    are retained as tombstones, so a late-arriving older update cannot restore a withdrawn record.
    """
    description = "The corrections that may be the latest of their record"
    sink = FoldingSink(warehouse, table, updates.schema, description, winning_updates)
    return start_stream(updates, sink, settings)


def current_records(warehouse: Database, table: str = CORRECTED_TABLE) -> DataFrame:
    """Return the latest version of each non-withdrawn record, with its update ID and timestamp."""
    active_df = winning_updates(warehouse.table(table)).where(~col("withdrawn"))
    return active_df.select(*RECORD_COLUMNS, "update_id", "reported_at")


def match_departures(
    arrivals: DataFrame,
    updates: DataFrame,
    warehouse: Database,
    settings: StreamSettings,
    table: str = MATCHES_TABLE,
    max_lag_days: int = 180,
) -> StreamingQuery:
    """Join filings with no departure date to departure reports, appending each match exactly once.

    A report must be dated 0 to ``max_lag_days`` days after the filing, but events may arrive out of
    order and never expire. Deduplicated events are stored in ``<table>_events``, where filings have
    a null ``update_id``. Each micro-batch looks up only its own keys there and appends new events.
    """
    filings_df = arrivals.where(col("depdate").isNull()).selectExpr(
        "cicid", "dtadfile AS day"
    )
    reports_df = updates.where(~col("withdrawn") & col("depdate").isNotNull()).select(
        "cicid", to_date("reported_at").alias("day"), "update_id", "depdate"
    )
    events_df = union_all([filings_df.dropna(), reports_df])
    events_table = f"{table}_events"
    warehouse.create(
        events_table, events_df.schema, "Open filings and departure reports so far"
    )
    empty_df = warehouse.table(events_table).limit(0)
    schema = _match_filings_to_reports(
        empty_df, empty_df, max_lag_days, small=True
    ).schema
    warehouse.create(table, schema, "Open filings and later departures")

    def write_batch(batch_df: DataFrame, token: str) -> None:
        min_id, max_id, row_count = batch_df.agg(
            F.min("cicid"), F.max("cicid"), count("*")
        ).first()
        ids_df = batch_df.select("cicid").distinct()
        in_range_df = warehouse.table(events_table).where(
            col("cicid").between(min_id, max_id)
        )
        history_df = join_lookup(
            in_range_df,
            ids_df,
            ["cicid"],
            "semi",
            small=fits_broadcast(ids_df, row_count),
        )
        combined_df = union_all([history_df.withColumn("is_old", lit(True)), batch_df])
        is_new = F.max("is_old").isNull().alias("is_new")
        deduped_df = combined_df.groupBy(*batch_df.columns).agg(is_new).persist()
        try:
            new_df = deduped_df.where("is_new")
            old_df = deduped_df.where("NOT is_new")
            can_broadcast = fits_broadcast(deduped_df, 2 * deduped_df.count())
            match_dfs = [
                _match_filings_to_reports(*sides, max_lag_days, can_broadcast)
                for sides in ((deduped_df, new_df), (new_df, old_df))
            ]
            # Write matches first: once the events are stored, a replay cannot tell which were new.
            warehouse.append_once(table, union_all(match_dfs).hint("rebalance"), token)
            warehouse.append_once(
                events_table, new_df.drop("is_new").hint("rebalance"), token
            )
        finally:
            deduped_df.unpersist()

    return start_stream(events_df, write_batch, settings)


def _match_filings_to_reports(
    left_df: DataFrame, right_df: DataFrame, max_lag_days: int, small: bool
) -> DataFrame:
    """Range-join the filing events in ``left_df`` to the report events in ``right_df``.

    Dates are binned into periods. A record has at most one filing per day, so each period has few
    filings. Its report count is unbounded, so large numbers of reports are spread across all tasks.
    """

    def to_period(day: Column) -> Column:
        return floor(unix_date(day) / (max_lag_days + 1))

    day = col("day")
    is_filing = col("update_id").isNull()
    periods = explode(sequence(to_period(day), to_period(day + max_lag_days))).alias(
        "period"
    )
    filings_df = left_df.where(is_filing).select(
        "cicid", day.alias("dtadfile"), periods
    )
    reports_df = right_df.where(~is_filing).withColumn("period", to_period(day))
    return (
        join_lookup(reports_df, filings_df, ["cicid", "period"], "inner", small=small)
        .withColumn("lag_days", datediff(day, "dtadfile"))
        .where(col("lag_days").between(0, max_lag_days))
        .select("cicid", "dtadfile", "update_id", "depdate", "lag_days")
    )
