"""Streaming tests covering restarts, batch replay, crash recovery and late-arriving data."""

from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from landfall.domain.schemas import SCHEMAS
from landfall.plans.warehouse import FACT, TIME
from landfall.sources.catalog import Database
from landfall.streaming import corrections, weather
from landfall.streaming.runtime import STATE_SETTINGS, StreamSettings, read_file_stream
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    assert_rows_equal,
    get_data_file_mtimes,
    create_database,
    collect_rows,
    to_arrow,
)


class StreamHarness:
    """Writes input files and streams them, simulating an application restart on each run."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder

    def warehouse(self) -> Database:
        return create_database(self.spark, str(self.folder / "warehouse"))

    def run(self, start, **deliveries: list) -> Database:
        streams = []
        for table_name, rows in deliveries.items():
            landing_dir = self.folder / table_name
            landing_dir.mkdir(exist_ok=True)
            file_path = landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
            pq.write_table(to_arrow(rows, SCHEMAS[table_name]), file_path)
            streams.append(
                read_file_stream(
                    self.spark, str(landing_dir), SCHEMAS[table_name], files_per_batch=1
                )
            )
        warehouse = self.warehouse()
        settings = StreamSettings(str(self.folder / "progress"), state_partitions=2)
        start(*streams, warehouse, settings).awaitTermination()
        return warehouse

    def crash_after(self, target, method_name: str, start, **deliveries: list) -> None:
        """Run a batch that fails after the given method returns, so the next run replays it."""
        original_method = getattr(target, method_name)

        def call_then_fail(*args):
            original_method(*args)
            raise OSError(INJECTED_FAILURE_MESSAGE)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(target, method_name, call_then_fail)
            with pytest.raises(StreamingQueryException, match=INJECTED_FAILURE_MESSAGE):
                self.run(start, **deliveries)


@pytest.fixture
def feed(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


def update(
    update_id: int, cicid: int, day_offset: int, withdrawn: bool = False, **record
) -> dict:
    metadata = {
        "update_id": update_id,
        "reported_at": datetime(2016, 1, 1, 23) + timedelta(day_offset),
    }
    return {**metadata, "cicid": cicid, "withdrawn": withdrawn, **record}


def test_only_newer_updates_overwrite_or_restore_records(feed):
    start = corrections.track_corrections
    initial_updates = [
        update(1, 1, 5, i94addr="OH"),
        update(2, 2, 5, True),
        update(3, 3, 5, True),
    ]
    feed.run(start, arrival_updates=initial_updates)
    late_updates = [
        update(4, 1, 1, i94addr="IA"),
        update(5, 2, 1),
        update(6, 3, 5, i94addr="UT"),
        *initial_updates,
    ]
    result_df = corrections.current_records(
        feed.run(start, arrival_updates=late_updates)
    )
    assert_rows_equal(
        result_df.select("cicid", "update_id", "i94addr"), [(1, 1, "OH"), (3, 6, "UT")]
    )


@pytest.mark.parametrize("plans", ["spark", "as_if_huge"])
def test_departures_match_filings_regardless_of_ingestion_order(feed, request, plans):
    request.getfixturevalue(plans)

    def make_filing(cicid, **record):
        return {"cicid": cicid, "dtadfile": date(2016, 1, 1), **record}

    start = corrections.match_departures
    departure_reports = [
        update(n, 2, day_offset, depdate=1.0)
        for n, day_offset in enumerate([-1, 0, 180, 181])
    ]
    initial_filings = [make_filing(1), make_filing(1), make_filing(3, depdate=0.0)]
    feed.run(start, arrivals=initial_filings, arrival_updates=departure_reports)
    later_updates = [
        update(7, 1, 9, depdate=2.0),
        update(8, 1, 9),
        update(9, 1, 9, True, depdate=2.0),
    ]
    later_updates += [update(10, 3, 9, depdate=2.0), *departure_reports]
    feed.crash_after(
        Database,
        "append_once",
        start,
        arrivals=[make_filing(2)],
        arrival_updates=later_updates,
    )
    warehouse = feed.run(
        start, arrivals=[make_filing(1), make_filing(2)], arrival_updates=later_updates
    )
    matches_df = warehouse.table(corrections.MATCHES_TABLE).select(
        "cicid", "update_id", "lag_days"
    )
    assert_rows_equal(matches_df, [(2, 1, 0), (2, 2, 180), (1, 7, 9)])
    stored_events_df = warehouse.table(f"{corrections.MATCHES_TABLE}_events").select(
        "cicid", "update_id"
    )
    assert_rows_equal(
        stored_events_df,
        [(1, None), (2, None), *((2, n) for n in range(4)), (1, 7), (3, 10)],
    )


def test_departure_join_distributes_skewed_key_across_partitions(spark, as_if_huge):
    events_df = spark.range(4001, numPartitions=8).selectExpr(
        "7L AS cicid",
        "DATE '2016-01-01' AS day",
        "nullif(id, 0) AS update_id",
        "1D AS depdate",
    )
    matches_df = corrections._match_filings_to_reports(
        events_df, events_df, max_lag_days=180, small=False
    )
    rows_per_partition = Counter(
        collect_rows(matches_df.selectExpr("spark_partition_id()"))
    )
    assert rows_per_partition.total() == 4000 and len(rows_per_partition) > 3


def test_late_reading_updates_mean_for_a_past_year(feed, spark):
    def make_reading(day, temperature, country="United States"):
        return {"dt": day, "averagetemperature": temperature, "country": country}

    start = weather.track_weather
    feed.run(
        start,
        city_temperatures=[
            make_reading("1900-01-01", 1.0),
            make_reading("2017-01-01", None),
        ],
    )
    late_readings = [
        make_reading("1900-01-01", 4.0),
        make_reading("1900-02-01", 9.0, "Canada"),
        make_reading("?", 2.0),
    ]
    mtimes_before = get_data_file_mtimes(feed.folder)
    result_df = weather.current_weather(
        feed.run(start, city_temperatures=late_readings)
    )
    assert (
        mtimes_before
        and mtimes_before.items() < get_data_file_mtimes(feed.folder).items()
    )
    expected = [(1900, 2, 2.5), (2017, 0, None), (None, 1, 2.0)]
    assert_rows_equal(result_df.select("year", "readings", "avg_temperature"), expected)
    assert not any(spark.conf.get(key, None) for key in STATE_SETTINGS)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_single_correction_batch_appends_one_row(feed, tmp_path):
    start = corrections.track_corrections
    feed.run(start, arrival_updates=[update(n, n, 0) for n in range(50)])
    mtimes_before = get_data_file_mtimes(tmp_path)
    warehouse = feed.run(start, arrival_updates=[update(100, 7, 1, True)])
    assert corrections.current_records(warehouse).count() == 49
    assert (
        mtimes_before and mtimes_before.items() < get_data_file_mtimes(tmp_path).items()
    )
    new_files = get_data_file_mtimes(tmp_path).keys() - mtimes_before.keys()
    assert sum(pq.read_metadata(tmp_path / path).num_rows for path in new_files) == 1
