"""Tests that corrections, compaction and file loads are atomic and rewrite only affected data."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date, datetime

import pytest

from landfall.deliveries.landing import LANDED_FACT, LEDGER, QUARANTINE, load_landed
from landfall.incremental import corrections
from landfall.plans.warehouse import FACT, TIME
from landfall.sources import storage, swaps
from landfall.sources.compaction import compact_table, get_partition_sizes
from landfall.sources.parquet import write_low_cardinality_partitions
from tests.raw_files import ARRIVALS_HEADER
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    assert_rows_equal,
    get_data_file_mtimes,
    collect_rows,
)


@contextmanager
def failing_moves(fails: Callable[[str], bool], crash: bool = False) -> Iterator[None]:
    """Inject and expect move errors for staged paths matching `fails`. `crash` disables rollback."""
    original_move = storage.move

    def move_or_fail(spark, source: str, target: str) -> None:
        if "/new/" in source and not source.endswith(".draft") and fails(source):
            raise OSError(INJECTED_FAILURE_MESSAGE)
        original_move(spark, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(storage, "move", move_or_fail)
        if crash:
            patch.setattr(swaps, "_undo", lambda *_: None)
        yield


def make_correction_record(cicid: int, arrdate: float) -> dict:
    metadata = {
        "update_id": cicid,
        "reported_at": datetime(2016, 1, 1),
        "withdrawn": False,
    }
    return {**metadata, "cicid": cicid, "arrdate": arrdate}


@pytest.fixture
def ranged(table, database, as_if_huge):
    """Return a warehouse whose fact table is split into several files, one per ID range."""
    rows = [{"cicid": 10_000 * n, "arrdate": float(n)} for n in range(40)]
    fact_df = FACT.transform(table("arrivals", rows))
    database.replace(FACT.name, corrections.repartition_by_id_range(fact_df))
    database.replace(TIME.name, TIME.transform(fact_df))
    return database


def test_unaffected_id_ranges_are_neither_joined_nor_rewritten(
    table, ranged, monkeypatch, tmp_path
):
    fact_dir = tmp_path / "database" / FACT.name
    mtimes_before = get_data_file_mtimes(fact_dir)
    joined_files = []
    original_join = corrections.join_lookup

    def spy_on_join(df, *args, **kwargs):
        joined_files.extend(df.inputFiles())
        return original_join(df, *args, **kwargs)

    monkeypatch.setattr(corrections, "join_lookup", spy_on_join)
    merged_df = corrections.apply_corrections(
        ranged, table("arrival_updates", [make_correction_record(0, 1.0)])
    )
    mtimes_after = get_data_file_mtimes(fact_dir)
    assert (
        len(mtimes_before) == 8
        and len(mtimes_before.items() - mtimes_after.items()) == len(joined_files) == 1
    )
    assert merged_df.count() == 40 and ranged.table(TIME.name).count() == 39


@pytest.mark.parametrize("failing_table", [FACT.name, TIME.name])
def test_failed_merge_rolls_back_fact_and_time_dimension(table, ranged, failing_table):
    mtimes_before = get_data_file_mtimes(ranged.folder)
    with failing_moves(lambda staged_path: f"/new/{failing_table}/" in staged_path):
        corrections.apply_corrections(
            ranged, table("arrival_updates", [make_correction_record(0, 99.0)])
        )
    assert mtimes_before and get_data_file_mtimes(ranged.folder) == mtimes_before
    assert ranged.table(FACT.name).count() == ranged.table(TIME.name).count() == 40


def test_next_merge_rolls_back_crashed_merge(table, ranged):
    with failing_moves(lambda staged_path: TIME.name in staged_path, crash=True):
        corrections.apply_corrections(
            ranged, table("arrival_updates", [make_correction_record(0, 99.0)])
        )
    merged_df = corrections.apply_corrections(
        ranged, table("arrival_updates", [make_correction_record(-1, 0.0)])
    )
    affected_df = merged_df.where("cicid <= 0").select("cicid", "arrival_date")
    assert_rows_equal(affected_df, [(0, date(1960, 1, 1)), (-1, date(1960, 1, 1))])
    assert ranged.table(TIME.name).count() == 40


def test_compaction_rewrites_only_fragmented_partitions_near_target_file_size(
    spark, database, tmp_path
):
    def make_partition(name: str, num_rows: int, num_files: int):
        return spark.range(num_rows, numPartitions=num_files).selectExpr(
            "xxhash64(id) n", f"'{name}' part"
        )

    df = (
        make_partition("tidy", 10, 1)
        .union(make_partition("small", 50, 5))
        .union(make_partition("large", 30_000, 12))
    )
    write_low_cardinality_partitions(df, str(tmp_path / "t"), by="part")
    database.register("t", str(tmp_path / "t"), df.schema, ["part"], "Some numbers")
    mtimes_before = get_data_file_mtimes(tmp_path / "t")
    original_schema = database.table("t").schema
    with failing_moves(lambda staged_path: "small" in staged_path):
        compact_table(database, "t", target_bytes=100_000)
    assert get_data_file_mtimes(tmp_path / "t") == mtimes_before

    compacted_df = compact_table(database, "t", target_bytes=100_000)
    assert (
        compacted_df.schema == original_schema
        and database.describe("t").description == "Some numbers"
    )
    assert_rows_equal(compacted_df, collect_rows(df))
    file_counts_df = get_partition_sizes(database, "t").drop("bytes")
    assert_rows_equal(
        file_counts_df, [("part=tidy", 1), ("part=small", 1), ("part=large", 3)]
    )
    assert [
        path[:9] for path in mtimes_before.keys() & get_data_file_mtimes(tmp_path / "t")
    ] == ["part=tidy"]


def test_landed_files_are_loaded_exactly_once_despite_a_crash(table, database):
    header = ARRIVALS_HEADER.strip()
    line_template = "1,101,AAA,{},1,OH,,30,2,F,1986,LA"
    lines_by_file = {
        1: [header, line_template.format(0), line_template.format(0), "1,2"],
        2: [
            header.upper(),
            line_template.format(0),
            line_template.format(1),
            line_template.format(""),
        ],
        3: [f"{header},cicid", line_template.format(5) + ",1"],
        4: [],
    }
    files_df = table(
        "input_files", [(n, f"input/arrivals-{n}.csv", 1, None) for n in lines_by_file]
    )
    lines_df = table(
        "input_lines",
        [
            (n, *numbered_line)
            for n in lines_by_file
            for numbered_line in enumerate(lines_by_file[n], 1)
        ],
    )
    load_landed(database, files_df.where("file_id = 1"), lines_df)
    with failing_moves(lambda staged_path: QUARANTINE in staged_path, crash=True):
        load_landed(database, files_df, lines_df)
    load_landed(database, files_df, lines_df)
    mtimes_before_rerun = get_data_file_mtimes(database.folder)
    load_landed(database, files_df, lines_df)
    assert (
        mtimes_before_rerun
        and get_data_file_mtimes(database.folder) == mtimes_before_rerun
    )

    first_date = date(1960, 1, 1)
    second_date = date(1960, 1, 2)
    expected = [
        (1, 1, True, 2, 1, first_date, first_date, 1),
        (2, 2, True, 3, 0, first_date, second_date, 3),
        (3, 2, False, 0, 1, None, None, 3),
        (4, 2, False, 0, 0, None, None, 3),
    ]
    assert_rows_equal(database.table(LEDGER), expected)
    assert database.table(LANDED_FACT).count() == 5
    assert_rows_equal(
        database.table(TIME.name).select("date"),
        [(first_date,), (second_date,), (None,)],
    )
    quarantined_df = database.table(QUARANTINE).drop("line_text")
    assert_rows_equal(quarantined_df, [(1, 4, "field_count"), (3, 2, "refused_file")])
