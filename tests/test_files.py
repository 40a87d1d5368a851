"""Tests for CSV ingestion, file discovery and Parquet datasets."""

import csv
import gzip
import random
from dataclasses import replace
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from landfall.deliveries.capture import capture_delivery
from landfall.plans.staging import DEFAULT_STAGING_RULE, StagingRule, convert_csv
from landfall.session import session_settings
from landfall.sources import csv_files, storage
from landfall.sources.csv_files import read_csv
from landfall.sources.csv_records import split_records
from landfall.sources.discovery import resolve_csv_inputs, list_folder
from landfall.sources.parquet import (
    append_once,
    read_parquet,
    read_table,
    write_parquet,
)
from tests.awkward_tables import TEXTS
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    assert_rows_equal,
    get_data_file_mtimes,
    inject_failure,
    create_df,
    count_spark_jobs,
    collect_rows,
)

MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
SMALL_PARTITION_SETTINGS = {
    MAX_PARTITION_BYTES_SETTING: "500",
    "spark.sql.files.openCostInBytes": "1",
}
TYPED_RULE = StagingRule(schema="n int, a string, b int")
ALL_STRINGS_RULE = StagingRule(infer=False)
TRAILING_STRING_RULE = StagingRule(schema="n int, a string, b string")
LINE_ENDS = st.sampled_from(["\n", "\r\n"])
FIELDS = st.lists(st.sampled_from([*'x", é\n\r\\', "\r\n", "y" * 50]), max_size=5).map(
    "".join
)
RECORDS = st.lists(st.tuples(FIELDS, FIELDS, FIELDS), min_size=3, max_size=12)


@pytest.fixture(params=[{}, SMALL_PARTITION_SETTINGS], ids=["one block", "many blocks"])
def blocks(spark, request):
    with session_settings(spark, request.param):
        yield


def write_csv(path, rows, line_ending="\n") -> str:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_ending).writerows([("n", "a", "b"), *rows])
    return str(path)


def generate_edge_case_records(count: int) -> list[tuple]:
    rng = random.Random(count)
    values = [*filter(None, TEXTS), None, "\n\n", "n,a,b\n" * 300, "x" * 1500]
    return [(n, rng.choice(values), rng.choice(values)) for n in range(count)]


def test_types_are_inferred_from_all_rows_unless_declared(spark, tmp_path):
    path = tmp_path / "a.csv"
    path.write_text("n;code;day;late\n" + "1;007;2016-02-29;1\n" * 2000 + "2;008;;NA\n")
    inferred_df = read_csv(spark, str(path), sep=";")
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "int",
        "int",
        "date",
        "string",
    ]
    declared_df = read_csv(spark, str(path), sep=";", schema="CODE string, absent int")
    assert_rows_equal(
        declared_df.distinct(),
        [(1, "007", date(2016, 2, 29), "1"), (2, "008", None, "NA")],
    )
    no_inference_df = read_csv(
        spark, str(path), sep=";", schema="n double", infer=False
    )
    assert [dtype for _, dtype in no_inference_df.dtypes] == [
        "double",
        "string",
        "string",
        "string",
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reading_part_files_preserves_all_values(spark, tmp_path, line_end):
    records = generate_edge_case_records(80)
    write_csv(tmp_path / "a.csv" / "0.csv", records[:40], line_end)
    write_csv(tmp_path / "a.csv" / "1.csv", records[40:], line_end)
    write_csv(tmp_path / "a.csv" / "2.csv", [], line_end)
    assert_rows_equal(read_csv(spark, str(tmp_path / "a.csv")), records)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_multiline_csv_is_read_in_parallel(spark, tmp_path, line_end, as_if_huge):
    records = generate_edge_case_records(60)
    path = write_csv(tmp_path / "a.csv", records, line_end)
    with session_settings(spark, SMALL_PARTITION_SETTINGS):
        df = read_csv(spark, path)
        assert_rows_equal(df, records)
        assert df.columns == ["n", "a", "b"] and df.rdd.getNumPartitions() > 3


@pytest.mark.parametrize("value", ["plain", '"two\nlines"'])
@pytest.mark.parametrize("names", ["a,b,c", "city,addr1,state", "a,,c"])
def test_rejects_part_file_with_reordered_columns(
    spark, tmp_path, blocks, names, value
):
    for part_index, header in enumerate([names, ",".join(reversed(names.split(",")))]):
        (tmp_path / f"{part_index}.csv").write_text(
            f"{header}\n" + f"1,{value},2\n" * 150
        )
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), infer=False).collect()


def test_missing_trailing_newline_does_not_merge_records_across_files(
    spark, tmp_path, blocks
):
    records = [(n, "x\r\ny", "z") for n in range(900)]
    for part_index in range(3):
        path = tmp_path / "a.csv" / f"{part_index}.csv"
        write_csv(path, records[part_index::3], "\r\n")
        path.write_bytes(path.read_bytes().removesuffix(b"\r\n"))
    assert_rows_equal(
        convert_csv(spark, str(tmp_path / "a.csv"), str(tmp_path / "out")), records
    )


def test_quote_inside_unquoted_field_is_literal(spark, tmp_path, blocks):
    lines = ["n,a,b", '0,5" disk,z', *(f'{n},"x\ny",z' for n in range(1, 400))]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    staged_df = convert_csv(spark, str(tmp_path / "a.csv"), str(tmp_path / "out"))
    assert_rows_equal(
        staged_df, [(0, '5" disk', "z"), *((n, "x\ny", "z") for n in range(1, 400))]
    )


@given(
    pieces=st.lists(
        st.tuples(RECORDS, LINE_ENDS, st.booleans()), min_size=1, max_size=3
    ),
    block_bytes=st.sampled_from([40, 150, 1 << 20]),
)
def test_read_csv_matches_python_csv_module(
    spark, tmp_path_factory, pieces, block_bytes
):
    folder = tmp_path_factory.mktemp("pieces")
    expected = []
    for part_index, (records, line_end, has_trailing_newline) in enumerate(pieces):
        path = folder / f"{part_index}.csv"
        write_csv(path, records, line_end)
        path.write_bytes(
            path.read_bytes().removesuffix(
                b"" if has_trailing_newline else line_end.encode()
            )
        )
        with path.open(newline="", encoding="utf-8") as file:
            expected += [
                tuple(field or None for field in row) for row in csv.reader(file)
            ][1:]
    with session_settings(
        spark,
        SMALL_PARTITION_SETTINGS | {MAX_PARTITION_BYTES_SETTING: str(block_bytes)},
    ):
        assert_rows_equal(read_csv(spark, str(folder), infer=False), expected)


def test_parallel_read_with_mixed_line_endings_shuffles_only_block_boundaries(
    spark, tmp_path
):
    records = [(n, "x\ny", "z") for n in range(600)]
    write_csv(tmp_path / "0.csv", records[:300], "\n")
    write_csv(tmp_path / "1.csv", records[300:], "\r\n")
    with session_settings(spark, SMALL_PARTITION_SETTINGS):
        assert_rows_equal(read_csv(spark, str(tmp_path)), records)
        files = split_records(spark, str(tmp_path))[1].inputFiles()
    non_boundary_files = [file for file in files if "at_edge=false" in file]
    assert (
        len(non_boundary_files) > 10
        and spark.read.parquet(*non_boundary_files).count() > 550
    )


@pytest.mark.parametrize(
    "rule", [DEFAULT_STAGING_RULE, TYPED_RULE, StagingRule(infer=False)]
)
@pytest.mark.parametrize("value", ["x", "x\ny"])
def test_skips_repeated_header_in_concatenated_file(spark, tmp_path, rule, value):
    records = [(1, value, 2), ("n", "a", "b"), (None, "a", None)]
    staged_df = convert_csv(
        spark, write_csv(tmp_path / "a.csv", records), str(tmp_path / "out"), rule
    )
    first_row = (1, value, 2) if rule.infer else ("1", value, "2")
    assert_rows_equal(staged_df, [first_row, records[2]])


@pytest.mark.parametrize("rule", [DEFAULT_STAGING_RULE, TYPED_RULE])
def test_ragged_row_raises_and_preserves_existing_dataset(spark, tmp_path, rule):
    target = str(tmp_path / "out")
    convert_csv(spark, write_csv(tmp_path / "a.csv", [(0, "earlier", 0)]), target, rule)
    source = write_csv(tmp_path / "a.csv", [(1, "x", 2), (3, "y", 4, "EXTRA")])
    with pytest.raises(PySparkException, match="3,y,4,EXTRA"):
        convert_csv(spark, source, target, rule)
    assert_rows_equal(read_parquet(spark, target), [(0, "earlier", 0)])
    permissive_df = convert_csv(spark, source, target, replace(rule, ragged=True))
    assert_rows_equal(permissive_df, [(1, "x", 2), (3, "y", 4)])


def test_empty_and_duplicate_column_names_get_positional_suffixes(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",n,n\n1,2,3\n")
    df = read_csv(spark, str(tmp_path / "a.csv"))
    assert df.columns == ["_c0", "n1", "n2"] and collect_rows(df) == [(1, 2, 3)]


def test_large_csv_without_multiline_values_is_split_without_copying(spark, tmp_path):
    records = [(n, 'a "b", c', " x ") for n in range(300)]
    path = write_csv(tmp_path / "a.csv", records)
    with session_settings(spark, SMALL_PARTITION_SETTINGS):
        df = read_csv(spark, path)
        assert_rows_equal(df, records)
        assert df.inputFiles()[0].endswith("/a.csv") and df.rdd.getNumPartitions() > 3


def test_file_matching_declared_schema_is_read_once(spark, tmp_path, monkeypatch):
    records = [(1, 'a "b", c', 2), (None, None, None)]
    monkeypatch.setattr(
        csv_files, "has_line_breaks", lambda *_: pytest.fail("scanned first")
    )
    source = write_csv(tmp_path / "a.csv", records)
    assert_rows_equal(
        convert_csv(spark, source, str(tmp_path / "out"), TYPED_RULE), records
    )


@pytest.mark.parametrize("text", ["x\ny", "x\r\ny", "\n", "x,1\n2,y", '"\n"'])
@pytest.mark.parametrize("kept", [["n", "a", "b"], ["n"]])
def test_detects_multiline_values_without_prescan(spark, tmp_path, text, kept):
    records = [(1, text, 2), (3, "plain", 4)]
    rule = replace(TYPED_RULE, infer=False, transform=lambda df: df.select(*kept))
    staged_df = convert_csv(
        spark, write_csv(tmp_path / "a.csv", records), str(tmp_path / "out"), rule
    )
    assert_rows_equal(staged_df, [record[: len(kept)] for record in records])


@pytest.mark.parametrize("rule", [ALL_STRINGS_RULE, TRAILING_STRING_RULE])
def test_file_with_trailing_string_column_is_read_once(spark, tmp_path, rule):
    records = [(1, 'a "b", c', '5"'), (1, 'a "b", c', '5"'), (None, None, None)]
    source = tmp_path / "a [1] %41+.csv"
    target = str(tmp_path / "out")
    write_csv(source / "0.csv", records, "\n")
    write_csv(source / "1.csv", records, "\r\n")
    write_csv(source / "2.csv", [])
    # One Spark job reads the header, and one converts the file.
    assert (
        count_spark_jobs(spark, lambda: convert_csv(spark, str(source), target, rule))
        == 2
    )
    assert_rows_equal(
        read_parquet(spark, target).selectExpr("int(n)", "a", "b"), records * 2
    )


# Synthetic test files, some of which are deliberately corrupted.
EDGE_CASE_CSV_FILES = {
    "no rows": {"0.csv": b"n,a,b"},
    "nulls and repeats": {"0.csv": b'n,a,b\n,,\n1,"",\n1,x,y\n1,x,y\nn,a,b\n'},
    "blank lines": {"0.csv": b"\n \nn,a,b\n\n\t\n \x00\n1, x ,\t\n"},
    "odd bytes": {"0.csv": b"\xef\xbb\xbfn,a,b\r1,\xff,\x00y\r2,#,\xef\xbf\xbf\r"},
    "break between whole lines": {"0.csv": b'n,a,b\n1,x,"y\n2,x,z"\n3,x,y\n'},
    "break in the header": {"0.csv": b'n,a,"b\nc"\n1,x,y\n'},
    "unclosed quote": {"0.csv": b'n,a,b\n1,x,"y\n2,x,z\n'},
    "other spelling": {"0.csv": b"n,a,b\n1,x,y\n1,x,y\n", "1.csv": b'"N",A,b\n2,x,z\n'},
    "compressed": {
        "0.csv": b"n,a,b\n1,x,y\n",
        "1.csv.gz": gzip.compress(b"n,a,b\n2,x,z\n"),
    },
    "partitioned": {"year=2016/0.csv": b"n,a,b\n1,x,y\n"},
}


@pytest.mark.parametrize("rule", [ALL_STRINGS_RULE, TRAILING_STRING_RULE])
@pytest.mark.parametrize("case", EDGE_CASE_CSV_FILES)
def test_staging_edge_case_files_matches_prescanned_read(spark, tmp_path, rule, case):
    source = tmp_path / "a.csv"
    for name, content in EDGE_CASE_CSV_FILES[case].items():
        (source / name).parent.mkdir(parents=True, exist_ok=True)
        (source / name).write_bytes(content)
    prescanned_df = read_csv(
        spark, str(source), schema=rule.schema, infer=rule.infer, strict=True
    )
    staged_df = convert_csv(spark, str(source), str(tmp_path / "out"), rule)
    assert staged_df.dtypes == prescanned_df.dtypes
    assert_rows_equal(staged_df, collect_rows(prescanned_df))


@pytest.mark.parametrize(
    ("pieces", "error"),
    [
        # Synthetic test files, deliberately corrupted.
        (["n,a,b\n1,x,y\n", "n,b,a\n2,x,y\n"], "header does not conform"),
        (["n,a,b\n1,x,y\n", "n,a,bc\n"], "header does not conform"),
        (['"n"x,a,b\n1,x,y\n'], "header does not conform"),
        (["\t\nn\n1\n"], "header does not conform"),
        (["n,a,b\n1,x,y\n", "n,a,b\n2,short\n"], "2,short"),
    ],
)
def test_staging_as_strings_rejects_nonconforming_part_file(
    spark, tmp_path, pieces, error
):
    (tmp_path / "a.csv").mkdir()
    for part_index, content in enumerate(pieces):
        (tmp_path / "a.csv" / f"{part_index}.csv").write_text(content)
    with pytest.raises(Exception, match=error):
        convert_csv(
            spark, str(tmp_path / "a.csv"), str(tmp_path / "out"), ALL_STRINGS_RULE
        )


def test_declared_type_mismatch_does_not_lose_data(spark, tmp_path):
    source = write_csv(tmp_path / "a.csv", [(1.5, "007", "many")])
    target = str(tmp_path / "out")
    assert_rows_equal(
        convert_csv(spark, source, target, TYPED_RULE), [(1.5, "007", "many")]
    )
    with pytest.raises(Exception, match=csv_files.MALFORMED_LINE_MESSAGE):
        convert_csv(spark, source, target, replace(TYPED_RULE, infer=False))


@pytest.mark.parametrize(
    ("usual", "last"),
    [
        ("7", "8"),
        ("7", "5000000000"),
        ("7", "7.5"),
        ("7", "NA"),
        ("7", "7\n8"),
        ("x\ny", "7"),
        ("", "7"),
        ("1" * 25, "1.5"),
        ("true", "1"),
        ("2016-02-29", "2016"),
        ("2016-02-29", "2016-02-29 10:00:00"),
    ],
)
def test_staged_schema_accounts_for_rows_beyond_sample(spark, tmp_path, usual, last):
    records = [(1, usual, 2)] * csv_files.SCHEMA_SAMPLE_LINES + [(1, last, 2)]
    source = write_csv(tmp_path / "a.csv", records)
    staged_df = convert_csv(spark, source, str(tmp_path / "out"))
    inferred_df = read_csv(spark, source)
    assert staged_df.dtypes == inferred_df.dtypes
    assert_rows_equal(staged_df, collect_rows(inferred_df))


def test_capture_preserves_line_numbers_across_blocks(spark, tmp_path):
    lines_by_file = {
        "a b.csv": [f"{n},x" if n % 7 else "" for n in range(600)],
        "sub/c.csv": ["h", "1"],
    }
    (tmp_path / "raw" / "sub").mkdir(parents=True)
    for name, lines in {**lines_by_file, "notes.txt": ["Not a table."]}.items():
        (tmp_path / "raw" / name).write_text("".join(f"{line}\r\n" for line in lines))
    with session_settings(spark, SMALL_PARTITION_SETTINGS):
        files_df = capture_delivery(
            spark, str(tmp_path / "raw"), str(tmp_path / "data")
        )
    result_df = files_df.join(
        read_table(spark, str(tmp_path / "data"), "input_lines"), "file_id", "left"
    )
    expected = [
        (f"input/{name}", *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, 1)
    ]
    expected.append(("input/notes.txt", None, None))
    assert_rows_equal(result_df.select("object_name", "line_no", "line_text"), expected)


def test_overwrite_rejects_non_dataset_paths(spark, tmp_path):
    (tmp_path / "report.txt").write_text("Not a dataset.")
    for path in (tmp_path, tmp_path / "report.txt"):
        with pytest.raises(FileExistsError):
            write_parquet(spark.range(1), str(path))
    assert (tmp_path / "report.txt").read_text() == "Not a dataset."


def test_discovers_csv_files_and_part_file_directories(spark, tmp_path):
    root = tmp_path / "raw [1] %41"
    names = [
        "A-b.csv",
        "a_B.csv",
        "sub/Ü x.csv",
        "big.csv/part-0",
        "big.csv/part-1.csv",
    ]
    for name in [*names, "notes.txt", "upper.CSV", "_hidden.csv", "big.csv/_SUCCESS"]:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("a\n1\n")
    (root / "empty.csv").touch()
    result_df = resolve_csv_inputs(list_folder(spark, str(root)), prefix="").drop(
        "fingerprint"
    )
    expected = [
        ("A-b.csv", 4, "A-b", "a_b", True),
        ("a_B.csv", 4, "a_B", "a_b", True),
        ("sub/Ü x.csv", 4, "sub/Ü x", "sub/ü x", False),
        ("big.csv", 8, "big", "big", False),
    ]
    assert_rows_equal(result_df, expected)


def test_overwrite_replaces_all_partitions_even_in_dynamic_mode(spark, tmp_path):
    path = str(tmp_path / "data {a}")
    schema = "n bigint, part string"
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        write_parquet(create_df(spark, [(1, "a"), (2, "b")], schema), path, ["part"])
        result_df = write_parquet(
            create_df(spark, [(3, "a"), (4, None)], schema), path, ["part"]
        )
    assert_rows_equal(result_df, [(3, "a"), (4, None)])


def test_append_is_idempotent_across_failures_and_retries(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "data")
    receipt_path = str(tmp_path / "receipt")
    df = spark.range(100, numPartitions=4)
    with pytest.raises(PySparkException, match=INJECTED_FAILURE_MESSAGE):
        append_once(inject_failure(df), path, receipt_path)

    original_move = storage.move

    def move_with_partial_failure(spark, source, target):
        if "part-00002" in source or "part-00003" in source:
            raise OSError(INJECTED_FAILURE_MESSAGE)
        original_move(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(storage, "move", move_with_partial_failure)
        append_once(df, path, receipt_path)
    assert len(get_data_file_mtimes(tmp_path / "data")) == 2
    for _ in range(2):
        assert not append_once(df, path, receipt_path)
        assert_rows_equal(read_parquet(spark, path), collect_rows(df))
