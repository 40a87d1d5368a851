"""Tests that audits detect data quality issues. All issues are synthetic."""

from datetime import date, datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from landfall.deliveries.arrival_files import count_resent_records
from landfall.plans.extracts import load_extracts
from landfall.plans.warehouse import FACT, TIME
from landfall.quality.drift import compute_code_drift
from landfall.quality.jobs import complete_dimensions
from landfall.quality.reconciliation import compute_control_totals, find_failed_totals
from landfall.sources.catalog import Database
from landfall.sources.parquet import read_table
from tests.support import assert_rows_equal, collect_rows


def test_resent_file_with_different_layout_has_no_new_records(table):
    lines_by_file = {
        2: ["cicid,i94port", "1,AAA", "1,AAA", "2,"],
        1: ["I94PORT,cicid", '"AAA",1.0', ",2"],
        3: ["cicid,i94port", "2,", "2,BBB"],
    }
    files = [
        (n, f"input/arrivals-{n}.csv", 1, datetime(2016, 1, day))
        for day, n in enumerate(lines_by_file, 1)
    ]
    lines = [
        (n, *line)
        for n, file_lines in lines_by_file.items()
        for line in enumerate(file_lines, 1)
    ]
    result_df = count_resent_records(
        table("input_files", files), table("input_lines", lines)
    )
    assert_rows_equal(
        result_df.drop("object_name"),
        [(2, 3, 2, 0, 1), (1, 2, 0, 2, 0), (3, 2, 1, 1, 0)],
    )


def test_inner_joins_to_completed_dimensions_preserve_fact_rows(
    spark, awkward_dir, tmp_path
):
    codes_df = complete_dimensions(spark, awkward_dir, str(tmp_path))
    joined_df = Database.in_folder(spark, "warehouse", str(tmp_path)).table(
        "f_immigration_keyed"
    )
    for key in ("country_key", "port_key", "state_key"):
        joined_df = joined_df.join(
            codes_df.select("code_key", "name").toDF(key, f"{key}_name"), key
        )
    fact_df = FACT.transform(read_table(spark, awkward_dir, "arrivals"))
    assert_rows_equal(joined_df.select(*fact_df.columns), collect_rows(fact_df))
    null_state_df = joined_df.where("destination_state IS NULL").select(
        "state_key_name"
    )
    assert_rows_equal(null_state_df.distinct(), [("Unknown",)])
    ports_df = codes_df.where("dimension = 'd_port'")
    inferred_df = ports_df.where(col("code").isin("aaa", "ZZZ")).select(
        "name", "is_inferred"
    )
    assert_rows_equal(inferred_df, [(" alder , x, oh ", True), (None, True)])


def test_code_drift_flags_month_with_renamed_codes(table):
    genders_by_month = {1: "FFMM", 2: "FM", 3: "F122", 5: "F"}
    rows = [
        {"gender": gender, "dtadfile": date(2016, month, 9)}
        for month, genders in genders_by_month.items()
        for gender in genders
    ]
    drift_df = compute_code_drift(table("arrivals", rows), ["gender"])
    expected = [(1, None, None), (2, 0.0, 0.0), (3, 0.75, 0.75), (5, None, None)]
    assert_rows_equal(
        drift_df.select(F.month("filing_month"), "shifted_share", "new_share"), expected
    )


def test_reconciliation_reports_missing_fact_rows_as_loss(spark, awkward_dir):
    staging_db, warehouse_db = load_extracts(spark, awkward_dir)
    dropped_count = warehouse_db.table(FACT.name).where("cicid IS NULL").count()
    warehouse_db.replace(
        FACT.name, warehouse_db.table(FACT.name).dropna(subset=["cicid"])
    )
    losses_df = find_failed_totals(
        compute_control_totals(staging_db, warehouse_db)
    ).where(col("table_name") != TIME.name)
    assert_rows_equal(
        losses_df.select("table_name", "loss"), [(FACT.name, dropped_count)]
    )


def test_empty_stale_or_duplicated_calendar_fails_reconciliation(spark, awkward_dir):
    staging_db, warehouse_db = load_extracts(spark, awkward_dir)
    calendar_df = warehouse_db.table(TIME.name)
    stale_df = calendar_df.withColumn("date", coalesce("date", lit(date(1900, 1, 1))))
    cases = [
        (calendar_df, []),
        (calendar_df.limit(0), ["rows", "dates", "fact_rows"]),
        (stale_df, ["dates", "fact_rows"]),
        (calendar_df.union(calendar_df), ["rows", "dates", "fact_rows"]),
    ]
    for replacement_df, expected_measures in cases:
        warehouse_db.replace(TIME.name, replacement_df)
        failed_df = find_failed_totals(
            compute_control_totals(staging_db, warehouse_db)
        ).select("table_name", "measure")
        assert_rows_equal(
            failed_df, [(TIME.name, measure) for measure in expected_measures]
        )
