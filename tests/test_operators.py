"""Tests for general-purpose operators against brute-force reference implementations."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from landfall.operators import changes, joins, nearest, reshape
from landfall.operators.components import connected_components
from landfall.operators.ordering import (
    SLICE_COLUMN,
    OrderedGroups,
    with_global_row_number,
)
from landfall.operators.profile import profile_columns
from landfall.session import session_settings
from tests.awkward_tables import INF, NAN
from tests.support import assert_rows_equal, create_df, get_physical_plan, collect_rows


def test_pivot_sums_duplicates_and_keeps_groups_without_listed_labels(spark):
    rows = [
        ("a", "x", 1),
        ("a", "x", 2),
        ("a", "y", None),
        ("b", "other", 5),
        (None, "y", 4),
    ]
    long_df = create_df(spark, rows, "key string, label string, n bigint")
    expected = [("a", 3, None), ("b", None, None), (None, None, 4)]
    assert_rows_equal(reshape.pivot_sum(long_df, "LABEL", "n", ["x", "y"]), expected)


def test_sort_by_position_puts_nulls_first(spark):
    df = create_df(
        spark, [(2, "a"), (1, "b"), (1, "a"), (3, None)], "n bigint, s string"
    )
    sorted_df = reshape.sort_by_position(df, [2, 1])
    assert collect_rows(sorted_df) == [(3, None), (1, "a"), (2, "a"), (1, "b")]
    with pytest.raises(ValueError, match="within 1 to 2"):
        reshape.sort_by_position(df, [0])


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("small", [True, False])
def test_lookup_join_matches_standard_join(spark, how, small):
    join_key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    df = spark.range(3000, numPartitions=8).withColumn("key", join_key)
    lookup_df = create_df(
        spark, [(7, "a"), (7, "b"), (10, "c"), (None, "d")], "key bigint, name string"
    )
    joined_df = joins.join_lookup(df, lookup_df, ["key"], how, small=small)
    assert_rows_equal(
        joined_df,
        collect_rows(df.join(lookup_df, "key", how).select(*joined_df.columns)),
    )


def test_large_lookup_join_avoids_broadcast_and_distributes_skewed_key(
    spark, as_if_huge
):
    df = spark.range(40_000, numPartitions=8).select(lit(7).cast("bigint").alias("id"))
    joined_df = joins.join_lookup(
        df, spark.range(10).withColumn("name", lit("x")), ["id"]
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    partition_sizes = [
        count
        for _, count in collect_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) <= 15_000


def test_broadcast_check_counts_bytes_not_just_rows(spark):
    with session_settings(spark, {joins.BROADCAST_LIMIT_SETTING: "10000"}):
        assert joins.fits_broadcast(spark.range(10).selectExpr("repeat('x', 10) AS s"))
        assert not joins.fits_broadcast(
            spark.range(10).selectExpr("repeat('x', 2000) AS s")
        )
        assert not joins.fits_broadcast(
            spark.range(1).selectExpr("sequence(1, 2000) AS numbers")
        )
        assert not joins.fits_broadcast(spark.range(1000))


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        joins.join_lookup(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
        )


def test_global_row_number_follows_sort_order_across_partitions(spark, as_if_huge):
    numbered_df = with_global_row_number(
        spark.range(1000, numPartitions=5).orderBy(desc("id"))
    )
    assert collect_rows(numbered_df) == [(n + 1, 999 - n) for n in range(1000)]
    assert numbered_df.rdd.getNumPartitions() > 1


def test_sliced_groups_match_unsliced_window_results(spark, as_if_huge):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", None, f"k{n % 60}"]), n, rng.randint(0, 3))
        for n in range(400)
    ]
    groups = OrderedGroups.of(
        create_df(spark, rows, "k string, n bigint, v bigint"), ["k"], ["n"]
    )
    assert (
        groups.sliced_rows.where("k = 'hot'").select(SLICE_COLUMN).distinct().count()
        > 2
    )

    # The filter empties entire slices, so lag, lead and running totals must carry across the gaps.
    result_df = (
        groups.where(~col("n").between(80, 320))
        .with_previous("before", "n")
        .with_next("after", "n")
        .with_running_total("total", col("v"))
        .rows.select("k", "n", "before.n", "after.n", "total")
        .toDF("k", "n", "before", "after", "total")
    )
    expected = []
    for key in {row[0] for row in rows}:
        group_rows = [row for row in rows if row[0] == key and not 80 <= row[1] <= 320]
        sort_keys = [n for _, n, _ in group_rows]
        totals = accumulate(v for _, _, v in group_rows)
        expected += zip(
            [key] * len(group_rows),
            sort_keys,
            [None, *sort_keys],
            [*sort_keys[1:], None],
            totals,
        )
    assert_rows_equal(result_df, expected)


def test_duplicate_rows_are_split_across_slices(spark, as_if_huge):
    duplicates_df = spark.range(400, numPartitions=8).selectExpr("'hot' AS k", "1 AS n")
    groups = OrderedGroups.of(duplicates_df, ["k"], ["n"])
    assert groups.sliced_rows.select(SLICE_COLUMN).distinct().count() > 2
    assert groups.with_previous("before", "n").rows.where("before IS NULL").count() == 1


def test_latest_per_key_keeps_whole_row_and_breaks_ties_by_max_value(spark):
    rows = [
        (1, None, 9.0),
        (1, 1, None),
        (2, 5, INF),
        (2, 5, NAN),
        (2, 5, NAN),
        (3, None, 1.0),
    ]
    versions_df = create_df(spark, rows, "k bigint, t bigint, v double")
    latest_df = changes.latest_per_key(versions_df, ["k"], ["t"], count_as="n")
    assert_rows_equal(latest_df, [(1, 1, None, 2), (2, 5, NAN, 3), (3, None, 1.0, 1)])


def test_union_in_batches_keeps_plan_size_bounded(spark):
    union_df = reshape.union_in_batches(
        spark.range(n, n + 1, numPartitions=1) for n in range(150)
    )
    assert_rows_equal(union_df, [(n,) for n in range(150)])
    assert "Range" not in get_physical_plan(union_df)


def test_repartitions_only_when_fewer_partitions_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    single_partition_df, partitioned_df = (
        spark.range(1000, numPartitions=count) for count in (1, cores)
    )
    assert (
        reshape.repartition_if_few_partitions(
            single_partition_df, "id"
        ).rdd.getNumPartitions()
        == cores
    )
    assert reshape.repartition_if_few_partitions(partitioned_df, "id") is partitioned_df


def test_applying_diff_to_old_rows_reproduces_new_rows(spark):
    rng = random.Random(2)
    old, new = (
        [(rng.choice([None, *range(15)]),) for _ in range(30)] for _ in range(2)
    )
    patched = Counter(old)
    diff_df = changes.multiset_diff(
        create_df(spark, old, "v bigint"), create_df(spark, new, "v bigint")
    )
    for value, old_count, new_count in collect_rows(diff_df):
        assert old_count != new_count
        patched[value,] += new_count - old_count
    assert patched == Counter(new)


def test_connected_components_handles_long_chain_hub_and_degenerate_edges(spark):
    chain = [(n, n + 1) for n in range(300)]
    hub = [(2000, n) for n in range(1000, 1200)]
    degenerate = [(-1, 2**63 - 1), (2**63 - 1, -1), (5000, 5000), (5001, None)]
    expected = [(n, 0, 301) for n in range(301)] + [(-1, -1, 2), (2**63 - 1, -1, 2)]
    expected += [(n, 1000, 201) for n in (2000, *range(1000, 1200))]
    edges_df = create_df(spark, chain + hub + degenerate, "a bigint, b bigint")
    assert_rows_equal(connected_components(edges_df), expected)


def test_asof_join_matches_latest_row_on_or_before_date(spark):
    rng = random.Random(3)
    days = [date(2016, 1, 1) + timedelta(n) for n in range(12)]
    history = [
        (key, day, rng.random())
        for key in ("a", "b", None)
        for day in rng.sample(days, 4)
    ]
    queries = list(product(["a", "b", "c", None], [*days, days[5], None]))

    def get_expected_row(key, day):
        candidates = [
            row[1:]
            for row in history
            if key and day and row[0] == key and row[1] <= day
        ]
        return (key, day, *max(candidates, default=(None, None)))

    queries_df = create_df(spark, queries, "k string, at date")
    history_df = create_df(spark, history, "k string, since date, v double")
    assert_rows_equal(
        nearest.asof_join(queries_df, history_df, "k", "at", "since"),
        [get_expected_row(*row) for row in queries],
    )


def test_geo_distance_join_finds_all_pairs_near_poles_and_antimeridian(spark):
    rng = random.Random(4)

    def generate_coordinates():
        latitude = rng.choice(
            [rng.uniform(86, 90), rng.uniform(-90, -86), rng.uniform(-2, 2)]
        )
        return latitude, rng.choice(
            [rng.uniform(-180, 180), rng.uniform(178, 180), -179.5]
        )

    def great_circle_km(a, b):
        (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
        cosine_term = math.cos(lat_a) * math.cos(lat_b) * math.cos(lon_a - lon_b)
        return 6371 * math.acos(min(1, math.sin(lat_a) * math.sin(lat_b) + cosine_term))

    left_points = [generate_coordinates() for _ in range(80)]
    right_points = [generate_coordinates() for _ in range(200)]
    pairs_df = nearest.geo_distance_join(
        create_df(spark, left_points, "a double, b double"),
        create_df(spark, right_points, "c double, d double"),
        ["a", "b"],
        ["c", "d"],
        200,
    )
    expected = [
        a + b
        for a, b in product(left_points, right_points)
        if great_circle_km(a, b) <= 200
    ]
    assert len(expected) > 500
    assert_rows_equal(pairs_df.drop("distance_km").select("a", "b", "c", "d"), expected)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_edit_distance_join_finds_all_pairs_within_max_edits(spark, max_edits):
    rng = random.Random(5)

    def generate_word_rows():
        words = ("".join(rng.choices("aé😀", k=rng.randint(0, 9))) for _ in range(150))
        return sorted({(rng.choice("xy"), word) for word in words})

    queries = generate_word_rows()
    candidates = generate_word_rows()
    pairs_df = nearest.edit_distance_join(
        create_df(spark, [*queries, ("x", None)], "block string, q string"),
        create_df(spark, [*candidates, (None, "a")], "block string, c string"),
        ["block"],
        "q",
        "c",
        max_edits,
    )
    scored_pairs = [
        (b, q, c, edit_distance(q, c))
        for b, q in queries
        for o, c in candidates
        if b == o
    ]
    expected = [pair for pair in scored_pairs if pair[3] <= max_edits]
    assert_rows_equal(pairs_df.select("block", "q", "c", "distance"), expected)


def test_profile_distinct_count_normalises_nans_and_signed_zeros(spark):
    rows = [(0.0, "😀😀"), (-0.0, ""), *[(NAN, None)] * 3, (-INF, "a"), (None, "a")]
    profile_df = profile_columns(
        create_df(spark, rows, "x double, s string").toDF("x.y", "s")
    )
    assert_rows_equal(
        profile_df,
        [("x.y", 7, 1, 3, 3, 0.0, 0.0, None), ("s", 7, 3, 3, 2, None, None, 2)],
    )
