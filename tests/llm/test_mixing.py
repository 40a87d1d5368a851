"""Test source targets against hand-computed values, and the guarantees of systematic sampling."""

import math
import random
from collections import Counter

import pytest

from landfall.llm import jobs, mixing
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_rows_equal, create_df, collect_rows

SOURCES_SCHEMA = "source string, source_size bigint"


def assert_near_targets(plan: list) -> None:
    for source in {row.source for row in plan}:
        source_rows = [row for row in plan if row.source == source]
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_size - source_rows[0].target) <= max(
            row.size for row in source_rows
        )
        rate = source_rows[0].target / (source_rows[0].source_size or 1)
        assert {row.copies for row in source_rows if row.size} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert rate <= 3


@pytest.mark.parametrize(
    "weights, expected",
    [
        # Sources sort by code point with nulls last, so their weights are 5, 2, 1 and 5.
        (
            (5, 2, 1),
            [
                ("B", 400, 500.0),
                ("a", 300, 200.0),
                ("é", 300, 100.0),
                (None, 300, 500.0),
            ],
        ),
        # Redistributing the excess from 'a' pushes 'b' over its cap too.
        (
            (5, 2, 1),
            [("a", 10, 30.0), ("b", 100, 300.0), ("c", 890, 670.0), ("d", 0, 0.0)],
        ),
        ({"a": 1, None: 3}, [("a", 100, 75.0), ("b", 100, 0.0), (None, 100, 225.0)]),
        ({"a": 1}, [("a", 10, 30.0), ("b", 990, 0.0)]),
        ((1,), [("a", 0, 0.0)]),
    ],
)
def test_targets_are_weighted_and_capped_at_three_repeats(spark, weights, expected):
    sources_df = create_df(spark, [row[:2] for row in expected], SOURCES_SCHEMA)
    assert_rows_equal(mixing.source_targets(sources_df, weights), expected)


def test_sampling_approximates_targets_regardless_of_partitioning(spark, as_if_huge):
    rng = random.Random(0)
    source_names = ["hot"] * 6 + ["a", "b", "c", None]
    rows = [
        (doc_id, "w " * int(rng.paretovariate(2) * 9), rng.choice(source_names))
        for doc_id in range(900)
    ]
    docs_df = documents(spark, rows)
    plan = mixing.plan_mix(docs_df, (5, 2, 1)).collect()
    assert_near_targets(plan)
    assert_rows_equal(
        mixing.plan_mix(docs_df.repartition(7), (5, 2, 1)), list(map(tuple, plan))
    )
    assert set(mixing.plan_mix(docs_df, (5, 2, 1), seed=1).collect()) != set(plan)


def test_output_matches_planned_copies_for_edge_case_rows(spark):
    rows = [(doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(1, "same row", "a")] * 3 + [(1, "same row", "b"), (None, "no id", None)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    plan = mixing.plan_mix(docs_df, (5, 2, 1)).collect()
    assert len(plan) == len(rows) and all(
        row.size == len(words_of(row.text)) for row in plan
    )
    assert_near_targets(plan)
    mixed_df = mixing.mix_sources(docs_df, (5, 2, 1))
    assert mixed_df.dtypes == docs_df.dtypes
    expected = [
        (row.doc_id, row.text, row.source) for row in plan for _ in range(row.copies)
    ]
    assert Counter(
        collect_rows(mixed_df.select("doc_id", "text", "source"))
    ) == Counter(expected)


def test_empty_input_returns_empty_plan(spark):
    assert mixing.plan_mix(documents(spark, []), (5, 2, 1)).count() == 0


def test_job_targets_sum_to_total_word_count(spark, sample_dir):
    plan = jobs.source_mix(spark, sample_dir).collect()
    assert_near_targets(plan)
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in plan))
    assert all(row.taken == row.size * row.copies for row in plan)
