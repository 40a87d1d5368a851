"""Test stupid-backoff scores against hand-computed values and the recursive definition."""

import math
from collections import Counter

import numpy as np
import pytest

from landfall.llm import backoff, jobs
from landfall.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_rows_equal, connect_duckdb, get_physical_plan

COMPARED_COLUMNS = ["doc_id", "n_words", "log10_score"]


def count_ngrams(text: str | None, order: int) -> Counter:
    words = words_of(text)
    counts = Counter({(): len(words)})
    for n in range(1, order + 1):
        counts.update(zip(*[words[offset:] for offset in range(n)]))
    return counts


def compute_leave_one_out_scores(rows: list[tuple], order: int) -> list[tuple]:
    corpus_counts = Counter()
    for _, text in rows:
        corpus_counts.update(count_ngrams(text, order))

    def score_ngram(ngram: tuple, doc_counts: Counter) -> float:
        count = corpus_counts[ngram] - doc_counts[ngram]
        if not ngram:
            return 1 / (count + 1)
        context_count = corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]]
        return (
            count / context_count if count else 0.4 * score_ngram(ngram[1:], doc_counts)
        )

    scores = []
    for doc_id, text in rows:
        words, doc_counts = words_of(text), count_ngrams(text, order)
        ngrams = (
            tuple(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
        )
        scores.append(
            (
                doc_id,
                len(words),
                sum(
                    (math.log10(score_ngram(ngram, doc_counts)) for ngram in ngrams),
                    0.0,
                ),
            )
        )
    return scores


def test_backs_off_to_longest_observed_ngram(spark):
    reference_df = documents(spark, [(1, "a b c"), (2, "a b d"), (3, "c a")])
    scores_df = backoff.backoff_scores(
        documents(spark, [(7, "a b c a d z"), (8, None)]), reference_df
    )
    product = (3 / 8) * (2 / 3) * (1 / 2) * (0.4 * 1 / 2) * (0.4**2 / 8) * (0.4**3 / 9)
    expected = (7, 6, math.log10(product), [1, 2, 2, 1], product ** (-1 / 6))
    assert_rows_equal(scores_df, [expected, (8, 0, 0.0, [0, 0, 0, 0], None)])


@pytest.mark.parametrize("order, block_bytes", [(1, 1 << 20), (4, 300)])
def test_scores_match_reference_for_edge_cases_and_duplicates(
    spark, as_if_huge, order, block_bytes
):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(seed, 3 * seed, 6) for seed in range(30)),
            ]
        )
    )
    rows += [rows[-1], (None, rows[-2][1])]
    docs_df = with_conflicting_columns(documents(spark, rows))
    scores_df = backoff.backoff_scores(docs_df, order=order, block_bytes=block_bytes)
    assert_rows_equal(
        scores_df.select(*COMPARED_COLUMNS), compute_leave_one_out_scores(rows, order)
    )


def test_empty_input_returns_no_scores(spark):
    assert backoff.backoff_scores(documents(spark, [])).collect() == []


def test_count_and_join_reuse_single_shuffle(spark):
    docs_df = documents(
        spark, [(seed, generate_text(seed, 50, 9)) for seed in range(9)]
    )
    blocks_df, _ = backoff._tokenize_into_blocks(docs_df.select("doc_id", "text"), 300)
    with session_settings(spark, backoff.SUBSET_KEY_JOIN_CONF):
        counts_df = backoff._look_up_ngram_counts(blocks_df, None, 2, 8)
        assert counts_df.collect()
        plan = (
            counts_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("Initial Plan")[0]
        )
    assert plan.count("- Exchange ") == plan.count("ReusedExchange") == 1


def test_count_table_excludes_single_block_ngrams(spark):
    docs_df = documents(spark, [(1, "a b a b c"), (2, "a b d"), (3, "e f e f")])
    blocks_df, _ = backoff._tokenize_into_blocks(docs_df.select("doc_id", "text"), 1)
    assert "HashAggregate" not in get_physical_plan(
        backoff._look_up_ngram_counts(blocks_df, None, 2, 2)
    )
    counts_df = backoff._build_count_table(
        backoff._ngrams_by_range(blocks_df, 2, 2), min_blocks=2
    )
    assert_rows_equal(counts_df.select("total"), [(3,)])


@pytest.mark.parametrize(
    "values", [[], [2**63, 2**40, 2**63], [2**64 - 1, 3, 1, 3, 2, 1]]
)
def test_hash_sort_is_stable_even_when_only_low_bits_differ(values):
    sorted_hashes, sort_indices = backoff._sorted_hashes(np.array(values, np.uint64))
    assert sorted_hashes.tolist() == sorted(values)
    assert sort_indices.tolist() == sorted(range(len(values)), key=values.__getitem__)


def test_job_computes_leave_one_out_scores(spark, sample_dir):
    rows = (
        connect_duckdb(sample_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    scores_df = jobs.language_model_scores(spark, sample_dir)
    assert_rows_equal(
        scores_df.select(*COMPARED_COLUMNS), compute_leave_one_out_scores(rows, 3)
    )
