"""Tests for substring deduplication, checked against a brute-force sliding-window reference."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.crosscheck import duckdb_sql
from landfall.llm import jobs, substrings
from landfall.llm.arrays import window_hashes
from landfall.llm.suffix_automaton import Matcher, build_automaton
from landfall.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    count_matching_partitions,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_matches_sql, assert_rows_equal

LETTERS = st.text("abc", min_size=1, max_size=25)


def assert_matches_brute_force(spark, texts: list, min_words: int, **options) -> None:
    seen, expected = set(), {}
    for doc_id, words in enumerate(map(words_of, texts)):
        removed = set()
        for start in range(len(words) - min_words + 1):
            window = tuple(words[start : start + min_words])
            removed.update(range(start, start + min_words) if window in seen else ())
            seen.add(window)
        kept_words = [word for i, word in enumerate(words) if i not in removed]
        expected[doc_id] = len(words), len(removed), kept_words
    docs = with_conflicting_columns(documents(spark, list(enumerate(texts))))
    rows = substrings.deduplicate_substrings(docs, min_words, **options).collect()
    assert {
        r.doc_id: (r.n_words, r.n_removed, words_of(r.kept_text)) for r in rows
    } == expected


@settings(max_examples=200)
@given(first=LETTERS, second=LETTERS, other=LETTERS, doc=st.integers(0, 4))
def test_matching_statistics_count_only_earlier_text(first, second, other, doc):
    shard = {1: first, 3: second}
    automaton = build_automaton(
        (key, 0, 0, " ".join(text).encode()) for key, text in shard.items()
    )
    text = shard.get(doc, other)
    words = [letter.encode() for letter in text]
    match_lengths = Matcher(pa.record_batch(automaton), 0).matching_statistics(
        doc, 0, 0, words
    )
    prior_docs = [shard[key] for key in shard if key < doc]
    for end in range(1, len(text) + 1):
        prior_text = "|".join([*prior_docs, shard.get(doc, "")[: end - 1]])
        assert match_lengths[end - 1] == max(
            n for n in range(end + 1) if text[end - n : end] in prior_text
        )


def test_handles_edge_case_texts_and_passages_at_length_threshold(spark):
    words = generate_text(1, 9000).split()
    texts = [*EDGE_CASE_TEXTS, " ".join(words)]
    for start, count in [(9, 19), (50, 20), (4080, 70)]:
        texts.append(
            f"{generate_text(start, 9)}\n{' '.join(words[start : start + count])}\tend"
        )
    texts += [
        f"{generate_text(seed, 5)} {'tick tock ' * seed}{generate_text(seed, 3)}"
        for seed in range(8, 20)
    ]
    assert_matches_brute_force(
        spark, [*texts, "\n".join(words), *EDGE_CASE_TEXTS], 20, shard_words=2000
    )


@pytest.mark.parametrize("min_words", [1, 7])
def test_deduplicates_repetitive_text_across_shards_without_broadcast(
    spark, as_if_huge, min_words
):
    rng = random.Random(min_words)
    texts = [generate_text(seed, rng.randrange(80), vocabulary=3) for seed in range(60)]
    assert_matches_brute_force(
        spark, texts + texts[7:8] * 30, min_words, shard_words=40
    )


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(
        substrings, "window_hashes", lambda *args: window_hashes(*args) % 101
    )
    assert_matches_brute_force(
        spark, [generate_text(seed, 30, vocabulary=4) for seed in range(12)], 4
    )


def test_removed_spans_with_duplicate_ids_and_irregular_whitespace(spark):
    rows = [(2, " x\na b c\td  y\n"), (1, "a b c d"), (1, "a b c d"), (None, "b c d")]
    rows += [(5, "p q r s"), (5, "p q r t")]
    deduped_df = substrings.deduplicate_substrings(documents(spark, rows), min_words=3)
    expected = [
        (1, "a b c d", []),
        (1, "a b c d", []),
        (2, " x\ny\n", [{"start": 1, "end": 5}]),
        (None, "", [{"start": 0, "end": 3}]),
    ]
    no_ties_df = deduped_df.where("doc_id IS DISTINCT FROM 5")
    assert_rows_equal(
        no_ties_df.select("doc_id", "kept_text", "removed_spans"), expected
    )
    assert_rows_equal(deduped_df.where("doc_id = 5").select("n_removed"), [(0,), (3,)])


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], 20)


def test_repeated_passages_job_matches_reference_sql(spark, sample_dir):
    job = jobs.repeated_passages
    assert_matches_sql(job(spark, sample_dir), duckdb_sql(job), sample_dir)


def test_skewed_duplicate_rows_are_spread_across_partitions(spark, as_if_huge):
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100b",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100b",
    }
    ids_df = spark.range(4000, numPartitions=8)
    docs = ids_df.selectExpr(
        "least(id, 1) AS doc_id", f"'{generate_text(1, 30)}' AS text"
    )
    with session_settings(spark, small_partition_conf):
        deduped_df = substrings.deduplicate_substrings(docs)
        assert (
            count_matching_partitions(deduped_df, "doc_id = 1 AND n_removed = 30") > 2
        )
