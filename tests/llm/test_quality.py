"""Tests for the quality ledger's metrics and the policies and ablations derived from it."""

import re
from collections import Counter

import pytest

from landfall.llm import jobs, quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    create_df,
    get_physical_plan,
    collect_rows,
)

BASE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_expected_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_counts(spark):
    texts = [*EDGE_CASE_TEXTS, "a b\n\n \na b\na b \n<a>|", "a b c", "a b c", "a a a a"]
    texts += [generate_text(seed, 10 * seed, vocabulary=6) for seed in range(20)]
    ledger = quality.evaluate_rules(documents(spark, list(enumerate(texts))))
    expected = [
        (doc_id, *compute_expected_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(ledger.select("doc_id", *BASE_COLUMNS), expected)


def test_rules_fail_just_past_their_thresholds(spark):
    phrase = generate_text(1, 25)
    clean = generate_text(2, 60)
    # The low-quality texts are synthetic.
    expected = {
        generate_text(3, 49): ("too_few_words", False),
        generate_text(3, 50): ("", True),
        f"{phrase} {generate_text(4, 50)} {phrase}": ("", True),
        f"{phrase} {generate_text(4, 49)} {phrase}": ("repeated_phrases", False),
        clean + "#" * 6: ("", True),
        clean + "#" * 7: ("symbol_heavy", False),
        clean.upper(): ("shouting", False),
        clean + "�" * 40: ("broken_characters", False),
        f"home\n{clean}\nhome": ("repeated_lines", True),
        " ".join(map(str, range(1000, 1060))): (
            "few_lettered_words,digit_heavy",
            False,
        ),
    }
    docs = documents(spark, list(enumerate(expected)))
    evaluated_df = quality.apply_policy(quality.evaluate_rules(docs))
    result_df = evaluated_df.select(
        "doc_id", quality.rule_names(evaluated_df.failed_bits), "kept"
    )
    assert_rows_equal(
        result_df,
        [(doc_id, *outcome) for doc_id, outcome in enumerate(expected.values())],
    )


def test_policies_and_ablations_need_only_bitmask_and_word_count(spark):
    rows = [
        (0, 100),
        (0b1, 10),
        (0b101, 20),
        (0b100, 300),
        (0b100, 400),
        (0b100000, 500),
    ]
    ledger = create_df(spark, rows, "failed_bits bigint, n_words bigint")
    assert_rows_equal(
        quality.ablations(ledger),
        [
            ("too_few_words", 2, 1, 10, "", "symbol_heavy"),
            ("symbol_heavy", 3, 2, 700, "", "too_few_words"),
            ("repeated_lines", 1, 0, 0, "", ""),
        ],
    )
    retention_df = quality.policy_retention(ledger).where("kept").drop("kept")
    assert_rows_equal(retention_df, [(1, 4, 1300), (2, 2, 600), (3, 1, 100)])


def test_rules_cannot_share_a_bit(spark):
    rules = [
        quality.UPPERCASE_HEAVY,
        quality.Rule(quality.UPPERCASE_HEAVY.bit, "other", "n_words = 0"),
    ]
    with pytest.raises(ValueError, match="bit of its own"):
        quality.evaluate_rules(documents(spark, []), rules)


def test_filter_preserves_passing_rows_and_evaluates_udf_once(spark):
    rows = [
        (1, generate_text(1, 80)),
        (1, generate_text(1, 80)),
        (None, generate_text(2, 80), None),
        (3, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    filtered_df = quality.filter_documents(docs)
    assert (
        len(re.findall(r"\(\d+\) ArrowEvalPython", get_physical_plan(filtered_df))) == 1
    )
    assert filtered_df.columns == docs.columns
    assert_rows_equal(filtered_df, collect_rows(docs.where("text IS NOT NULL")))


def test_empty_input_produces_empty_ledger(spark, tmp_path):
    ledger = quality.write_ledger(documents(spark, []), str(tmp_path / "ledger"))
    assert ledger.count() == quality.ablations(ledger).count() == 0


def test_quality_ledger_job_matches_reference_counts_and_labels(spark, sample_dir):
    connection = connect_duckdb(sample_dir)
    texts = dict(connection.sql("SELECT doc_id, text FROM documents").fetchall())
    labels = dict(connection.sql("SELECT doc_id, quality FROM labels").fetchall())
    results = jobs.quality_ledger(spark, sample_dir).collect()
    assert {row.doc_id: row[1:6] for row in results} == {
        k: compute_expected_counts(v) for k, v in texts.items()
    }
    for row in results:
        assert row.kept == (not row.base_failed and labels.get(row.doc_id, row.kept))
