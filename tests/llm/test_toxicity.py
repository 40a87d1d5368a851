"""Tests for the toxicity classifier on held-out data. The toxic terms in this file are synthetic."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from landfall.llm import jobs, toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    get_test_data_dir,
    create_df,
    collect_rows,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_document_text(doc_id: int) -> str:
    """Generate text, giving every fifth document toxic terms whose exact forms rarely repeat."""
    rng = random.Random(doc_id)
    words = generate_text(doc_id, rng.randint(30, 200)).split()
    for i in rng.sample(range(len(words)), 0 if doc_id % 5 else 3):
        words[i] = rng.choice(["Zorgl", "wrazz"]) + words[i] + rng.choice(["", "!"])
    return " ".join(words)


def test_learns_from_positive_labels_when_most_toxic_text_is_unlabelled(spark):
    rows = [(doc_id, generate_document_text(doc_id)) for doc_id in range(1000)]
    near_duplicates = [
        (doc_id, f"{generate_document_text(1)} {doc_id}")
        for doc_id in range(2000, 2500)
    ]
    positive_labels_df = create_df(
        spark, [(doc_id, 1) for doc_id in range(0, 300, 5)], LABELS_SCHEMA
    )
    train_df = documents(spark, rows + near_duplicates)
    classifier = toxicity.train_classifier(
        train_df, positive_labels_df, 0.2, 50, max_unlabelled=900
    )
    holdout_df = documents(
        spark,
        [(doc_id, generate_document_text(doc_id)) for doc_id in range(1000, 1500)],
    )
    scored = toxicity.score_documents(holdout_df, classifier).collect()
    assert (
        np.mean([(row.score >= 0.7) == (row.doc_id % 5 == 0) for row in scored]) >= 0.97
    )


def test_class_prior_calibrates_probabilities():
    def build_features(n_with_feature: int, n_rows: int) -> toxicity.SparseMatrix:
        return toxicity.SparseMatrix(
            np.arange(n_with_feature),
            np.zeros(n_with_feature, int),
            np.ones(n_with_feature),
            n_rows,
        )

    weight, bias = toxicity.fit_pu_logistic_regression(
        build_features(80, 100), build_features(200, 1000), width=1, prior=0.2
    )
    # By Bayes' rule: 0.2 * 0.8 / 0.2 with the feature, and 0.2 * 0.2 / 0.8 without it.
    assert 1 / (1 + np.exp([-weight - bias, -bias])) == pytest.approx(
        [0.8, 0.05], abs=0.03
    )


def test_training_and_scoring_handle_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS, 900), (None, "no id")]
    rows += [(n, generate_document_text(n)) for n in range(100)] * 2
    labels = [(n, int(n % 5 == 0)) for n in range(100)] * 2 + [
        (None, 1),
        (900, 1),
        (901, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    labels_df = with_conflicting_columns(create_df(spark, labels, LABELS_SCHEMA))
    classifier = toxicity.train_classifier(docs, labels_df)
    scored = toxicity.score_documents(docs, classifier).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert {row.score for row in scored if not row.text} == {
        min(row.score for row in scored)
    }
    null_text_df = toxicity.score_documents(documents(spark, [(1, None)]), classifier)
    assert null_text_df.first().score == min(row.score for row in scored)


def test_score_defaults_to_prior_without_positive_examples(spark):
    empty_df = documents(spark, [])
    classifier = toxicity.train_classifier(
        empty_df, create_df(spark, [], LABELS_SCHEMA), prior=0.1
    )
    assert toxicity.score_documents(empty_df, classifier).collect() == []
    scored_df = toxicity.score_documents(
        documents(spark, [(1, "any text")]), classifier
    )
    assert_rows_equal(scored_df.select("score"), [(0.1,)])


def test_too_few_examples_produce_classifier_without_features(spark):
    docs = documents(spark, [(1, None), (2, "some words")])
    classifier = toxicity.train_classifier(
        docs, create_df(spark, [(1, 1), (2, 0)], LABELS_SCHEMA)
    )
    assert_rows_equal(
        toxicity.score_documents(docs, classifier).select("score"), [(0.5,), (0.5,)]
    )


def test_toxicity_scores_job_meets_holdout_precision_and_recall_without_label_leakage(
    spark, tmp_path
):
    data_dir = get_test_data_dir("sf0.01")
    labels = dict(
        connect_duckdb(data_dir).sql("SELECT doc_id, toxic FROM labels").fetchall()
    )
    scored = collect_rows(jobs.toxicity_scores(spark, data_dir))
    assert all(
        is_holdout == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, is_holdout, *_ in scored
    )
    holdout_results = [
        (labels[n], prediction)
        for n, is_holdout, _, prediction in scored
        if is_holdout and n in labels
    ]
    assert (
        np.mean([label for label, prediction in holdout_results if prediction]) >= 0.9
    )
    assert (
        np.mean([prediction for label, prediction in holdout_results if label]) >= 0.6
    )

    flipped_labels = pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    flipped_labels["toxic"] ^= (
        flipped_labels["doc_id"]
        .isin([row[0] for row in scored if row[1]])
        .astype("int32")
    )
    flipped_labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert_rows_equal(jobs.toxicity_scores(spark, str(tmp_path)), scored)
