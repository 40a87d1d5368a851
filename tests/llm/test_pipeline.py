"""Per-stage and end-to-end tests for the corpus pipeline. The credential in this file is fake."""

import struct
from collections import Counter

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from landfall.llm import jobs, tokens
from landfall.llm.__main__ import main
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

STAGES = dict(corpus_pipeline.STAGES)
CLEAN = generate_text(1, 100)
LONG = generate_text(2, 150_000, vocabulary=99_000)
EDGE_CASE_ROWS = [
    (1, CLEAN),
    (1, CLEAN),
    (2, CLEAN),
    (3, None),
    (4, ""),
    (5, LONG),
    (None, generate_text(3, 60)),
]


@pytest.mark.parametrize(
    "name, kept_ids",
    [
        ("quality_rules", [1, 1, 2, 5, None]),
        ("simhash_near_dedup", [1, 3, 5, None]),
        ("secret_scan", [1, 1, 2, 3, 4, 5, None]),
        ("source_mix", [1, 1, 2, 5, None]),
        ("bpe_encoding", [1, 1, 2, 3, 4, 5, None]),
    ],
)
def test_stage_handles_edge_case_rows_and_conflicting_columns(spark, name, kept_ids):
    docs = with_conflicting_columns(
        documents(spark, [(*row, None) for row in EDGE_CASE_ROWS])
    )
    result_df = STAGES[name](spark, docs, "")
    rows = result_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(kept_ids)
    if name != "bpe_encoding":
        assert result_df.dtypes == docs.dtypes and set(rows) <= set(docs.collect())


def test_pipeline_applies_each_stage_to_previous_output(spark, tmp_path):
    text_with_secret = f"{generate_text(4, 99)} password=m4deUpForTests"
    rows = [
        (1, CLEAN, "a"),
        (2, CLEAN.title(), "a"),
        (3, "too short", "a"),
        (4, text_with_secret, "b"),
    ]
    rows += [(doc_id, generate_text(doc_id, 100), "c") for doc_id in range(10, 14)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()

    # Source 'a' would get 375 of the 600 words but is capped at 300; 'b' and 'c' split the rest 2:1.
    assert Counter(row.source for row in encoded) == {"a": 3, "b": 2, "c": 1}
    texts = {doc_id: text for doc_id, text, _ in rows[:1] + rows[4:]}
    texts[4] = text_with_secret.replace("m4deUpForTests", "[SECRET]")
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path(jobs.TOKENIZER))
    for row in encoded:
        ids = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.token_bytes == struct.pack(f"<{row.n_tokens}I", *ids)


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_cli_runs_job(spark, sample_dir, tmp_path):
    main(["secret_spans", "--data", sample_dir, "--out", str(tmp_path / "spans")])
    assert "spans" in pq.read_table(tmp_path / "spans").column_names
