"""Tests for byte-pair encoding and decoding, checked against the tokenizers library."""

import hashlib
import json
import random
import struct
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from landfall.llm import jobs, tokens
from landfall.llm.byte_pairs import Codec
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, connect_duckdb

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|EndOfText|>",
    " ",
    "  ",
    "\n",
    " ",
    "　",
]
FRAGMENTS += [
    "'s",
    "'LL",
    "aaa",
    "the",
    "Σ",
    "é",
    "é",
    "</w>",
    "12",
    "...",
    "ß",
    "\x85",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12).map(
    "".join
)


@pytest.fixture(scope="module", params=[WORD_LEVEL, BYTE_LEVEL])
def codecs(request) -> tuple[Codec, Tokenizer]:
    path = tokens.tokenizer_path(request.param)
    return Codec(path), Tokenizer.from_file(path)


@settings(max_examples=150)
@given(texts=st.lists(TEXTS, min_size=1, max_size=8))
def test_encode_and_decode_match_reference_tokenizer(codecs, texts):
    codec, tokenizer = codecs
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == tokenizer.decode_batch(expected, False)


def test_unmergeable_byte_pairs_force_token_boundary(codecs):
    codec, _ = codecs
    assert (
        codec.joinable[ord("t"), ord("h")]
        and not codec.joinable[ord("q"), "é".encode()[0]]
    )


def test_long_words_without_forced_boundary_match_reference_tokenizer(codecs):
    codec, tokenizer = codecs
    rng, texts = random.Random(0), []
    for alphabet in ("etaoinshrdlu", "ab", "aeo", "lo", "-=*.", "!?", "-"):
        for run_lengths in ([1], [1, 2, 3], [1, 1, 1, 2, 5, 150, 701]):
            parts = (
                rng.choice(alphabet) * rng.choice(run_lengths) for _ in range(6000)
            )
            texts.append("".join(parts)[:6000])
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == expected


def test_long_word_needs_fewer_merge_passes_than_distinct_tokens(codecs, monkeypatch):
    codec, tokenizer = codecs
    text = "".join(random.Random(0).choices("etaoinshrdlucmfp", k=100_000))
    monkeypatch.setattr(codec, "ranks", Mock(wraps=codec.ranks))
    (ids,) = codec.encode(pa.array([text])).to_pylist()
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids
    assert codec.ranks.get_indexer.call_count < len(set(ids)) / 2


def test_edge_case_rows_round_trip(spark):
    path = tokens.tokenizer_path(BYTE_LEVEL)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(1, 3000).replace(" ", ""),
    ]
    docs = with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    rows = tokens.decode_documents(tokens.encode_documents(docs, path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.decoded == (row.text or "") and row.n_tokens == len(row.token_ids)


def test_null_and_unknown_ids_are_skipped(spark):
    ids_df = spark.sql(
        "VALUES (array(64, NULL, -1, 99999, 65)), (NULL), (array()) AS t (token_ids)"
    )
    decoded_df = tokens.decode_documents(ids_df, tokens.tokenizer_path(BYTE_LEVEL))
    assert_rows_equal(decoded_df.select("decoded"), [("ab",), ("",), ("",)])


def test_empty_input_returns_no_tokens(spark):
    assert not tokens.round_trip_documents(
        documents(spark, []), tokens.tokenizer_path(WORD_LEVEL)
    ).collect()


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(
        Path(tokens.tokenizer_path(BYTE_LEVEL)).read_text(encoding="utf-8")
    )
    spec["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "unsplit.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="splits where words end"):
        Codec(str(tmp_path / "unsplit.json"))


def test_token_digests_job_matches_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path(WORD_LEVEL))
    expected = []
    for doc_id, text in (
        connect_duckdb(sample_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        outputs = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *[hashlib.sha256(output).hexdigest() for output in outputs],
            )
        )
    assert_rows_equal(jobs.token_digests(spark, sample_dir), expected)
