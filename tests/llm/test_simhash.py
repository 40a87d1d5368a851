"""Tests for SimHash fingerprints and near-duplicate groups, checked by all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from landfall.llm import jobs, simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_rows_equal, connect_duckdb, create_df, collect_rows

UINT64_MASK = 2**64 - 1


def fingerprint(text: str | None) -> int:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = {
            node: low if value == high else value
            for node, value in component_ids.items()
        }
    return component_ids


def compute_expected_groups(texts: dict[int, str]) -> list[tuple]:
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    component_ids = find_connected_components(fingerprints, edges)
    return [
        (doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id in fingerprints
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_edges_produce_same_components_as_all_pairs_within_radius(spark, radius):
    rng, value, values = random.Random(radius), 0, []
    for _ in range(150):
        for bit in rng.sample([0, 1, 2, 3, 17, 31, 32, 40, 62, 63], rng.randint(0, 4)):
            value ^= -(1 << 63) if bit == 63 else 1 << bit
        value ^= rng.getrandbits(60) if rng.random() < 0.1 else 0
        values.append(value)
    pairs_within_radius = {
        (a, b)
        for a, b in combinations(sorted(set(values)), 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= radius
    }
    edges = collect_rows(
        simhash.near_duplicate_edges(
            create_df(spark, list(zip(values)), "f bigint"), radius
        )
    )
    assert len(edges) == len(set(edges)) and set(edges) <= pairs_within_radius
    assert find_connected_components(values, edges) == find_connected_components(
        values, pairs_within_radius
    )


def test_groups_edge_case_and_near_duplicate_texts(spark, as_if_huge):
    near_duplicates = [
        f"{generate_text(1, 1500)} {generate_text(seed, seed)}" for seed in range(12)
    ]
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, "TWO\nwords ", generate_text(2, 300), *near_duplicates],
            start=-3,
        )
    )
    docs = with_conflicting_columns(documents(spark, list(texts.items())))
    results = simhash.near_duplicate_groups(docs).collect()
    unsigned_rows = [
        (row.doc_id, row.fingerprint & UINT64_MASK, row.component_id) for row in results
    ]
    assert sorted(unsigned_rows) == compute_expected_groups(texts)
    assert len({row.component_id for row in results}) < len(
        {row.fingerprint for row in results}
    )


def test_handles_null_and_duplicate_ids(spark):
    a, b, c = (generate_text(seed, 40) for seed in range(3))
    docs = documents(
        spark, [(5, a), (5, a), (7, a), (None, a), (None, b), (None, b), (5, c)]
    )
    groups_df = simhash.near_duplicate_groups(docs).drop("fingerprint")
    assert_rows_equal(
        groups_df,
        [(5, 5), (5, 5), (7, 5), (None, 5), (None, None), (None, None), (5, 5)],
    )
    docs = with_conflicting_columns(docs)
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df.where("doc = 'mine'").select("doc_id", "text"),
        [(5, a), (None, b), (5, c)],
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0


def test_simhash_groups_job_returns_hex_fingerprints(spark, sample_dir):
    texts = dict(
        connect_duckdb(sample_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    expected = [
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in compute_expected_groups(texts)
    ]
    assert_rows_equal(jobs.simhash_groups(spark, sample_dir), expected)
