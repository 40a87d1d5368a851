"""Tests for the sharded nearest-neighbour graph index, checked against brute-force search."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from landfall.llm import jobs, neighbours, small_world
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal


def create_embeddings_df(spark, rows):
    types = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, pa.struct(types)))
    )


def compute_recall(
    results: list, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Return recall@k, asserting that the returned scores and their ranking are exact."""
    hits = 0
    for query_id in query_ids:
        matches = sorted(row for row in results if row.query_id == query_id)
        scores = (vectors * vectors[query_id]).sum(axis=1)
        assert [row.rank for row in matches] == list(range(1, k + 1))
        assert [row.score for row in matches] == pytest.approx(
            scores[[r.vec_id for r in matches]], 1e-12
        )
        assert matches == sorted(matches, key=lambda row: (-row.score, row.vec_id))
        scores[query_id] = -np.inf
        hits += len(
            {row.vec_id for row in matches}
            & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / (k * len(query_ids))


def test_layers_shrink_and_have_no_out_of_range_edges_or_self_loops():
    vectors = np.random.default_rng(0).normal(size=(700, 8)).astype(np.float32)
    layers = small_world.build_layers(vectors, degree=8, beam=30)
    assert [layer.shape for layer in layers] == [(700, 17), (87, 8), (10, 8), (1, 8)]
    for layer in layers:
        assert (
            layer.max() < len(layer)
            and not (layer == np.arange(len(layer))[:, None]).any()
        )


def test_recall_across_shards_with_varying_norms_and_many_duplicates(spark, as_if_huge):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 32)) * rng.lognormal(0, 0.3, (6000, 1))
    vectors[1000:3000] = vectors[0]
    vectors[3000:3500] = vectors[1] + rng.normal(0, 0.01, (500, 32))
    df = create_embeddings_df(spark, list(enumerate(vectors)))
    index = neighbours.build_index(df, shard_rows=2500)
    assert index.count() == 3
    results = neighbours.search_index(
        index, df.where("vec_id % 50 = 0"), 20, block_rows=50
    ).collect()
    assert compute_recall(results, vectors, range(0, 6000, 50), 20) >= 0.95


def test_search_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -5.0]),
        (2, [2.0, -5.0]),
        (4, [-1e30, 0.0]),
    ]
    rows += [
        (3, [9.0, 9.0]),
        (None, [7.0, 7.0]),
        (5, [1.0] * 3000),
        *enumerate(invalid_vectors, 10),
    ]
    df = with_conflicting_columns(create_embeddings_df(spark, rows))
    index = neighbours.build_index(df)
    result_df = neighbours.search_index(
        index, df.where("vec_id NOT BETWEEN 2 AND 4"), 20
    )
    assert_rows_equal(result_df, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1e30)])
    result_df = neighbours.search_index(
        index, df.where("vec_id = 5"), 1, skip_own_id=False
    )
    assert_rows_equal(result_df, [(5, 1, 5, 3000.0)])


def test_empty_input_returns_no_neighbours(spark):
    empty_df = create_embeddings_df(spark, [(1, [1.0])]).where("vec_id < 0")
    assert (
        neighbours.search_index(
            neighbours.build_index(empty_df), empty_df, 20
        ).collect()
        == []
    )


def test_nearest_embeddings_job_meets_recall_threshold(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    results = jobs.nearest_embeddings(spark, sample_dir).collect()
    assert compute_recall(results, vectors, range(0, len(vectors), 20), 20) >= 0.95
