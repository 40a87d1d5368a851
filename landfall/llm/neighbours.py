"""Approximate nearest neighbour search by inner product, with a small-world graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors don't cause
skew. The index is a regular table with one row of flat arrays per shard. Queries run in blocks
against every shard, and the per-shard results are merged by exact score.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from landfall.functions.text import column
from landfall.llm import small_world
from landfall.llm.arrays import (
    row_to_arrays,
    lengths_to_offsets,
    to_single_row,
    parent_indices,
    concat_ranges,
)
from landfall.llm.tables import store
from landfall.operators.joins import join_lookup
from landfall.operators.reshape import repartition_for_fanout

SHARD_ROWS = 10_000
BLOCK_ROWS = 5_000
DEGREE = 16
BUILD_BEAM = 64
SEARCH_BEAM = 128

INDEX_SCHEMA = (
    "dims int, shard bigint, vectors array<double>, ids array<bigint>, id_offsets array<bigint>, "
    "neighbours array<int>, layer_shapes array<bigint>"
)


def build_index(
    df: DataFrame,
    shard_rows: int = SHARD_ROWS,
    degree: int = DEGREE,
    beam: int = BUILD_BEAM,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Build and materialize a vector index that can be saved and searched repeatedly.

    Skips rows with a null id and vectors that are null, empty, all zeros, or contain a null or
    non-finite component. Duplicate ids keep the lexicographically smallest vector. Vectors are
    sharded separately by dimension. Empty input returns no rows, and other columns are ignored.
    """
    if degree < 2:
        raise ValueError("A node needs at least two neighbours")

    def build_shard(shard: pa.Table) -> pa.Table:
        ids, vectors = _to_numpy(
            shard["id"].combine_chunks(), shard["vector"].combine_chunks()
        )
        # Duplicate vectors share one node; otherwise they would fill each other's neighbour lists.
        distinct, inverse_indices = np.unique(vectors, axis=0, return_inverse=True)
        permutation = np.random.default_rng(0).permutation(len(distinct))
        vectors = distinct[permutation]
        nodes = np.argsort(permutation)[inverse_indices.ravel()]
        layers = small_world.build_layers(_scale_to_float32(vectors), degree, beam)
        arrays = to_single_row(
            vectors=vectors.ravel(),
            ids=ids[np.lexsort([ids, nodes])],
            id_offsets=lengths_to_offsets(np.bincount(nodes)),
            neighbours=np.concatenate([layer.ravel() for layer in layers]),
            layer_shapes=np.ravel([layer.shape for layer in layers]),
        )
        return pa.table(
            {"dims": shard["dims"][:1], "shard": shard["shard"][:1], **arrays}
        )

    sharded = repartition_for_fanout(
        _bucket_vectors(df, vec_id, vector, "shard", shard_rows), "dims", "shard"
    )
    return store(
        sharded.groupBy("dims", "shard").applyInArrow(build_shard, INDEX_SCHEMA)
    )[0]


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = SEARCH_BEAM,
    skip_own_id: bool = True,
    block_rows: int = BLOCK_ROWS,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the double-precision inner product of the original vectors, with ties going to the
    smaller id. A query only searches vectors of the same dimension, and returns them all if there
    are fewer than ``k``. A wider ``beam`` improves recall. Queries that ``build_index`` would skip
    return no rows.
    """
    bucketed = _bucket_vectors(queries, vec_id, vector, "block", block_rows)
    query_list = collect_list(struct("id", "vector"))
    blocks = bucketed.groupBy("dims", "block").agg(query_list.alias("queries"))
    join_keys = ["dims", "shard", "block"]
    replicated_shards = repartition_for_fanout(
        _replicate_rows(index, bucketed, "block"), *join_keys
    )
    replicated_blocks = repartition_for_fanout(
        _replicate_rows(blocks, index, "shard"), *join_keys
    )
    search = partial(
        _search_shards, k=k, beam=max(beam, k + 1), skip_own_id=skip_own_id
    )
    joined = replicated_shards.join(replicated_blocks, join_keys)
    candidates = joined.mapInArrow(
        search, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _bucket_vectors(
    df: DataFrame, vec_id: str, vector: str, bucket_col: str, bucket_size: int
) -> DataFrame:
    """Hash valid vectors by id into per-dimension buckets of about ``bucket_size`` rows."""
    values = column(vector).cast("array<double>")
    is_finite = forall(values, lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists(values, lambda value: value != 0)
    valid_vectors, _ = store(
        df.where(column(vec_id).isNotNull() & is_finite & is_nonzero)
        .groupBy(column(vec_id).cast("bigint").alias("id"))
        .agg(F.min(values).alias("vector"))
        .withColumn("dims", size("vector"))
    )
    bucket_counts = valid_vectors.groupBy("dims").agg(
        ceil(count("*") / bucket_size).alias("groups")
    )
    bucket_id = pmod(xxhash64("id"), "groups")
    return join_lookup(valid_vectors, bucket_counts, ["dims"]).withColumn(
        bucket_col, bucket_id
    )


def _replicate_rows(df: DataFrame, other_df: DataFrame, bucket_col: str) -> DataFrame:
    """Replicate each row for bucket ids 0 through the maximum in ``other_df`` for its dimension."""
    max_buckets = other_df.groupBy("dims").agg(F.max(bucket_col).alias(bucket_col))
    bucket_ids = explode(sequence(lit(0), bucket_col))
    return join_lookup(df, max_buckets, ["dims"], "inner").withColumn(
        bucket_col, bucket_ids
    )


def _to_numpy(ids: pa.Array, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return ids.to_numpy(), vectors.flatten().to_numpy().reshape(len(ids), -1)


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale to keep products in range and cast to float32, which is enough for graph traversal."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _search_shards(
    batches: Iterator[pa.RecordBatch], k: int, beam: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    for batch, row in ((batch, row) for batch in batches for row in range(len(batch))):
        query_ids, queries = _to_numpy(*batch["queries"][row].values.flatten())
        vectors, ids, id_offsets = row_to_arrays(
            batch, row, "vectors", "ids", "id_offsets"
        )
        neighbours, shapes = row_to_arrays(batch, row, "neighbours", "layer_shapes")
        vectors = vectors.reshape(-1, queries.shape[1])
        shapes = shapes.reshape(-1, 2)
        layers = list(
            map(np.reshape, np.split(neighbours, shapes.prod(axis=1).cumsum()), shapes)
        )
        scaled, components = _scale_to_float32(vectors), vectors.T.copy()
        for start in range(0, len(query_ids), small_world.BATCH):
            query_slice = slice(start, start + small_world.BATCH)
            nodes = small_world.search(
                scaled, layers, _scale_to_float32(queries[query_slice], axis=1), beam
            )
            # Sum in component order so that duplicate vectors score identically in every shard.
            scores = sum(
                a[:, None] * b[nodes]
                for a, b in zip(queries[query_slice].T, components)
            )

            # Only a node's k + 1 smallest ids can appear in a query's top k.
            id_counts = np.minimum(np.diff(id_offsets), k + 1)[nodes.ravel()]
            hits = parent_indices(id_counts)
            candidates = {
                "query_id": query_ids[query_slice][hits // nodes.shape[1]],
                "vec_id": ids[concat_ranges(id_offsets[nodes.ravel()], id_counts)],
                "score": scores.ravel()[hits],
            }
            yield _top_k(candidates, k, skip_own_id)


def _top_k(
    candidates: dict[str, np.ndarray], k: int, skip_own_id: bool
) -> pa.RecordBatch:
    order = np.lexsort(
        [candidates["vec_id"], -candidates["score"], candidates["query_id"]]
    )
    if skip_own_id:
        order = order[(candidates["query_id"] != candidates["vec_id"])[order]]
    query_ids = candidates["query_id"][order]
    ranks = np.arange(len(order)) - query_ids.searchsorted(query_ids)
    return pa.record_batch(candidates).take(order[ranks < k])
