"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from landfall.operators.joins import fits_broadcast, join_lookup
from landfall.workspace import materialize

# Number of edges each task holds in memory. The default needs about 200 MB.
EDGES_PER_TASK_SETTING = "spark.landfall.maxEdgesPerTask"
DEFAULT_EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given edges as two bigint columns.

    Returns ``node``, ``component`` (the smallest node ID in the component) and ``size`` for every
    node with an edge to another node. Each iteration merges every node into a connected node, which
    shrinks even a long chain by a constant factor, and fully contracted components drop out. The
    number of iterations is therefore at worst logarithmic, and each is cheaper than the last.
    """
    conf = edges.sparkSession.conf
    edges_per_task = int(conf.get(EDGES_PER_TASK_SETTING, str(DEFAULT_EDGES_PER_TASK)))
    edges, edge_count = materialize(_simplify_edges(edges.toDF("a", "b")))
    max_node_count = 2 * edge_count
    mappings = []
    while edge_count or not mappings:
        num_tasks = max(math.ceil(edge_count / edges_per_task), 1)
        mapping, node_count = materialize(
            _find_merge_targets(edges, num_tasks, step=len(mappings))
        )
        can_broadcast = fits_broadcast(mapping, node_count)
        mappings.append((mapping, can_broadcast))
        for endpoint in ("a", "b"):
            edges = _relabel_nodes(edges, endpoint, mapping, can_broadcast)
        edges, edge_count = materialize(_simplify_edges(edges))

    roots, can_broadcast = mappings.pop()
    for mapping, can_broadcast_mapping in reversed(mappings):
        roots, _ = materialize(_relabel_nodes(mapping, "target", roots, can_broadcast))
        can_broadcast = can_broadcast_mapping
    components = roots.groupBy("target").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    can_broadcast = fits_broadcast(components, max_node_count)
    return join_lookup(roots, components, ["target"], small=can_broadcast).drop(
        "target"
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _find_merge_targets(edges: DataFrame, num_tasks: int, step: int) -> DataFrame:
    """Map each node to the lowest-ranked node connected to it within any one partition.

    Nodes are ranked by a hash seeded with ``step``. Edges are partitioned by both endpoints, so
    high-degree nodes do not cause skew.
    """

    def hash_rank(node_col: str) -> Column:
        return xxhash64(lit(step), node_col)

    def find_partition_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = list(batches)
        if not buffered:
            return
        a, b, *ranks = (
            col.to_numpy() for col in pa.Table.from_batches(buffered).columns
        )
        nodes, first_idx, endpoints = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        order = np.argsort(np.concatenate(ranks)[first_idx])
        nodes = nodes[order]
        endpoints = np.argsort(order)[endpoints].reshape(2, -1)
        # Vectorised union-find: link each edge's higher root to its lower one, then compress paths.
        root = np.arange(len(nodes))
        while not np.array_equal(*root[endpoints]):
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while not np.array_equal(root, root[root]):
                root = root[root]
        yield pa.record_batch({"node": nodes, "target": nodes[root]})

    return (
        edges.repartition(num_tasks, "a", "b")
        .select("a", "b", hash_rank("a"), hash_rank("b"))
        .mapInArrow(find_partition_roots, "node bigint, target bigint")
        .groupBy("node")
        .agg(min_by("target", hash_rank("target")).alias("target"))
    )


def _relabel_nodes(
    df: DataFrame, node_col: str, mapping: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Replace each node in ``node_col`` with its merge target, leaving unmapped nodes unchanged."""
    joined = join_lookup(
        df, mapping.toDF(node_col, "_moved"), [node_col], small=can_broadcast
    )
    return joined.withColumn(node_col, coalesce("_moved", node_col)).drop("_moved")
