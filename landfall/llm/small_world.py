"""Per-shard hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, TPAMI 2018).

Similarity is the inner product. Nodes are numbered from the top layer down, so a layer of n nodes
is a matrix of neighbour lists for the first n nodes, and node 0 is the entry point. Searches and
insertions are batched and run in lockstep so that NumPy can vectorize each step.
"""

import numpy as np

NO_NODE = -1

# Number of searches per batch. Each search keeps one visited flag per node.
BATCH = 512

# A beam entry packs the score, node and an 'expanded' bit into one integer that sorts nearest first.
EMPTY_ENTRY = np.iinfo(np.int64).max


def build_layers(vectors: np.ndarray, degree: int, beam: int) -> list[np.ndarray]:
    """Build the HNSW layers, returned bottom first. The vectors must be in random order.

    Each upper layer holds 1/``degree`` of the nodes in the layer below, with ``degree`` neighbours
    per node. The bottom layer has twice as many neighbours, plus a final column that links all
    nodes in a ring to guarantee reachability.
    """
    layers = [np.full((len(vectors), 2 * degree), NO_NODE, np.int32)]
    while len(layers[-1]) >= degree:
        layers.append(np.full((len(layers[-1]) // degree, degree), NO_NODE, np.int32))
    num_inserted = 1
    while num_inserted < len(vectors):
        # Nodes in one batch can't link to each other, so keep batches small relative to the graph.
        top_level = max(
            level for level, layer in enumerate(layers) if len(layer) > num_inserted
        )
        new_nodes = np.arange(
            num_inserted,
            min(
                num_inserted + num_inserted // 8 + 1,
                num_inserted + BATCH,
                len(layers[top_level]),
            ),
        )
        entry_points = _descend(vectors, layers[top_level + 1 :], vectors[new_nodes])
        for layer in reversed(layers[: top_level + 1]):
            nearest = _search_layer(
                vectors, layer, vectors[new_nodes], entry_points, max(beam, degree)
            )
            layer[new_nodes, :degree] = _select_diverse_neighbours(
                vectors, new_nodes, nearest, degree
            )
            _add_reverse_edges(vectors, layer, new_nodes, degree)
            entry_points = nearest[:, 0]
        num_inserted += len(new_nodes)
    ring = np.roll(np.arange(len(vectors), dtype=np.int32), -1)
    return [np.column_stack([layers[0], ring]), *layers[1:]]


def search(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int
) -> np.ndarray:
    """Return ``beam`` approximate nearest neighbours per query, or all nodes if there are fewer."""
    entry_points = _descend(vectors, layers[1:], queries)
    return _search_layer(
        vectors, layers[0], queries, entry_points, min(beam, len(vectors))
    )


def _descend(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray
) -> np.ndarray:
    entry_points = np.zeros(len(queries), np.int64)
    for layer in reversed(layers):
        entry_points = _search_layer(vectors, layer, queries, entry_points, 1)[:, 0]
    return entry_points


def _beam_entries(
    vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    score_bits = (
        (-np.einsum("ij,ij->i", vectors[nodes], queries))
        .view(np.int32)
        .astype(np.int64)
    )
    sort_keys = score_bits ^ ((score_bits >> 31) & 0x7FFFFFFF)
    return (sort_keys << 32) | (nodes.astype(np.int64) << 1)


def _search_layer(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Run beam search until every beam entry is expanded, and return the nodes nearest first."""
    active = np.arange(len(queries))
    visited = np.zeros((len(queries), len(layer) + 1), bool)
    visited[:, NO_NODE] = visited[active, entry_points] = True
    beams = np.full((len(queries), beam), EMPTY_ENTRY)
    beams[:, 0] = _beam_entries(vectors, entry_points, queries)
    next_slots = np.zeros(len(queries), np.int64)
    while len(active):
        neighbours = layer[(beams[active, next_slots] & 0xFFFFFFFF) >> 1]
        beams[active, next_slots] |= 1
        rows, slots = np.nonzero(~visited[active[:, None], neighbours])
        query_indices = active[rows]
        unvisited = neighbours[rows, slots]
        visited[query_indices, unvisited] = True
        merged = np.full((len(active), beam + layer.shape[1]), EMPTY_ENTRY)
        merged[:, :beam] = beams[active]
        merged[rows, beam + slots] = _beam_entries(
            vectors, unvisited, queries[query_indices]
        )
        merged.sort(axis=1)
        beams[active] = merged[:, :beam]
        is_unexpanded = (merged[:, :beam] & 1) == 0
        has_unexpanded = is_unexpanded.any(axis=1)
        active = active[has_unexpanded]
        next_slots = is_unexpanded.argmax(axis=1)[has_unexpanded]
    return np.where(beams == EMPTY_ENTRY, NO_NODE, (beams & 0xFFFFFFFF) >> 1)


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
) -> np.ndarray:
    """Select neighbours with the HNSW diversity heuristic.

    Prefer candidates that are closer to the node than to any already selected neighbour, then fill
    the remaining slots with the nearest pruned candidates.
    """
    scores = np.einsum("ijk,ik->ij", vectors[candidates], vectors[nodes])
    scores[candidates == NO_NODE] = -np.inf
    order = np.argsort(-scores, axis=1)
    candidates, scores = (
        np.take_along_axis(array, order, 1) for array in (candidates, scores)
    )
    candidate_vectors = vectors[candidates]
    is_diverse = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1) <= scores[:, None, :]
    )
    is_selected = candidates != NO_NODE
    for slot in range(candidates.shape[1] - 1):
        is_selected[:, slot + 1 :] &= (
            is_diverse[:, slot, slot + 1 :] | ~is_selected[:, slot, None]
        )
    return np.take_along_axis(
        candidates, np.argsort(~is_selected, 1, "stable")[:, :max_neighbours], 1
    )


def _add_reverse_edges(
    vectors: np.ndarray, layer: np.ndarray, new_nodes: np.ndarray, degree: int
) -> None:
    """Link neighbours back to the new nodes, pruning any neighbour list that overflows."""
    rows, slots = np.nonzero(layer[new_nodes] != NO_NODE)
    targets = layer[new_nodes[rows], slots]
    order = np.argsort(targets, kind="stable")
    sources = new_nodes[rows][order]
    targets = targets[order]
    ranks = np.arange(len(targets)) - targets.searchsorted(targets)
    max_degree = layer.shape[1]
    for first_rank in range(0, ranks.max() + 1, degree):
        in_round = (ranks >= first_rank) & (ranks < first_rank + degree)
        nodes, node_indices = np.unique(targets[in_round], return_inverse=True)
        new_neighbours = np.full((len(nodes), degree), NO_NODE, np.int32)
        new_neighbours[node_indices, ranks[in_round] - first_rank] = sources[in_round]
        candidates = -np.sort(-np.hstack([layer[nodes], new_neighbours]), axis=1)
        layer[nodes] = candidates[:, :max_degree]
        overflow_rows = np.flatnonzero(candidates[:, max_degree] != NO_NODE)
        for batch in np.split(overflow_rows, range(BATCH, len(overflow_rows), BATCH)):
            width = max(
                np.count_nonzero((candidates[batch] != NO_NODE).any(axis=0)), max_degree
            )
            layer[nodes[batch]] = _select_diverse_neighbours(
                vectors, nodes[batch], candidates[batch, :width], max_degree
            )
