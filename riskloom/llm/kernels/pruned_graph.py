"""A Vamana-style nearest-neighbour graph over one shard of vectors (Subramanya et al., 2019).

Searches are batched, so each hop takes a few vectorised operations. Rows of the adjacency
matrix are padded with the node count, a sentinel value meaning no edge.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from riskloom.llm.kernels.ragged import lengths_to_offsets

# Number of nodes that a search expands per hop.
_FAN_OUT = 4
# Approximate limit on the number of elements in a temporary array.
_BATCH_CELLS = 1 << 21


@dataclass(frozen=True)
class GraphConfig:
    """Graph build settings: out-degree, pruning relaxation factor, beam width and round count."""

    degree: int = 32
    alpha: float = 1.2
    beam: int = 48
    rounds: int = 2


@dataclass(frozen=True)
class Graph:
    """Unit-length ``points``, their ``neighbours``, and the search entry points (``entries``)."""

    points: np.ndarray
    neighbours: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, config: GraphConfig) -> Graph:
        """Refine a random graph: search for each node, prune the results, and add reverse edges.

        One extra edge per node forms a random cycle, which keeps the graph strongly connected.
        """
        num_nodes = len(points)
        rng = np.random.default_rng(0)
        cycle = np.empty((num_nodes, 1), np.int64)
        cycle_order = rng.permutation(num_nodes)
        cycle[cycle_order, 0] = np.roll(cycle_order, -1)
        entries = _sample_farthest_points(points, num_nodes // config.degree + 1)
        edges = rng.integers(num_nodes, size=(num_nodes, config.degree // 2))
        for _ in range(config.rounds):
            candidates = cls(points, np.hstack([edges, cycle]), entries).search(
                points, config.beam
            )
            edges = robust_prune(points, np.hstack([candidates, edges]), config)
            edges = robust_prune(
                points, np.hstack([edges, _get_incoming_edges(edges)]), config
            )
        return cls(points, np.hstack([edges, cycle]), entries)

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the ``beam_width`` nearest nodes found per query, or all nodes if fewer exist."""
        query_cells = max(
            _FAN_OUT * self.neighbours.shape[1] * queries.shape[1], len(self.points)
        )
        batches = _iter_batch_slices(len(queries), query_cells)
        width = min(beam_width, len(self.points))
        return np.vstack([self._search(queries[batch], width) for batch in batches])

    def _search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Run beam search for a batch of queries.

        Each beam entry packs the distance, node id and an expanded flag into one sortable integer.
        """
        num_nodes = len(self.points)
        sentinel = np.iinfo(np.int64).max
        is_visited = np.zeros((len(queries), num_nodes + 1), bool)
        is_visited[:, num_nodes] = True
        beams = np.full((len(queries), beam_width), sentinel)
        active = np.arange(len(queries))
        frontier = np.tile(self.entries, (len(queries), 1))
        while len(active):
            frontier = _deduplicate_nodes(frontier, num_nodes)
            rows, cols = np.nonzero(~is_visited[active[:, None], frontier])
            query_indices = active[rows]
            nodes = frontier[rows, cols]
            is_visited[query_indices, nodes] = True
            diffs = self.points.take(nodes, axis=0)
            diffs -= queries.take(query_indices, axis=0)
            sq_dists = np.einsum("ij,ij->i", diffs, diffs)
            candidates = np.full(frontier.shape, sentinel)
            candidates[rows, cols] = (
                sq_dists.view(np.int32).astype(np.int64) << 32 | nodes << 1
            )
            top_k = np.sort(np.hstack([beams[active], candidates]), axis=1)[
                :, :beam_width
            ]

            is_unexpanded = top_k & 1 == 0
            rank = np.cumsum(is_unexpanded, axis=1)
            rows, cols = np.nonzero(is_unexpanded & (rank <= _FAN_OUT))
            top_k[rows, cols] |= 1
            beams[active] = top_k
            frontier = np.full(
                (len(active), _FAN_OUT, self.neighbours.shape[1]), num_nodes
            )
            frontier[rows, rank[rows, cols] - 1] = self.neighbours[
                _unpack_node_ids(top_k[rows, cols])
            ]
            still_active = rank[:, -1] > 0
            active, frontier = (
                active[still_active],
                frontier.reshape(len(active), -1)[still_active],
            )
        return _unpack_node_ids(beams)


def augment_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors by the maximum norm and append a coordinate that gives each unit length.

    This reduces maximum inner product search to nearest-neighbour search, provided that queries
    have 0 in the extra coordinate.
    """
    scaled = vectors / np.linalg.norm(vectors, axis=1).max()
    extra_coordinate = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))
    return np.column_stack([scaled, extra_coordinate]).astype(np.float32)


def normalise_queries(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise vectors and append 0 for the coordinate that ``augment_to_unit_sphere`` adds."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.pad(unit_vectors, ((0, 0), (0, 1))).astype(np.float32)


def robust_prune(
    points: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Select each node's outgoing edges from its row of candidates, nearest first.

    A candidate is pruned if it is ``alpha`` times closer to a selected neighbour than to the node.
    The first pass uses ``alpha = 1``, so the most diverse edges take priority.
    """
    n = len(points)
    nodes = np.arange(n)
    candidates = _deduplicate_nodes(
        np.where(candidates == nodes[:, None], n, candidates), n
    )
    node_cells = candidates.shape[1] * max(candidates.shape[1], points.shape[1])
    batches = _iter_batch_slices(n, node_cells)
    return np.vstack(
        [_prune(points, nodes[batch], candidates[batch], config) for batch in batches]
    )


def _prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    num_nodes = len(points)
    diffs = points.take(candidates, axis=0, mode="clip") - points[nodes, None]
    gram = diffs @ diffs.transpose(0, 2, 1)
    sq_dists = np.einsum("ijj->ij", gram)
    sq_dists_to_selected = np.where(
        candidates < num_nodes, np.float32(np.inf), np.float32(-1)
    )
    edges = np.full((len(nodes), config.degree), num_nodes)
    degrees = np.zeros(len(nodes), np.int64)
    for alpha in (1.0, config.alpha):
        for _ in range(config.degree):
            is_eligible = alpha**2 * sq_dists_to_selected > sq_dists
            rows = np.flatnonzero(is_eligible.any(axis=1) & (degrees < config.degree))
            if not len(rows):
                break
            selected = np.where(is_eligible, sq_dists, np.inf).argmin(axis=1)[rows]
            edges[rows, degrees[rows]] = candidates[rows, selected]
            degrees[rows] += 1
            new_sq_dists = (
                sq_dists[rows]
                + sq_dists[rows, selected, None]
                - 2 * gram[rows, selected]
            )
            sq_dists_to_selected[rows] = np.minimum(
                sq_dists_to_selected[rows], new_sq_dists
            )
            sq_dists_to_selected[rows, selected] = -1
    return edges


def _get_incoming_edges(edges: np.ndarray) -> np.ndarray:
    """Return up to ``degree`` in-neighbours per node, preferring those that rank it highest."""
    num_nodes, degree = edges.shape
    targets = edges.T.ravel()
    order = np.argsort(targets, kind="stable")
    ranks = (
        np.arange(len(order)) - lengths_to_offsets(np.bincount(targets))[targets[order]]
    )
    selected = order[ranks < degree]
    incoming = np.full((num_nodes + 1, degree), num_nodes)
    incoming[targets[selected], ranks[ranks < degree]] = selected % num_nodes
    return incoming[:num_nodes]


def _sample_farthest_points(points: np.ndarray, num_samples: int) -> np.ndarray:
    """Select entry points by farthest-point sampling, starting from the medoid.

    All pruned edges of a tight cluster stay inside it, so each cluster needs its own entry point.
    """
    selected = [int(np.argmax(points @ points.mean(axis=0)))]
    max_similarity = np.full(len(points), -np.inf)
    for _ in range(num_samples - 1):
        max_similarity = np.maximum(max_similarity, points @ points[selected[-1]])
        selected.append(int(np.argmin(max_similarity)))
    return np.unique(selected)


def _deduplicate_nodes(nodes: np.ndarray, sentinel: int) -> np.ndarray:
    nodes = np.sort(nodes, axis=1)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = sentinel
    return nodes


def _unpack_node_ids(beam_entries: np.ndarray) -> np.ndarray:
    return (beam_entries & 0xFFFFFFFF) >> 1


def _iter_batch_slices(num_rows: int, cells_per_row: int) -> Iterator[slice]:
    batch_size = max(_BATCH_CELLS // cells_per_row, 1)
    return (
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    )
