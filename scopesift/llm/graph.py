"""Per-shard Vamana graph index (Subramanya et al., 2019) with batched construction and search.

Points are unit vectors, so a larger inner product means a smaller distance. Each row of ``edges`` is a node's
adjacency list, padded with self-loops.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from scopesift.llm.arrays import local_indices

_BATCH_SIZE = 256
_N_ENTRY_POINTS = 32
# A beam holds sorted int64 keys: the distance in the upper 32 bits, then the node id, then an "expanded" flag bit.
_EMPTY_KEY = np.int64(0x7FFFFFFF00000001)


def augment_for_mips(vectors: np.ndarray) -> np.ndarray:
    """Convert to unit vectors with one extra dimension, preserving inner-product order for zero-padded queries."""
    scaled = vectors / np.abs(vectors).max()
    scaled /= np.linalg.norm(scaled, axis=1).max()
    extra_dim = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
    return np.column_stack([scaled, extra_dim]).astype(np.float32)


def iter_batches(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + _BATCH_SIZE] for start in range(0, len(rows), _BATCH_SIZE)
    )


def _inner_products(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    return (points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]


def _encode_sort_keys(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    bits = (-_inner_products(points, nodes, queries)).view(np.int32)
    return (bits ^ (bits >> 31) & 0x7FFFFFFF).astype(np.int64) << 32 | nodes << 1


def _decode_node_ids(keys: np.ndarray) -> np.ndarray:
    return (keys & 0xFFFFFFFF) >> 1


@dataclass
class Graph:
    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest ``width`` nodes found and the nodes expanded for each query, both padded with -1.

        Beam search expands the nearest unexpanded node until every node in the beam has been expanded.
        """
        visited = np.zeros((len(queries), len(self.points)), bool)
        visited[:, self.entries] = True
        beam = np.full((len(queries), width), _EMPTY_KEY)
        for entries in iter_batches(self.entries):
            keys = _encode_sort_keys(
                self.points, np.tile(entries, (len(queries), 1)), queries
            )
            beam = np.sort(np.hstack([beam, keys]), axis=1)[:, :width]
        rows, path = np.arange(len(queries)), []
        while True:
            best = (beam[rows] & 1).argmin(axis=1)
            is_unexpanded = beam[rows, best] & 1 == 0
            if not is_unexpanded.any():
                return np.where(
                    beam == _EMPTY_KEY, -1, _decode_node_ids(beam)
                ), np.column_stack(path)
            rows = rows[is_unexpanded]
            best = best[is_unexpanded]
            beam[rows, best] |= 1
            path.append(np.full(len(queries), -1))
            path[-1][rows] = _decode_node_ids(beam[rows, best])
            neighbors = self.edges[path[-1][rows]]
            keys = _encode_sort_keys(self.points, neighbors, queries[rows])
            keys[visited[rows[:, None], neighbors]] = _EMPTY_KEY
            visited[rows[:, None], neighbors] = True
            beam[rows] = np.sort(np.hstack([beam[rows], keys]), axis=1)[:, :width]

    def prune(self, nodes: np.ndarray, proposed: np.ndarray, alpha: float) -> None:
        """Select neighbours with RobustPrune, nearest first, from the current and ``proposed`` ones (-1 is padding).

        The first pass skips a candidate if it is closer to a selected neighbour than to the node. The second pass
        fills the remaining slots, skipping a candidate only if a selected neighbour is ``alpha`` times closer.
        """
        self_ids = nodes[:, None]
        rows = np.arange(len(nodes))
        candidates = np.sort(
            np.hstack([self.edges[nodes], np.where(proposed < 0, self_ids, proposed)]),
            axis=1,
        )
        keys = _encode_sort_keys(self.points, candidates, self.points[nodes])
        keys[
            (candidates == self_ids) | (np.diff(candidates, axis=1, prepend=-1) == 0)
        ] = _EMPTY_KEY
        keys = np.sort(keys, axis=1)[
            :, : max((keys != _EMPTY_KEY).sum(axis=1).max(), 1)
        ]
        candidates = _decode_node_ids(keys)
        is_available = keys != _EMPTY_KEY

        # Centre on the node so that distances within a tight cluster don't lose precision.
        offsets = self.points[candidates] - self.points[self_ids]
        gram = offsets @ offsets.transpose(0, 2, 1)
        node_sq_dist = np.einsum("ijj->ij", gram)
        selected_sq_dist = np.full(node_sq_dist.shape, np.inf, np.float32)
        selected = np.tile(self_ids, self.edges.shape[1])
        n_selected = np.zeros(len(nodes), int)
        for factor in (1, alpha**2):
            while True:
                is_eligible = is_available & (factor * selected_sq_dist > node_sq_dist)
                best = is_eligible.argmax(axis=1)
                active = rows[
                    is_eligible[rows, best] & (n_selected < selected.shape[1])
                ]
                if not len(active):
                    break
                best = best[active]
                selected[active, n_selected[active]], is_available[active, best] = (
                    candidates[active, best],
                    False,
                )
                n_selected[active] += 1
                best_sq_dist = (
                    node_sq_dist[active]
                    + node_sq_dist[active, best, None]
                    - 2 * gram[active, best]
                )
                best_sq_dist[np.arange(best_sq_dist.shape[1]) < best[:, None]] = np.inf
                selected_sq_dist[active] = np.minimum(
                    selected_sq_dist[active], best_sq_dist
                )
        self.edges[nodes] = selected

    def incoming(self) -> np.ndarray:
        """Return up to ``2 * degree`` in-neighbours per node (-1 is padding), preferring those that rank it highest."""
        n_nodes, degree = self.edges.shape
        targets = self.edges.T.ravel()
        sources = np.tile(np.arange(n_nodes), degree)
        order = np.argsort(targets, kind="stable")
        slots = local_indices(np.bincount(targets, minlength=n_nodes))
        order = order[slots < 2 * degree]
        slots = slots[slots < 2 * degree]
        incoming = np.full((n_nodes, 2 * degree), -1)
        incoming[targets[order], slots] = sources[order]
        return incoming

    def make_all_reachable(self) -> None:
        """Add entry points until every node is reachable with a wide enough beam."""
        visited = np.zeros(len(self.points), bool)
        frontier = self.entries
        while len(frontier):
            visited[frontier] = True
            frontier = np.unique(self.edges[frontier])
            if not len(frontier := frontier[~visited[frontier]]):
                frontier = np.flatnonzero(~visited)[:1]
                self.entries = np.append(self.entries, frontier)


def build_graph(
    points: np.ndarray, degree: int, width: int, alpha: float, seed: int
) -> Graph:
    """Build a Vamana graph by refining random edges in two passes: strict pruning, then pruning relaxed by ``alpha``.

    Each pass runs a greedy search for every node and uses the expanded nodes as candidate neighbours. It then
    prunes again with the reverse edges as candidates.
    """
    rng = np.random.default_rng(seed)
    n_nodes = len(points)
    order = rng.permutation(n_nodes)
    offsets = np.zeros(degree, int)
    offsets[: n_nodes - 1] = rng.permutation(n_nodes - 1)[:degree] + 1
    edges = order[(np.argsort(order)[:, None] + offsets) % n_nodes]
    medoid = (points @ points.mean(axis=0)).argmax()
    graph = Graph(points, edges, np.union1d(order[:_N_ENTRY_POINTS], [medoid]))
    for factor in (1.0, alpha):
        for nodes in iter_batches(order):
            graph.prune(nodes, graph.search(points[nodes], width)[1], factor)
        incoming = graph.incoming()
        for nodes in iter_batches(order):
            graph.prune(nodes, incoming[nodes], factor)
    graph.make_all_reachable()
    return graph
