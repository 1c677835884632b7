"""A hierarchical navigable small world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Insertions and searches are vectorized over batches, so that each step is one NumPy call.
"""

import numpy as np

from reelmart.llm.arrays import lengths_to_offsets

# Beam entries are packed to sort by distance: 32-bit distance, 31-bit node id, 1-bit expanded flag.
_EMPTY = np.uint64(2**64 - 1)
_EXPANSION_BATCH_SIZE = 8
_SEARCH_BATCH_SIZE = 256


class Graph:
    """Per-layer neighbour tables over ``vectors`` with norm at most 1; -1 marks an empty slot.

    Similarity is the inner product, which keeps high-norm vectors well connected (Morozov and
    Babenko, 2018). Nodes are numbered from the top layer down: a layer with ``n`` rows holds nodes
    0 to ``n - 1``, and node 0 is the entry point for every search.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Build a graph from already shuffled vectors. Layers shrink by a factor of ``degree``."""
        layers = [np.full((len(vectors), 2 * degree), -1, np.int32)]
        while len(layers[-1]) >= 2 * degree:
            layers.append(np.full((len(layers[-1]) // degree, degree), -1, np.int32))
        graph, size = cls(vectors, layers), 1
        while size < len(vectors):
            next_size = min(len(vectors), size + min(size, _SEARCH_BATCH_SIZE))
            graph._insert(np.arange(size, next_size), beam)
            size = next_size
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return ``beam`` approximate nearest neighbours per unit-norm query, nearest first."""
        queries = queries.astype(np.float32)
        nodes = np.zeros((len(queries), 1), np.int64)
        for layer in reversed(self.layers):
            width = beam if layer is self.layers[0] else _EXPANSION_BATCH_SIZE
            nodes = self._explore(layer, queries, nodes, width)
        return nodes

    def _insert(self, new_nodes: np.ndarray, beam: int) -> None:
        nearest = np.zeros((len(new_nodes), 1), np.int64)
        for layer in reversed(self.layers):
            layer_nodes = new_nodes[new_nodes < len(layer)]
            width = beam if len(layer_nodes) else _EXPANSION_BATCH_SIZE
            nearest = self._explore(layer, self.vectors[new_nodes], nearest, width)
            if len(layer_nodes):
                # Nodes in the same batch aren't reachable by search yet, so add them as candidates.
                batch_peers = np.where(
                    layer_nodes[:, None] == layer_nodes, -1, layer_nodes
                )
                candidates = np.hstack([nearest[: len(layer_nodes)], batch_peers])
                layer[layer_nodes] = self._select(
                    layer_nodes, candidates, beam, layer.shape[1]
                )
                self._link_back(layer, layer_nodes)

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse edges to the new nodes, pruning each affected neighbour list."""
        max_degree = layer.shape[1]
        has_reverse_edge = (layer[layer[new_nodes]] == new_nodes[:, None, None]).any(
            axis=2
        )
        rows, columns = np.nonzero((layer[new_nodes] >= 0) & ~has_reverse_edge)
        if not len(rows):
            return
        targets = layer[new_nodes[rows], columns]
        order = np.argsort(targets, kind="stable")
        affected, starts, inverse = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        slots = np.arange(len(order)) - starts[inverse]
        incoming = np.full((len(affected), slots.max() + 1), -1)
        incoming[inverse, slots] = new_nodes[rows[order]]
        count_order = np.argsort(np.bincount(inverse), kind="stable")
        for batch in np.array_split(
            count_order, -(-len(affected) // _SEARCH_BATCH_SIZE)
        ):
            batch_incoming = incoming[batch, : (incoming[batch[-1]] >= 0).sum()]
            candidates = np.hstack([layer[affected[batch]], batch_incoming])
            layer[affected[batch]] = self._select(
                affected[batch], candidates, 2 * max_degree, max_degree
            )

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, beam: int, max_degree: int
    ) -> np.ndarray:
        """Select neighbours, preferring those closer to the node than to any already selected."""
        scores = (self.vectors[candidates] @ self.vectors[nodes, :, None])[..., 0]
        scores[candidates < 0] = -np.inf
        top_k = np.argsort(-scores, axis=1)[:, :beam]
        candidates, scores = (
            np.take_along_axis(a, top_k, axis=1) for a in (candidates, scores)
        )
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1).copy() > scores[:, None, :]
        dominated = candidates < 0
        for rank in range(candidates.shape[1] - 1):
            dominated[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~dominated[:, rank, None]
            )
        selected = np.argsort(dominated, axis=1, kind="stable")[:, :max_degree]
        return np.take_along_axis(candidates, selected, axis=1)

    def _explore(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Run best-first search on one layer until every node in each query's beam is expanded."""
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, 0] = True
        visited, offsets = (
            visited.ravel(),
            np.arange(len(queries))[:, None] * visited.shape[1] + 1,
        )
        beam = np.full((len(queries), width), _EMPTY)
        frontier = entry_points[:, None, :]
        while True:
            is_new = np.empty(frontier.shape, bool)
            for slot in range(frontier.shape[1]):
                flat_indices = offsets + frontier[:, slot]
                is_new[:, slot] = ~visited.take(flat_indices)
                visited[flat_indices] = True
            nodes = frontier[is_new]
            distances = 2 - self._products(
                queries, nodes, np.count_nonzero(is_new, axis=(1, 2))
            )
            new_entries = np.full(frontier.shape, _EMPTY)
            new_entries[is_new] = (
                distances.view(np.int32).astype(np.int64) << 32 | nodes << 1
            )
            beam = np.sort(np.hstack([beam, new_entries.reshape(len(queries), -1)]))[
                :, :width
            ]
            nearest = np.where(
                beam == _EMPTY, -1, (beam.astype(np.uint32) >> 1).astype(np.int64)
            )
            unexpanded = beam & 1 == 0
            slots = np.cumsum(unexpanded, axis=1) - 1
            rows, columns = np.nonzero(unexpanded & (slots < _EXPANSION_BATCH_SIZE))
            if not len(rows):
                return nearest
            beam[rows, columns] |= 1
            frontier = np.full(
                (len(queries), _EXPANSION_BATCH_SIZE, layer.shape[1]), -1
            )
            frontier[rows, slots[rows, columns]] = layer.take(
                nearest[rows, columns], axis=0
            )

    def _products(
        self, queries: np.ndarray, nodes: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Compute each query's inner products with its slice of ``nodes``, sized by ``counts``.

        Queries are processed one at a time so that the vectors stay in the CPU cache.
        """
        products = np.empty(len(nodes), np.float32)
        bounds = lengths_to_offsets(counts).tolist()
        for query, start, end in zip(queries, bounds, bounds[1:]):
            if start < end:
                self.vectors.take(nodes[start:end], axis=0).dot(
                    query, out=products[start:end]
                )
        return products
