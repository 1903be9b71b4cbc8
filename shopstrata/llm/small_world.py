"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Nodes are numbered so that each layer is a prefix of the one below, and node 0 is the entry point. A
layer is one flat array with a fixed number of neighbour slots per node; unused slots hold the node's
own id. Searches run in batches, so that each step is a few vectorised NumPy operations, and nodes
are inserted in batches that are small relative to the graph (Manohar et al., 2024).
"""

from typing import NamedTuple

import numpy as np

from shopstrata.llm.arrays import sizes_to_offsets, concat_ranges, find_runs

# Caps the vector components gathered in one step of a batch, to bound memory use.
_FLOATS_PER_STEP = 1 << 21
_NEG_INF = np.float32(-np.inf)


class SmallWorldGraph(NamedTuple):
    """An HNSW index: unit vectors in random order and one adjacency array per layer, bottom layer first."""

    units: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def from_flat(
        cls,
        unit_vectors: np.ndarray,
        neighbours: np.ndarray,
        slots_per_node: np.ndarray,
        degree: int,
    ):
        """Rebuild a graph from the output of :meth:`flat`."""
        row_offsets = sizes_to_offsets(slots_per_node)[:-1] // degree
        layer_counts = slots_per_node // degree
        rows = neighbours.reshape(-1, degree)
        return cls(
            unit_vectors,
            [
                rows[row_offsets[layer_counts > level] + level]
                for level in range(layer_counts[0])
            ],
        )

    @classmethod
    def build(cls, unit_vectors: np.ndarray, degree: int, beam: int):
        """Build the graph by inserting all nodes. Each layer is ``degree / 2`` times smaller than the one below."""
        layer_sizes = [len(unit_vectors)]
        while layer_sizes[-1] > degree:
            layer_sizes.append(2 * layer_sizes[-1] // degree)
        graph = cls(
            unit_vectors,
            [
                np.tile(np.arange(size, dtype=np.int32)[:, None], degree)
                for size in layer_sizes
            ],
        )
        num_inserted = 1
        while num_inserted < len(unit_vectors):
            stop = min(
                len(unit_vectors),
                num_inserted + min(1 + num_inserted // 4, graph._batch_size(beam)),
            )
            graph._insert(np.arange(num_inserted, stop), beam)
            num_inserted = stop
        return graph

    def flat(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all neighbour slots, ordered by node and then by layer (bottom first), and the slot count per node."""
        nodes = np.concatenate([np.arange(len(layer)) for layer in self.layers])
        adjacency = np.vstack(self.layers)[np.argsort(nodes, kind="stable")]
        return adjacency.ravel(), np.bincount(nodes) * adjacency.shape[1]

    def search(
        self, queries: np.ndarray, beam: int, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of query indices and node ids for the ``count`` nearest nodes found per query."""
        pairs, batch_size = [], self._batch_size(beam)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            nodes, scores = self._entry(batch)
            for level in reversed(range(len(self.layers))):
                nodes, scores = self._explore(
                    level, batch, nodes, scores, 1 + beam // 8 if level else beam
                )
            rows, cols = np.nonzero(scores[:, :count] > _NEG_INF)
            pairs.append([start + rows, nodes[rows, cols]])
        return tuple(np.hstack(pairs))

    def _batch_size(self, beam: int) -> int:
        return max(
            1,
            _FLOATS_PER_STEP
            // max(beam * self.units.shape[1], len(self.units) // 4, beam * beam // 4),
        )

    def _entry(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.zeros((len(queries), 1), np.int32), queries @ self.units[:1].T

    def _explore(
        self,
        level: int,
        queries: np.ndarray,
        nodes: np.ndarray,
        scores: np.ndarray,
        beam: int,
    ):
        """Beam search: expand each query's best unexpanded node until its top ``beam`` nodes are all expanded."""
        adjacency = self.layers[level]
        padding = ((0, 0), (0, max(0, beam - nodes.shape[1])))
        nodes = np.pad(nodes[:, :beam], padding)
        scores = np.pad(scores[:, :beam], padding, constant_values=_NEG_INF)
        unexpanded = scores > _NEG_INF
        unvisited = np.ones((len(queries), len(adjacency)), bool)
        unvisited[np.nonzero(unexpanded)[0], nodes[unexpanded]] = False
        while len(active := np.flatnonzero(unexpanded.any(axis=1))):
            best = unexpanded[active].argmax(axis=1)
            unexpanded[active, best] = False
            neighbours = adjacency[nodes[active, best]]
            is_new = unvisited[active[:, None], neighbours]
            unvisited[active[:, None], neighbours] = False
            neighbour_scores = np.where(
                is_new,
                np.matvec(self.units.take(neighbours, axis=0), queries[active]),
                _NEG_INF,
            )

            merged_scores = np.hstack([scores[active], neighbour_scores])
            order = np.argsort(-merged_scores, axis=1, kind="stable")[:, :beam]
            order += np.arange(len(active))[:, None] * merged_scores.shape[1]
            scores[active] = merged_scores.take(order)
            nodes[active] = np.hstack([nodes[active], neighbours]).take(order)
            unexpanded[active] = np.hstack([unexpanded[active], is_new]).take(order)
        return nodes, scores

    def _insert(self, new_nodes: np.ndarray, beam: int) -> None:
        nodes, scores = self._entry(self.units[new_nodes])
        for level, adjacency in reversed(list(enumerate(self.layers))):
            layer_nodes = new_nodes[new_nodes < len(adjacency)]
            beam_width = beam if len(layer_nodes) else 1 + beam // 8
            nodes, scores = self._explore(
                level, self.units[new_nodes], nodes, scores, beam_width
            )
            if len(layer_nodes):
                self._link(
                    adjacency,
                    layer_nodes,
                    nodes[: len(layer_nodes)],
                    scores[: len(layer_nodes)],
                    adjacency.shape[1] // 2,
                )
                self._link_back(adjacency, layer_nodes)

    def _link_back(self, adjacency: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse edges for the new nodes, pruning the neighbours of any node that exceeds the maximum degree."""
        rows, cols = np.nonzero(adjacency[new_nodes] != new_nodes[:, None])
        order = np.argsort(adjacency[new_nodes[rows], cols], kind="stable")
        sources = new_nodes[rows][order]
        targets = adjacency[new_nodes[rows], cols][order]
        run_starts, counts = find_runs(targets)
        nodes = targets[run_starts]
        degree = adjacency.shape[1]
        used_slots = (adjacency[nodes] != nodes[:, None]).sum(axis=1)
        all_candidates = np.hstack(
            [adjacency[nodes], np.tile(nodes[:, None], counts.max())]
        )
        all_candidates[
            np.repeat(np.arange(len(nodes)), counts), concat_ranges(used_slots, counts)
        ] = sources
        adjacency[nodes] = all_candidates[:, :degree]

        overflow_rows = np.flatnonzero(used_slots + counts > degree)
        batch_size = self._batch_size(all_candidates.shape[1])
        for batch in (
            overflow_rows[start : start + batch_size]
            for start in range(0, len(overflow_rows), batch_size)
        ):
            candidates = all_candidates[batch, : (used_slots + counts)[batch].max()]
            scores = np.matvec(
                self.units.take(candidates, axis=0), self.units[nodes[batch]]
            )
            scores[candidates == nodes[batch, None]] = _NEG_INF
            order = np.argsort(-scores, axis=1, kind="stable")
            self._link(
                adjacency,
                nodes[batch],
                *(np.take_along_axis(x, order, 1) for x in (candidates, scores)),
                degree,
            )

    def _link(
        self,
        adjacency: np.ndarray,
        nodes: np.ndarray,
        candidates: np.ndarray,
        scores: np.ndarray,
        count: int,
    ):
        """Select up to ``count`` neighbours, nearest first, skipping any closer to a selected one than to the node."""
        vectors = self.units.take(candidates, axis=0)
        not_occluded = vectors @ vectors.transpose(0, 2, 1) <= scores[:, None, :]
        selected = scores > _NEG_INF
        for i in range(candidates.shape[1] - 1):
            selected[:, i + 1 :] &= not_occluded[:, i, i + 1 :] | ~selected[:, i, None]
        ranks = np.cumsum(selected, axis=1) - 1
        rows, cols = np.nonzero(selected & (ranks < count))
        adjacency[nodes] = nodes[:, None]
        adjacency[nodes[rows], ranks[rows, cols]] = candidates[rows, cols]
