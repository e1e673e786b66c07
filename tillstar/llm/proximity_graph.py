"""Vamana search graph (Subramanya et al., 2019) for one shard of vectors.

Each new node searches the graph built so far and selects its neighbours from the expanded nodes. An
edge is pruned if an already selected neighbour is `relaxation` times closer to its target, which
leaves short edges in all directions and a few long-range ones. Nodes are inserted in batches, and
every step is vectorized over the batch.
"""

from dataclasses import dataclass

import numpy as np

_BATCH_SIZE = 256

# Extra capacity beyond the degree, so that each new back edge does not trigger another prune.
_DEGREE_SLACK = 16

# Use several entry points, since a single one could trap the search in a tight cluster.
_NUM_ENTRY_POINTS = 16

# Empty beam slot. Entries bit-pack distance, node id and an expanded flag, so one sort suffices.
_NO_ENTRY = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class GraphConfig:
    """Graph build settings. Pruning keeps `degree` edges from a search of width `build_beam`."""

    degree: int = 32
    build_beam: int = 64
    relaxation: float = 1.2


class ProximityGraph:
    """Graph over distinct vectors, with one row of `edges` each, padded with sentinel `nowhere`.

    The first nodes are the search entry points, so they should be a random sample.
    """

    def __init__(self, vectors: np.ndarray, edges: np.ndarray):
        self.edges = edges
        self.nowhere = len(vectors)
        # Single precision is sufficient for traversal once the vectors are centred and scaled.
        self._centre = np.median(vectors, axis=0)
        self._scale = np.median(np.abs(vectors - self._centre).max(axis=1)) or 1.0
        self._points = self._reduced(np.vstack([vectors, self._centre]))

    @classmethod
    def build(cls, vectors: np.ndarray, config: GraphConfig) -> "ProximityGraph":
        size = len(vectors)
        graph = cls(
            vectors, np.full((size, config.degree + _DEGREE_SLACK), size, np.int32)
        )
        num_inserted = 1
        while num_inserted < size:
            # Nodes in a batch cannot link to each other, so keep it small relative to the graph.
            nodes = np.arange(
                num_inserted,
                min(size, num_inserted + min(_BATCH_SIZE, num_inserted // 4 + 1)),
            )
            _, expanded = graph._beam_search(
                graph._points[nodes], config.build_beam, num_inserted
            )
            graph._prune(nodes, expanded, config)
            graph._add_back_edges(nodes, config)
            num_inserted += len(nodes)
        graph._reach_every_node(config)
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the `beam_width` nearest nodes found for each query, padded with `nowhere`."""
        points = self._reduced(queries)
        batches = (
            points[start : start + _BATCH_SIZE]
            for start in range(0, len(points), _BATCH_SIZE)
        )
        return np.vstack(
            [self._beam_search(batch, beam_width, self.nowhere)[0] for batch in batches]
        )

    def reachable(self) -> np.ndarray:
        """Return a boolean mask of the nodes reachable from the entry points."""
        visited = np.arange(self.nowhere + 1) == self.nowhere
        frontier = np.arange(min(_NUM_ENTRY_POINTS, self.nowhere))
        while len(frontier):
            visited[frontier] = True
            neighbours = np.unique(self.edges[frontier])
            frontier = neighbours[~visited[neighbours]]
        return visited[:-1]

    def _reduced(self, vectors: np.ndarray) -> np.ndarray:
        return (
            ((vectors - self._centre) / self._scale)
            .clip(-1e15, 1e15)
            .astype(np.float32)
        )

    def _beam_search(
        self, points: np.ndarray, beam_width: int, num_inserted: int
    ) -> tuple[np.ndarray, ...]:
        """Expand each beam's nearest unexpanded node until none remain.

        Returns the final beams and all expanded nodes.
        """
        beams = np.full((len(points), beam_width), _NO_ENTRY, np.uint64)
        visited = np.zeros((len(points), self.nowhere + 1), bool)
        visited[:, self.nowhere] = True
        active, expanded = np.arange(len(points)), []
        candidates = np.tile(
            np.arange(min(_NUM_ENTRY_POINTS, num_inserted)), (len(points), 1)
        )
        while len(active):
            row, column = np.nonzero(~visited[active[:, None], candidates])
            query, node = active[row], candidates[row, column]
            visited[query, node] = True
            diffs = self._points.take(node, axis=0) - points.take(query, axis=0)
            distance_bits = (
                np.einsum("ij,ij->i", diffs, diffs).view(np.uint32).astype(np.uint64)
            )
            entries = np.full(candidates.shape, _NO_ENTRY, np.uint64)
            entries[row, column] = distance_bits << 32 | node.astype(np.uint64) << 1
            beams[active] = best = np.sort(np.hstack([beams[active], entries]))[
                :, :beam_width
            ]

            is_unexpanded = best & 1 == 0
            has_unexpanded = is_unexpanded.any(axis=1)
            active = active[has_unexpanded]
            slot = is_unexpanded.argmax(axis=1)[has_unexpanded]
            beams[active, slot] |= 1
            expanded.append(np.full(len(points), self.nowhere))
            expanded[-1][active] = self._nodes(beams[active, slot])
            candidates = self.edges[expanded[-1][active]]
        return self._nodes(beams), np.column_stack(expanded)

    def _nodes(self, entries: np.ndarray) -> np.ndarray:
        return np.minimum(entries.astype(np.uint32) >> 1, self.nowhere).astype(int)

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
    ) -> None:
        """Apply RobustPrune: repeatedly keep the nearest candidate and drop those it occludes."""
        offsets = self._points[candidates] - self._points[nodes, None]
        sq_dists = np.einsum("ijk,ijk->ij", offsets, offsets)
        remaining_sq_dists = np.where(candidates == self.nowhere, np.inf, sq_dists)
        rows = np.arange(len(nodes))
        self.edges[nodes] = self.nowhere
        for slot in range(config.degree):
            nearest = remaining_sq_dists.argmin(axis=1)
            if not (
                has_candidate := np.isfinite(remaining_sq_dists[rows, nearest])
            ).any():
                return
            self.edges[nodes[has_candidate], slot] = candidates[rows, nearest][
                has_candidate
            ]
            dot_products = (offsets @ offsets[rows, nearest, :, None])[:, :, 0]
            sq_dists_to_nearest = (
                sq_dists + sq_dists[rows, nearest, None] - 2 * dot_products
            )
            remaining_sq_dists[
                config.relaxation**2 * sq_dists_to_nearest <= sq_dists
            ] = np.inf
            remaining_sq_dists[rows, nearest] = np.inf

    def _add_back_edges(self, nodes: np.ndarray, config: GraphConfig) -> None:
        row, column = np.nonzero(self.edges[nodes] != self.nowhere)
        neighbours, candidates = self._with_further_edges(
            self.edges[nodes[row], column], nodes[row]
        )
        capacity = self.edges.shape[1]
        degrees = (candidates != self.nowhere).sum(axis=1)
        self.edges[neighbours] = candidates[:, :capacity]
        over_capacity = np.flatnonzero(degrees > capacity)
        for start in range(0, len(over_capacity), _BATCH_SIZE):
            batch = over_capacity[start : start + _BATCH_SIZE]
            self._prune(
                neighbours[batch], candidates[batch, : degrees[batch].max()], config
            )

    def _with_further_edges(
        self, sources: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the distinct `sources` and their adjacency rows, extended with their `targets`."""
        order = np.argsort(sources, kind="stable")
        nodes, first_index, row = np.unique(
            sources[order], return_index=True, return_inverse=True
        )
        column = np.arange(len(order)) - first_index[row]
        new_edges = np.full((len(nodes), column.max() + 1), self.nowhere, np.int32)
        new_edges[row, column] = targets[order]
        return nodes, np.sort(np.hstack([self.edges[nodes], new_edges]))

    def _reach_every_node(self, config: GraphConfig) -> None:
        """Add an edge to each node that pruning left unreachable, from the nearest reachable one."""
        unreachable = np.flatnonzero(~self.reachable())
        for start in range(0, len(unreachable), _BATCH_SIZE):
            batch = unreachable[start : start + _BATCH_SIZE]
            beams, _ = self._beam_search(
                self._points[batch], config.build_beam, self.nowhere
            )
            nearest = beams[:, 0]
            if (
                needs_edge := (nearest != batch)
                & (self.edges[nearest] != batch[:, None]).all(1)
            ).any():
                nodes, edges = self._with_further_edges(
                    nearest[needs_edge], batch[needs_edge]
                )
                padding = ((0, 0), (0, edges.shape[1] - self.edges.shape[1]))
                self.edges = np.pad(self.edges, padding, constant_values=self.nowhere)
                self.edges[nodes] = edges
