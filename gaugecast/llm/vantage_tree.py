"""A vantage-point tree (Yianilos, 1993) for maximum inner product search over one shard.

The inner product is not a metric, so each vector is augmented with one extra coordinate that puts it on a common sphere.
There, maximising the inner product with a query is equivalent to minimising the distance to it (Bachrach et al., 2014).
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np

NO_ID = np.iinfo(np.int64).max

# Rounding errors in inner products and distances on the unit sphere stay well below these tolerances.
_PRODUCT_TOLERANCE = 1e-12
_DISTANCE_TOLERANCE = 1e-6

# A node covers the rows ``order[start:stop]``, whose distances to the parent's vantage point range from ``near`` to
# ``far``. Its children are the nodes ``inner`` and ``inner + 1``; for a leaf, ``inner`` is 0.
_NODE_DTYPE = np.dtype(
    [
        ("start", "i4"),
        ("stop", "i4"),
        ("near", "f8"),
        ("far", "f8"),
        ("vantage", "i4"),
        ("inner", "i4"),
    ]
)


@dataclass(frozen=True)
class VantagePointTree:
    """A shard's vectors and the tree nodes that partition them."""

    ids: np.ndarray
    vectors: np.ndarray
    order: np.ndarray
    nodes: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int
    ) -> VantagePointTree:
        """Split each node at the median distance to its vantage point, the row farthest from the parent's vantage point."""
        points, _ = _lift_to_unit_sphere(vectors)
        order = np.arange(len(ids))
        nodes = [[0, len(ids), 0.0, 0.0, 0, 0]]
        for node in nodes:
            start, stop = node[:2]
            if stop - start > leaf_size:
                rows = order[start:stop].copy()
                distances = _cosine_to_euclidean(points[rows] @ points[rows[-1]])
                sort_indices = np.argsort(distances, kind="stable")
                mid = len(rows) // 2
                order[start:stop], distances = (
                    rows[sort_indices],
                    distances[sort_indices],
                )
                node[4:] = rows[-1], len(nodes)
                nodes.append(
                    [start, start + mid, distances[0], distances[mid - 1], 0, 0]
                )
                nodes.append([start + mid, stop, distances[mid], distances[-1], 0, 0])
        return cls(
            ids, vectors, order, np.array([tuple(node) for node in nodes], _NODE_DTYPE)
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> VantagePointTree:
        """Deserialise a tree from the output of ``to_bytes``."""
        return cls(**np.load(io.BytesIO(content)))

    def to_bytes(self) -> bytes:
        """Serialise the tree as a NumPy archive."""
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float
    ) -> TopKNeighbours:
        """Find the top ``k`` neighbours of each query, traversing the tree with all queries as a batch.

        A subtree is pruned for a query if the triangle inequality shows that it cannot improve on the current k-th best
        row by the factor ``relaxation``. An initial greedy descent to the nearest leaf seeds each query's results.
        """
        points, radius = _lift_to_unit_sphere(self.vectors)
        norms = np.linalg.norm(queries, axis=1)
        query_points = np.column_stack(
            [queries / norms[:, None], np.zeros(len(queries))]
        )
        top_k = TopKNeighbours(query_ids, queries, k, largest=norms * radius)
        first_leaf = np.full(len(queries), -1)
        for is_greedy_pass in (True, False):
            stack = [(0, np.arange(len(queries)), np.zeros(len(queries)))]
            while stack:
                node_index, active, lower_bounds = stack.pop()
                in_range = lower_bounds - _DISTANCE_TOLERANCE <= top_k.reach(
                    active, relaxation
                )
                active = active[in_range]
                lower_bounds = lower_bounds[in_range]
                node = self.nodes[node_index]
                if not node["inner"]:
                    rows = self.order[node["start"] : node["stop"]]
                    top_k.offer(
                        active[first_leaf[active] != node_index],
                        self.ids[rows],
                        self.vectors[rows],
                    )
                    if is_greedy_pass:
                        first_leaf[active] = node_index
                elif len(active):
                    distances = _cosine_to_euclidean(
                        query_points[active] @ points[node["vantage"]]
                    )
                    children = self.nodes[node["inner"] : node["inner"] + 2, None]
                    child_bounds = np.maximum(
                        children["near"] - distances, distances - children["far"]
                    )
                    for child, bounds in enumerate(child_bounds):
                        selected = (
                            child_bounds.argmin(axis=0) == child
                            if is_greedy_pass
                            else slice(None)
                        )
                        stack.append(
                            (
                                node["inner"] + child,
                                active[selected],
                                np.maximum(lower_bounds, bounds)[selected],
                            )
                        )
        return top_k


class TopKNeighbours:
    """The running top ``k`` rows for each query, by descending score. Empty slots have a score of ``-inf``."""

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, largest: np.ndarray
    ) -> None:
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.largest = largest
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k), NO_ID)

    def reach(self, active: np.ndarray, factor: float) -> np.ndarray:
        """Return the unit-sphere radius within which a row beats the k-th best by ``factor`` in distance or inner product.

        Distance alone is not enough: one vector with a very large norm makes all the others nearly equidistant.
        """
        cosines = self.scores[active, -1] / self.largest[active]
        return np.maximum(
            _cosine_to_euclidean(cosines) / factor,
            _cosine_to_euclidean(cosines * factor ** np.sign(cosines)),
        )

    def offer(self, active: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Merge candidate rows into the top ``k`` of the active queries, excluding self-matches.

        The matrix product is only a prefilter, since its rounding depends on row position. The remaining candidates
        are rescored with left-to-right summation, so that identical vectors get identical scores.
        """
        not_self = self.query_ids[active, None] != ids
        approx_scores = np.where(not_self, self.queries[active] @ vectors.T, -np.inf)
        thresholds = self.scores[active, -1]
        if len(ids) > self.k:
            has_empty_slots = np.isinf(thresholds)
            thresholds[has_empty_slots] = np.partition(
                approx_scores[has_empty_slots], -self.k, axis=1
            )[:, -self.k]
        query_indices, rows = np.nonzero(
            not_self
            & (
                approx_scores
                >= (thresholds - _PRODUCT_TOLERANCE * self.largest[active])[:, None]
            )
        )
        query_indices = active[query_indices]
        exact_scores = np.zeros(len(rows))
        for query_coords, vector_coords in zip(self.queries.T, vectors.T):
            exact_scores += query_coords[query_indices] * vector_coords[rows]

        updated = np.unique(query_indices)
        candidate_queries = np.concatenate([np.repeat(updated, self.k), query_indices])
        scores = np.concatenate([self.scores[updated].ravel(), exact_scores])
        candidate_ids = np.concatenate([self.ids[updated].ravel(), ids[rows]])
        sort_indices = np.lexsort((candidate_ids, -scores, candidate_queries))
        top_indices = sort_indices[
            np.searchsorted(candidate_queries[sort_indices], updated)[:, None]
            + np.arange(self.k)
        ]
        self.scores[updated], self.ids[updated] = (
            scores[top_indices],
            candidate_ids[top_indices],
        )


def _lift_to_unit_sphere(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    norms = np.linalg.norm(vectors, axis=1)
    radius = norms.max()
    return (
        np.column_stack([vectors / radius, np.sqrt(1 - (norms / radius) ** 2)]),
        radius,
    )


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
