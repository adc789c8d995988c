"""A vantage-point tree (Yianilos, 1993) for batched nearest-neighbour search over one shard.

Cosine similarity is not a metric, so the tree uses the Euclidean distance between unit vectors,
which gives the same ranking.
"""

from dataclasses import dataclass

import numpy as np

# Well above the floating-point rounding error of a distance and a cosine, respectively.
_DISTANCE_TOLERANCE = 1e-6
_COSINE_TOLERANCE = 1e-10


def _cosine_to_euclidean(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class Points:
    """Vectors with ids, each scaled by a power of two to avoid overflow and preserve cosines."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = ids
        exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        self.vectors = np.ldexp(vectors.astype(np.float64), -exponents)
        self.norms = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        self.units = self.vectors / self.norms[:, None]


@dataclass(frozen=True)
class VantagePointTree:
    """An array-backed binary tree. Node i splits its points between children 2i + 1 and 2i + 2.

    The first half lies within ``radii[i]`` of the point ``vantages[i]``, and the second half is at
    least that far away. Nodes past the end of those arrays are leaves.
    """

    points: Points
    vantages: np.ndarray
    radii: np.ndarray


def build_tree(
    unit_vectors: np.ndarray, leaf_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a tree over unit vectors and return its point order, vantage points and radii."""
    order = np.arange(len(unit_vectors))
    vantages = []
    radii = []
    level = [(0, len(unit_vectors))]
    while max(high - low for low, high in level) > max(leaf_size, 2):
        next_level = []
        for low, high in level:
            node_indices = order[low:high]
            middle = (low + high) // 2
            node_vectors = unit_vectors[node_indices]
            # An outlying vantage point gives the widest spread of distances.
            vantage = node_indices[(node_vectors @ node_vectors[0]).argmin()]
            distances = _cosine_to_euclidean(node_vectors @ unit_vectors[vantage])
            distance_order = np.argsort(distances, kind="stable")
            order[low:high] = node_indices[distance_order]
            vantages.append(vantage)
            radii.append(distances[distance_order[middle - low]])
            next_level += [(low, middle), (middle, high)]
        level = next_level
    return (
        order,
        np.argsort(order)[np.array(vantages, np.int64)],
        np.array(radii, np.float64),
    )


class KnnSearch:
    """Finds each query's ``k`` nearest neighbours in a tree, as ``ids`` and ``scores``, best first.

    Unfilled slots score negative infinity. ``compared`` counts the pairs that were scored.

    By the triangle inequality, a query's distance to a node's sphere is a lower bound on its
    distance to any point on the other side. A subtree is pruned if that bound, times
    ``relaxation``, exceeds the distance to the query's current k-th nearest neighbour.
    """

    def __init__(
        self, tree: VantagePointTree, queries: Points, k: int, relaxation: float
    ) -> None:
        self._tree = tree
        self._queries = queries
        self._k = k
        self._relaxation = relaxation
        num_queries = len(queries.ids)
        self.scores = np.full((num_queries, k), -np.inf)
        self.ids = np.zeros((num_queries, k), np.int64)
        self.compared = 0
        self._homes = np.empty(num_queries, np.int64)
        # The first pass scans only each query's own leaf, to get a bound for pruning the others.
        for is_first_pass in (True, False):
            self._visit(
                0,
                0,
                len(tree.points.ids),
                np.arange(num_queries),
                np.zeros(num_queries),
                is_first_pass,
            )

    def _visit(
        self,
        node: int,
        low: int,
        high: int,
        active: np.ndarray,
        lower_bounds: np.ndarray,
        is_first_pass: bool,
    ) -> None:
        tree = self._tree
        search_radius = (
            _cosine_to_euclidean(self.scores[active, -1]) / self._relaxation
            + _DISTANCE_TOLERANCE
        )
        active = active[lower_bounds <= search_radius]
        lower_bounds = lower_bounds[lower_bounds <= search_radius]
        if not len(active):
            return
        if node >= len(tree.radii):
            if is_first_pass:
                self._homes[active] = node
            self._scan(
                slice(low, high), active[is_first_pass | (self._homes[active] != node)]
            )
            return
        vantage = tree.points.units[tree.vantages[node]]
        signed_distance = (
            _cosine_to_euclidean(self._queries.units[active] @ vantage)
            - tree.radii[node]
        )
        middle = (low + high) // 2
        is_outside = signed_distance >= 0
        children = (
            (low, middle, signed_distance, ~is_outside),
            (middle, high, -signed_distance, is_outside),
        )
        for child, (start, end, child_bounds, contains_query) in enumerate(
            children, 2 * node + 1
        ):
            should_visit = contains_query | (not is_first_pass)
            self._visit(
                child,
                start,
                end,
                active[should_visit],
                np.maximum(lower_bounds, child_bounds)[should_visit],
                is_first_pass,
            )

    def _scan(self, leaf: slice, active: np.ndarray) -> None:
        """Update the active queries' top ``k`` with the points of a leaf.

        Rounding in a matrix product varies by position, so it only selects candidates to rescore.
        """
        points = self._tree.points
        queries = self._queries
        k = self._k
        approx_scores = queries.units[active] @ points.units[leaf].T
        self.compared += approx_scores.size
        approx_scores[queries.ids[active, None] == points.ids[leaf]] = -np.inf
        has_candidates = (
            approx_scores.max(axis=1) > self.scores[active, -1] - _COSINE_TOLERANCE
        )
        active = active[has_candidates]
        approx_scores = approx_scores[has_candidates]
        scores = np.hstack([self.scores[active], approx_scores])
        threshold = np.partition(scores, -k, axis=1)[:, -k, None] - _COSINE_TOLERANCE
        row, column = np.nonzero(approx_scores > threshold)
        query_indices = active[row]
        point_indices = leaf.start + column
        dot_products = (
            queries.vectors[query_indices] * points.vectors[point_indices]
        ).sum(axis=1)
        scores[:, k:] = -np.inf
        scores[row, k + column] = dot_products / (
            queries.norms[query_indices] * points.norms[point_indices]
        )
        ids = np.hstack(
            [self.ids[active], np.broadcast_to(points.ids[leaf], approx_scores.shape)]
        )
        top_k_indices = np.lexsort((ids, -scores), axis=1)[:, :k]
        self.scores[active] = np.take_along_axis(scores, top_k_indices, axis=1)
        self.ids[active] = np.take_along_axis(ids, top_k_indices, axis=1)
