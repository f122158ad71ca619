"""Array-backed vantage-point tree for a single shard, with batched search.

The node spanning slots ``low`` to ``high`` stores its vantage point in the first slot. The first half of the remaining
points lies within that slot's radius, and the second half outside it. A node whose radius is NaN is a leaf.

The inner product is not a metric, so distances are computed on the unit sphere with one extra dimension: points are
divided by the largest norm and augmented to unit length, and queries are normalized. A larger inner product then
corresponds to a smaller distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Rounding tolerances for cosines and for distances, which scale as the square root of a cosine difference.
_COSINE_SLACK = 1e-12
_DISTANCE_SLACK = 1e-6

_PAIR_BATCH_SIZE = 1 << 14


def build_tree_layout(
    points: np.ndarray, leaf_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the tree and return the point index and radius for each slot."""
    augmented = _augment_to_unit_sphere(points)
    order = np.arange(len(points))
    radii = np.full(len(points), np.nan)
    stack = [(0, len(points))]
    while stack:
        low, high = stack.pop()
        if high - low > max(leaf_size, 2):
            # Pick the point farthest from the parent's vantage point: points near the boundary give the best splits.
            order[[low, high - 1]] = order[[high - 1, low]]
            remaining = order[low + 1 : high]
            distances = _cosine_to_euclidean(
                augmented[remaining] @ augmented[order[low]]
            )
            by_distance = np.argsort(distances, kind="stable")
            middle = _split_index(low, high)
            order[low + 1 : high], radii[low] = (
                remaining[by_distance],
                distances[by_distance[middle - low - 1]],
            )
            stack += [(low + 1, middle), (middle, high)]
    return order, radii


class VantagePointTree:
    """Maximum inner product search over points ordered by :func:`build_tree_layout`."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, radii: np.ndarray):
        self.ids = ids
        self.points = points
        self.radii = radii
        self.lifted = _augment_to_unit_sphere(points)

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        pruning_factors: np.ndarray,
        k: int,
    ) -> dict[str, np.ndarray]:
        """Return up to ``k`` nearest neighbors per ``query``, excluding its own id, and its ``compared`` point count.

        A branch is pruned if its triangle-inequality lower bound, times the query's pruning factor, exceeds the
        current k-th best distance. A factor of 1 gives exact results, and 0 disables pruning.
        """
        unit_queries = np.pad(
            queries / np.abs(queries).max(axis=1, keepdims=True), ((0, 0), (0, 1))
        )
        unit_queries /= np.linalg.norm(unit_queries, axis=1, keepdims=True)
        top_cosines = np.full((len(queries), k), -np.inf)
        n_compared = np.zeros(len(queries), np.int64)
        candidates = []
        for initial_descent in (True, False):
            for active, low, high in self._visits(
                unit_queries, pruning_factors, top_cosines, initial_descent
            ):
                cosines = unit_queries[active] @ self.lifted[low:high].T
                cosines[query_ids[active, None] == self.ids[low:high]] = -np.inf
                top_cosines[active] = np.partition(
                    np.hstack([top_cosines[active], cosines]), -k, axis=1
                )[:, -k:]
                n_compared[active] += high - low
                rows, columns = np.nonzero(
                    cosines > top_cosines[active, :1] - _COSINE_SLACK
                )
                candidates.append((active[rows], low + columns, cosines[rows, columns]))

        query_idx, point_idx, cosine = map(np.concatenate, zip(*candidates))
        above_threshold = cosine > top_cosines[query_idx, 0] - _COSINE_SLACK
        query_idx = query_idx[above_threshold]
        point_idx = point_idx[above_threshold]
        scores = self._inner_products(queries, query_idx, point_idx)
        ranked = np.lexsort((self.ids[point_idx], -scores, query_idx))
        top_k = ranked[
            np.arange(len(ranked))
            - np.searchsorted(query_idx[ranked], query_idx[ranked])
            < k
        ]
        return {
            "query": query_idx[top_k],
            "vec_id": self.ids[point_idx[top_k]],
            "score": scores[top_k],
            "compared": n_compared,
        }

    def _visits(
        self,
        unit_queries: np.ndarray,
        pruning_factors: np.ndarray,
        top_cosines: np.ndarray,
        initial_descent: bool,
    ) -> Iterator[tuple[np.ndarray, int, int]]:
        """Yield ``(query indices, low, high)`` for each slot range to scan.

        The initial descent follows each query's own root-to-leaf path. The backtracking pass visits the other
        branches that cannot be pruned.
        """
        stack = [
            (
                0,
                len(self.ids),
                np.arange(len(unit_queries)),
                np.zeros(len(unit_queries)),
            )
        ]
        while stack:
            low, high, active, lower_bound = stack.pop()
            search_radius = (
                _cosine_to_euclidean(top_cosines[active, 0]) + _DISTANCE_SLACK
            )
            should_visit = (
                lower_bound == 0
                if initial_descent
                else lower_bound * pruning_factors[active] <= search_radius
            )
            active = active[should_visit]
            lower_bound = lower_bound[should_visit]
            is_leaf = np.isnan(self.radii[low])
            if len(pending := active[(lower_bound == 0) == initial_descent]):
                yield pending, low, high if is_leaf else low + 1
            if len(active) and not is_leaf:
                margin = (
                    _cosine_to_euclidean(unit_queries[active] @ self.lifted[low])
                    - self.radii[low]
                )
                stack.append(
                    (
                        _split_index(low, high),
                        high,
                        active,
                        np.maximum(lower_bound, -margin),
                    )
                )
                stack.append(
                    (
                        low + 1,
                        _split_index(low, high),
                        active,
                        np.maximum(lower_bound, margin),
                    )
                )

    def _inner_products(
        self, queries: np.ndarray, query_idx: np.ndarray, point_idx: np.ndarray
    ) -> np.ndarray:
        """Compute inner products, summing left to right so that equal vectors tie exactly regardless of position."""
        scores = np.empty(len(query_idx))
        for start in range(0, len(query_idx), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            scores[batch] = np.cumsum(
                queries[query_idx[batch]] * self.points[point_idx[batch]], axis=1
            )[:, -1]
        return scores


def _augment_to_unit_sphere(points: np.ndarray) -> np.ndarray:
    scaled = points / np.abs(points).max()
    squared_norms = np.einsum("pd,pd->p", scaled, scaled)
    return np.column_stack(
        [scaled, np.sqrt(squared_norms.max() - squared_norms)]
    ) / np.sqrt(squared_norms.max())


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _split_index(low: int, high: int) -> int:
    return (low + 1 + high) // 2
