"""Stable random projections, kd-trees and nearest neighbour search within a single task."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Well above the rounding error of a matrix product of unit vectors.
_ROUNDING_TOLERANCE = 1e-9


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the quantile by bisection, using the regularised incomplete gamma series."""

    def cdf(value: float) -> float:
        powers = degrees_of_freedom / 2 + np.arange(200 + int(value))
        log_factorials = np.array([math.lgamma(power + 1) for power in powers])
        return np.exp(powers * math.log(value / 2) - value / 2 - log_factorials).sum()

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def norms(vectors: np.ndarray) -> np.ndarray:
    """Compute Euclidean norms, rescaling to avoid overflow and underflow when squaring."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


@dataclass(frozen=True)
class Projection:
    """Reduces maximum inner product search to low-dimensional nearest neighbour search.

    Vectors are divided by the maximum norm (`longest`) and augmented with one coordinate that puts
    them on the unit sphere. The squared distance to a unit query is then `2 - 2 * similarity`,
    where similarity is the scaled inner product. Projecting to `dimensions` coordinates multiplies
    that distance by a chi-square variable that rarely exceeds `stretch`.
    """

    dimensions: int
    stretch: float
    longest: float
    seed: int

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        extra_coord = np.sqrt(np.maximum(0, 1 - (norms(vectors) / self.longest) ** 2))
        return self._project(np.column_stack([vectors / self.longest, extra_coord]))

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        return self._project(
            np.pad(queries / norms(queries)[:, None], [(0, 0), (0, 1)])
        )

    def horizon(self, similarity: np.ndarray) -> np.ndarray:
        """Return the squared projected distance that a vector of this similarity rarely exceeds."""
        return self.stretch * (2 - 2 * similarity + _ROUNDING_TOLERANCE)

    def _project(self, augmented: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        return augmented @ rng.standard_normal((augmented.shape[1], self.dimensions))


class KdTree:
    """Splits points at the median of their widest axis. Node n has children 2n and 2n + 1."""

    def __init__(self, points: np.ndarray, depth: int) -> None:
        self.depth = depth
        self._axes = np.zeros(2**depth, int)
        self._cuts = np.zeros(2**depth)
        self.leaves = [np.arange(len(points))]
        for level in range(depth):
            children = []
            for node, rows in enumerate(self.leaves, start=2**level):
                if middle := len(rows) // 2:
                    axis = self._axes[node] = np.ptp(points[rows], axis=0).argmax()
                    rows = rows[np.argpartition(points[rows, axis], middle)]
                    self._cuts[node] = points[rows[middle], axis]
                children += [rows[:middle], rows[middle:]]
            self.leaves = children

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), int)
        for _ in range(self.depth):
            nodes = 2 * nodes + (
                points[range(len(points)), self._axes[nodes]] >= self._cuts[nodes]
            )
        return nodes - 2**self.depth

    def cells_within(self, point: np.ndarray, squared_radius: float) -> np.ndarray:
        """Return the cells whose squared distance to `point` is at most `squared_radius`."""
        nodes = np.ones(1, int)
        offsets = np.zeros((1, len(point)))
        for _ in range(self.depth):
            split_offsets = point[self._axes[nodes]] - self._cuts[nodes]
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(nodes)), self._axes[nodes]] = split_offsets
            near_nodes = 2 * nodes + (split_offsets >= 0)
            far_in_range = (far_offsets**2).sum(axis=1) <= squared_radius
            nodes = np.append(near_nodes, near_nodes[far_in_range] ^ 1)
            offsets = np.vstack([offsets, far_offsets[far_in_range]])
        return nodes - 2**self.depth


class ProjectedIndex:
    """In-memory vector index backed by a kd-tree over the vectors' projections."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        projection: Projection,
        leaf_rows: int,
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._projection = projection
        points = projection.of_vectors(vectors)
        tree = KdTree(points, ((len(points) - 1) // leaf_rows).bit_length())
        self._leaves = [leaf for leaf in tree.leaves if len(leaf)]
        self._lows = np.array([points[leaf].min(axis=0) for leaf in self._leaves])
        self._highs = np.array([points[leaf].max(axis=0) for leaf in self._leaves])
        self.verified = 0

    def search(
        self, ids: np.ndarray, queries: np.ndarray, thresholds: np.ndarray, k: int
    ) -> dict[str, np.ndarray]:
        """Return up to `k` neighbours per query that meet the query's similarity threshold."""
        query_idx, row_idx, similarity = self._shortlist(
            ids, queries, thresholds.copy(), k
        )
        # Sum in a fixed order so that identical vectors get identical scores in every task.
        scores = np.zeros(len(row_idx))
        for axis in range(queries.shape[1]):
            scores += queries[query_idx, axis] * self._vectors[row_idx, axis]
        order = np.lexsort((self._ids[row_idx], -scores, query_idx))
        top_k = order[_positions_within_groups(query_idx[order]) < k]
        columns = dict(
            query_id=ids[query_idx],
            vec_id=self._ids[row_idx],
            score=scores,
            closeness=similarity,
        )
        return {name: values[top_k] for name, values in columns.items()}

    def _shortlist(
        self, ids: np.ndarray, queries: np.ndarray, thresholds: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query index, row index and similarity of each query's top `k` candidates.

        Candidates within rounding tolerance of the cutoff are included. Queries advance together
        and probe twice as many leaves each round, so that a leaf is scored against all queries
        probing it in a single matrix product.
        """
        unit_queries = queries / norms(queries)[:, None]
        points = self._projection.of_queries(queries)[:, None]
        distances = ((points - np.clip(points, self._lows, self._highs)) ** 2).sum(
            axis=2
        )
        rounds = np.log2(distances.argsort(axis=1).argsort(axis=1) + 1).astype(int)
        candidates = (np.empty(0, int), np.empty(0, int), np.empty(0))
        for round_idx in range(rounds.max() + 1):
            probe_mask = (rounds == round_idx) & (
                distances <= self._projection.horizon(thresholds)[:, None]
            )
            if not probe_mask.any():
                break
            matches = [candidates]
            for leaf in np.flatnonzero(probe_mask.any(axis=0)):
                leaf_queries = np.flatnonzero(probe_mask[:, leaf])
                rows = self._leaves[leaf]
                products = unit_queries[leaf_queries] @ (
                    self._vectors[rows].T / self._projection.longest
                )
                self.verified += products.size
                meets_threshold = (
                    products >= thresholds[leaf_queries, None] - _ROUNDING_TOLERANCE
                )
                query_pos, row_idx = np.nonzero(
                    meets_threshold & (ids[leaf_queries, None] != self._ids[rows])
                )
                matches.append(
                    (
                        leaf_queries[query_pos],
                        rows[row_idx],
                        products[query_pos, row_idx],
                    )
                )
            query_idx, row_idx, similarity = map(np.concatenate, zip(*matches))
            order = np.lexsort((-similarity, query_idx))
            kth = order[_positions_within_groups(query_idx[order]) == k - 1]
            thresholds[query_idx[kth]] = similarity[kth]
            keep_mask = similarity >= thresholds[query_idx] - _ROUNDING_TOLERANCE
            candidates = (
                query_idx[keep_mask],
                row_idx[keep_mask],
                similarity[keep_mask],
            )
        return candidates


def _positions_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)
