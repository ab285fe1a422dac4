"""An M-tree (Ciaccia, Patella and Zezula, 1997) for exact maximum inner product search.

The inner product is not a metric, so each vector gets an extra coordinate that places it on a
sphere. With the query scaled onto the same sphere, a larger inner product means a smaller Euclidean
distance. Distances are used only for pruning; the scores themselves are exact integers.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

NO_SCORE = np.iinfo(np.int64).min + 1

# Pruning bounds are widened by this fraction of the sphere's radius, well above any rounding error.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Page:
    """A tree node, with entries sorted by ascending distance to the node's routing vector.

    ``ids`` holds vector ids in a leaf and child page indices in an internal node. Every vector in
    an entry's subtree lies within the covering radius of that entry's vector.
    """

    is_leaf: bool
    ids: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


@dataclass(frozen=True)
class MTree:
    """An M-tree whose root is the last of ``pages``. ``sphere`` is the largest vector norm."""

    pages: list[Page]
    sphere: float

    @classmethod
    def load(cls, ids: np.ndarray, vectors: np.ndarray, page_size: int) -> MTree:
        """Bulk-load a tree by clustering around random pivots until each cluster fits in a page."""
        squared_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
        sphere_radius = max(1.0, squared_norms.max()) ** 0.5
        points = np.column_stack(
            [vectors, np.sqrt(np.maximum(sphere_radius**2 - squared_norms, 0))]
        )
        rng = np.random.default_rng(0)
        pages: list[Page] = []

        def compute_distances(rows: np.ndarray, routing_row: int) -> np.ndarray:
            return np.linalg.norm(points[rows] - points[routing_row], axis=1)

        def add_page(rows: np.ndarray, routing_row: int) -> int:
            if is_leaf := len(rows) <= page_size:
                entries, entry_ids, radii = rows, ids[rows], np.zeros(len(rows))
            else:
                clusters = _cluster_rows(
                    points, rows, min(page_size, 2 * len(rows) // page_size), rng
                )
                entries = np.array(
                    [_most_central_row(points, cluster) for cluster in clusters]
                )
                entry_ids = np.array(list(map(add_page, clusters, entries)))
                radii = np.array(
                    [dists.max() for dists in map(compute_distances, clusters, entries)]
                )
            parent_dists = compute_distances(entries, routing_row)
            order = np.argsort(parent_dists)
            pages.append(
                Page(
                    is_leaf,
                    entry_ids[order],
                    vectors[entries[order]],
                    radii[order],
                    parent_dists[order],
                )
            )
            return len(pages) - 1

        add_page(np.arange(len(ids)), routing_row=0)
        return cls(pages, sphere_radius)


class BestFirstSearch:
    """A best-first search of one tree for a batch of queries.

    ``scores`` and ``ids`` hold each query's top k in rank order, padded with `NO_SCORE`.
    ``computed`` counts the inner products evaluated. ``own`` gives one id to exclude per query.
    """

    def __init__(
        self, tree: MTree, queries: np.ndarray, k: int, own: np.ndarray | None = None
    ):
        self._tree = tree
        self._queries = queries
        self._own = own
        self._lengths = np.maximum(np.linalg.norm(queries, axis=1), 1)
        self._reach = np.full(len(queries), np.inf)
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.computed = 0

        self._queue: list[tuple] = []
        self._tickets = count()
        self._visit(
            tree.pages[-1], np.arange(len(queries)), slice(None), is_descent=True
        )
        while self._queue:
            is_deferred, _, _, page_index, radius, rows, distances = heapq.heappop(
                self._queue
            )
            in_range = distances - radius <= self._reach[rows]
            self._open(
                tree.pages[page_index],
                rows[in_range],
                distances[in_range],
                not is_deferred,
            )

    def _open(
        self, page: Page, rows: np.ndarray, distances: np.ndarray, is_descent: bool
    ) -> None:
        """Prune entries and queries using the stored parent distances, then visit the rest."""
        search_radii = self._reach[rows] + page.radii.max()
        starts = np.searchsorted(page.parent_distances, distances - search_radii)
        stops = np.searchsorted(
            page.parent_distances, distances + search_radii, "right"
        )
        if (has_candidates := starts < stops).any():
            entries = slice(starts[has_candidates].min(), stops[has_candidates].max())
            self._visit(page, rows[has_candidates], entries, is_descent)

    def _visit(
        self, page: Page, rows: np.ndarray, entries: slice, is_descent: bool
    ) -> None:
        ids = page.ids[entries]
        scores = self._inner_products(rows, page.vectors[entries])
        if page.is_leaf:
            self._offer(rows, ids, scores)
            return
        distances = self._distances(rows[:, None], scores)
        lower_bounds = distances - page.radii[entries]
        in_range = lower_bounds <= self._reach[rows, None]
        # Each query first descends to its nearest leaf to get an initial search radius for pruning.
        nearest = distances.argmin(axis=1) if is_descent else np.full(len(rows), -1)
        for entry, (child, radius) in enumerate(zip(ids, page.radii[entries])):
            for is_deferred in (False, True):
                selected = np.flatnonzero(
                    in_range[:, entry] & ((nearest != entry) == is_deferred)
                )
                if len(selected):
                    priority = (
                        is_deferred,
                        lower_bounds[selected, entry].min(),
                        next(self._tickets),
                    )
                    visit = (child, radius, rows[selected], distances[selected, entry])
                    heapq.heappush(self._queue, (*priority, *visit))

    def _offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        if self._own is not None:
            scores[self._own[rows, None] == ids] = NO_SCORE
        kth_score = self.scores[rows, -1:]
        kth_id = self.ids[rows, -1:]
        improves_top_k = (
            (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        ).any(axis=1)
        rows = rows[improves_top_k]
        scores = scores[improves_top_k]
        ids = np.hstack([self.ids[rows], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[rows], scores])
        top_k_indices = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.ids[rows] = np.take_along_axis(ids, top_k_indices, axis=1)
        self.scores[rows] = np.take_along_axis(scores, top_k_indices, axis=1)
        epsilon = _TOLERANCE * self._tree.sphere
        self._reach[rows] = self._distances(rows, self.scores[rows, -1]) + epsilon

    def _inner_products(self, rows: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        self.computed += len(rows) * len(vectors)
        n_dims = min(vectors.shape[1], self._queries.shape[1])
        # Floats are much faster, and exact as long as no sum can exceed 2^53.
        dtype = (
            np.float64
            if self._lengths[rows].max() * self._tree.sphere < 2**52
            else np.int64
        )
        products = self._queries[rows, :n_dims].astype(dtype) @ vectors[
            :, :n_dims
        ].T.astype(dtype)
        return products.astype(np.int64)

    def _distances(self, rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
        radius = self._tree.sphere
        return np.sqrt(
            np.maximum(2 * radius * (radius - scores / self._lengths[rows]), 0)
        )


def _cluster_rows(
    points: np.ndarray, rows: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    similarities = points[rows] @ points[rng.choice(rows, n_clusters, replace=False)].T
    nearest = similarities.argmax(axis=1)
    clusters = [rows[nearest == pivot] for pivot in np.unique(nearest)]
    if max(map(len, clusters)) > 0.9 * len(rows):
        # Distance cannot separate duplicate vectors, so fall back to an even split.
        return np.array_split(
            rows[np.argsort(similarities[:, 0], kind="stable")], n_clusters
        )
    return clusters


def _most_central_row(points: np.ndarray, rows: np.ndarray) -> int:
    return rows[np.argmax(points[rows] @ points[rows].mean(axis=0))]
