"""An M-tree (Ciaccia, Patella and Zezula, VLDB 1997) for maximum inner product search over integer vectors.

The inner product is not a metric, so each vector is augmented with one coordinate that gives all vectors
the same squared norm R (Bachrach et al., RecSys 2014). The squared distance from a query to a vector is then
`|q|^2 + R - 2 * score`, so the nearest neighbours are exactly the highest-scoring vectors.
"""

import heapq
import math
from dataclasses import dataclass
from typing import Self

import numpy as np

NO_CHILD = -1
NO_SCORE = -(2**63 - 1)

# Scores that overflow int64 are clamped to this magnitude, keeping their sign.
OVERFLOW = 2**63 - 2

# The score of two vectors fits in int64 if both squared norms are below this threshold.
_WIDE_SCORE_THRESHOLD = 2.0**62

# Bounds are relaxed by this fraction of the maximum distance, which exceeds any rounding error.
_TOLERANCE = 1e-6
_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class Page:
    """The entries of one tree node. Each routing entry has a child page and a covering radius."""

    ids: np.ndarray
    vectors: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: np.ndarray


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def _compute_exact_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact scores, clamped to `OVERFLOW`. Only large-norm vectors use arbitrary-precision integers."""
    to_bigint = np.frompyfunc(int, 1, 1)
    is_large_query, is_large_vector = (
        _squared_norms(matrix) >= _WIDE_SCORE_THRESHOLD for matrix in (queries, vectors)
    )
    int64_vectors = np.where(is_large_vector[:, None], 0, vectors).astype(np.int64)
    scores = (
        np.where(is_large_query[:, None], 0, queries).astype(np.int64) @ int64_vectors.T
    )
    if is_large_query.any():
        scores[is_large_query] = np.clip(
            to_bigint(queries[is_large_query]) @ to_bigint(vectors).T,
            -OVERFLOW,
            OVERFLOW,
        )
    if is_large_vector.any():
        scores[:, is_large_vector] = np.clip(
            to_bigint(queries) @ to_bigint(vectors[is_large_vector]).T,
            -OVERFLOW,
            OVERFLOW,
        )
    return scores


def _find_most_central(points: np.ndarray) -> int:
    return (points @ points.sum(axis=0)).argmax()


def _partition_points(
    points: np.ndarray, num_groups: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Group points by nearest sampled pivot. Fall back to an even split if groups are skewed, e.g. by duplicates."""
    pivots = points[rng.choice(len(points), num_groups, replace=False)]
    similarities = points @ pivots.T
    nearest = similarities.argmax(axis=1)
    sizes = np.bincount(nearest)
    if sizes.max() > 0.75 * len(points):
        return np.array_split(np.argsort(similarities[:, 0], kind="stable"), num_groups)
    return np.split(
        np.argsort(nearest, kind="stable"), np.cumsum(sizes[sizes > 0])[:-1]
    )


class _TopKCandidates:
    """Tracks each query's current top `k` entries and the search radius (`reach`) for new candidates."""

    def __init__(self, base: np.ndarray, k: int, floors: np.ndarray) -> None:
        self.base = base
        self.scores = np.full((len(base), k), NO_SCORE)
        self.ids = np.zeros((len(base), k), np.int64)
        self.reach = np.full(len(base), np.inf)
        self._narrow(np.arange(len(base)), floors[:, None])

    def distances(self, query_indices: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.base[query_indices, None] - 2.0 * scores, 0))

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        can_improve = (scores >= self.scores[query_indices, -1:]).any(axis=1)
        query_indices = query_indices[can_improve]
        scores = scores[can_improve]
        ids = np.hstack([self.ids[query_indices], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_indices], scores])
        top_indices = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.ids[query_indices] = np.take_along_axis(ids, top_indices, axis=1)
        self.scores[query_indices] = np.take_along_axis(scores, top_indices, axis=1)
        self._narrow(query_indices, self.scores[query_indices, -1:])

    def _narrow(self, query_indices: np.ndarray, min_scores: np.ndarray) -> None:
        radii = self.distances(query_indices, min_scores)[:, 0] + _TOLERANCE * np.sqrt(
            self.base[query_indices]
        )
        self.reach[query_indices] = np.minimum(self.reach[query_indices], radii)


class MTree:
    """An M-tree stored as a list of pages, root first. `computed` counts distance computations across searches."""

    def __init__(self, pages: list[Page]) -> None:
        self.pages = pages
        self.squared_norm = max(_squared_norms(page.vectors).max() for page in pages)
        self.computed = 0

    @classmethod
    def load(cls, ids: np.ndarray, vectors: np.ndarray, page_entries: int) -> Self:
        """Bulk-load a tree top-down, with at most `page_entries` entries per page."""
        sq_norms = _squared_norms(vectors)
        points = np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])
        rng = np.random.default_rng(0)
        pages: list[Page] = []
        subtrees: list[tuple[np.ndarray, int | None]] = [(np.arange(len(ids)), None)]

        def compute_distances(rows: np.ndarray, pivot: int | None) -> np.ndarray:
            return (
                np.zeros(len(rows))
                if pivot is None
                else np.linalg.norm(points[rows] - points[pivot], axis=1)
            )

        while len(pages) < len(subtrees):
            rows, parent = subtrees[len(pages)]
            radii = np.zeros(len(rows))
            children = np.full(len(rows), NO_CHILD)
            if len(rows) > page_entries:
                num_groups = min(page_entries, math.ceil(2 * len(rows) / page_entries))
                groups = [
                    rows[group]
                    for group in _partition_points(points[rows], num_groups, rng)
                ]
                rows = np.array(
                    [group[_find_most_central(points[group])] for group in groups]
                )
                radii = np.array(
                    [
                        compute_distances(group, pivot).max()
                        for group, pivot in zip(groups, rows)
                    ]
                )
                children = len(subtrees) + np.arange(len(groups))
                subtrees += zip(groups, rows)
            pages.append(
                Page(
                    ids[rows],
                    vectors[rows],
                    compute_distances(rows, parent),
                    radii,
                    children,
                )
            )
        return cls(pages)

    def _scores(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        self.computed += len(queries) * len(vectors)
        return (queries @ vectors.T.astype(queries.dtype)).astype(np.int64)

    def _best_first(
        self,
        queries: np.ndarray,
        exclude_ids: np.ndarray | None,
        k: int,
        floors: np.ndarray,
    ) -> _TopKCandidates:
        """Run a best-first search by lower bound, visiting each page once for all queries that cannot prune it."""
        candidates = _TopKCandidates(
            _squared_norms(queries) + self.squared_norm, k, floors
        )
        zeros = np.zeros(len(queries))
        heap = [(0.0, 0, np.arange(len(queries)), zeros, zeros)]
        while heap:
            _, page_index, active, lower_bounds, parent_distances = heapq.heappop(heap)
            page = self.pages[page_index]
            in_radius = lower_bounds <= candidates.reach[active]
            active = active[in_radius]
            parent_distances = parent_distances[in_radius]

            # Prune entries by the triangle inequality on stored parent distances, without computing new ones.
            entry_bounds = (
                np.abs(parent_distances[:, None] - page.parent_distances) - page.radii
            )
            is_candidate = entry_bounds <= candidates.reach[active, None]
            active = active[is_candidate.any(axis=1)]
            entries = np.flatnonzero(is_candidate.any(axis=0))
            if not len(active):
                continue
            scores = self._scores(queries[active], page.vectors[entries])
            if page.children[0] == NO_CHILD:
                if exclude_ids is not None:
                    scores[exclude_ids[active, None] == page.ids[entries]] = NO_SCORE
                candidates.offer(active, page.ids[entries], scores)
                continue
            for entry, distances in zip(
                entries, candidates.distances(active, scores).T
            ):
                lower_bounds = distances - page.radii[entry]
                should_visit = lower_bounds <= candidates.reach[active]
                if should_visit.any():
                    heap_item = (
                        int(page.children[entry]),
                        active[should_visit],
                        lower_bounds[should_visit],
                        distances[should_visit],
                    )
                    heapq.heappush(heap, (lower_bounds[should_visit].min(), *heap_item))
        return candidates

    def _every_leaf(
        self, queries: np.ndarray, exclude_ids: np.ndarray | None, k: int
    ) -> _TopKCandidates:
        """Scan all leaves by brute force. Used when scores may overflow and so cannot be converted to distances."""
        candidates = _TopKCandidates(
            np.zeros(len(queries)), k, np.full(len(queries), NO_SCORE)
        )
        for page in (page for page in self.pages if page.children[0] == NO_CHILD):
            scores = _compute_exact_scores(queries, page.vectors)
            self.computed += scores.size
            if exclude_ids is not None:
                scores[exclude_ids[:, None] == page.ids] = NO_SCORE
            candidates.offer(np.arange(len(queries)), page.ids, scores)
        return candidates

    def search(
        self,
        queries: np.ndarray,
        k: int,
        exclude_ids: np.ndarray | None = None,
        floors: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` IDs and scores per query, padded with `NO_SCORE`. Ties go to the smaller ID.

        `exclude_ids` gives one ID to skip per query. `floors` gives a minimum score per query; entries that
        score below it may be omitted. Nearby queries are searched in the same batch.
        """
        floors = np.full(len(queries), NO_SCORE) if floors is None else floors
        max_query_sq_norm = _squared_norms(queries).max()
        if max(max_query_sq_norm, self.squared_norm) >= _WIDE_SCORE_THRESHOLD:
            candidates = self._every_leaf(queries, exclude_ids, k)
            return candidates.ids, candidates.scores
        # Multiplication is much faster in float64, and is exact as long as scores fit in 52 bits.
        queries = queries.astype(
            np.float64 if max_query_sq_norm * self.squared_norm < 2.0**104 else np.int64
        )
        order = np.argsort(
            self._scores(queries, self.pages[0].vectors).argmax(axis=1), kind="stable"
        )
        ids, scores = np.empty((2, len(queries), k), np.int64)
        for batch in np.array_split(order, math.ceil(len(order) / _QUERY_BATCH_SIZE)):
            candidates = self._best_first(
                queries[batch],
                None if exclude_ids is None else exclude_ids[batch],
                k,
                floors[batch],
            )
            ids[batch], scores[batch] = candidates.ids, candidates.scores
        return ids, scores
