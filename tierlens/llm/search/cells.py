"""Coarse index above the M-trees: Voronoi cells around pivots, with covering radii for shard pruning."""

from dataclasses import dataclass

import numpy as np

_REFINEMENT_ITERATIONS = 4
_ROW_BATCH_SIZE = 1024

# Bounds are relaxed by this fraction of the maximum possible score, which exceeds any rounding error.
_TOLERANCE = 1e-9


def resize_to_width(matrix: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad rows to `width`, preserving their inner products with vectors of that width."""
    return np.pad(matrix[:, :width], [(0, 0), (0, max(width - matrix.shape[1], 0))])


def _batch_slices(num_rows: int) -> list[slice]:
    return [
        slice(start, start + _ROW_BATCH_SIZE)
        for start in range(0, num_rows, _ROW_BATCH_SIZE)
    ]


def find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's cell index and its distance to that cell's pivot."""
    width = max(vectors.shape[1], pivots.shape[1])
    vectors, pivots = resize_to_width(vectors, width), resize_to_width(pivots, width)
    half_sq_norms = np.square(pivots).sum(axis=1) / 2
    cells = np.concatenate(
        [
            (vectors[batch] @ pivots.T - half_sq_norms).argmax(axis=1)
            for batch in _batch_slices(len(vectors))
        ]
    )
    return cells, np.linalg.norm(vectors - pivots[cells], axis=1)


def choose_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select up to `max_pivots` pivots by farthest-point sampling, then refine them with k-means iterations."""
    sample, pivot_indices = sample.astype(np.float64), [0]
    distances = np.linalg.norm(sample - sample[0], axis=1)
    while len(pivot_indices) < max_pivots and distances.max() > 0:
        pivot_indices.append(distances.argmax())
        distances = np.minimum(
            distances, np.linalg.norm(sample - sample[pivot_indices[-1]], axis=1)
        )
    pivots = sample[pivot_indices]
    for _ in range(_REFINEMENT_ITERATIONS):
        cells, _ = find_nearest_pivots(sample, pivots)
        pivots = np.array(
            [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return pivots


@dataclass(frozen=True)
class Cells:
    """Cell `i` lies within `radii[i]` of `pivots[i]` and spans shards `[first_shards[i], first_shards[i + 1])`."""

    pivots: np.ndarray
    radii: np.ndarray
    first_shards: np.ndarray

    def home_shards(self, queries: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return each query's home shard, chosen by hash within the cell whose pivot scores highest."""
        queries = resize_to_width(queries, self.pivots.shape[1])
        cells = np.concatenate(
            [
                (queries[batch] @ self.pivots.T).argmax(axis=1)
                for batch in _batch_slices(len(queries))
            ]
        )
        return self.first_shards[cells] + hashes % np.diff(self.first_shards)[cells]

    def _in_reach(
        self, queries: np.ndarray, min_scores: np.ndarray, cells: slice
    ) -> np.ndarray:
        pivots = self.pivots[cells]
        radii = self.radii[cells]
        radii = radii + _TOLERANCE * (radii + np.linalg.norm(pivots, axis=1))
        upper_bounds = (
            resize_to_width(queries, pivots.shape[1]) @ pivots.T
            + np.linalg.norm(queries, axis=1)[:, None] * radii
        )
        # An upper bound that overflows float64 cannot be used for pruning.
        return (upper_bounds >= min_scores[:, None]) | ~np.isfinite(upper_bounds)

    def may_gain(
        self, queries: np.ndarray, min_scores: np.ndarray, shard: int
    ) -> np.ndarray:
        """Return a mask of the queries for which a vector in `shard` could meet their minimum score."""
        next_cell = np.searchsorted(self.first_shards, shard, "right")
        return self._in_reach(queries, min_scores, slice(next_cell - 1, next_cell))[
            :, 0
        ]

    def shards_in_reach(
        self, queries: np.ndarray, min_scores: np.ndarray
    ) -> np.ndarray:
        """Return the shards that could contain a vector meeting the minimum score of at least one query."""
        cell_mask = np.zeros(len(self.pivots), bool)
        for batch in _batch_slices(len(queries)):
            cell_mask |= self._in_reach(
                queries[batch], min_scores[batch], slice(None)
            ).any(axis=0)
        return np.flatnonzero(np.repeat(cell_mask, np.diff(self.first_shards)))
