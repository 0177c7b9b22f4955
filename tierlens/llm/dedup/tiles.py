"""Candidate comparison within bounded-size tiles, so that pairs are never materialized as rows.

A tile is keyed by `(bucket, left, right)` and covers two blocks of one bucket. Each row is a shingle set
with its `node`, `block` and currently known `component`. If `left` equals `right`, all rows are compared
pairwise; otherwise rows are compared across the two blocks. A pair that matches in a band before the
tile's `band` is skipped, because the earlier band's bucket handles it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tierlens.llm.dedup.minhash import MinHash
from tierlens.llm.support.batches import (
    find_group_bounds,
    runs,
    iter_chunk_slices,
    align_batches_to_groups,
)
from tierlens.llm.support.ragged import positions_within_rows
from tierlens.llm.support.words import build_shingle_sets

TILE_COLUMNS = ["bucket", "left", "right"]

# Takes the signatures and both row indices of each pair; returns the indices of the pairs to verify.
PairFilter = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

_PAIR_BATCH_SIZE = 2**15


def _pairs(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of all pairs in batches. Tiles must be complete and sorted by block."""
    row_indices = np.arange(len(tiles))
    tile_bounds = find_group_bounds(tiles, TILE_COLUMNS)
    block_bounds = find_group_bounds(tiles, [*TILE_COLUMNS, "block"])
    tile_end, block_end = (
        np.repeat(bounds[1:], np.diff(bounds)) for bounds in (tile_bounds, block_bounds)
    )
    first_partner = np.where(
        tiles["left"].to_numpy() == tiles["right"].to_numpy(),
        row_indices + 1,
        block_end,
    )
    partner_counts = tile_end - first_partner
    for chunk in runs(partner_counts, _PAIR_BATCH_SIZE):
        left_rows = np.repeat(row_indices[chunk], partner_counts[chunk])
        yield left_rows, first_partner[left_rows] + positions_within_rows(
            partner_counts[chunk]
        )


def _find_root(parents: dict[int, int], node: int) -> int:
    while node in parents:
        parent = parents[node]
        parents[node] = parents.get(parent, parent)
        node = parent
    return node


@dataclass(frozen=True)
class JaccardMatcher:
    """Matches shingle sets whose Jaccard similarity is at least `percent` percent."""

    minhash: MinHash
    percent: int
    screen: PairFilter

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError(
                f"the similarity must be from 1 to 100 percent, not {self.percent}"
            )

    def _survivors(
        self, tiles: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the candidate pairs that pass the size and signature filters."""
        signatures = self.minhash.matrix(tiles["signature"])
        sizes, components, bands = (
            tiles[name].to_numpy() for name in ("n_shingles", "component", "band")
        )
        _, band_keys = np.unique(
            signatures.view(f"V{2 * self.minhash.band_rows}"), return_inverse=True
        )
        band_keys = band_keys.reshape(len(tiles), -1).astype(np.int32)
        for left_rows, right_rows in _pairs(tiles):
            min_sizes = np.minimum(sizes[left_rows], sizes[right_rows])
            max_sizes = np.maximum(sizes[left_rows], sizes[right_rows])
            is_eligible = (components[left_rows] != components[right_rows]) & (
                100 * min_sizes >= self.percent * max_sizes
            )
            left_rows = left_rows[is_eligible]
            right_rows = right_rows[is_eligible]
            passing_indices = self.screen(signatures, left_rows, right_rows)
            left_rows = left_rows[passing_indices]
            right_rows = right_rows[passing_indices]
            no_earlier_match = (band_keys[left_rows] == band_keys[right_rows]).argmax(
                axis=1
            ) >= bands[left_rows]
            yield left_rows[no_earlier_match], right_rows[no_earlier_match]

    def _similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)

    def suspects(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the rows that belong to a candidate pair. Only their texts need to be fetched."""
        for tiles in align_batches_to_groups(batches, TILE_COLUMNS):
            is_candidate = np.zeros(len(tiles), bool)
            for left_rows, right_rows in self._survivors(tiles):
                is_candidate[left_rows] = is_candidate[right_rows] = True
            yield tiles.filter(is_candidate)

    def links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify candidate pairs on the full shingle sets of their `text` and yield edges `(a, b)` between components.

        Pairs whose components are already merged are skipped, so the edges form a forest.
        """
        for tiles in align_batches_to_groups(batches, TILE_COLUMNS):
            texts, components = tiles["text"], tiles["component"].to_pylist()
            shingle_words = self.minhash.shingle_words
            shingle_sets = [
                shingles
                for chunk in iter_chunk_slices(texts)
                for shingles in build_shingle_sets(texts[chunk], shingle_words)
            ]
            parents: dict[int, int] = {}
            for left_rows, right_rows in self._survivors(tiles):
                for left, right in zip(left_rows.tolist(), right_rows.tolist()):
                    left_root = _find_root(parents, components[left])
                    right_root = _find_root(parents, components[right])
                    if left_root != right_root and self._similar(
                        shingle_sets[left], shingle_sets[right]
                    ):
                        parents[max(left_root, right_root)] = min(left_root, right_root)
            endpoints = [
                pa.array(list(nodes), pa.int64())
                for nodes in (parents.keys(), parents.values())
            ]
            yield pa.record_batch(endpoints, ["a", "b"])
