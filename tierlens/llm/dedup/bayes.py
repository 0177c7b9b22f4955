"""Sequential Bayesian pruning of candidate pairs (Satuluri and Parthasarathy, VLDB 2012)."""

import math
from itertools import count

import numpy as np


def posterior_above(similarity: float, matches: int, comparisons: int) -> float:
    """Return the posterior probability that a pair's similarity is at least `similarity`, given a uniform prior.

    The posterior is Beta(matches + 1, comparisons - matches + 1), whose tail is a binomial sum.
    """
    trials = comparisons + 1
    return sum(
        math.comb(trials, k) * similarity**k * (1 - similarity) ** (trials - k)
        for k in range(matches + 1)
    )


class SequentialTest:
    """Compares signatures `batch_size` values at a time and prunes pairs that are unlikely to be similar.

    The posterior bound is chosen so that a pair with at least `similarity` is pruned with probability
    at most `miss_probability` across all batches. Most other pairs are pruned after the first batch.
    """

    def __init__(
        self,
        permutations: int,
        similarity: float,
        miss_probability: float,
        batch_size: int = 32,
    ) -> None:
        if not 0 < miss_probability < 1:
            raise ValueError(
                f"the miss probability must lie between 0 and 1, not {miss_probability}"
            )
        self.batches = [
            slice(start, min(start + batch_size, permutations))
            for start in range(0, permutations, batch_size)
        ]
        bound = miss_probability * (1 - similarity) / len(self.batches)
        self.fewest_matches = [
            next(
                matches
                for matches in count()
                if posterior_above(similarity, matches, batch.stop) >= bound
            )
            for batch in self.batches
        ]

    def __call__(
        self, signatures: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> np.ndarray:
        """Return the indices `i` of the pairs `(left_idx[i], right_idx[i])` that pass every batch."""
        candidates = np.arange(len(left_idx))
        matches = np.zeros(len(left_idx), np.int64)
        for batch, min_matches in zip(self.batches, self.fewest_matches):
            values = signatures[:, batch]
            matches += np.count_nonzero(
                values[left_idx[candidates]] == values[right_idx[candidates]], axis=1
            )
            keep_mask = matches >= min_matches
            candidates = candidates[keep_mask]
            matches = matches[keep_mask]
        return candidates
