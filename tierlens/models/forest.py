"""Regression forest representation and vectorized inference on Arrow batches of players."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierlens.domain import SEED

NODE_TYPE = pa.struct(
    [
        ("feature", pa.int32()),
        ("threshold", pa.float64()),
        ("left_child", pa.int32()),
        ("right_child", pa.int32()),
        ("value", pa.float64()),
    ]
)


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. `feature_subset` is the per-split feature sampling strategy, or "all"."""

    trees: int = 10
    max_depth: int = 12
    max_bins: int = 64
    feature_subset: str = "all"
    min_leaf_rows: int = 1
    seed: int = SEED


class _NodeArrays:
    """The nodes of all trees in a forest, stored as flat arrays."""

    def __init__(self, trees: pa.ListArray) -> None:
        self.sizes = trees.value_lengths().to_numpy()
        self.roots = np.cumsum(self.sizes) - self.sizes
        nodes = trees.flatten()
        feature, self.threshold, left, right, self.value = (
            nodes.field(field.name).fill_null(-1).to_numpy() for field in NODE_TYPE
        )
        self.feature = feature.astype(np.int64)
        self.children = (
            np.stack([left, right], axis=1) + np.repeat(self.roots, self.sizes)[:, None]
        ).ravel()

    def walk(
        self,
        tree_index: int,
        num_samples: int,
        read_features: Callable[[np.ndarray, np.ndarray], np.ndarray],
        max_depth: int | None = None,
    ) -> np.ndarray:
        """Traverse one tree and return the value of each sample's final node.

        `read_features(node_ids, sample_ids)` returns the feature values that those nodes split on.
        """
        final_node_ids = np.full(num_samples, self.roots[tree_index])
        sample_ids = np.arange(num_samples)
        node_ids = final_node_ids
        for _ in range(self.sizes[tree_index] if max_depth is None else max_depth):
            is_internal = self.feature[node_ids] >= 0
            sample_ids = sample_ids[is_internal]
            node_ids = node_ids[is_internal]
            if not sample_ids.size:
                break
            node_ids = self.children[
                2 * node_ids
                + (read_features(node_ids, sample_ids) > self.threshold[node_ids])
            ]
            final_node_ids[sample_ids] = node_ids
        return self.value[final_node_ids]

    def detours(
        self, tree_index: int, matrix: np.ndarray, substitutes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the single-feature substitutions that change a player's decision path in one tree.

        Returns each player's original leaf value, followed by the feature index, player index and
        new leaf value of each changed path.
        """
        changes_path = np.zeros(matrix.shape, bool)

        def read_original(node_ids: np.ndarray, sample_ids: np.ndarray) -> np.ndarray:
            cells = (self.feature[node_ids], sample_ids)
            threshold = self.threshold[node_ids]
            values = matrix[cells]
            changes_path[cells] |= (values > threshold) != (
                substitutes[cells] > threshold
            )
            return values

        leaf_values = self.walk(tree_index, matrix.shape[1], read_original)
        feature_indices, player_indices = changes_path.nonzero()

        def read_substituted(
            node_ids: np.ndarray, sample_ids: np.ndarray
        ) -> np.ndarray:
            cells = self.feature[node_ids], player_indices[sample_ids]
            return np.where(
                self.feature[node_ids] == feature_indices[sample_ids],
                substitutes[cells],
                matrix[cells],
            )

        return (
            leaf_values,
            feature_indices,
            player_indices,
            self.walk(tree_index, len(player_indices), read_substituted),
        )


class Forest:
    """An ensemble of regression trees whose features are named player-row columns.

    `trees` holds one list of nodes per tree, root first. A node routes a row to its `left_child` if
    the value of its `feature` is at most its `threshold`. Child and feature indices are zero-based.
    A leaf has no feature. The forest predicts the mean `value` of the leaves reached.
    """

    def __init__(
        self,
        features: Sequence[str],
        trees: pa.ListArray,
        importances: Sequence[float] | None = None,
    ) -> None:
        self.features = list(features)
        self.trees = trees
        self.importances = None if importances is None else list(importances)

    def predict(self, matrix: np.ndarray, max_depth: int | None = None) -> np.ndarray:
        """Return a prediction for each column of a features-by-players matrix.

        If `max_depth` is set, traversal stops at that depth and uses the value of the node reached.
        This requires values on internal nodes, which newly fitted forests have.
        """
        nodes = _NodeArrays(self.trees)
        num_players = matrix.shape[1]
        flat_matrix = matrix.ravel()
        feature_offsets = nodes.feature * num_players
        total = np.zeros(num_players)
        for tree_index in range(len(self.trees)):
            total += nodes.walk(
                tree_index,
                num_players,
                lambda node_ids, sample_ids: flat_matrix[
                    feature_offsets[node_ids] + sample_ids
                ],
                max_depth,
            )
        return total / len(self.trees)

    def effects(
        self, matrix: np.ndarray, substitutes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the predictions and how much each drops when a single cell of `matrix` is substituted.

        A tree is traversed again only for the few features whose substitute changes the decision path.
        """
        nodes = _NodeArrays(self.trees)
        num_trees = len(self.trees)
        total = np.zeros(matrix.shape[1])
        deltas = np.zeros(matrix.shape)
        for tree_index in range(num_trees):
            leaf_values, feature_indices, player_indices, new_leaf_values = (
                nodes.detours(tree_index, matrix, substitutes)
            )
            total += leaf_values
            deltas[feature_indices, player_indices] += (
                new_leaf_values - leaf_values[player_indices]
            )
        return total / num_trees, total / num_trees - (total + deltas) / num_trees


def _flatten_numeric_columns(
    players: pa.StructArray, prefix: str = ""
) -> dict[str, np.ndarray]:
    """Flatten nested fields into double arrays keyed by player-row column name, with NaN for null."""
    columns = {}
    for field, values in zip(players.type, players.flatten()):
        if pa.types.is_struct(field.type):
            columns |= _flatten_numeric_columns(values, f"{prefix}{field.name}_")
        else:
            doubles = values.cast(pa.float64(), safe=False)
            columns[prefix + field.name] = doubles.to_numpy(zero_copy_only=False)
    return columns


def iter_feature_matrices(
    forests: Mapping[str, Forest], keys: pa.Array, players: pa.StructArray
) -> Iterator[tuple[Forest, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield `(forest, row_indices, matrix, missing_mask)` for each forest referenced in `keys`."""
    columns = _flatten_numeric_columns(players)
    for key in forests.keys() & keys.unique().to_pylist():
        forest = forests[key]
        row_indices = (
            pc.indices_nonzero(pc.equal(keys, key)).to_numpy().astype(np.int64)
        )
        matrix = np.full((len(forest.features), len(row_indices)), np.nan)
        for feature_index, name in enumerate(forest.features):
            if name in columns:
                matrix[feature_index] = columns[name][row_indices]
        missing_mask = np.isnan(matrix)
        matrix[missing_mask] = 0.0
        yield forest, row_indices, matrix, missing_mask


def get_roster_indices(rosters: pa.ListArray) -> np.ndarray:
    """Return the parent roster index of each player in the flattened rosters."""
    return np.repeat(
        np.arange(len(rosters)), rosters.value_lengths().fill_null(0).to_numpy()
    )


def group_by_roster(rosters: pa.ListArray, values: pa.Array) -> pa.ListArray:
    """Regroup flat per-player values into one list per roster."""
    sizes = rosters.value_lengths().fill_null(0).to_numpy()
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def score_batch(
    forests: Mapping[str, Forest],
    keys: pa.Array,
    players: pa.StructArray,
    max_depth: int | None = None,
) -> pa.StructArray:
    """Score each player with the forest for their key, returning `(missing, raw_prediction)`.

    A feature that is null, NaN or absent counts as missing and is imputed as 0. Both fields are
    null for a player whose key has no matching forest.
    """
    missing_counts = np.zeros(len(players), np.int32)
    predictions = np.full(len(players), np.nan)
    for forest, row_indices, matrix, missing_mask in iter_feature_matrices(
        forests, keys, players
    ):
        missing_counts[row_indices] = missing_mask.sum(axis=0)
        predictions[row_indices] = forest.predict(matrix, max_depth)
    unscored = np.isnan(predictions)
    return pa.StructArray.from_arrays(
        [pa.array(missing_counts, mask=unscored), pa.array(predictions, mask=unscored)],
        ["missing", "raw_prediction"],
    )


def score_roster_batch(
    forests: Mapping[str, Forest], keys: pa.Array, rosters: pa.ListArray
) -> pa.ListArray:
    """Apply `score_batch` to nested input with one key and one list of players per replay."""
    return group_by_roster(
        rosters,
        score_batch(forests, keys.take(get_roster_indices(rosters)), rosters.flatten()),
    )
