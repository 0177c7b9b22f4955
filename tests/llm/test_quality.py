import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.building import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    write_tables,
)
from tierlens.llm import queries
from tierlens.llm.quality.boosting import BoostedTrees, BoostingSettings, fit_trees
from tierlens.llm.quality.classifier import (
    filter_by_quality,
    quality_score,
    train_classifier,
)
from tierlens.llm.quality.statistics import (
    build_feature_matrix,
    compute_text_statistics,
)


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_computes_statistics_for_example_text():
    stats = {
        name: values[0]
        for name, values in compute_text_statistics(
            pa.array(["Go go.\nGo go.\nA a a #\n"])
        ).items()
    }
    assert (stats["bytes"], stats["words"], stats["symbol_share"]) == (22, 8, 1 / 22)
    assert (stats["stutter_share"], stats["repeated_word_share"]) == (2 / 8, 4 / 8)
    assert (stats["repeated_line_share"], stats["finished_line_share"]) == (
        1 / 3,
        2 / 3,
    )


def test_statistics_are_finite_and_independent_of_batching():
    batched = build_feature_matrix(pa.array(EDGE_CASE_TEXTS))
    unbatched = [
        build_feature_matrix(pa.array([text], pa.string()))[0]
        for text in EDGE_CASE_TEXTS
    ]
    assert (
        np.array_equal(batched, unbatched)
        and np.isfinite(batched).all()
        and not batched[:2].any()
    )


def test_trees_learn_feature_interaction_and_match_reference_traversal():
    feature_matrix = np.random.default_rng(0).random((3000, 4), np.float32)
    labels = ((feature_matrix[:, 0] > 0.3) ^ (feature_matrix[:, 2] > 0.6)).astype(int)
    model = BoostedTrees.from_json(
        fit_trees(feature_matrix[:2000], labels[:2000]).to_json()
    )
    assert (
        (model.probabilities(feature_matrix[2000:]) > 0.5) == labels[2000:]
    ).mean() > 0.97

    for row in feature_matrix[:20]:
        margin = model.bias
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert model.probabilities(row[None])[0] == pytest.approx(
            1 / (1 + np.exp(-margin))
        )


def reference_tree(feature_matrix, gradients, hessians, rows, depth, settings):
    """Return each leaf's row indices and value, trying every value of every feature as the split threshold."""

    def node_score(node_rows):
        return gradients[node_rows].sum() ** 2 / (
            hessians[node_rows].sum() + settings.l2
        )

    splits = [
        (rows[column <= value], rows[column > value])
        for column in feature_matrix[rows].T
        for value in set(column)
    ]
    splits = [
        split
        for split in splits
        if depth and min(map(len, split)) >= settings.min_leaf_rows
    ]
    best_split = max(
        splits, key=lambda split: sum(map(node_score, split)), default=None
    )
    if (
        best_split is None
        or sum(map(node_score, best_split)) - node_score(rows) <= settings.min_gain
    ):
        return [
            (
                rows,
                -settings.learning_rate
                * gradients[rows].sum()
                / (hessians[rows].sum() + settings.l2),
            )
        ]
    return [
        leaf
        for child_rows in best_split
        for leaf in reference_tree(
            feature_matrix, gradients, hessians, child_rows, depth - 1, settings
        )
    ]


def test_histogram_splits_match_exhaustive_search():
    rng = np.random.default_rng(1)
    settings = BoostingSettings(trees=8, depth=3)
    feature_matrix = rng.integers(0, 12, (600, 4)).astype(np.float32)
    labels = (
        feature_matrix[:, 0] * feature_matrix[:, 1] + rng.normal(0, 15, 600) > 30
    ).astype(int)
    margins = np.full(600, np.log((labels.sum() + 1) / (601 - labels.sum())))
    for _ in range(settings.trees):
        probs = 1 / (1 + np.exp(-margins))
        for rows, value in reference_tree(
            feature_matrix,
            probs - labels,
            probs * (1 - probs),
            np.arange(600),
            3,
            settings,
        ):
            margins[rows] += value
    assert fit_trees(feature_matrix, labels, settings).probabilities(
        feature_matrix
    ) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_predicts_held_out_labels_without_leakage(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    scores = (
        queries.quality_scores(spark, str(data_dir))
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= 0.3)).all()
    labeled = pd.read_parquet(data_dir / "labels.parquet").merge(scores)
    assert (labeled.predicted == labeled.quality)[labeled.held_out].mean() >= 0.93

    labeled.loc[labeled.held_out, "quality"] ^= 1
    flipped_labels = pa.Table.from_pandas(labeled[["doc_id", "quality"]])
    flipped_dir = write_tables(
        tmp_path,
        documents=pq.read_table(data_dir / "documents.parquet")[::-1],
        labels=flipped_labels,
    )
    assert (
        queries.quality_scores(spark, flipped_dir)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
        .equals(scores)
    )


def test_filters_low_quality_documents_and_scores_edge_case_rows(spark):
    rows = [
        (doc_id, generate_text(doc_id, 80) if doc_id % 2 else f"BUY!! {doc_id} " * 50)
        for doc_id in range(60)
    ]
    label_rows = [
        *((doc_id, doc_id % 2) for doc_id in range(50)),
        (1, 1),
        (3, None),
        (None, 0),
        (12345, 0),
    ]
    docs_df = documents(spark, rows + make_edge_case_rows())
    model = train_classifier(docs_df, make_labels(spark, label_rows), max_examples=40)
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df.where("doc_id < 60"), "doc_id") == [
        (doc_id,) for doc_id in range(1, 60, 2)
    ]
    scores = dict(collect_sorted_rows(docs_df, "text", quality_score("text", model)))
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_score_is_one_half_without_training_examples(spark):
    model = train_classifier(documents(spark, []), make_labels(spark, [(1, 0)]))
    assert collect_sorted_rows(
        documents(spark, [(1, "text")]), quality_score("text", model)
    ) == [(0.5,)]
