"""Train the quality classifier on a bounded sample and score a corpus in a single scan."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.llm.quality.boosting import BoostedTrees, BoostingSettings, fit_trees
from tierlens.llm.quality.statistics import build_feature_matrix
from tierlens.llm.support.batches import map_in_chunks

MAX_EXAMPLES = 40_000
THRESHOLD = 0.3


def _extract_features(text: Column | str) -> Column:
    @F.arrow_udf("array<float>")
    def text_features(texts: pa.Array) -> pa.Array:
        return map_in_chunks(
            lambda chunk: pa.array(list(build_feature_matrix(chunk))), texts
        )

    return text_features(text)


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    max_examples: int = MAX_EXAMPLES,
) -> BoostedTrees:
    """Train a model to predict `labels.quality` (0 or 1) from document text alone, joining on `doc_id`.

    At most `max_examples` labelled documents are sampled by ID hash, and their features rather than their
    text are collected to the driver. Null labels and labels with no matching document are ignored. Multiple
    labels for a document are resolved by majority vote, with ties going to 1. With no examples, every score is 0.5.
    """
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.avg("quality") >= 0.5).cast("int").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", _extract_features("text").alias("features"))
        .orderBy(F.xxhash64("doc_id"), "features")
        .limit(max_examples)
        .toArrow()
    )
    matrix = np.array(list(examples["features"].to_numpy()), np.float32)
    return fit_trees(matrix, examples["label"].to_numpy(), settings)


def quality_score(text: Column | str, model: BoostedTrees) -> Column:
    """Return the probability of label 1 for the full, untruncated text. Null is scored as an empty string."""

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return map_in_chunks(
            lambda chunk: pa.array(model.probabilities(build_feature_matrix(chunk))),
            texts,
        )

    return score_texts(text)


def filter_by_quality(
    documents: DataFrame, model: BoostedTrees, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `threshold`, keeping duplicates and leaving columns unchanged."""
    return documents.filter(quality_score("text", model) >= threshold)
