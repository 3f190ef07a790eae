"""Classify text quality with an additive model over surface features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwing.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from ledgerwing.llm.arrays import to_list_array, flat, per_text
from ledgerwing.llm.sampling import bounded_sample
from ledgerwing.llm.text_features import FEATURE_NAMES, build_feature_matrix
from ledgerwing.sources.workspace import checkpoint


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a binary classifier on ``text``, joining documents to their labels on ``doc_id``.

    Up to ``max_examples`` documents are sampled by id hash, and their features are extracted on the
    executors. Labels other than 0 and 1, null ids and ids with conflicting labels are dropped.
    Examples are deduplicated by id. The model is constant unless both classes are present.
    """
    label = F.col(label_column).cast("int")
    valid_labels_df = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter("label = highest")
    )
    matched_labels_df = checkpoint(
        valid_labels_df.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample_df = bounded_sample(matched_labels_df, "doc_id", max_examples)
    training_df = docs.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
    training_df = training_df.withColumn(
        "features", per_text(_extract_feature_lists, "array<double>")
    )
    examples_df = training_df.groupBy("doc_id", "label").agg(
        F.min("features").alias("features")
    )
    table = examples_df.toArrow().sort_by("doc_id")
    features = flat(table["features"]).reshape(-1, len(FEATURE_NAMES))
    return fit_additive_model(features, table["label"].to_numpy(), boosting)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add or replace a ``score`` column holding the predicted probability of label 1.

    The score depends only on the full ``text``; null is scored as an empty string. The model is
    just a few small tables, so no shuffle is needed. All other columns pass through.
    """
    score = per_text(
        lambda texts: pa.array(model.probabilities(build_feature_matrix(texts))),
        "double",
    )
    return docs.withColumn("score", score)


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return to_list_array(
        build_feature_matrix(texts).ravel(), np.full(len(texts), len(FEATURE_NAMES))
    )
