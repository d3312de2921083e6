"""Document quality classification with an additive model that uses only surface-level text features."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.llm.additive_model import AdditiveModel, BoostingConfig
from routeloom.llm.batches import to_list_array, map_texts
from routeloom.llm.partitioning import bounded_sample
from routeloom.llm.text_features import FEATURES, text_features
from routeloom.workspace import stage

MAX_TRAINING_ROWS = 50_000


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``features``, staged so training and scoring share one text scan.

    Long texts are never truncated. Null or empty texts get an all-zero feature vector.
    """

    def extract_features(texts: pa.StringArray) -> list[pa.Array]:
        return [
            to_list_array(
                text_features(texts).T.ravel(),
                np.arange(len(texts) + 1) * len(FEATURES),
            )
        ]

    return stage(map_texts(docs, extract_features, "features array<float>"))


def train_classifier(
    features_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model on a hash sample of at most ``max_rows`` labelled documents.

    Null ids and labels other than 0 or 1 are ignored. Rows are deduplicated, and a document with both
    labels contributes one example per label. With no labels, the model scores every document 0.5.
    """
    valid_labels_df = labels_df.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    examples_df = stage(
        features_df.distinct().join(valid_labels_df.distinct(), "doc_id")
    )
    sample = bounded_sample(examples_df, max_rows, "doc_id", "features").toArrow()
    return AdditiveModel.fit(
        _to_feature_matrix(sample["features"].combine_chunks()),
        sample["label"].to_numpy(),
        config,
    )


def score_documents(features_df: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score`` (probability of label 1), preserving duplicates and null ids."""

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(model.probabilities(_to_feature_matrix(features)))
            for features in batches
        )

    return features_df.select(
        "doc_id", F.arrow_udf(score_batches, "double")("features").alias("score")
    )


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return np.ascontiguousarray(
        features.flatten().to_numpy().reshape(-1, len(FEATURES)).T
    )
