"""A semi-supervised quality classifier that learns from few labels by co-training (Blum and Mitchell, 1998).

One classifier uses a document's content and another uses its metadata. Each one's high-confidence predictions on
unlabelled documents become pseudo-labels for the other, which benefits because it uses different features.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    lit,
    spark_partition_id,
    struct,
)

from moderato.llm.frames import sample_balanced_by_label, sigmoid, deterministic_uniform
from moderato.llm.linear import Calibration
from moderato.llm.quality_views import VIEWS, ViewModel, extract_features
from moderato.operators.scaling import top_n_per_group
from moderato.scratch import materialize

# Hold out every fourth labelled document of each class for calibration.
_CALIBRATION_STRIDE = 4
_N_MERGE_GROUPS = 256


@dataclass(frozen=True)
class QualityModel:
    """A classifier and calibration for each view, and the `prior` log-odds that a document is high quality."""

    classifiers: dict[str, ViewModel]
    calibrations: dict[str, Calibration]
    prior: float
    n_pseudo_labels: dict[str, int]

    def log_odds(self, view: str) -> Column:
        return self.calibrations[view].log_odds(self.classifiers[view].logit(view))

    def score(self, features: DataFrame) -> DataFrame:
        """Score documents by summing the views' log-odds, counting the prior once. Assumes conditional independence."""
        content, metadata = map(col, VIEWS)
        scored = features.select(
            "doc_id", *(self.log_odds(view).alias(view) for view in VIEWS)
        ).select(
            "doc_id",
            sigmoid(content).alias("content_score"),
            sigmoid(metadata).alias("metadata_score"),
            sigmoid(content + metadata - self.prior).alias("score"),
        )
        return scored.withColumn("kept", col("score") >= 0.5)


@dataclass(frozen=True)
class CoTraining:
    """Trains on at most `max_labelled` labelled documents, plus pseudo-labels from `rounds` co-training rounds.

    In each round, both views score all remaining documents. Each view samples up to `picks` documents per class from
    those it predicts with a calibrated probability of at least `confidence`. These are added to the other view's
    training set with sample weight `pseudo_weight`.
    """

    metadata: Sequence[str] = ("source", "lang")
    max_labelled: int = 4000
    rounds: int = 3
    picks: int = 250
    confidence: float = 0.9
    pseudo_weight: float = 0.5
    ridge: float = 0.1

    def score_documents(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Train on the 0 and 1 values of `labels.quality`, and predict each row's probability of being high quality.

        Returns `doc_id`, `content_score`, `metadata_score`, the combined `score`, and `kept` (`score >= 0.5`). Null
        text is scored as empty, and null metadata is treated as a separate category. Duplicate rows are scored
        independently. Without labels, every score is 0.5.
        """
        features = materialize(extract_features(docs, self.metadata), "views")
        return self.fit(features, labels).score(features)

    def fit(self, features: DataFrame, labels: DataFrame) -> QualityModel:
        valid_labels = labels.where(col("quality").isin(0, 1)).select(
            "doc_id", col("quality").cast("int").alias("label")
        )
        sample = sample_balanced_by_label(
            features, valid_labels, self.max_labelled
        ).toArrow()
        sample = sample.sort_by([("label", "ascending"), ("doc_id", "ascending")])
        sorted_labels = sample["label"].to_numpy()
        is_holdout = (
            np.arange(len(sorted_labels))
            - np.searchsorted(sorted_labels, sorted_labels)
            + 1
        ) % _CALIBRATION_STRIDE == 0
        training = sample.filter(~is_holdout)
        holdout = sample.filter(is_holdout)

        sampled_ids = features.sparkSession.createDataFrame(sample.select(["doc_id"]))
        unlabelled = features.join(broadcast(sampled_ids), "doc_id", "left_anti")
        model = self._fit_views(training, [], holdout)
        pseudo_labels = []
        for round_index in range(self.rounds):
            pseudo_labels.append(self._confident(unlabelled, model, round_index))
            model = self._fit_views(training, pseudo_labels, holdout)
        return model

    def _confident(
        self, unlabelled: DataFrame, model: QualityModel, round_index: int
    ) -> pa.Table:
        """Sample confident pseudo-labels: the view to train (`pupil`), its `vector`, and the other view's `label`."""
        scored = unlabelled.withColumns(
            {f"by_{view}": model.log_odds(view) for view in VIEWS}
        )
        candidates = (
            struct(
                lit(student).alias("pupil"),
                col(f"by_{teacher}").alias("odds"),
                col(student).alias("vector"),
            )
            for student, teacher in zip(VIEWS, reversed(VIEWS))
        )
        confident = (
            scored.select("doc_id", inline(array(*candidates)))
            .where(F.abs("odds") >= math.log(self.confidence / (1 - self.confidence)))
            .withColumns(
                {
                    "label": (col("odds") > 0).cast("int"),
                    "luck": deterministic_uniform("doc_id", lit(round_index)),
                }
            )
        )
        # Take the top N in two stages, so that no single task receives the candidates from every partition.
        sampled = confident.withColumn("merger", spark_partition_id() % _N_MERGE_GROUPS)
        for group_cols in (["pupil", "label", "merger"], ["pupil", "label"]):
            sampled = top_n_per_group(
                sampled, group_cols, [col("luck"), col("doc_id")], self.picks
            )
        return (
            sampled.select("doc_id", "pupil", "label", "vector")
            .toArrow()
            .sort_by("doc_id")
        )

    def _fit_views(
        self, training: pa.Table, pseudo_labels: list[pa.Table], holdout: pa.Table
    ) -> QualityModel:
        classifiers = {}
        calibrations = {}
        n_pseudo_labels = {}
        holdout_labels = holdout["label"].to_numpy()
        holdout_weights = holdout["weight"].to_numpy()
        for view in VIEWS:
            vectors, labels = _build_training_examples(view, training, pseudo_labels)
            weights = np.where(
                np.arange(len(labels)) < len(training), 1.0, self.pseudo_weight
            )
            classifiers[view] = ViewModel.fit(vectors, labels, weights, self.ridge)
            n_pseudo_labels[view] = len(labels) - len(training)
            calibrations[view] = Calibration((1.0,))
            if len(set(holdout_labels)) == 2:
                logits = classifiers[view].logits(holdout[view])
                calibrations[view] = Calibration.fit(
                    [logits], holdout_labels, holdout_weights
                )
        negative_weight, positive_weight = (
            np.bincount(holdout_labels, holdout_weights, 2) + 1
        )
        return QualityModel(
            classifiers,
            calibrations,
            math.log(positive_weight / negative_weight),
            n_pseudo_labels,
        )


def _build_training_examples(
    view: str, training: pa.Table, pseudo_labels: list[pa.Table]
) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Return a view's vectors and labels: labelled examples first, then the latest pseudo-label for each document."""
    vectors = training[view].chunks
    labels = training["label"].to_numpy()
    if pseudo_labels:
        examples = pa.concat_tables(reversed(pseudo_labels)).filter(
            pc.field("pupil") == view
        )
        examples = examples.take(
            np.unique(examples["doc_id"].to_numpy(), return_index=True)[1]
        )
        vectors = vectors + examples["vector"].chunks
        labels = np.append(labels, examples["label"].to_numpy())
    return pa.chunked_array(vectors, pa.binary()), labels
