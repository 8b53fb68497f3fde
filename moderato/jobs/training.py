"""Training and saving the toxicity model."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from moderato.classifiers.model import TOXICITY_THRESHOLD, ModelStore, ToxicityModel
from moderato.operators.training import compute_evaluation_metrics

logger = logging.getLogger(__name__)


def train(examples: DataFrame, store: ModelStore, hold_out: bool = True) -> int:
    """Fit a model on the output of `build_training_examples`, save it, and return its version.

    Held-out examples are excluded unless `hold_out` is False.
    """
    return store.save(
        ToxicityModel.fit(examples.where(~col("held_out")) if hold_out else examples)
    )


def score_examples(model: ToxicityModel, examples: DataFrame) -> DataFrame:
    return model.score(examples).withColumn(
        "prediction", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def report_held_out_quality(model: ToxicityModel, examples: DataFrame) -> dict:
    """Log and return the model's evaluation metrics on the held-out examples."""
    metrics = (
        compute_evaluation_metrics(score_examples(model, examples.where("held_out")))
        .first()
        .asDict()
    )
    logger.info("model %s on held-out texts: %s", model.version, metrics)
    return metrics
