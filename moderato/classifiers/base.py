"""Base classes and output columns shared by all classifiers."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, when

from moderato.functions import labels
from moderato.operators.messages import dedup_by_position


class Classifier(ABC):
    """Classifies decoded messages on the executors.

    `classify` preserves every input row and column, and adds:

    - `outcome`: `ok`, `blank` (skipped), `retries_exhausted` or `error` (an unusable response);
    - `attempts` and `call_us`, the number of attempts and their total duration;
    - `prediction`, `prediction_label`, `processing_time_ms` and `classified_at`, which are null unless `ok`.

    Failed messages are returned as regular rows and never fail the job.
    """

    reads_text = True
    """False if only the message position is needed, so jobs can drop the text column."""

    reads_once = False
    """True if `classify_part` makes a single pass over its messages, so that jobs need not cache them."""

    @abstractmethod
    def classify(self, messages: DataFrame) -> DataFrame:
        """Classify messages that have the columns produced by `decode_records`."""

    def classify_part(self, messages: DataFrame) -> DataFrame:
        """Like `classify`, for a materialized or cached subset of the log that can be scanned more than once."""
        return self.classify(messages)

    def classify_once(self, messages: DataFrame) -> DataFrame:
        """Like `classify`, for input that may contain duplicates. Returns one row per position."""
        return self.classify(dedup_by_position(messages))


class LocalClassifier(Classifier):
    """A classifier that runs inside Spark, so it makes no remote calls and has no failure outcomes."""

    def classify_once(self, messages: DataFrame) -> DataFrame:
        """Classify, then deduplicate: scoring a few duplicates is cheaper than shuffling all texts up front."""
        return dedup_by_position(self.classify(messages))

    @staticmethod
    def label(messages: DataFrame, is_toxic: Column) -> DataFrame:
        return add_classification_columns(
            messages,
            outcome=lit(labels.OK),
            attempts=lit(1),
            call_us=lit(0),
            prediction=is_toxic.cast("int"),
            processing_time_ms=lit(None),
            classified_at=current_timestamp(),
        )


def add_classification_columns(
    messages: DataFrame,
    outcome: Column,
    attempts: Column,
    call_us: Column,
    prediction: Column,
    processing_time_ms: Column,
    classified_at: Column,
) -> DataFrame:
    """Add the `Classifier.classify` output columns. Predictions other than 1, including null, are labelled non-toxic."""
    is_blank = col("blank")
    is_ok = labels.succeeded()
    return messages.withColumn(
        "outcome", when(is_blank, labels.BLANK).otherwise(outcome)
    ).withColumns(
        {
            "attempts": when(is_blank, 0).otherwise(attempts).cast("int"),
            "call_us": when(is_blank, 0).otherwise(call_us).cast("bigint"),
            "prediction": when(is_ok, prediction).cast("int"),
            "prediction_label": when(is_ok, labels.toxicity_label(prediction == 1)),
            "processing_time_ms": when(is_ok, processing_time_ms).cast("double"),
            "classified_at": when(is_ok, classified_at),
        }
    )
