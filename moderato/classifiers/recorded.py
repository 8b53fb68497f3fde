"""Classification by replaying recorded service responses, for audits and offline runs."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, min_by, struct, when

from moderato import defaults
from moderato.classifiers.answers import parse_response, call_end_time, derive_outcome
from moderato.classifiers.base import Classifier, add_classification_columns
from moderato.operators.messages import filter_by_offset_ranges
from moderato.schemas import CALL_DETAIL_COLUMNS, POSITION_KEY


@dataclass(frozen=True)
class RecordedReplies(Classifier):
    """Replays `classifier_replies` rows under the retry policy. A missing response counts as a failed attempt.

    `turn` selects which attempts to replay: with `max_attempts=3`, turn 1 uses attempts 1-3 and turn 2 uses 4-6.
    With `keep_calls`, the result includes a `calls` array, as for the live service; see `extract_recorded_calls`.
    """

    replies: DataFrame
    max_attempts: int = defaults.MAX_ATTEMPTS
    turn: int = 1
    keep_calls: bool = False

    reads_text = False

    def classify(self, messages: DataFrame) -> DataFrame:
        call_summary = self._turns()
        attempts = coalesce("answer_no", lit(self.max_attempts))
        durations = (
            when(attempts >= n, col(f"duration_{n}"))
            for n in range(1, self.max_attempts + 1)
        )
        results = add_classification_columns(
            messages.join(call_summary, POSITION_KEY, "left"),
            outcome=derive_outcome(col("answer_is_object")),
            attempts=attempts,
            call_us=sum(coalesce(duration, lit(0)) for duration in durations),
            prediction=col("answer_prediction"),
            processing_time_ms=col("answer_ms"),
            classified_at=col("answer_at"),
        )
        if self.keep_calls:
            results = results.withColumn(
                "calls", F.slice("replied", 1, col("attempts"))
            )
        return results.drop(
            *(name for name in call_summary.columns if name not in POSITION_KEY)
        )

    def classify_part(self, messages: DataFrame) -> DataFrame:
        """Classify messages, scanning only responses in their offset ranges and parsing only those that match."""
        replies_in_range = filter_by_offset_ranges(self.replies, messages)
        matched_replies = replies_in_range.join(
            messages.select(*POSITION_KEY), POSITION_KEY, "left_semi"
        )
        return replace(self, replies=matched_replies).classify(messages)

    def _turns(self) -> DataFrame:
        """Aggregate calls to one row per record, with its first valid response (if any) and each attempt's duration.

        Response bodies are parsed to numeric values before the shuffle. Duplicate responses do not affect the
        aggregates, so no separate deduplication pass is needed.
        """
        prior_attempts = (self.turn - 1) * self.max_attempts
        attempt = col("attempt_no") - prior_attempts
        calls = (
            self.replies.where(
                col("attempt_no").between(
                    prior_attempts + 1, prior_attempts + self.max_attempts
                )
            )
            .withColumn("answer", parse_response(col("http_status"), col("reply_body")))
            .withColumn("answer_no", when(col("answer").isNotNull(), attempt))
        )
        response_columns = {
            "answer_is_object": col("answer.is_object"),
            "answer_prediction": col("answer.prediction"),
            "answer_ms": col("answer.processing_time_ms"),
            "answer_at": call_end_time(col("sent_at"), col("duration_us")),
        }
        attempt_numbers = range(1, self.max_attempts + 1)
        return calls.groupBy(*POSITION_KEY).agg(
            F.min("answer_no").alias("answer_no"),
            *(
                min_by(column, "answer_no").alias(name)
                for name, column in response_columns.items()
            ),
            *(
                F.max(when(attempt == n, col("duration_us"))).alias(f"duration_{n}")
                for n in attempt_numbers
            ),
            array(
                *(
                    F.max(when(attempt == n, struct(*CALL_DETAIL_COLUMNS)))
                    for n in attempt_numbers
                )
            ).alias("replied"),
        )
