"""Classification by the remote service, called from the executors."""

import math
from dataclasses import dataclass, field

import requests
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    lit,
    posexplode,
    size,
    try_element_at,
    when,
)

from moderato import defaults
from moderato.classifiers.answers import parse_response, call_end_time, derive_outcome
from moderato.classifiers.base import Classifier, add_classification_columns
from moderato.functions import labels
from moderato.http_calls import (
    NO_CONNECTION,
    TIMEOUT,
    SessionFactory,
    call,
    call_with_retry,
    with_calls,
)
from moderato.schemas import POSITION_COLUMNS


@dataclass(frozen=True)
class ServiceClassifier(Classifier):
    """Posts {"text_raw": text} to `<base_url>/forward`.

    Timeouts, connection errors, HTTP error statuses and invalid JSON are retried with exponential backoff. Any
    other exception fails the message immediately with the outcome `error`.

    Each running task keeps `calls_per_task` calls in flight. Messages are partitioned into tasks of
    `messages_per_task`, which bounds the work repeated when a task is lost. Set `tasks` to fix the task count, e.g.
    to use fewer cores than the cluster has. Every action on the result calls the service again, so materialize it
    before use. The result has the standard columns plus a `calls` array; see `extract_recorded_calls`.
    """

    base_url: str
    token: str | None = field(default=None, repr=False)
    max_attempts: int = defaults.MAX_ATTEMPTS
    timeout_s: float = defaults.CLASSIFIER_TIMEOUT_S
    first_wait_s: float = 1.0
    tasks: int | None = None
    calls_per_task: int = 8
    open_session: SessionFactory = requests.Session
    messages_per_task: int = 10_000

    def __post_init__(self):
        if not self.base_url.startswith(("http://", "https://")):
            raise ValueError(f"not an HTTP address: {self.base_url}")
        if self.max_attempts < 1:
            raise ValueError("a message needs at least one attempt")

    def classify(self, messages: DataFrame) -> DataFrame:
        last_call = try_element_at("calls", lit(-1))
        response = parse_response(last_call["http_status"], last_call["reply_body"])
        failed_unexpectedly = ~last_call["transport_error"].isin(TIMEOUT, NO_CONNECTION)
        return add_classification_columns(
            self._call_service(messages).withColumn("answer", response),
            outcome=when(failed_unexpectedly, labels.ERROR).otherwise(
                derive_outcome(col("answer.is_object"))
            ),
            attempts=size("calls"),
            call_us=aggregate(
                "calls.duration_us",
                lit(0).cast("bigint"),
                lambda acc, duration: acc + duration,
            ),
            prediction=col("answer.prediction"),
            processing_time_ms=col("answer.processing_time_ms"),
            classified_at=call_end_time(last_call["sent_at"], last_call["duration_us"]),
        ).drop("answer")

    def _call_service(self, messages: DataFrame) -> DataFrame:
        method = defaults.CLASSIFIER_METHOD
        url = self.base_url.rstrip("/") + defaults.CLASSIFIER_HANDLER
        headers = (
            {"Authorization": f"Bearer {self.token.removeprefix('Bearer ')}"}
            if self.token
            else {}
        )
        request_kwargs = {"headers": headers, "timeout": self.timeout_s}
        retry_kwargs = {
            "max_attempts": self.max_attempts,
            "first_wait_s": self.first_wait_s,
        }

        def request_prediction(session: requests.Session, text: str) -> list[dict]:
            return call_with_retry(
                lambda: call(
                    session, method, url, json={"text_raw": text}, **request_kwargs
                ),
                **retry_kwargs,
            )

        parallelism = messages.sparkSession.sparkContext.defaultParallelism
        num_partitions = self.tasks or max(
            parallelism, math.ceil(messages.count() / self.messages_per_task)
        )
        partitioned = messages.repartition(num_partitions).withColumn(
            "asked", when(~col("blank"), col("text"))
        )
        return with_calls(
            partitioned,
            "asked",
            request_prediction,
            self.open_session,
            self.calls_per_task,
        )


def extract_recorded_calls(results: DataFrame) -> DataFrame:
    """Explode the `calls` array of stored results into `classifier_replies` rows."""
    calls = results.select(
        *POSITION_COLUMNS, posexplode("calls").alias("index", "call")
    ).where(col("call").isNotNull())
    return calls.select(
        *POSITION_COLUMNS, (col("index") + 1).alias("attempt_no"), "call.*"
    )
