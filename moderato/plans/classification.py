"""Message log classification using recorded classifier service responses."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moderato import defaults
from moderato.jobs.classification import (
    response_cache_table,
    backfill,
    classify_messages,
    classify_with_cache,
    redrive,
    results_table,
)
from moderato.operators import calls, predictions
from moderato.operators.routing import attribute_source
from moderato.plans import inputs
from moderato.schemas import POSITION_COLUMNS
from moderato.scratch import scratch_folder
from moderato.sinks import recent_json
from moderato.sources.message_log import LogArchive
from moderato.sources.tables import read_table
from moderato.streaming.consumer import Consumer
from moderato.streaming.replay import Replay, crash
from moderato.streaming.unanswered import UnansweredMonitor

_PREDICTION_COLUMNS = (
    "prediction",
    "prediction_label",
    "processing_time_ms",
    "classified_at",
)


def classify_log_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill results for all retained messages, with up to three attempts each. Failures are included."""
    table = results_table(spark, scratch_folder(spark, "results"))
    results_df = backfill(
        inputs.open_log_archive(spark, data_dir),
        inputs.load_recorded_replies(spark, data_dir),
        table,
    )
    return results_df.select(
        *POSITION_COLUMNS, "outcome", "attempts", *_PREDICTION_COLUMNS
    )


def redrive_failed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill, redrive the failed messages, and return the merged results."""
    log = inputs.open_log_archive(spark, data_dir)
    table = results_table(spark, scratch_folder(spark, "results"))
    backfill(log, inputs.load_recorded_replies(spark, data_dir), table)
    merged_df = redrive(
        log, inputs.load_recorded_replies(spark, data_dir, turn=2), table
    )
    return merged_df.select(
        *POSITION_COLUMNS,
        "outcome",
        "attempts",
        "prediction_label",
        "classified_at",
        "redriven"
    )


def classify_with_text_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify messages using a response cache keyed by text, skipping the service call on cache hits."""
    cache = response_cache_table(spark, scratch_folder(spark, "answer-cache"))
    return classify_with_cache(
        inputs.open_log_archive(spark, data_dir),
        inputs.load_recorded_replies(spark, data_dir),
        cache,
    )


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, successes and failures per 10-second window of record time."""
    return predictions.summarize_batches(_build_results(spark, data_dir))


def retry_cost_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate retry cost (calls and time) and recovered message counts by source and hour."""
    return predictions.aggregate_retry_cost_by_hour(
        attribute_source(
            _build_results(spark, data_dir), inputs.routes(spark, data_dir)
        )
    )


def classification_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification lag and count the messages whose lag exceeds the topic's retention."""
    return predictions.compute_classification_lag(
        _build_results(spark, data_dir), read_table(spark, data_dir, "broker_topics")
    )


def classifier_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect classifier service outages from call failure rates and count the affected records."""
    return calls.detect_outages(read_table(spark, data_dir, "classifier_replies"))


def recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 latest predictions with their message text, source and toxicity label."""
    records_df = inputs.read_subscribed_records(spark, data_dir)
    routes_df = inputs.routes(spark, data_dir)
    return predictions.get_recent_predictions_from_log(
        _build_results(spark, data_dir).drop("text"), records_df, routes_df
    )


def recent_predictions_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's recent predictions table, filtered to the comment source."""
    is_comment_source = col("source_name") == defaults.COMMENT_SOURCE
    return predictions.build_predictions_view(
        recent_predictions(spark, data_dir), where=is_comment_source
    )


def export_recent_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the recent predictions as one JSON document and read it back as a dashboard would."""
    export_dir = scratch_folder(spark, "export")
    recent_json.export_recent_json(recent_predictions(spark, data_dir), export_dir)
    return recent_json.read_recent_json(spark, export_dir).withColumnsRenamed(
        {
            "source": "source_name",
            "partition": "partition_no",
            "timestamp": "timestamp_text",
        }
    )


def stream_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log through the consumer and return the stored predictions."""
    replay, consumer = _create_replay_consumer(spark, data_dir)
    replay.run_to_end(consumer.start)
    return consumer.predictions()


def stream_recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log through the consumer and return the final snapshot of recent predictions."""
    replay, consumer = _create_replay_consumer(spark, data_dir, defaults.RECENT_ROWS)
    replay.run_to_end(consumer.start)
    return consumer.recent.read().select(
        "place",
        *POSITION_COLUMNS,
        "source_name",
        "text",
        "prediction_label",
        "processing_time_ms",
        "classified_at"
    )


def stream_classify_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise consumer recovery over three runs: stop cleanly, crash after writing a batch, then run to completion."""
    replay, consumer = _create_replay_consumer(spark, data_dir)
    replay.run_next(replace(consumer, run_no=1).start)
    replay.crash_in_next(replace(consumer, run_no=2, on_batch=crash).start)
    replay.run_to_end(replace(consumer, run_no=3).start)
    return consumer.results.read().select(
        *POSITION_COLUMNS, "outcome", "attempts", "prediction_label", "run_no"
    )


def stream_consumer_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log through a consumer with call logging enabled and return its monitoring panels."""
    replay, consumer = _create_replay_consumer(spark, data_dir)
    consumer = replace(
        consumer, classifier=replace(consumer.classifier, keep_calls=True)
    )
    replay.run_to_end(consumer.start)
    return consumer.monitor.panel.read()


def stream_unanswered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the message and response streams and return messages with no successful response within two minutes."""
    record_replay = Replay(inputs.read_subscribed_records(spark, data_dir))
    response_replay = Replay(read_table(spark, data_dir, "classifier_replies"))
    monitor = UnansweredMonitor(
        LogArchive(spark, record_replay.inbox),
        response_replay.stream(),
        record_replay.output,
    )
    record_replay.run_to_end(monitor.start, alongside=response_replay)
    return monitor.read()


def _build_results(spark: SparkSession, data_dir: str) -> DataFrame:
    results_df = classify_messages(
        inputs.open_log_archive(spark, data_dir),
        inputs.load_recorded_replies(spark, data_dir),
    )
    return predictions.with_time_batches(results_df)


def _create_replay_consumer(
    spark: SparkSession, data_dir: str, recent_rows: int = 0
) -> tuple[Replay, Consumer]:
    replay = Replay(
        inputs.read_subscribed_records(spark, data_dir), in_order_of="record_offset"
    )
    log = LogArchive(spark, replay.inbox)
    classifier = inputs.load_recorded_replies(spark, data_dir)
    routes_df = inputs.routes(spark, data_dir)
    return replay, Consumer(
        spark, log, classifier, routes_df, replay.output, recent_rows=recent_rows
    )
