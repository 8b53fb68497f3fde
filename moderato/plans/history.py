"""Reports on the classifier service's request history."""

from pyspark.sql import DataFrame, SparkSession

from moderato.operators import history
from moderato.sources.tables import read_table
from moderato.streaming.monitors import VerdictMonitor
from moderato.streaming.replay import Replay


def request_history_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every request with its full text, display label, latency and text length."""
    return history.build_request_history_view(_history(spark, data_dir))


def recent_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recently classified texts for each source."""
    return history.get_recent_by_source(_history(spark, data_dir))


def toxicity_by_source_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request volume, toxicity rate and model processing time by source and hour."""
    return history.aggregate_toxicity_by_source_hour(_history(spark, data_dir))


def toxicity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 15-minute windows per source, flagging those with at least twice the preceding hour's toxicity rate."""
    return history.detect_toxicity_spikes(_history(spark, data_dir))


def review_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize verdicts by text so moderators can review texts with conflicting labels."""
    return history.summarize_verdicts_by_text(_history(spark, data_dir))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise model agreement on the texts classified by both models."""
    return history.compute_model_agreement(_history(spark, data_dir))


def model_accuracy_on_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 against the moderator labels."""
    return history.compute_model_accuracy(
        _history(spark, data_dir), read_table(spark, data_dir, "labelled_texts")
    )


def fit_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's fixed and per-character processing time for capacity planning."""
    return history.processing_time_fit(_history(spark, data_dir))


def stream_text_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history out of order to build a lookup table of the latest verdict per model and text."""
    replay = Replay(_history(spark, data_dir))
    monitor = VerdictMonitor(replay.stream(), replay.output)
    replay.run_to_end(monitor.start)
    return monitor.read()


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_history")
