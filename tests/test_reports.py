"""Test the message log and request history reports against hand-computed results."""

import math

from moderato.classifiers.recorded import RecordedReplies
from moderato.operators import history, log_health, predictions
from moderato.operators.messages import decode_messages
from moderato.operators.routing import attribute_source
from tests.support import (
    timestamp_at,
    assert_same_rows,
    record,
    make_reply,
    table,
    values,
)


def make_request_history_df(spark, rows: list[dict]):
    history_rows = [
        {"history_id": n, "ts": timestamp_at(0), "text_raw": "text"} | row
        for n, row in enumerate(rows)
    ]
    return table(spark, "request_history", history_rows)


def make_prediction_rows(pattern: str, **columns) -> list[dict]:
    """Build one prediction per character (T: toxic, n: non-toxic, -: failed), with texts "0", "1" and so on."""
    labels = {"T": "toxic", "n": "non_toxic", "-": "failed"}
    return [
        {"text_raw": str(n), "prediction_label": labels[code]} | columns
        for n, code in enumerate(pattern)
    ]


def test_offset_gaps_are_detected_per_partition(spark):
    rows = [
        *map(record, (5, 6, 6, 8, 200_000)),
        record(7, partition_no=10),
        record(9, partition_no=2),
    ]
    records_df = table(spark, "log_records", rows)
    assert values(log_health.find_offset_gaps(records_df)) == [
        ("s3-source", 0, 7, 7, 1, timestamp_at(6), timestamp_at(8)),
        ("s3-source", 0, 9, 199_999, 199_991, timestamp_at(8), timestamp_at(200_000)),
    ]
    assert values(log_health.summarize_topic_partitions(records_df)) == [
        ("s3-source", "0,2,10", 3, 6)
    ]


def test_retry_cost_includes_calls_and_backoff_time(spark, routing):
    messages_df = decode_messages(
        table(spark, "log_records", [record(n, text) for n, text in enumerate("abcd ")])
    )
    replies = [
        make_reply(0),
        make_reply(0, 2),
        make_reply(1, status=503),
        make_reply(1, 2),
        make_reply(2, 3, status=None),
        make_reply(3, body="1"),
    ]
    results_df = RecordedReplies(table(spark, "classifier_replies", replies)).classify(
        messages_df
    )
    cost_df = predictions.aggregate_retry_cost_by_hour(
        attribute_source(results_df, routing.routes)
    )
    assert values(cost_df) == [("s3-csv", timestamp_at(0), 4, 7, 1, 1, 1, 4, 5000)]


def test_cohens_kappa_corrects_for_chance_agreement(spark):
    rows = [
        *make_prediction_rows("nnnnnnnnnn", model_name="a", ts=timestamp_at(-1)),
        *make_prediction_rows("TTTTTnnnnn", model_name="a"),
        *make_prediction_rows("TTTTnTTnnn", model_name="b"),
        *make_prediction_rows("TT-", model_name="c"),
        *make_prediction_rows("nn"),
    ]
    actual = values(
        history.compute_model_agreement(make_request_history_df(spark, rows))
    )
    expected = [
        ("a", "b", 10, 4, 1, 2, 0.7, 0.4),
        ("a", "c", 2, 2, 0, 0, 1.0, None),
        ("b", "c", 2, 2, 0, 0, 1.0, None),
    ]
    assert_same_rows(actual, expected)


def test_spike_requires_doubled_toxicity_rate_and_min_verdicts_in_window_and_baseline(
    spark,
):
    rows = [
        *make_prediction_rows("TT" + "n" * 18, ts=timestamp_at(0)),
        *make_prediction_rows(
            "TTTT" + "n" * 16 + "-", ts=timestamp_at(3600), source_name="unknown"
        ),
        *make_prediction_rows("T" * 19, ts=timestamp_at(4500)),
        *make_prediction_rows("T" * 20, ts=timestamp_at(9000)),
    ]
    assert values(
        history.detect_toxicity_spikes(make_request_history_df(spark, rows))
    ) == [
        ("unknown", timestamp_at(0), 20, 2, 0, 0, False),
        ("unknown", timestamp_at(3600), 20, 4, 20, 2, True),
        ("unknown", timestamp_at(4500), 19, 19, 20, 4, False),
        ("unknown", timestamp_at(9000), 20, 20, 0, 0, False),
    ]


def test_processing_time_regression_requires_distinct_text_lengths(spark):
    timings = {
        "flat": [("a", 0.1), ("abc", 0.1), ("abcdefg", 0.1)],
        "linear": [
            ("", 5.0),
            ("😀😀", 9.0),
            ("abcd", 13.0),
            ("x", math.inf),
            ("x", -1.0),
        ],
        "one length": [("ab", 1.0), ("cd", 2.0)],
    }
    rows = [
        {"model_name": model, "text_raw": text, "processing_time_ms": ms}
        for model in timings
        for text, ms in timings[model]
    ]
    actual = values(history.processing_time_fit(make_request_history_df(spark, rows)))
    expected = [
        ("flat", 3, 0.1, 0.0, None),
        ("linear", 3, 5.0, 2.0, 1.0),
        ("one length", 2, None, None, None),
    ]
    assert_same_rows(actual, expected)
