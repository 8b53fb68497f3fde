"""Tests for backfill, redrive, the response cache and the recent prediction views."""

import json
import random
from dataclasses import dataclass, field
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from moderato.classifiers.recorded import RecordedReplies
from moderato.classifiers.service import ServiceClassifier
from moderato.classifiers.wordlist import WordList
from moderato.jobs import classification
from moderato.operators import calls, predictions
from moderato.sinks.recent_json import export_recent_json
from moderato.sources.folder_log import FolderLog
from moderato.sources.message_log import LogArchive
from tests.support import timestamp_at, record, make_reply, table, values

TOXIC = '{"prediction": 1}'


@dataclass(frozen=True)
class RepliesSpy(RecordedReplies):
    """A replay classifier that records the offsets of the messages it classifies."""

    asked: list[int] = field(default_factory=list)

    def classify(self, messages_df):
        self.asked.extend(row.record_offset for row in messages_df.collect())
        return super().classify(messages_df)


@pytest.fixture
def archive(spark, tmp_path):
    def write_records(rows: list[dict]) -> LogArchive:
        log = LogArchive(spark, str(tmp_path / "log"))
        log.write_messages(table(spark, "log_records", rows))
        return log

    return write_records


@pytest.fixture
def results(spark, tmp_path):
    return classification.results_table(spark, str(tmp_path / "results"))


def test_backfill_rerun_overwrites_previous_results(spark, archive, results):
    log = archive(
        [record(1, "rude"), record(1, "rude"), record(2, "rude", topic="elsewhere")]
    )
    classification.backfill(
        log, WordList.of(spark, ["other"]), results, topics="s3-source,elsewhere"
    )
    classification.backfill(log, WordList.of(spark, ["rude"]), results)
    assert values(results.read(), "record_offset", "prediction_label") == [(1, "toxic")]


def test_redrive_reprocesses_only_failed_messages_and_is_idempotent(
    spark, archive, results
):
    log = archive(
        [
            record(n, text)
            for n, text in enumerate(["fine", "odd answer", "no answer", " "])
        ]
    )
    rows = [
        make_reply(0),
        make_reply(0, 4, body=TOXIC),
        make_reply(1, body="[]"),
        make_reply(1, 5, body=TOXIC),
        make_reply(3, 4),
    ]
    replies_df = table(spark, "classifier_replies", rows)
    classification.backfill(log, RecordedReplies(replies_df), results)
    redrive_spy = RepliesSpy(replies_df, turn=2)
    for _ in range(2):
        merged_df = classification.redrive(log, redrive_spy, results)
        assert values(
            merged_df,
            "record_offset",
            "outcome",
            "attempts",
            "prediction_label",
            "redriven",
        ) == [
            (0, "ok", 1, "non_toxic", False),
            (1, "ok", 3, "toxic", True),
            (2, "retries_exhausted", 6, None, True),
            (3, "blank", 0, None, False),
        ]
    assert sorted(redrive_spy.asked) == [1, 2]


def test_redrive_supports_classifiers_that_require_message_text(
    spark, archive, results
):
    log = archive([record(1, "rude"), record(1, "rude"), record(2, "rude")])
    classification.backfill(
        log,
        RecordedReplies(table(spark, "classifier_replies", [make_reply(2)])),
        results,
    )
    merged_df = classification.redrive(log, WordList.of(spark, ["rude"]), results)
    assert values(merged_df, "record_offset", "attempts", "prediction_label") == [
        (1, 4, "toxic"),
        (2, 1, "non_toxic"),
    ]


@pytest.mark.parametrize(
    "job",
    [
        classification.backfill,
        classification.redrive,
        classification.classify_with_cache,
    ],
)
def test_offset_keyed_jobs_reject_logs_without_offsets(spark, results, tmp_path, job):
    with pytest.raises(ValueError, match="by position"):
        job(
            FolderLog(spark, str(tmp_path)),
            RecordedReplies(table(spark, "classifier_replies", [])),
            results,
        )


def test_cached_classification_matches_sequential_reference(spark, archive, tmp_path):
    rng = random.Random(4)
    success_rate = {"flood": 0.9, "Flood": 0.5, "rarely": 0.04, "never": 0.0, " ": 1.0}
    success_rate |= {f"text {n}": 0.5 for n in range(10)}
    arrivals = sorted(
        (rng.randint(0, 50), n, rng.choice([*success_rate, "rarely"]))
        for n in range(600)
    )
    prediction_by_offset = {
        n: rng.randint(0, 1)
        for _, n, text in arrivals
        if rng.random() < success_rate[text]
    }
    expected, cached_labels = [], {}
    for _, n, text in arrivals:
        if text in cached_labels:
            expected.append((n, "ok", 0, cached_labels[text], True))
        elif text.strip() and n in prediction_by_offset:
            cached_labels[text] = "toxic" if prediction_by_offset[n] else "non_toxic"
            expected.append((n, "ok", 1, cached_labels[text], False))
        elif text.strip():
            expected.append((n, "retries_exhausted", 3, None, False))

    log = archive(
        [
            record(n, text, record_ts=timestamp_at(seconds))
            for seconds, n, text in arrivals
        ]
        * 2
    )
    rows = [
        make_reply(n, body=json.dumps({"prediction": prediction}))
        for n, prediction in prediction_by_offset.items()
    ]
    cache = classification.response_cache_table(spark, str(tmp_path / "cache"))
    classified_df = classification.classify_with_cache(
        log, RecordedReplies(table(spark, "classifier_replies", rows)), cache
    )
    assert values(
        classified_df,
        "record_offset",
        "outcome",
        "attempts",
        "prediction_label",
        "from_cache",
    ) == sorted(expected)
    assert cache.read().count() == len(cached_labels)


def test_cache_deduplicates_classifier_calls_within_and_across_runs(
    spark, archive, tmp_path
):
    log = archive([record(n, "flood") for n in range(1000)])
    classifier = RepliesSpy(
        table(spark, "classifier_replies", [make_reply(n) for n in range(2, 1001)])
    )
    cache = classification.response_cache_table(spark, str(tmp_path / "cache"))
    first_run_df = classification.classify_with_cache(log, classifier, cache)
    assert values(first_run_df.where("not from_cache"), "record_offset") == [
        (0,),
        (1,),
        (2,),
    ]
    assert sorted(classifier.asked) == [0, 1, 2]

    classifier.asked.clear()
    second_run_df = classification.classify_with_cache(
        archive([record(1000, "new")]), classifier, cache
    )
    assert values(second_run_df.groupBy("from_cache").count()) == [
        (False, 1),
        (True, 1000),
    ]
    assert classifier.asked == [1000]


def test_calls_for_duplicate_texts_after_outage_are_bounded_and_all_reported(
    spark, archive, results, tmp_path
):
    call_log_path = tmp_path / "calls"

    class RecoveringService:
        def request(self, method, url, **kwargs):
            with open(call_log_path, "ab", buffering=0) as call_log:
                call_log.write(b".")
                return SimpleNamespace(
                    status_code=503 if call_log.tell() <= 9 else 200, content=b"{}"
                )

        def close(self):
            pass

    service = ServiceClassifier(
        "http://classifier.invalid",
        max_attempts=1,
        tasks=1,
        open_session=RecoveringService,
    )
    log = archive([record(n, "flood") for n in range(2000)])
    cache = classification.response_cache_table(spark, str(tmp_path))
    classified_df = classification.classify_with_cache(
        log, service, cache, surplus=results
    )
    reported_attempts = sum(
        attempts
        for df in (classified_df, results.read())
        for (attempts,) in values(df, "attempts")
    )
    assert (
        classified_df.count() == 2000
        and reported_attempts == call_log_path.stat().st_size <= 20
    )
    assert values(cache.read(), "text", "prediction_label") == [("flood", "non_toxic")]


def test_recent_predictions_are_filtered_after_limit_and_exported_in_full(
    spark, archive, routing, tmp_path
):
    forum_route = {"topic": "internet-sources", "partition_no": 1}
    log = archive(
        [
            record(1, "old", **forum_route),
            record(2, "😀" * 201, **forum_route),
            record(3, "tie"),
            record(4, "failed"),
        ]
    )
    rows = [
        make_reply(1, **forum_route),
        make_reply(
            2,
            body='{"prediction": 1, "processing_time_ms": 12.35}',
            sent_at=timestamp_at(60),
            **forum_route,
        ),
        make_reply(3, sent_at=timestamp_at(60)),
    ]
    classified_df = classification.classify_messages(
        log, RecordedReplies(table(spark, "classifier_replies", rows))
    )
    batch_df = classified_df.drop("text").withColumn("batch_id", lit(7))
    recent_df = predictions.get_recent_predictions_from_log(
        batch_df, log.read_message_log(), routing.routes, limit=2
    )
    panel_df = predictions.build_predictions_view(
        recent_df, where="source_name = 'forum'"
    )
    assert values(panel_df) == [
        (2, timestamp_at(60.001), "forum", 1, "😀" * 200, "TOXIC", 12.4, 7)
    ]

    export_path = tmp_path / "export" / "recent.json"
    export_recent_json(recent_df, str(export_path.parent))
    assert "😀" in export_path.read_text()
    assert json.loads(export_path.read_text())[0] == {
        "text": "tie",
        "source": "s3-csv",
        "topic": "s3-source",
        "partition": 0,
        "prediction": None,
        "prediction_label": "non_toxic",
        "processing_time_ms": None,
        "timestamp": "2025-03-01T20:01:00.001000",
        "batch_id": 7,
    }
    export_recent_json(recent_df.limit(0), str(export_path.parent))
    assert values(spark.read.text(str(export_path.parent))) == [("[]",)]


def test_outage_ends_at_first_minute_not_meeting_outage_criteria(spark):
    def make_calls(
        minute: int, first_offset: int, statuses: list[int | None]
    ) -> list[dict]:
        sent_at = timestamp_at(60 * minute)
        return [
            make_reply(n, minute, status, sent_at=sent_at)
            for n, status in enumerate(statuses, first_offset)
        ]

    rows = [
        *make_calls(0, 0, [None, 500, 503, 200, 200, 429]),
        *make_calls(1, 1, [500, 500, 500]),
        *make_calls(3, 0, [500, 500, 500]),
        *make_calls(4, 0, [500, 500]) * 2,
        *make_calls(5, 0, [500, 500, 500, 200, 200, 200, 200]),
    ]
    outages_df = calls.detect_outages(table(spark, "classifier_replies", rows))
    assert values(outages_df) == [
        (timestamp_at(0), timestamp_at(120), 9, 6, 4),
        (timestamp_at(180), timestamp_at(240), 3, 3, 3),
    ]
