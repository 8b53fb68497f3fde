"""Test the streaming jobs on small inputs. Most crash after writing a micro-batch (usually the second) and replay it."""

import itertools
import os
import random
from collections import defaultdict
from dataclasses import dataclass, replace
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from moderato.classifiers.recorded import RecordedReplies
from moderato.classifiers.service import ServiceClassifier
from moderato.classifiers.wordlist import WordList
from moderato.jobs.senders import CSV_ORIGIN_SCHEMA
from moderato.operators.dashboard import build_dashboard_panels
from moderato.operators.messages import decode_records, extract_text
from moderato.operators.request_panels import LatencyPanel, RatePanel, StatusPanel
from moderato.sinks.recent_json import read_recent_json
from moderato.sources.csv_folder import CsvFolder
from moderato.sources.folder_log import FolderLog
from moderato.sources.message_log import LogArchive
from moderato.sources.tables import read_rows_stream
from moderato.streaming import monitors
from moderato.streaming.bounded_dedup import ApproximateDedup, ExpiringDedup
from moderato.streaming.closed_minutes import ClosedMinutePublisher
from moderato.streaming.consumer import Consumer
from moderato.streaming.deliveries import dedup_deliveries
from moderato.streaming.reports import ChunkReport, PollReport
from moderato.streaming.schedule import Schedule
from moderato.streaming.senders import start_comment_sender, start_csv_sender
from moderato.streaming.unanswered import UnansweredMonitor
from tests.support import (
    timestamp_at,
    assert_same_rows,
    make_feed_page,
    record,
    make_reply,
    request,
    sample,
    table,
    values,
)


@dataclass(frozen=True)
class CrashingSchedule(Schedule):
    def start(self, stream, handle_batch, *args, **kwargs):
        def handle_then_crash(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            raise RuntimeError("crash made up for the test")

        return super().start(stream, handle_then_crash, *args, **kwargs)


class StreamingJobHarness:
    """Manage a streaming job's folders, write its input and run it. `start_job` must rebuild the job on each call."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.output = str(root / "output")
        self.schedule = Schedule(str(root / "checkpoint"), interval_s=None)

    def inbox(self, name: str) -> str:
        (self.root / name).mkdir(exist_ok=True)
        return str(self.root / name)

    def stream(self, table_name: str):
        return read_rows_stream(self.spark, self.inbox(table_name), table_name)

    def log(self) -> LogArchive:
        return LogArchive(self.spark, self.inbox("log_records"))

    def deliver(self, table_name: str, rows: list[dict]) -> None:
        table(self.spark, table_name, rows).write.mode("append").parquet(
            self.inbox(table_name)
        )

    def run(self, start_job, crash_first: bool = False):
        if crash_first:
            with pytest.raises(StreamingQueryException, match="made up"):
                start_job(CrashingSchedule(**vars(self.schedule))).awaitTermination()
        query = start_job(self.schedule)
        query.awaitTermination()
        return query

    def play(self, table_name: str, batches: list[list[dict]], start_job) -> None:
        for batch_no, rows in enumerate(batches):
            self.deliver(table_name, rows)
            self.run(start_job, crash_first=batch_no == 1)

    def state_rows(self) -> int:
        return (
            self.spark.read.format("statestore").load(self.schedule.checkpoint).count()
        )


@pytest.fixture
def stage(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path)


def test_csv_sender_sends_each_file_exactly_once(spark, stage, routing):
    source = CsvFolder(spark, stage.inbox("dumps"))
    log = FolderLog(spark, stage.output, CSV_ORIGIN_SCHEMA)
    for name, crash_first in [("a.csv", False), ("копия [1].csv", True)]:
        (stage.root / "dumps" / name).write_text("text_raw\nx\nx\n")
        stage.run(
            lambda schedule: start_csv_sender(source, routing, log, schedule),
            crash_first,
        )
    sent = values(extract_text(log.read_message_log()), "object_key", "seq", "text")
    assert sent == [
        (name, seq, "x") for name in ("a.csv", "копия [1].csv") for seq in (1, 2)
    ]


def test_csv_file_discovery_does_not_launch_one_task_per_file(spark, stage):
    tracker = spark.sparkContext.statusTracker()
    cores = spark.sparkContext.defaultParallelism
    source = CsvFolder(spark, stage.inbox("dumps"))
    n_files = 40 * cores
    counts = []
    for n in range(n_files):
        (stage.root / "dumps" / f"{n}.csv").write_text("text_raw\nx\n")
    initial_conf = spark.conf.getAll
    query = stage.run(
        lambda schedule: schedule.start(
            source.watch(), lambda files_df, _: counts.append(files_df.count())
        )
    )
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    assert (
        max(
            tracker.getStageInfo(stage_id).numTasks
            for job in jobs
            for stage_id in job.stageIds
        )
        <= 2 * cores
    )
    assert counts == [n_files] and spark.conf.getAll == initial_conf
    assert source.watch() is source.watch()


def test_rate_limited_csv_sender_reports_every_chunk_and_empty_file(
    spark, stage, routing
):
    source = CsvFolder(spark, stage.inbox("dumps"))
    log = FolderLog(spark, str(stage.root / "log"))
    summaries = []
    contents = {
        "e": "text_raw\nx\nx\nx\n",
        "d": "\n",
        "c": "text_raw\nx\n",
        "b": "text_raw\n\n",
        "a": "text_raw\nx\n",
    }
    for file_no, (name, content) in enumerate(contents.items()):
        (stage.root / "dumps" / name).write_text(content)
        os.utime(
            stage.root / "dumps" / name,
            (0, timestamp_at(file_no * 30 * 86_400).timestamp()),
        )

    def start_job(schedule):
        return start_csv_sender(
            source,
            routing,
            log,
            schedule,
            2,
            2,
            ChunkReport(spark, stage.output),
            summaries.append,
        )

    stage.run(start_job, crash_first=True)
    assert values(ChunkReport(spark, stage.output).read().drop("source_name")) == [
        ("a", 1, "sent", 1, 2, 5),
        ("b", 0, "no_cells", 0, 1, 4),
        ("c", 1, "sent", 1, 1, 4),
        ("d", 0, "no_column", 0, 0, 3),
        ("e", 1, "sent", 2, 0, 2),
        ("e", 2, "sent", 1, 0, 3),
    ]
    assert list(map(tuple, summaries[1:])) == [(3, 2, 1, 0), (1, 2, 0, 1), (1, 1, 0, 0)]
    assert log.read_all().count() == 5


def test_poll_report_distinguishes_failing_feed_from_idle_feed(spark, stage, routing):
    log = FolderLog(spark, str(stage.root / "log"))
    failing_feed = {"feed": "dead"}
    summaries = []

    def start_job(schedule):
        options = {
            "report": PollReport(spark, stage.output),
            "on_batch": summaries.append,
        }
        return start_comment_sender(
            stage.stream("feed_pages"), routing, log, schedule, **options
        )

    batches = [
        [
            make_feed_page(2, "a", "b", "b"),
            make_feed_page(1, "a", **failing_feed),
            make_feed_page(3, http_status=None, **failing_feed),
        ],
        [
            make_feed_page(3, http_status=None, **failing_feed),
            make_feed_page(4, "unread", http_status=503, **failing_feed),
        ],
        [
            make_feed_page(5, "b"),
            make_feed_page(6, payload="<html>", **failing_feed),
            make_feed_page(7, "c", **failing_feed),
        ],
    ]
    stage.play("feed_pages", batches, start_job)
    assert values(
        PollReport(spark, stage.output).polls.read().drop("fetched_at", "batch_id")
    ) == [
        (1, "dead", "ok", 1, 1, 0, timestamp_at(1)),
        (2, "news", "ok", 1, 2, 0, timestamp_at(2)),
        (3, "dead", "no_answer", 0, 2, 1, timestamp_at(1)),
        (4, "dead", "http_error", 0, 2, 2, timestamp_at(1)),
        (5, "news", "ok", 0, 2, 0, timestamp_at(2)),
        (6, "dead", "bad_json", 0, 2, 3, timestamp_at(1)),
        (7, "dead", "ok", 1, 3, 0, timestamp_at(7)),
    ]
    assert sorted(set(map(tuple, summaries))) == [
        (0, 1, 0, 1, 0),
        (1, 3, 0, 0, 1),
        (2, 3, 1, 0, 0),
    ]
    assert log.read_all().count() == 3


def test_rate_limited_consumer_records_service_calls_in_panels(spark, stage, routing):
    class FakeSession:
        def request(self, method, url, **kwargs):
            return SimpleNamespace(
                status_code=int(kwargs["json"]["text_raw"]), content=b"{}"
            )

        def close(self):
            pass

    classifier = ServiceClassifier(
        "http://classifier.invalid", first_wait_s=0, tasks=1, open_session=FakeSession
    )
    consumer = Consumer(
        spark,
        replace(stage.log(), max_files=1),
        classifier,
        routing.routes,
        stage.output,
        recent_rows=0,
    )
    for rows in (
        [record(1, "200"), record(2, "503")],
        [record(1, "200"), record(3, "200"), record(4, " ")],
    ):
        table(spark, "log_records", rows).coalesce(1).write.mode("append").parquet(
            consumer.log.path
        )
    stage.run(lambda schedule: replace(consumer).start(schedule), crash_first=True)
    assert values(consumer.monitor.calls.read().select("batch_id").distinct()) == [
        (0,),
        (1,),
    ]
    max_calls_df = (
        consumer.monitor.panel.read().groupBy("status").max("hour_calls", "total_calls")
    )
    assert values(max_calls_df) == [("200", 2, 2), ("503", 3, 3)]


def test_comments_reach_consumer_exactly_once_through_folder_log(spark, stage, routing):
    log = FolderLog(spark, str(stage.root / "log"))
    consumer = Consumer(
        spark, log, WordList.of(spark, ["b"]), routing.routes, stage.output
    )
    consumer_schedule = Schedule(str(stage.root / "consumer"), interval_s=None)

    def start_consumer_then_sender(schedule):
        consumer.start(consumer_schedule).awaitTermination()
        return start_comment_sender(
            stage.stream("feed_pages"), routing, log, schedule, feeds=["news"]
        )

    batches = [
        [
            make_feed_page(900_000, "a", " a "),
            make_feed_page(2, payload="<html>"),
            make_feed_page(3, "unwatched", feed="other"),
        ],
        [make_feed_page(4, "a", "b")],
        [make_feed_page(-900_000, "b", "A")],
    ]
    stage.play("feed_pages", batches, start_consumer_then_sender)
    consumer.start(consumer_schedule).awaitTermination()
    assert values(
        consumer.predictions(), "text", "source_name", "prediction_label"
    ) == [
        ("A", "forum", "non_toxic"),
        ("a", "forum", "non_toxic"),
        ("b", "forum", "toxic"),
    ]


def test_consumer_stores_failures_reports_batches_and_updates_recent_predictions(
    spark, stage, routing
):
    classifier = RecordedReplies(
        table(spark, "classifier_replies", [make_reply(n) for n in (1, 5, 6, 7)])
    )
    log = stage.log()
    export_folder = str(stage.root / "export")
    summaries = []
    options = {
        "recent_rows": 2,
        "export_folder": export_folder,
        "on_batch": summaries.append,
    }
    consumer = Consumer(spark, log, classifier, routing.routes, stage.output, **options)
    batches = [
        [record(5, "five"), record(2, " "), record(3, "unanswered"), record(4)],
        [record(6, "six"), record(7, "seven"), record(5, "five")],
        [record(7, "seven")],
        [record(1, "late")],
    ]
    stage.play(
        "log_records", batches, lambda schedule: replace(consumer).start(schedule)
    )
    assert values(consumer.results.read(), "record_offset", "outcome", "batch_id") == [
        (1, "ok", 3),
        (2, "blank", 0),
        (3, "retries_exhausted", 0),
        (5, "ok", 0),
        (6, "ok", 1),
        (7, "ok", 1),
    ]
    assert sorted(set(map(tuple, summaries))) == [
        (0, 3, 1, 2, 1),
        (1, 2, 2, 0, 0),
        (3, 1, 1, 0, 0),
    ]
    for recent_df in (consumer.recent.read(), read_recent_json(spark, export_folder)):
        assert values(recent_df, "place", "text") == [(1, "seven"), (2, "six")]


@pytest.mark.parametrize(
    "panel", [LatencyPanel(), StatusPanel()], ids=["latency", "status"]
)
def test_late_requests_update_stored_panel(spark, stage, panel):
    batches = [
        [request(1, 100), request(2, 9000)],
        [request(1, 100), request(3, 130, status=None, duration_us=700_000)],
        [request(4, 0, duration_us=3_000_000), request(5, 101, duration_us=None)],
    ]

    def make_monitor():
        return monitors.PanelMonitor(stage.stream("request_log"), stage.output, panel)

    stage.play("request_log", batches, lambda schedule: make_monitor().start(schedule))
    expected_df = panel.compute(table(spark, "request_log", sum(batches, [])))
    assert_same_rows(values(make_monitor().read()), values(expected_df))


def test_watermark_bounds_state_and_drops_late_requests(stage):
    stage.schedule = replace(stage.schedule, horizon_s=600)
    monitor = monitors.PanelMonitor(
        stage.stream("request_log"), stage.output, RatePanel(range_s=15)
    )
    stage.play(
        "request_log",
        [[request(1, 0)], [request(2, 9000)], [request(3, 1), request(4, 8700)]],
        monitor.start,
    )
    assert values(monitor.read(), "tick", "requests") == [
        (timestamp_at(15), 1),
        (timestamp_at(8715), 1),
        (timestamp_at(9015), 1),
    ]
    assert stage.state_rows() == 2


def test_dedup_deliveries_emits_only_first_delivery_of_each_message(spark, stage):
    offsets = [0, 1, -1, 2**14 - 1, 2**14, 2**63 - 1, 2**63 - 2, None]
    rows_by_batch = {}
    records = [
        record(0, f"текст {offset} 🙂", record_offset=offset) for offset in offsets
    ]
    overrides = [{"partition_no": 1}, {"record_ts": timestamp_at(5)}]
    overrides += [{column: None} for column in ("topic", "partition_no", "record_ts")]
    records += [record(0, " ", **override) for override in overrides]

    def start_job(schedule):
        messages_df = dedup_deliveries(decode_records(stage.stream("log_records")))
        return schedule.start(
            messages_df,
            lambda batch_df, batch_id: rows_by_batch.update(
                {batch_id: values(batch_df)}
            ),
        )

    stage.play(
        "log_records",
        [records[::2] * 2, records * 2 + records[1:2] * 12_000],
        start_job,
    )
    expected = [
        values(decode_records(table(spark, "log_records", records[start::2])))
        for start in (0, 1)
    ]
    assert rows_by_batch == dict(enumerate(expected))


@pytest.mark.parametrize(("first_horizon_s", "state_rows"), [(None, 1), (86_400, 300)])
def test_consumer_keeps_state_per_offset_range_unless_checkpoint_is_per_row(
    spark, stage, routing, first_horizon_s, state_rows
):
    classifier = RecordedReplies(table(spark, "classifier_replies", []))
    consumer = Consumer(
        spark, stage.log(), classifier, routing.routes, stage.output, recent_rows=0
    )
    for horizon_s, step in [(first_horizon_s, 2), (None, 1)]:
        stage.schedule = replace(stage.schedule, horizon_s=horizon_s)
        stage.deliver(
            "log_records", [record(offset, "x") for offset in range(0, 300, step)]
        )
        stage.run(consumer.start, crash_first=step == 2)
    assert values(consumer.results.read(), "record_offset") == [
        (offset,) for offset in range(300)
    ]
    assert stage.state_rows() == state_rows


@pytest.mark.parametrize("other_terms", [0, 50_000])
def test_late_records_update_their_toxicity_window(spark, stage, routing, other_terms):
    terms = [
        "rude",
        *map(
            "".join, itertools.islice(itertools.product("xyz", repeat=10), other_terms)
        ),
    ]
    wordlist = WordList(table(spark, "toxic_terms", [{"term": term} for term in terms]))
    monitor = monitors.ToxicityMonitor(
        stage.log(), stage.output, wordlist, routing.routes
    )
    batches = [
        [record(0, "rude"), record(300, " ")],
        [record(0, "rude"), record(299, "kind")],
    ]
    stage.play("log_records", batches, monitor.start)
    assert values(monitor.read()) == [
        ("s3-csv", timestamp_at(0), 2, 0, 1, 0.5),
        ("s3-csv", timestamp_at(300), 1, 1, 0, None),
    ]


def test_older_verdict_is_counted_but_does_not_overwrite_latest(stage):
    def make_history_row(history_id: int, seconds: int, label: str) -> dict:
        return {
            "history_id": history_id,
            "ts": timestamp_at(seconds),
            "text_raw": "text",
            "prediction_label": label,
        }

    monitor = monitors.VerdictMonitor(stage.stream("request_history"), stage.output)
    batches = [
        [make_history_row(2, 50, "toxic")],
        [
            make_history_row(1, 50, "non_toxic"),
            make_history_row(9, 0, "non_toxic"),
            make_history_row(3, 99, "failed"),
        ],
    ]
    stage.play("request_history", batches, monitor.start)
    assert values(monitor.read()) == [("text", None, 2, timestamp_at(50), "toxic", 3)]


def test_messages_join_replies_regardless_of_arrival_order(stage):
    monitor = UnansweredMonitor(
        stage.log(), stage.stream("classifier_replies"), stage.output
    )
    stage.deliver(
        "log_records", [record(n, "text") for n in (1, 2, 3)] + [record(6, " ")]
    )
    stage.deliver(
        "classifier_replies",
        [
            make_reply(4),
            make_reply(5, status=None),
            make_reply(2, status=500),
            make_reply(99),
        ],
    )
    stage.run(monitor.start)
    assert values(monitor.read(), "record_offset", "timely_calls") == [
        (1, 0),
        (2, 1),
        (3, 0),
    ]

    late_reply = make_reply(3, sent_at=timestamp_at(123.000001))
    early_reply = make_reply(3, 2, sent_at=timestamp_at(2))
    stage.deliver("log_records", [record(n, "text") for n in (2, 4, 5)])
    stage.deliver(
        "classifier_replies",
        [
            make_reply(1, sent_at=timestamp_at(121)),
            make_reply(2, status=500),
            late_reply,
            early_reply,
        ],
    )
    stage.run(monitor.start, crash_first=True)
    assert values(monitor.read(), "record_offset", "timely_calls") == [
        (2, 1),
        (3, 0),
        (5, 1),
    ]


def test_unanswered_message_is_reported_and_evicted_when_watermark_passes_deadline(
    stage,
):
    stage.schedule = replace(stage.schedule, horizon_s=60)
    monitor = UnansweredMonitor(
        stage.log(), stage.stream("classifier_replies"), stage.output
    )
    stage.deliver("log_records", [record(n, "text") for n in (1, 2, 2, 3)])
    stage.deliver(
        "classifier_replies",
        [
            make_reply(1),
            make_reply(2, status=500),
            make_reply(2, status=500),
            make_reply(2, 2, None),
        ],
    )
    stage.run(monitor.start)
    assert monitor.read().isEmpty()

    stage.deliver("log_records", [record(2, "text"), record(9000, "still waiting")])
    stage.deliver("classifier_replies", [make_reply(3, sent_at=timestamp_at(9000))])
    stage.run(monitor.start, crash_first=True)
    assert values(monitor.read(), "record_offset", "timely_calls") == [(2, 2), (3, 0)]
    assert stage.state_rows() == 0


def test_counter_series_keeps_last_value_across_batches(stage):
    def make_monitor():
        return monitors.CounterMonitor(stage.stream("metric_samples"), stage.output)

    batches = [
        [sample(0, 90), sample(15, 100), sample(15, 7, status="idle")],
        [
            sample(0, 90),
            sample(15, 100),
            sample(60, 110),
            sample(75, 5),
            sample(90, None),
        ],
        [sample(9000, 15), sample(9000, 7, status="idle"), sample(30, 5)],
    ]
    stage.play(
        "metric_samples", batches, lambda schedule: make_monitor().start(schedule)
    )
    assert values(
        make_monitor().read(), "status", "minute_end", "increase", "resets"
    ) == [
        (None, timestamp_at(60), 20, 0),
        (None, timestamp_at(120), 5, 1),
        (None, timestamp_at(9000), 10, 0),
        ("idle", timestamp_at(9000), 0, 0),
    ]
    assert values(make_monitor().late_samples.read(), "ts", "sample_value") == [
        (timestamp_at(0), 90),
        (timestamp_at(30), 5),
    ]


def test_streaming_dashboard_matches_full_refresh_after_each_batch(spark, stage):
    def make_monitor():
        return monitors.DashboardMonitor(stage.stream("metric_samples"), stage.output)

    batches = [
        [sample(0, 1), sample(15, 4), sample(30, 6, status="vanishing")],
        [sample(15, 4), sample(86_400, 10), sample(86_500, None, handler="/other")],
        [sample(10, 3), sample(45, 50), sample(86_415, 12)],
    ]
    for batch_no, rows in enumerate(batches):
        stage.deliver("metric_samples", rows)
        stage.run(
            lambda schedule: make_monitor().start(schedule), crash_first=batch_no == 1
        )
        ingested_df = table(spark, "metric_samples", sum(batches[: batch_no + 1], []))
        assert values(make_monitor().read()) == values(
            build_dashboard_panels(ingested_df)
        )
    assert values(make_monitor().working_set.read(), "ts") == [
        (timestamp_at(seconds),) for seconds in (30, 45, 86_400, 86_415)
    ]


def test_very_late_request_is_recorded_once_even_after_dedup_state_expires(stage):
    job = ClosedMinutePublisher(
        stage.stream("request_log"), stage.output, memory_s=0.001
    )
    late_request = request(3, 0)
    batches = [
        [request(1, 7200)],
        [late_request],
        [request(2, 7201)],
        [request(4, 7202)],
        [late_request],
    ]
    stage.play("request_log", batches, job.start)
    job.close_remaining()
    assert values(job.summary(), "minute_start", "on_time", "late") == [
        (timestamp_at(0), 0, 1),
        (timestamp_at(7200), 3, 0),
    ]


def test_closed_minute_is_published_once_and_never_updated(stage):
    def make_job():
        return ClosedMinutePublisher(stage.stream("request_log"), stage.output)

    future_dated_request = request(9, 90_000, logged_at=timestamp_at(10))
    batches = [
        [request(1, 0), future_dated_request],
        [
            request(1, 0),
            request(2, 59, logged_at=timestamp_at(179.9)),
            request(3, 1, logged_at=timestamp_at(180)),
        ],
        [request(4, 2, logged_at=timestamp_at(170)), request(5, 200, handler=None)],
    ]
    stage.play("request_log", batches, lambda schedule: make_job().start(schedule))
    assert values(make_job().published.read()) == [(timestamp_at(0), "/forward", 2, 1)]
    assert values(make_job().open_minutes.read(), "minute_start") == [
        (timestamp_at(180),),
        (timestamp_at(90_000),),
    ]
    assert values(make_job().late_requests.read(), "request_id") == [(3,), (4,)]
    for _ in range(2):
        make_job().close_remaining()
    assert values(make_job().summary()) == [
        (timestamp_at(0), "/forward", 2, 2),
        (timestamp_at(180), None, 1, 0),
        (timestamp_at(90_000), "/forward", 1, 0),
    ]


def test_expiring_dedup_resends_text_after_ten_idle_minutes_and_evicts_state(stage):
    rng = random.Random(10)
    events = sorted(
        (60 * rng.randint(0, 120), f"text {rng.randint(0, 20)}") for _ in range(300)
    )
    last_seen = defaultdict(lambda: -601)
    expected = [("much later", timestamp_at(90_000))]
    for seconds, text in events:
        if seconds - last_seen[text] > 600:
            expected.append((text, timestamp_at(seconds)))
        last_seen[text] = seconds

    pages = [
        make_feed_page(n, text, fetched_at=timestamp_at(seconds))
        for n, (seconds, text) in enumerate(events)
    ]
    job = ExpiringDedup(stage.stream("feed_pages"), stage.output)
    stage.play(
        "feed_pages",
        [
            pages[:97],
            pages[96:211],
            pages[211:],
            [make_feed_page(90_000, "much later")],
        ],
        job.start,
    )
    assert values(job.sent.read(), "text", "sent_at") == sorted(expected)
    assert stage.state_rows() == 2


def test_bloom_filter_at_capacity_deduplicates_with_under_one_percent_false_positives(
    stage,
):
    def make_job():
        return ApproximateDedup(
            stage.stream("feed_pages"), stage.output, expected_texts=20_000
        )

    pages = [
        make_feed_page(
            n, *(f"text {100 * n + k}" for k in range(100)), "[deleted]", None
        )
        for n in range(200)
    ]
    stage.play(
        "feed_pages",
        [pages[:150], pages[100:190], pages],
        lambda schedule: make_job().start(schedule),
    )
    sent = values(make_job().sent.read(), "text")
    assert 19_980 <= len(set(sent)) == len(sent) <= 20_000
    assert make_job().seen.read().columns == ["word_no", "bits"]
    assert make_job().seen.read().count() <= 7500


def test_bloom_filter_grows_to_fit_six_times_initial_capacity(stage):
    job = ApproximateDedup(
        stage.stream("feed_pages"), stage.output, expected_texts=1000
    )
    pages = [
        make_feed_page(n, *(f"text {100 * n + k}" for k in range(100)))
        for n in range(60)
    ]
    stage.play("feed_pages", [pages[:10], pages[5:29], pages], job.start)
    sent = values(job.sent.read(), "text")
    assert 5970 <= len(set(sent)) == len(sent) <= 6000
    assert job.seen.latest().note["capacities"] == [1000, 2000, 6000]
