"""End-to-end CLI tests on small synthetic inputs."""

import json

import pytest

from moderato.cli import build_parser, main
from moderato.sinks.batches import BatchTable
from moderato.sinks.versioned import VersionedTable
from tests.support import (
    timestamp_at,
    make_feed_page,
    record,
    make_reply,
    request,
    sample,
    table,
    values,
)


@pytest.fixture(scope="module")
def data(spark, routing, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("data")
    rows_by_table = {
        "log_records": [record(1, "rude"), record(2, "kind"), record(3)],
        "classifier_replies": [
            make_reply(1, body='{"prediction": 1}'),
            make_reply(2, 4, sent_at=timestamp_at(999)),
        ],
        "feed_pages": [make_feed_page(1, "so rude", "so rude")],
        "request_log": [request(1, 0), request(2, 400)],
        "metric_samples": [sample(0, 1), sample(15, 4), sample(900, 9)],
        "request_history": [
            {
                "history_id": 1,
                "ts": timestamp_at(0),
                "text_raw": "rude",
                "prediction_label": "toxic",
            }
        ],
        "labelled_texts": [
            {"text_id": n, "text_raw": f"{n} " + "rude" * (n % 2), "is_toxic": n % 2}
            for n in range(20)
        ],
        "toxic_terms": [{"term": "rude"}],
    }
    tables = {name: table(spark, name, rows) for name, rows in rows_by_table.items()}
    for name, df in (
        tables
        | {"source_routes": routing.routes, "broker_topics": routing.known_topics}
    ).items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    (data_dir / "dumps").mkdir()
    (data_dir / "dumps" / "one.csv").write_text("id,body\n1,kind\n")
    return data_dir


@pytest.fixture
def run(spark, data, tmp_path, monkeypatch):
    """Return a CLI runner that uses the test Spark session and expands the {data} and {work} directory placeholders."""
    monkeypatch.setattr("moderato.cli.build_session", lambda name: spark)
    return lambda command: main(
        [arg.format(data=data, work=tmp_path) for arg in command.split()]
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name, *columns: values(
        VersionedTable(spark, str(tmp_path / name)).read(), *columns
    )


@pytest.mark.parametrize(
    ("verb", "extra"),
    [("send", "--delivery "), ("watch", "--once --checkpoint {work}/")],
)
def test_consumer_classifies_messages_from_producers(run, tmp_path, verb, extra):
    log_args = "--data {data} --log-folder {work}/log"
    run(f"{verb}-csv {log_args} --dumps {{data}}/dumps --column body {extra}csv")
    run(
        f"{verb}-comments {log_args} --pages {{data}}/feed_pages.parquet --feeds news {extra}comments"
    )
    path_args = (
        "--checkpoint {work}/consumer --output {work}/out --export-folder {work}"
    )
    run(f"consume {log_args} --classifier wordlist --once {path_args}")
    recent_predictions = json.loads((tmp_path / "recent.json").read_text())
    actual = sorted(
        (row["text"], row["source"], row["prediction_label"])
        for row in recent_predictions
    )
    assert actual == [("kind", "s3-csv", "non_toxic"), ("so rude", "forum", "toxic")]


def test_offline_flow_with_a_trained_model(run, stored):
    run("train --data {data} --models {work}/models")
    run(
        "offline-flow --data {data} --log-folder {work}/log --dumps {data}/dumps --column body "
        "--pages {data}/feed_pages.parquet --classifier model --models {work}/models --output {work}/out"
    )
    assert stored("out", "text", "model_version", "prediction") == [
        ("kind", 1, 0),
        ("so rude", 1, 1),
    ]


def test_backfill_and_redrive(run, stored):
    for command in ("backfill", "redrive"):
        run(command + " --data {data} --classifier recorded --output {work}/out")
    assert stored("out", "record_offset", "prediction_label", "attempts") == [
        (1, "toxic", 1),
        (2, "non_toxic", 4),
    ]


@pytest.mark.parametrize(
    ("command", "name", "column", "expected"),
    [
        ("quarantine", "", "reason", {"no_text"}),
        (
            "classify-with-cache --classifier wordlist",
            "results",
            "prediction_label",
            {"toxic", "non_toxic"},
        ),
        (
            "refresh-dashboard --as-of 2025-03-01T20:00:15 --range 15",
            "",
            "panel_value",
            {0.05, 3, 4},
        ),
        (
            "roll-up-samples --step 600 --bounds 0.2",
            "",
            "le",
            {None, 0.2, float("inf")},
        ),
        ("merge-loads", "", "minute_start", {timestamp_at(0), timestamp_at(360)}),
        ("watch-panel rate", "", "per_second", {1 / 60}),
        ("watch-toxicity --horizon 600", "", "toxic_share", {0.5}),
        ("watch-unanswered", "", "record_offset", {2}),
        ("watch-counters", "growth", "increase", {3, 5}),
        ("watch-verdicts", "", "verdicts", {1}),
    ],
)
def test_commands_that_write_a_versioned_table(
    run, stored, command, name, column, expected
):
    streaming_args = (
        " --once --checkpoint {work}/checkpoint" if command.startswith("watch") else ""
    )
    run(command + streaming_args + " --data {data} --output {work}/out")
    assert {value for (value,) in stored(f"out/{name}", column)} == expected


@pytest.mark.parametrize(
    ("command", "name"),
    [
        ("close-minutes", "published"),
        ("dedup-comments --expiry 60", ""),
        ("dedup-comments --expected-texts 9", "sent"),
    ],
)
def test_commands_that_append_to_a_table(spark, run, tmp_path, command, name):
    run(
        command
        + " --once --checkpoint {work}/checkpoint --data {data} --output {work}/out"
    )
    assert BatchTable(spark, str(tmp_path / "out" / name)).read().count() == 1


def test_query_and_show_commands_print_results(run, capsys):
    run("query topic_partitions --data {data}")
    assert "s3-source" in capsys.readouterr().out
    run("quarantine --data {data} --output {work}/out")
    run("show {work}/out")
    assert "no_text" in capsys.readouterr().out


def test_service_classifier_requires_service_url(run, capsys):
    with pytest.raises(SystemExit):
        run("backfill --data {data} --classifier service --output {work}/out")
    assert "--service-url is required" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command", ["", "consume", "query", "poll-feeds", "dedup-comments"]
)
def test_help_is_available(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        main([*command.split(), "--help"])
    assert capsys.readouterr().out.startswith(f"usage: moderato {command}")


def test_consumer_and_poller_defaults():
    parse = build_parser().parse_args
    consumer_args = parse(
        "consume --data d --output o --checkpoint c --classifier service".split()
    )
    assert (consumer_args.topics, consumer_args.attempts, consumer_args.timeout) == (
        "s3-source,internet-sources",
        3,
        30,
    )
    poller_args = parse(
        "poll-feeds --pages p --checkpoint c --feeds a,b --url-template u".split()
    )
    assert (poller_args.feeds, poller_args.page_size, poller_args.timeout) == (
        ["a", "b"],
        25,
        15,
    )
    assert (consumer_args.interval, poller_args.interval) == (10, 5)
