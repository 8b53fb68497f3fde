"""Fetching, cleaning and threading comments. All pages and comments here are made up for the tests."""

import json
from types import SimpleNamespace

import requests

from moderato.classifiers.wordlist import WordList
from moderato.jobs.senders import send_comments
from moderato.operators import comments, threads
from moderato.operators.edits import detect_comment_edits
from moderato.sources.feeds import HttpFeedFetcher, RecordedFeedFetcher
from moderato.sources.folder_log import FolderLog
from moderato.streaming.schedule import Schedule
from moderato.streaming.senders import start_feed_poller
from tests.support import timestamp_at, make_listing_json, make_feed_page, table, values


def test_cleaning_filters_deletion_markers_before_stripping_whitespace(spark):
    bodies = [
        "  привет \n",
        "[deleted]",
        "[removed]",
        " [deleted] ",
        "",
        "\u00a0\t",
        None,
        42,
        ["x"],
        "A  b",
    ]
    cleaned = comments.clean_comments(
        table(spark, "feed_pages", [make_feed_page(1, *bodies)])
    )
    assert values(cleaned, "child_no", "text") == [
        (0, "привет"),
        (3, "[deleted]"),
        (9, "A  b"),
    ]


def test_malformed_children_are_skipped_without_shifting_positions(spark):
    valid = {"data": {"body": "kept 😀"}}
    malformed = [
        None,
        {},
        {"data": None},
        {"data": 7},
        {"data": [valid]},
        5,
        "text",
        json.dumps(valid),
        [valid],
        True,
    ]
    pages = [
        make_feed_page(n, payload=make_listing_json(valid, child, valid))
        for n, child in enumerate(malformed)
    ]
    cleaned = comments.clean_comments(table(spark, "feed_pages", pages))
    expected = [
        (n, child_no, "kept 😀") for n in range(len(malformed)) for child_no in (0, 2)
    ]
    assert values(cleaned, "poll_id", "child_no", "text") == expected


def test_invalid_pages_are_counted_and_yield_no_comments(spark, routing, tmp_path):
    valid_json = make_feed_page(0, "text")["payload"]
    rows = [
        make_feed_page(1, "text", http_status=None),
        make_feed_page(2, "text", http_status=504),
        make_feed_page(2, "text", http_status=504),
        *(
            make_feed_page(10 + n, payload=text)
            for n, text in enumerate(
                [None, "<html>", valid_json[:-1], valid_json + "}", "[]"]
            )
        ),
        *(
            make_feed_page(20 + n, payload=text)
            for n, text in enumerate(
                ["{}", '{"data": []}', '{"data": {"children": {}}}']
            )
        ),
    ]
    pages = table(spark, "feed_pages", rows)
    assert comments.clean_comments(pages).isEmpty()
    summary = send_comments(pages, routing, FolderLog(spark, str(tmp_path)))
    assert summary.asDict() == {
        "sent": 0,
        "polls": 10,
        "no_answer": 1,
        "http_error": 1,
        "bad_json": 5,
    }
    assert values(comments.compute_ingest_funnel(pages)) == [
        ("news", 10, 7, 3, 0, 0, 0)
    ]


def test_dedup_keeps_first_occurrence_across_feeds(spark):
    rows = [
        make_feed_page(1, "a", "b", fetched_at=timestamp_at(9)),
        make_feed_page(3, "b", "c", fetched_at=timestamp_at(0), feed="other"),
        make_feed_page(
            2, "c", " c", "C", "\u0439", "\u0438\u0306", fetched_at=timestamp_at(0)
        ),
    ]
    pages = table(spark, "feed_pages", rows * 2)
    deduplicated = comments.dedup_texts(comments.clean_comments(pages))
    assert values(deduplicated, "poll_id", "child_no") == [
        (1, 0),
        (2, 0),
        (2, 2),
        (2, 3),
        (2, 4),
        (3, 0),
    ]
    counts = comments.count_new_comments_by_poll(pages)
    assert values(counts, "poll_id", "new_comments", "total_sent") == [
        (1, 1, 6),
        (2, 4, 4),
        (3, 1, 5),
    ]


def test_recorded_feeds_replay_polls_in_chronological_order(spark):
    rows = [
        make_feed_page(7, "late"),
        make_feed_page(9, "early", fetched_at=timestamp_at(0)),
        make_feed_page(7, "late"),
        make_feed_page(8, "x", feed="other"),
    ]
    fetcher = RecordedFeedFetcher(table(spark, "feed_pages", rows))
    fetched = fetcher.fetch(fetcher.polls())
    assert values(fetched, "feed", "poll_no", "poll_id") == [
        ("news", 1, 9),
        ("news", 2, 7),
        ("other", 1, 8),
    ]


def test_poller_writes_every_response_and_tolerates_failures(spark, tmp_path):
    class FakeSession:
        def request(self, method, url, headers, timeout):
            if "down" in url:
                raise requests.ConnectionError()
            echo = f"{method} {url} {headers['User-Agent']} {timeout}"
            return SimpleNamespace(
                status_code=429 if "busy" in url else 200, content=echo.encode()
            )

        def close(self):
            pass

    fetcher = HttpFeedFetcher(
        "https://forum.invalid/{feed}?n={page_size}",
        user_agent="test",
        open_session=FakeSession,
    )
    output_dir = str(tmp_path / "pages")
    schedule = Schedule(str(tmp_path / "checkpoint"), interval_s=None)
    for _ in range(2):
        start_feed_poller(
            spark, fetcher, ["a/b", "busy", "down"], output_dir, schedule
        ).awaitTermination()
    responses = [
        ("a/b", 200, "GET https://forum.invalid/a%2Fb?n=25 test 15"),
        ("busy", 429, "GET https://forum.invalid/busy?n=25 test 15"),
        ("down", None, None),
    ]
    pages = spark.read.parquet(output_dir)
    assert values(pages, "poll_no", "feed", "http_status", "payload") == [
        (n, *row) for n in (1, 2) for row in responses
    ]
    assert pages.select("poll_id").distinct().count() == 6


def test_threads_have_no_depth_limit_and_exclude_cycles(spark):
    def make_comment(name, parent_id, body="fine"):
        return {"data": {"name": name, "parent_id": parent_id, "body": body}}

    chain = [
        make_comment(f"c{n}", f"c{n - 1}", "rude" if n in (5, 6, 7, 200) else None)
        for n in range(300)
    ]
    star = [
        make_comment("hub", None, "rude"),
        *(make_comment(f"s{n}", "hub", "RUDE!") for n in range(50)),
    ]
    cycles = [
        make_comment("self", "self"),
        make_comment("x", "y"),
        make_comment("y", "z"),
        make_comment("z", "x"),
        make_comment("below", "x"),
    ]
    later_comments = [make_comment("hub", "c0", "fine"), make_comment(17, None)]
    pages = [
        make_feed_page(1, payload=make_listing_json(*chain, *star, *cycles)),
        make_feed_page(2, payload=make_listing_json(*later_comments)),
    ]
    distinct_comments = threads.get_distinct_comments(
        table(spark, "feed_pages", pages), WordList.of(spark, ["rude"])
    )
    assert values(threads.compute_thread_toxicity(distinct_comments)) == [
        ("c0", 300, 4, 2, 299),
        ("hub", 51, 51, 50, 1),
    ]


def test_edits_skip_filtered_bodies_and_reverts_are_not_resent(spark):
    def make_page(poll_id: int, *named_bodies: tuple) -> dict:
        return make_feed_page(
            poll_id,
            payload=make_listing_json(
                *({"data": {"name": name, "body": body}} for name, body in named_bodies)
            ),
        )

    pages = [
        make_page(1, ("a", "fine"), (None, "seen before")),
        make_page(2, ("a", " fine "), (7, "x"), (7, "y")),
    ] * 2
    revisits = [
        make_page(2, ("a", "rude")),
        make_page(900, ("a", "[removed]"), ("a", "fine"), ("a", "seen before")),
    ]
    tables = [
        table(spark, "feed_pages", pages),
        table(spark, "feed_revisits", revisits),
    ]
    edits = detect_comment_edits(tables, WordList.of(spark, ["rude"]))
    assert values(edits.drop("feed", "fetched_at")) == [
        ("a", 1, 2, "fine", "rude", True, "non_toxic", "toxic", True),
        ("a", 2, 900, "rude", "fine", False, "toxic", "non_toxic", True),
        ("a", 3, 900, "fine", "seen before", False, "non_toxic", "non_toxic", False),
    ]
