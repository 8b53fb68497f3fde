"""Test the predefined queries against hand-computed results on a small synthetic dataset."""

import math

import pytest

from moderato.plans import (
    classification,
    history,
    request_log,
    samples,
    senders,
    wordlist,
)
from tests.support import (
    timestamp_at,
    assert_same_rows,
    make_listing_json,
    make_feed_page,
    record,
    make_reply,
    request,
    run_side_by_side,
    sample,
    values,
    write_tables,
)

TOXIC = '{"prediction": 1}'


def _make_feed_page(poll_id: int, **bodies_by_name: str) -> dict:
    children = (
        {"data": {"name": name, "body": body}} for name, body in bodies_by_name.items()
    )
    return make_feed_page(poll_id, payload=make_listing_json(*children))


def _make_rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


TABLES = {
    "log_records": [
        record(n, text)
        for n, text in enumerate(["rude RUDE", "mean rude", "kind", "kind", " "])
    ]
    * 2,
    "classifier_replies": [
        make_reply(0, body=TOXIC),
        make_reply(1, status=None, transport_error="timeout", duration_us=30_000_000),
        make_reply(1, 2, sent_at=timestamp_at(4), duration_us=75_000),
        make_reply(2, 3),
        make_reply(2, 3),
    ],
    "source_routes": _make_rows(
        "source_name topic partition_no", ("s3-csv", "s3-source", 0)
    ),
    "broker_topics": _make_rows("topic retention_ms", ("s3-source", 3001)),
    "toxic_terms": _make_rows("term", ("rude",), ("Mean",)),
    "csv_objects": _make_rows(
        "object_key source_name modified_at csv_text",
        ("a", "s3-csv", timestamp_at(9), "text_raw\n both \nboth\nBoth\n"),
        ("b", "s3-csv", timestamp_at(5), "text_raw\nboth\nonly here\n"),
    ),
    "feed_pages": [
        _make_feed_page(1, x="both"),
        _make_feed_page(3, y="new", x="both"),
        make_feed_page(6, http_status=500),
        _make_feed_page(10, z="newer"),
    ],
    "request_log": [
        *[request(1, 5)] * 2,
        request(2, 9),
        request(3, 7, status=None),
        request(4, 99, http_method="GET"),
        request(5, 99, handler="/health"),
    ],
    "metric_samples": [
        *(
            sample(*point, status="200")
            for point in [(885, 10), (900, 4), (937.5, None), (3615, 9)]
        ),
        *(
            sample(*point, status="500")
            for point in [(885, 5), (900, 2), (900, 2), (937.5, math.nan)]
        ),
        *(
            sample(*point, status="200", instance_name="b")
            for point in [(0, 1), (15, 3)]
        ),
    ],
    "request_history": _make_rows(
        "history_id ts source_name model_name text_raw prediction_label processing_time_ms",
        (1, timestamp_at(0), None, "m", "😀 x", "non_toxic", 12.25),
        (2, timestamp_at(5), "unknown", "m", "😀 x", "toxic", math.inf),
        (3, timestamp_at(5), "unknown", "n", "😀 x", "failed", 7.75),
        (4, timestamp_at(3600), "web", "m", "fine", "toxic", None),
    ),
    "labelled_texts": _make_rows(
        "text_id text_raw is_toxic", (1, "😀 x", 1), (2, "😀 x", -1), (3, "fine", 0)
    ),
    "documents": _make_rows(
        "doc_id text lang",
        (1, "An IDIOT!", "en"),
        (2, "idiots", "en"),
        (3, "scum", "en"),
        (4, None, "de"),
    ),
    "labels": _make_rows("doc_id toxic", (1, 1), (2, 1), (4, 0)),
}

# Each test case is (query, filter condition, expected rows in sorted order).
EXAMPLES = [
    (
        classification.classification_lag,
        "true",
        [("s3-source", 0, timestamp_at(0), 3, 3_001_000, 3_075_000, 3_075_000, 1)],
    ),
    (
        samples.scrape_health,
        "true",
        [
            ("api", 4, timestamp_at(885), timestamp_at(3615), 180, 2_677_500_000, 1, 2),
            ("b", 2, timestamp_at(0), timestamp_at(15), 0, 15_000_000, 0, 0),
        ],
    ),
    (
        samples.sampled_status_breakdown,
        "true",
        [
            (timestamp_at(3600), "200", "POST", 2, 6.0, 0.75),
            (timestamp_at(3600), "500", "POST", 1, 2.0, 0.25),
            (timestamp_at(7200), "200", "POST", 1, 5.0, 1.0),
        ],
    ),
    (
        history.review_by_text,
        "true",
        [
            (
                "fine",
                1,
                timestamp_at(3600),
                timestamp_at(3600),
                1,
                1,
                0,
                "toxic",
                False,
            ),
            ("😀 x", 3, timestamp_at(0), timestamp_at(5), 2, 1, 1, "toxic", True),
        ],
    ),
    (history.model_accuracy_on_labels, "true", [("m", 1, 1, 0, 0, 0.5, 1.0, 2 / 3)]),
    (
        history.toxicity_by_source_hour,
        "true",
        [
            ("unknown", timestamp_at(0), 3, 1, 1, 0.5, 1, 10.0),
            ("web", timestamp_at(3600), 1, 1, 0, 1.0, 1, None),
        ],
    ),
    (
        history.recent_by_source,
        "place = 1 OR history_id = 1",
        [
            ("unknown", 1, 3, timestamp_at(5), "😀 x", "failed", 7.75),
            ("unknown", 3, 1, timestamp_at(0), "😀 x", "non_toxic", 12.25),
            ("web", 1, 4, timestamp_at(3600), "fine", "toxic", None),
        ],
    ),
    (
        history.request_history_view,
        "history_id < 4",
        [
            (1, timestamp_at(0), "unknown", "😀 x", "OK", 12.3, 3),
            (2, timestamp_at(5), "unknown", "😀 x", "TOXIC", None, 3),
            (3, timestamp_at(5), "unknown", "😀 x", "failed", 7.8, 3),
        ],
    ),
    (
        request_log.total_predictions,
        "true",
        [(None, 1, timestamp_at(7)), ("200", 2, timestamp_at(9))],
    ),
    (
        wordlist.top_toxic_terms,
        "true",
        [("s3-csv", 1, "rude", 2, 3), ("s3-csv", 2, "mean", 1, 1)],
    ),
    (
        wordlist.wordlist_vs_service,
        "true",
        [
            ("s3-csv", "failed", "non_toxic", 1, 1, 0.25),
            ("s3-csv", "non_toxic", "non_toxic", 1, 1, 0.25),
            ("s3-csv", "non_toxic", "toxic", 1, 1, 0.25),
            ("s3-csv", "toxic", "toxic", 1, 1, 0.25),
        ],
    ),
    (
        wordlist.evaluate_wordlist_on_documents,
        "true",
        [("de", 1, 0, 0, 0, 0, 1, None, None), ("en", 3, 2, 1, 0, 1, 0, 1.0, 0.5)],
    ),
    (
        senders.cross_source_duplicates,
        "true",
        [("both", 3, 2, 1, timestamp_at(5), timestamp_at(1))],
    ),
    (senders.feed_poll_overflows, "true", [("news", 10, timestamp_at(10), 7.0)]),
    (
        request_log.caller_latency_panels,
        "tick = TIMESTAMP '2025-03-01 20:05:00Z'",
        [
            (
                "POST",
                "200",
                timestamp_at(300),
                3,
                0.077 / 3,
                "green",
                0.0375,
                0.0925,
                0.0985,
                "2,1,0,0,0,0,0,0",
            ),
            (
                "POST",
                "timeout",
                timestamp_at(300),
                1,
                30.0,
                "red",
                5.0,
                5.0,
                5.0,
                "0,0,0,0,0,0,0,1",
            ),
        ],
    ),
]


@pytest.fixture(scope="module")
def comparisons(spark, request, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), TABLES)

    def assert_query_result(query, condition, expected):
        assert_same_rows(
            values(query(spark.newSession(), data_dir).where(condition)), expected
        )

    with run_side_by_side(request, assert_query_result) as futures:
        yield futures


@pytest.mark.parametrize(
    ("query", "condition", "expected"),
    EXAMPLES,
    ids=[query.__name__ for query, *_ in EXAMPLES],
)
def test_query_returns_expected_rows(comparisons, request, query, condition, expected):
    comparisons[request.node.name].result()
