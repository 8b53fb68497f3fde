"""Small input tables full of ties, nulls, copies and extreme values. All content is made up for the tests."""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta, timezone

from moderato import defaults
from tests.support import timestamp_at, make_listing_json

TEXTS = [
    *["flood"] * 6,
    *[
        "",
        " ",
        "\u00a0\x1f",
        " flood\u3000",
        "Flood",
        "null",
        "[deleted]",
        " [removed]",
    ],
    *["rude", "RUDE rude, бяка!", "idiot", "it's", 'a "b",\nc\\'],
    *["й", "и\u0306", "\uffff", "😀" * 201 + " rude"],
]
NAMES = ["a", "B", "é", "\uffff", "😀"]
TOPICS = ["s3-source", "internet-sources", "elsewhere"]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    records = _generate_log_records(rng)
    non_unique_tables = {
        "log_records": records,
        "classifier_replies": _generate_classifier_replies(rng, records),
        "feed_pages": _generate_feed_pages(rng),
        "request_log": _generate_request_log(rng),
        "metric_samples": _generate_metric_samples(rng),
        "toxic_terms": [
            {"term": term} for term in ("Rude", "rude", "БЯКА", "", "it's")
        ],
    }
    tables = {
        name: rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * 30
        for name, rows in non_unique_tables.items()
    }
    tables |= _generate_unique_key_tables(rng) | _make_routing_tables()
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {"feed_revisits": _generate_feed_pages(rng) * 2}


def _generate_timestamp(rng: random.Random) -> datetime:
    """Return a random timestamp, often on or near a 15-second, minute or hour boundary and occasionally near the epoch."""
    base = (
        timestamp_at(0)
        if rng.random() < 0.9
        else datetime(1969, 12, 31, 23, tzinfo=timezone.utc)
    )
    seconds = rng.choice([0, 600, 3540, 7140]) + 15 * rng.randint(0, 8)
    return base + timedelta(
        seconds=seconds, microseconds=rng.choice([0, 0, 1, -1, 7_500_000])
    )


def _generate_log_records(rng: random.Random) -> list[dict]:
    malformed_payloads = [
        None,
        b"",
        b"{",
        b"[]",
        b"{}",
        b'{"text": null}',
        b'{"text": [1, "a"]}',
        b'{"text": "\xff\xd0"}',
    ]
    payloads = [
        json.dumps({"text": text}, ensure_ascii=escaped).encode()
        for text in TEXTS
        for escaped in (0, 1)
    ]
    offsets = [*range(-20, 70), *range(2**40 - 5, 2**40 + 5)]
    return [
        {
            "topic": topic,
            "partition_no": partition_no,
            "record_offset": offset,
            "record_ts": _generate_timestamp(rng),
            "record_value": rng.choice(payloads + malformed_payloads),
        }
        for topic in TOPICS
        for partition_no in (0, 1, 2, 10)
        for offset in rng.sample(offsets, 70)
    ]


def _generate_classifier_replies(rng: random.Random, records: list[dict]) -> list[dict]:
    def generate_body() -> str | None:
        response = {
            "prediction": rng.choice([0, 1, 1, 1.0, True, False, "1", 2, 0.5, None]),
            "processing_time_ms": rng.choice([12.35, 0.05, -0.25, 7, None, "8", True]),
        }
        json_variants = [
            json.dumps(response),
            json.dumps(response, separators=(",", ":")),
        ]
        return rng.choice(json_variants * 5 + [None, "", "[]", "null", "{}", "<html>"])

    return [
        record
        | {
            "attempt_no": attempt_no,
            "sent_at": record["record_ts"]
            + timedelta(seconds=rng.choice([-1, 0, 60, 120, 121, 4000])),
            "duration_us": rng.choice([0, -5, 1, 15_000_000]),
            "http_status": rng.choice(
                [200] * 5 + [199, 299, 300, 399, 400, 499, 500, 599, 600, None, None]
            ),
            "transport_error": rng.choice([None, "timeout"]),
            "reply_body": generate_body(),
        }
        for record in records
        for attempt_no in rng.sample(range(8), rng.randint(0, 8))
    ]


def _generate_feed_pages(rng: random.Random) -> list[dict]:
    def generate_child():
        name, parent_id = (
            rng.choice([None, 3, *(f"c{n}" for n in range(90))]) for _ in range(2)
        )
        comment = {
            "name": name,
            "parent_id": parent_id,
            "body": rng.choice([*TEXTS, f"{name}", None, 5]),
        }
        return rng.choice([{"data": comment}] * 12 + [{}, None, 1])

    def generate_payload() -> str | None:
        return rng.choice(
            [make_listing_json(*(generate_child() for _ in range(rng.randint(0, 6))))]
            * 9
            + [None, "{}", "[]", "{"]
        )

    return [
        {
            "poll_id": poll_id,
            "feed": rng.choice(NAMES),
            "fetched_at": _generate_timestamp(rng),
            "http_status": rng.choice([200] * 9 + [299, 300, 199, None]),
            "payload": generate_payload(),
        }
        for poll_id in range(-5, 90)
    ]


def _generate_request_log(rng: random.Random) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "ts": (ts := _generate_timestamp(rng)),
            "logged_at": ts
            + timedelta(seconds=rng.choice([0, 0, 120, 165, 180, -900, 4000])),
            "instance_name": rng.choice(NAMES),
            "handler": rng.choice(["/forward"] * 4 + ["/Forward", None]),
            "http_method": rng.choice(["POST", "POST", "post"]),
            "status": rng.choice(["200", "500", "", None]),
            "duration_us": rng.choice(
                [None, -1, 0, 50_000, 50_001, 100_000, 500_000, 1_000_000, 5_000_001]
            ),
        }
        for request_id in range(300)
    ]


def _generate_metric_samples(rng: random.Random) -> list[dict]:
    counter_metrics = (
        defaults.REQUESTS_METRIC,
        defaults.DURATION_SUM_METRIC,
        defaults.DURATION_COUNT_METRIC,
    )
    bucket_bounds = (None, math.nan, -1.0, 0.0, 0.1, 2.0, math.inf)
    metric_bound_pairs = [
        *((metric, le) for metric in counter_metrics for le in (None, 1.0))
    ]
    metric_bound_pairs += [
        (defaults.DURATION_BUCKET_METRIC, le) for le in bucket_bounds
    ]
    label_sets = [
        ("/forward", "POST", "200"),
        ("/forward", "POST", None),
        ("/forward", None, None),
        (None, "GET", ""),
    ]
    return [
        {
            "metric": metric,
            "instance_name": instance_name,
            "handler": handler,
            "http_method": http_method,
            "status": status,
            "le": le,
            "ts": ts,
            "sample_value": rng.choice(
                [
                    None,
                    math.nan,
                    math.inf,
                    -math.inf,
                    -2.0,
                    0.0,
                    0.5,
                    1.0,
                    1.0,
                    20.0,
                    40.0,
                ]
            ),
        }
        for metric, le in metric_bound_pairs
        for instance_name in NAMES[:2]
        for handler, http_method, status in label_sets
        for ts in sorted(
            {_generate_timestamp(rng) for _ in range(rng.choice([1, 5, 25]))}
        )
    ]


def _generate_unique_key_tables(rng: random.Random) -> dict[str, list[dict]]:
    def generate_csv() -> str:
        header = rng.sample(["text_raw", "id", "Text_Raw", "text_raw"], 3)
        buffer = io.StringIO()
        rows = [
            rng.choices(TEXTS, k=rng.randint(0, 4)) for _ in range(rng.randint(0, 60))
        ]
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(
            [header, *rows]
        )
        return buffer.getvalue()

    source_names = ["s3-csv", "lost", "open", "far", "stranger"]
    return {
        "csv_objects": [
            {
                "object_key": key,
                "source_name": rng.choice(source_names),
                "modified_at": timestamp_at(n % 2),
                "csv_text": generate_csv(),
            }
            for n, key in enumerate(
                f"{name} {suffix}" for name in NAMES for suffix in range(3)
            )
        ],
        "request_history": [
            {
                "history_id": n,
                "ts": _generate_timestamp(rng),
                "source_name": rng.choice([None, "unknown", "Unknown"]),
                "model_name": rng.choice([None, *NAMES]) if n else "asked once",
                "text_raw": rng.choice(TEXTS),
                "prediction_label": rng.choice(
                    ["toxic", "non_toxic", "non_toxic", "Toxic", None]
                ),
                "processing_time_ms": (
                    rng.choice([None, math.nan, math.inf, -0.25, 0.0, 12.35, 1e6])
                    if n
                    else 1.0
                ),
            }
            for n in range(400)
        ],
        "labelled_texts": [
            {
                "text_id": n,
                "text_raw": rng.choice([*TEXTS, None]),
                "is_toxic": rng.choice([0, 1, -1, None]),
            }
            for n in range(100)
        ],
        "documents": [
            {
                "doc_id": n,
                "text": rng.choice([*TEXTS, None]),
                "lang": rng.choice(["en", None]),
            }
            for n in range(99)
        ],
        "labels": [
            {"doc_id": n, "toxic": rng.choice([0, 1, 2, None])} for n in range(20, 120)
        ],
    }


def _make_routing_tables() -> dict[str, list[dict]]:
    """Build routing tables with unrouted comment feeds, two sources on one partition and an unlisted subscribed topic."""
    routes = [
        ("s3-csv", "s3-source", 0),
        ("Z", "s3-source", 0),
        ("lost", "gone", 2),
        ("open", "s3-source", None),
    ]
    return {
        "source_routes": [
            {"source_name": source_name, "topic": topic, "partition_no": partition_no}
            for source_name, topic, partition_no in [
                *routes,
                ("far", "a b/c=d", 0),
                ("late", "internet-sources", 10),
            ]
        ],
        "broker_topics": [
            {"topic": "s3-source", "partition_count": 1, "retention_ms": 120_000},
            {"topic": "a b/c=d", "partition_count": 1, "retention_ms": 2**63 - 1},
        ],
    }
