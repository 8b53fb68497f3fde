"""The retry rule, live and recorded, and the word list. Replies and the token are made up for the tests."""

import json
import threading
import time
from types import SimpleNamespace

import pytest
import requests
from pyspark.sql.functions import col

from moderato import http_calls
from moderato.classifiers.recorded import RecordedReplies
from moderato.classifiers.service import ServiceClassifier, extract_recorded_calls
from moderato.classifiers.wordlist import WordList
from moderato.operators.messages import decode_messages
from moderato.scratch import materialize
from tests.support import timestamp_at, record, make_reply, table, values

URL = "http://classifier.invalid/"
TOXIC = '{"prediction":1,"processing_time_ms":12.5}'
RESULT = (
    "record_offset",
    "outcome",
    "attempts",
    "prediction",
    "prediction_label",
    "processing_time_ms",
)

# Each case pairs a message's replies, in attempt order, with its expected result.
SCRIPTS = [
    ([(200, TOXIC)], ("ok", 1, 1, "toxic", 12.5)),
    (
        [(200, '{"prediction":0,"processing_time_ms":7}')],
        ("ok", 1, 0, "non_toxic", 7.0),
    ),
    (
        [(200, '{"prediction": 1.0, "processing_time_ms": 1e2}')],
        ("ok", 1, 1, "toxic", 100.0),
    ),
    (
        [(200, '{"prediction": true, "processing_time_ms": true}')],
        ("ok", 1, 1, "toxic", None),
    ),
    ([(200, '{"prediction": false}')], ("ok", 1, 0, "non_toxic", None)),
    (
        [(200, '{"prediction": "1", "processing_time_ms": "3"}')],
        ("ok", 1, None, "non_toxic", None),
    ),
    ([(200, '{"prediction": 1.5}')], ("ok", 1, None, "non_toxic", None)),
    ([(200, '{"prediction": 4294967297}')], ("ok", 1, None, "non_toxic", None)),
    ([(200, '{"prediction": [1]}')], ("ok", 1, None, "non_toxic", None)),
    ([(302, '{"prediction": 2}')], ("ok", 1, 2, "non_toxic", None)),
    ([(200, " {} "), (200, TOXIC)], ("ok", 1, None, "non_toxic", None)),
    ([(500, TOXIC), (200, TOXIC)], ("ok", 2, 1, "toxic", 12.5)),
    (
        [(None, "timeout"), (None, "connection"), (200, TOXIC)],
        ("ok", 3, 1, "toxic", 12.5),
    ),
    ([(401, "{}")] * 3 + [(200, TOXIC)], ("retries_exhausted", 3, None, None, None)),
    (
        [(200, ""), (200, TOXIC[:-1]), (200, '{"prediction": NaN}')],
        ("retries_exhausted", 3, None, None, None),
    ),
    ([(200, "<html>"), (200, "[]"), (200, TOXIC)], ("error", 2, None, None, None)),
    ([(200, "null")], ("error", 1, None, None, None)),
]
EXPECTED = [
    (-1, "blank", 0, None, None, None),
    *((n, *result) for n, (_, result) in enumerate(SCRIPTS)),
]


def make_messages_df(spark, texts, first_offset=0):
    return decode_messages(
        table(
            spark,
            "log_records",
            [record(n, text) for n, text in enumerate(texts, first_offset)],
        )
    )


@pytest.fixture(scope="module")
def scripted_messages(spark):
    """Build messages whose text encodes their reply sequence, so the stub service can read it from the request."""
    return make_messages_df(
        spark, [" ", *(json.dumps(script) for script, _ in SCRIPTS)], first_offset=-1
    )


def test_replay_classifier_follows_retry_policy(spark, scripted_messages):
    rows = [
        make_reply(n, attempt, *call)
        for n, (script, _) in enumerate(SCRIPTS)
        for attempt, call in enumerate(script, 1)
    ]
    classifier = RecordedReplies(
        table(spark, "classifier_replies", [*rows, *rows, make_reply(-1, body=TOXIC)])
    )
    assert values(classifier.classify(scripted_messages), *RESULT) == EXPECTED
    assert values(classifier.classify_part(scripted_messages), *RESULT) == EXPECTED


def test_missing_reply_counts_as_failed_attempt_with_zero_duration(spark):
    replies_df = table(
        spark, "classifier_replies", [make_reply(0, 2), make_reply(0, 3)]
    )
    results_df = RecordedReplies(replies_df).classify(
        make_messages_df(spark, ["a", "b"])
    )
    assert values(results_df, "outcome", "attempts", "call_us", "classified_at") == [
        ("ok", 2, 1000, timestamp_at(2.001)),
        ("retries_exhausted", 3, 0, None),
    ]


def test_service_classifier_follows_retry_policy_and_records_replayable_calls(
    spark, scripted_messages
):
    class ScriptedService:
        def __init__(self):
            self.scripts = {}

        def request(self, method, url, **kwargs):
            text = kwargs["json"]["text_raw"]
            status, body = next(self.scripts.setdefault(text, iter(json.loads(text))))
            if status is None:
                raise (
                    requests.Timeout()
                    if body == "timeout"
                    else requests.ConnectionError()
                )
            return SimpleNamespace(status_code=status, content=body.encode())

        def close(self):
            pass

    service = ServiceClassifier(
        URL, first_wait_s=0, tasks=2, open_session=ScriptedService
    )
    live_df = materialize(service.classify(scripted_messages), "live")
    assert values(live_df, *RESULT) == EXPECTED
    calls_df = extract_recorded_calls(live_df)
    assert values(calls_df.select("attempt_no", "transport_error").dropna()) == [
        (1, "timeout"),
        (2, "connection"),
    ]
    columns = (*RESULT, "call_us", "classified_at")
    assert values(
        RecordedReplies(calls_df).classify(scripted_messages), *columns
    ) == values(live_df, *columns)


@pytest.mark.parametrize("token", [None, "made-up", "Bearer made-up"])
def test_requests_send_full_text_and_token_with_bounded_concurrency(spark, token):
    class EchoService:
        def request(self, method, url, **kwargs):
            time.sleep(0.01)
            echo = {"request": [method, url, kwargs], "thread": threading.get_ident()}
            return SimpleNamespace(status_code=200, content=json.dumps(echo).encode())

        def close(self):
            pass

    text = " длинный" * 500
    service = ServiceClassifier(
        URL, token, tasks=1, calls_per_task=3, open_session=EchoService
    )
    results_df = service.classify(make_messages_df(spark, [text] * 30))
    echoes = [
        json.loads(body)
        for (body,) in values(extract_recorded_calls(results_df), "reply_body")
    ]
    headers = {"Authorization": "Bearer made-up"} if token else {}
    expected_request = [
        "POST",
        f"{URL}forward",
        {"json": {"text_raw": text}, "headers": headers, "timeout": 30},
    ]
    assert [echo["request"] for echo in echoes] == [expected_request] * 30
    assert len({echo["thread"] for echo in echoes}) == 3


def test_unexpected_exception_fails_only_affected_message_without_retry(spark):
    class FaultyClient:
        def request(self, method, url, **kwargs):
            if kwargs["json"]["text_raw"] == "poison":
                raise LookupError("made up for the test")
            return SimpleNamespace(status_code=200, content=b"{}")

        def close(self):
            pass

    results_df = ServiceClassifier(URL, tasks=1, open_session=FaultyClient).classify(
        make_messages_df(spark, ["poison", "a"])
    )
    actual = values(results_df, "outcome", "attempts", "calls.transport_error")
    assert actual == [("error", 1, ["LookupError"]), ("ok", 1, [None])]


def test_retries_use_exponential_backoff_without_sleeping_after_last_attempt(
    monkeypatch,
):
    delays = []
    monkeypatch.setattr(http_calls, "time", SimpleNamespace(sleep=delays.append))
    calls = http_calls.call_with_retry(
        lambda: {"http_status": 503}, max_attempts=4, first_wait_s=1
    )
    assert (len(calls), delays) == (4, [1, 2, 4])


def test_repr_omits_token():
    assert "made-up" not in repr(ServiceClassifier(URL, "made-up"))


@pytest.mark.parametrize("max_inline_terms", [100, 2], ids=["inline", "joined"])
def test_word_list_matches_whole_words_case_insensitively(spark, max_inline_terms):
    terms_df = table(
        spark,
        "toxic_terms",
        [{"term": term} for term in ["Бяка", "БЯКА", "rude", "", " mean", "a b"]],
    )
    texts = [
        "бяка,Бяка2rude",
        "бякать crude mean a b",
        "\u3000",
        "123 ?!",
        "word " * 20_000 + "RUDE",
    ]
    wordlist = WordList(terms_df, max_inline_terms)
    messages_df = make_messages_df(spark, texts)
    assert values(
        wordlist.score(messages_df), "record_offset", "tokens", "hits", "verdict"
    ) == [
        (0, 3, 3, "toxic"),
        (1, 5, 0, "non_toxic"),
        (2, 0, 0, "blank"),
        (3, 0, 0, "non_toxic"),
        (4, 20_001, 1, "toxic"),
    ]
    toxic_df = wordlist.classify(messages_df).where(col("prediction_label") == "toxic")
    assert values(toxic_df, "record_offset") == [(0,), (4,)]
