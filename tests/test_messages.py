"""Encoding, decoding and validating log records. All broken payloads here are made up for the tests."""

import json
import random

import pytest
from pyspark.sql.functions import col

from moderato.functions import json_values, text
from moderato.operators import messages
from moderato.operators.routing import attribute_source
from tests.support import record, table, values

# Each case is (record value, expected text, expected rejection reason).
PAYLOADS = [
    ('{"text":"привет"}'.encode(), "привет", None),
    (b'{\n "text" : " a\\n" }\n', " a\n", None),
    (b'{"text":"null"}', "null", None),
    (b'{"text":"it\'s"}', "it's", None),
    (b'{"te\\u0078t":"\\ud83d\\ude00"}', "😀", None),
    (b'{"text":42}', "42", None),
    (b'{"text":false}', "false", None),
    (b'{"text":{"a": null}}', '{"a":null}', None),
    (b'{"text":[null, null]}', "[null,null]", None),
    (b'{"text":"a","text":"b"}', "a", None),
    (b'{"text":null,"text":"b"}', "b", None),
    (b'{"text":"you idiot \\ud83d"}', "you idiot \ufffd", None),
    (
        b'{"text":"\\uDE00\\ud83d\\ud83d\\ude00 \\\\ud83d"}',
        "\ufffd\ufffd😀 \\ud83d",
        None,
    ),
    (b'{"text":12345678901234567890.5}', "12345678901234567890.5", None),
    (b'{"text":-1e400}', "-1e400", None),
    (
        b'{"text":{"1:": [0.10, ":2", "3:", "\\"4:\\"", true]}}',
        '{"1:":[0.10,":2","3:","\\"4:\\"",true]}',
        None,
    ),
    (b'{":text":"no", "text":"\\":1\\" \\"2:\\""}', '":1" "2:"', None),
    (b'{"meta":{"text":"draft"},"text":"a: null"}', "a: null", None),
    (b'{"text":"a\xffb"}', "a\ufffdb", None),
    (b'{"text":"\\t\xe2\x82"}', "\t\ufffd", None),
    (b'{"text":""}', "", "blank"),
    ('{"text":"\u00a0\\u001f"}'.encode(), "\u00a0\x1f", "blank"),
    (b'{"text":null}', None, "no_text"),
    (b'{"text":null,"text":null}', None, "no_text"),
    (b'{"Text":"a"}', None, "no_text"),
    (b'[{"text":"a"}]', None, "not_object"),
    (b"null", None, "not_object"),
    (b'{"text":"a"', None, "bad_json"),
    (b'{"text":"a"} and more', None, "bad_json"),
    (b'{"text":"a"}]', None, "bad_json"),
    (b'{"text":"a"},"\\u0027"', None, "bad_json"),
    (b'{"text":"a",}', None, "bad_json"),
    (b"{'text':'a'}", None, "bad_json"),
    (b'{"text":"a\nb"}', None, "bad_json"),
    (b" ", None, "bad_json"),
    (b"", None, "no_value"),
    (None, None, "no_value"),
]


@pytest.fixture(scope="module")
def records_twice(spark):
    rows = [
        record(offset, record_value=value)
        for offset, (value, _, _) in enumerate(PAYLOADS)
    ]
    return table(spark, "log_records", rows * 2)


def test_decoding_deduplicates_messages(records_twice):
    expected = [
        (n, text, reason == "blank")
        for n, (_, text, reason) in enumerate(PAYLOADS)
        if text is not None
    ]
    assert (
        values(
            messages.decode_messages(records_twice), "record_offset", "text", "blank"
        )
        == expected
    )


def test_rejected_records_preserve_raw_bytes(records_twice):
    rejected = messages.dedup_by_position(messages.get_rejected_records(records_twice))
    expected = [
        (n, value, reason) for n, (value, _, reason) in enumerate(PAYLOADS) if reason
    ]
    assert values(rejected, "record_offset", "record_value", "reason") == expected


def test_encode_decode_round_trip(spark):
    texts = sorted(
        ["", " x ", 'a "b" \\ c', "ё\n😀", "null", "\x00\x1f\u2028", "й" * 50_000]
    )
    encoded = messages.encode_messages(
        spark.createDataFrame([(text,) for text in texts], "text string")
    )
    assert values(messages.extract_text(encoded), "text") == [(text,) for text in texts]
    assert ('{"text":"ё\\n😀"}'.encode(),) in values(encoded)


def test_json_validation_matches_strict_parser_on_fuzzed_documents(spark):
    def is_valid(document: str) -> bool:
        try:
            json.loads(document, parse_constant=int)
        except ValueError:
            return False
        return True

    rng = random.Random(1)
    documents = set()
    for _ in range(5000):
        characters = list(
            rng.choice(
                [
                    '{"a": [1.5e3, true, {"b": "c\\n"}]}',
                    '"x"',
                    "-0.1",
                    '[null, "\\u00e9"]',
                ]
            )
        )
        for _ in range(rng.randint(1, 2)):
            index = rng.randint(0, len(characters))
            characters[index : index + rng.randint(0, 1)] = rng.choice(
                [*"{}[],:\"'\\ \n\t\x010.-+eN/", ""]
            )
        documents.add("".join(characters))
    df = spark.createDataFrame(
        [(document,) for document in documents], "document string"
    )
    actual = df.select("document", json_values.is_json(col("document")).alias("valid"))
    assert values(actual) == [
        (document, is_valid(document)) for document in sorted(documents)
    ]


def test_whitespace_handling_matches_python(spark):
    characters = [chr(code) for code in (*range(0x3100), 0xFEFF)]
    df = spark.createDataFrame(
        [(c, f"{c}a b{c}") for c in characters], "alone string, padded string"
    )
    actual = df.select(
        "alone",
        text.is_blank("alone").alias("blank"),
        text.strip("padded").alias("stripped"),
    )
    assert values(actual) == [
        (c, c.isspace(), f"{c}a b{c}".strip()) for c in characters
    ]


def test_parse_topics_accepts_list_or_string():
    assert (
        messages.parse_topics(" a, b,")
        == messages.parse_topics(["a", "b"])
        == ["a", "b"]
    )
    with pytest.raises(ValueError):
        messages.parse_topics("")


def test_routing_falls_back_to_default_topic_and_preserves_partition(spark, routing):
    expected = [
        ("archive", "internet-sources", 3, True),
        ("desk", "manual-review", None, False),
        ("form", "internet-sources", None, True),
        ("s3-csv", "s3-source", 0, False),
        ("stranger", "internet-sources", None, True),
    ]
    sources = spark.createDataFrame([row[:1] for row in expected], "source_name string")
    assert values(routing.route_messages(sources)) == expected
    assert [tuple(routing.route_of(row[0])) for row in expected] == expected


def test_partition_is_attributed_to_first_source_by_name(spark, routing):
    records = table(
        spark,
        "log_records",
        [record(1), record(2, partition_no=7), record(3, topic="manual-review")],
    )
    attributed = attribute_source(records, routing.routes)
    assert values(attributed, "record_offset", "source_name") == [
        (1, "s3-csv"),
        (2, "unknown"),
        (3, "unknown"),
    ]
