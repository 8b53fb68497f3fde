"""Shared DuckDB SQL expressions and CTEs. CTE fragments are meant to be embedded in a WITH clause."""

WHITESPACE = r"[\t-\r\x1c-\x20\x85\p{Z}]"

# Hex patterns for well-formed UTF-8 and for maximal ill-formed subparts, each of which is replaced by one U+FFFD.
_CONTINUATION_BYTE = "[89AB]."
_THREE_BYTE_START = f"(?:E0[AB].|E[1-9ABCEF]{_CONTINUATION_BYTE}|ED[89].)"
_FOUR_BYTE_START = f"(?:F0[9AB].|F[123]{_CONTINUATION_BYTE}|F48.)"
_VALID_UTF8 = f"(?:[0-7].|(?:C[2-9A-F]|D.){_CONTINUATION_BYTE}|{_THREE_BYTE_START}{_CONTINUATION_BYTE}|{_FOUR_BYTE_START}{_CONTINUATION_BYTE}{_CONTINUATION_BYTE})+"
_INVALID_UTF8 = f"{_THREE_BYTE_START}|{_FOUR_BYTE_START}(?:{_CONTINUATION_BYTE})?|.."


def is_blank(text: str) -> str:
    return f"regexp_full_match({text}, '{WHITESPACE}*')"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE}+|{WHITESPACE}+$', '', 'g')"


def as_json(text: str) -> str:
    """Build an expression that returns `text` if it is valid JSON and NULL otherwise."""
    return f"CASE WHEN json_valid({text}) THEN {text} END"


def words(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '\p{{L}}+')"


def hit_terms(text: str) -> str:
    """Build an expression that lists the toxic terms in `text`. Requires `term_list` in the FROM clause."""
    return f"list_filter({words(text)}, lambda word: list_contains(terms, word))"


def floor_to(ts: str, seconds: int) -> str:
    return f"time_bucket(INTERVAL {seconds} SECOND, {ts}, TIMESTAMPTZ '1970-01-01 00:00:00+00')"


def ceil_to(ts: str, seconds: int) -> str:
    return f"({floor_to(f'{ts} - INTERVAL 1 MICROSECOND', seconds)} + INTERVAL {seconds} SECOND)"


TERM_LIST_CTE = (
    "term_list AS (SELECT coalesce(list(lower(term)), []) AS terms FROM toxic_terms)"
)

RECORDS_CTES = f"""
payloads AS (
    SELECT *, coalesce(try(decode(record_value)), decode(unhex(array_to_string(list_transform(
        regexp_extract_all(hex(record_value), '{_VALID_UTF8}|{_INVALID_UTF8}'),
        lambda part: if(regexp_full_match(part, '{_VALID_UTF8}'), part, 'EFBFBD')), '')))) AS payload
    FROM (
        SELECT DISTINCT topic, partition_no, record_offset, record_ts, record_value
        FROM log_records WHERE topic IN ('s3-source', 'internet-sources'))
),
records AS (
    SELECT *, {as_json("payload")} AS document, json_extract_string(document, '$.text') AS text FROM payloads
)"""

MESSAGES_CTES = f"""{RECORDS_CTES},
messages AS (
    SELECT topic, partition_no, record_offset, record_ts, text, {is_blank("text")} AS blank,
        coalesce((
            SELECT min(source_name) FROM source_routes route
            WHERE route.topic = records.topic AND route.partition_no = records.partition_no
        ), 'unknown') AS source_name
    FROM records WHERE text IS NOT NULL
)"""


def turn(cte_name: str, prior_attempts: int) -> str:
    """Build the CTEs for one classification pass over `messages`, using up to three attempts after `prior_attempts`."""
    return f"""
{cte_name}_answers AS (
    SELECT *, attempt_no - {prior_attempts} AS answer_no, {as_json("reply_body")} AS answer
    FROM classifier_replies
    WHERE answer_no BETWEEN 1 AND 3 AND http_status NOT BETWEEN 400 AND 599 AND answer IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic, partition_no, record_offset ORDER BY attempt_no) = 1
),
{cte_name} AS (
    SELECT messages.*,
        CASE WHEN blank THEN 'blank' WHEN answer IS NULL THEN 'retries_exhausted'
            WHEN json_type(answer) = 'OBJECT' THEN 'ok' ELSE 'error' END AS outcome,
        if(blank, 0, coalesce(answer_no, 3))::INT AS attempts,
        CASE WHEN outcome = 'ok' AND json_type(answer, '$.prediction') <> 'VARCHAR'
            AND TRY_CAST(answer -> 'prediction' AS DOUBLE) = TRY_CAST(answer -> 'prediction' AS INT)
            THEN TRY_CAST(answer -> 'prediction' AS INT) END AS prediction,
        CASE WHEN outcome = 'ok' THEN if(prediction = 1, 'toxic', 'non_toxic') END AS prediction_label,
        CASE WHEN outcome = 'ok' AND json_type(answer, '$.processing_time_ms') NOT IN ('VARCHAR', 'BOOLEAN')
            THEN TRY_CAST(answer -> 'processing_time_ms' AS DOUBLE) END AS processing_time_ms,
        CASE WHEN outcome = 'ok' THEN sent_at + to_microseconds(duration_us) END AS classified_at
    FROM messages LEFT JOIN {cte_name}_answers USING (topic, partition_no, record_offset)
)"""


RESULTS_CTES = f"{MESSAGES_CTES}, {turn('results', 0)}"
