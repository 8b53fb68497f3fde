"""DuckDB SQL for the queries in `senders`. Columns that depend on arrival order are omitted."""

from moderato.plans.common_sql import (
    TERM_LIST_CTE,
    as_json,
    hit_terms,
    is_blank,
    strip_whitespace,
)

_QUOTE = '"'

_CELLS_CTES = rf"""
fields AS (
    SELECT object_key, unnest(found, recursive := true), generate_subscripts(found, 1) AS field_no
    FROM (
        SELECT object_key, regexp_extract_all(
            regexp_replace(ltrim(csv_text, chr(65279)), '\r\n?', chr(10), 'g') || chr(10),
            '(?:"((?:[^"]|"")*)")?([^,\n]*)([,\n])', ['quoted', 'plain', 'ending']) AS found
        FROM csv_objects)
),
grid AS (
    SELECT *, row_number() OVER (PARTITION BY object_key, line_no ORDER BY field_no) AS column_no
    FROM (
        SELECT object_key, field_no, concat(replace(quoted, '{_QUOTE * 2}', '{_QUOTE}'), plain) AS text,
            count(*) FILTER (ending <> ',') OVER (
                PARTITION BY object_key ORDER BY field_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ) AS line_no
        FROM fields)
),
text_columns AS (
    SELECT object_key, max(column_no) AS column_no FROM grid WHERE line_no = 0 AND text = 'text_raw' GROUP BY ALL
),
cells AS (
    SELECT object_key, source_name, modified_at, text,
        row_number() OVER (PARTITION BY object_key ORDER BY line_no) AS seq, (seq + 9) // 10 AS chunk_no
    FROM grid JOIN text_columns USING (object_key, column_no) JOIN csv_objects USING (object_key)
    WHERE line_no > 0 AND text <> ''
)"""


def _string_member(field_name: str) -> str:
    return f"CASE WHEN json_type(child, '$.data.{field_name}') = 'VARCHAR' THEN child ->> '$.data.{field_name}' END"


_COMMENTS_CTES = f"""
pages AS (
    SELECT *,
        CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
            WHEN json_type({as_json("payload")}) = 'OBJECT' THEN 'ok' ELSE 'bad_json' END AS fetch_result,
        if(fetch_result = 'ok', json_extract({as_json("payload")}, '$.data.children[*]'), []) AS listing
    FROM (SELECT DISTINCT * FROM feed_pages)
),
children AS (
    SELECT poll_id, child_no, feed, fetched_at, {_string_member("name")} AS name,
        {_string_member("parent_id")} AS parent_id, {_string_member("body")} AS body
    FROM (SELECT *, unnest(listing) AS child, (generate_subscripts(listing, 1) - 1)::INT AS child_no FROM pages)
),
comments AS (
    SELECT poll_id, child_no, feed, fetched_at, {strip_whitespace("body")} AS text
    FROM children WHERE NOT {is_blank("body")} AND body NOT IN ('[deleted]', '[removed]')
),
first_arrivals AS (
    SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY text ORDER BY fetched_at, poll_id, child_no) = 1
)"""


def _join_routes(relation: str) -> str:
    return f"""(
        SELECT sent.*, coalesce(known.topic, 'internet-sources') AS topic, route.partition_no,
            known.topic IS NULL AS fell_back
        FROM {relation} sent LEFT JOIN source_routes route USING (source_name)
            LEFT JOIN broker_topics known ON known.topic = route.topic)"""


_CSV_RECORDS = _join_routes("cells")
_COMMENT_RECORDS = _join_routes(
    "(SELECT *, 'forum' AS source_name FROM first_arrivals)"
)
_ALL_RECORDS = f"""(
    SELECT source_name, topic, partition_no, fell_back, text FROM {_CSV_RECORDS}
    UNION ALL SELECT source_name, topic, partition_no, fell_back, text FROM {_COMMENT_RECORDS})"""

SENT_CELLS = f"""
WITH {_CELLS_CTES} SELECT object_key, seq, chunk_no, topic, partition_no, text FROM {_CSV_RECORDS}
"""

SENT_CELL_COPIES = f"""
WITH {_CELLS_CTES} SELECT object_key, text, topic, partition_no, count(*) AS copies FROM {_CSV_RECORDS} GROUP BY ALL
"""

CHUNK_COUNTS = f"""
WITH {_CELLS_CTES}
SELECT object_key, chunk_no, source_name, count(*) AS messages,
    sum(count(*)) OVER (PARTITION BY source_name ORDER BY modified_at, object_key, chunk_no)::BIGINT AS total_sent
FROM cells GROUP BY object_key, chunk_no, source_name, modified_at
"""

LANDED_POLLS = f"""
WITH {_COMMENTS_CTES}
SELECT feed, row_number() OVER (PARTITION BY feed ORDER BY fetched_at, poll_id) AS poll_no, poll_id, fetched_at,
    fetch_result, len(listing)::INT AS children, strlen(payload) AS payload_bytes
FROM pages
"""

CLEAN_COMMENTS = f"WITH {_COMMENTS_CTES} SELECT * FROM comments"

SENT_COMMENTS = f"""
WITH {_COMMENTS_CTES} SELECT text, feed, poll_id, fetched_at, child_no, topic, partition_no FROM {_COMMENT_RECORDS}
"""

SENT_COMMENT_TEXTS = (
    f"WITH {_COMMENTS_CTES} SELECT text, topic, partition_no FROM {_COMMENT_RECORDS}"
)

SENT_TEXTS_WITH_EXPIRY = f"""
WITH {_COMMENTS_CTES}
SELECT text, fetched_at AS sent_at FROM (SELECT DISTINCT text, fetched_at FROM comments)
QUALIFY coalesce(
    fetched_at > lag(fetched_at) OVER (PARTITION BY text ORDER BY fetched_at) + INTERVAL 10 MINUTE, true)
"""

POLL_COUNTS = f"""
WITH {_COMMENTS_CTES}
SELECT poll_id, feed, fetched_at, count(*) AS new_comments,
    sum(count(*)) OVER (ORDER BY fetched_at, poll_id)::BIGINT AS total_sent
FROM first_arrivals GROUP BY poll_id, feed, fetched_at
"""

INGEST_FUNNEL = f"""
WITH {_COMMENTS_CTES}
SELECT feed, count(*) AS polls, count(*) FILTER (fetch_result <> 'ok') AS failed_polls,
    count(*) FILTER (fetch_result = 'ok' AND new_texts IS NULL) AS idle_polls,
    sum(len(listing))::BIGINT AS children, coalesce(sum(kept_texts), 0)::BIGINT AS kept,
    coalesce(sum(new_texts), 0)::BIGINT AS sent
FROM pages
    LEFT JOIN (SELECT poll_id, count(*) AS kept_texts FROM comments GROUP BY ALL) USING (poll_id)
    LEFT JOIN (SELECT poll_id, count(*) AS new_texts FROM first_arrivals GROUP BY ALL) USING (poll_id)
GROUP BY feed
"""

POLL_OVERFLOWS = f"""
WITH {_COMMENTS_CTES}
SELECT feed, poll_id, fetched_at, (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER polls)) / 1e6 AS gap_s
FROM (SELECT feed, poll_id, fetched_at, list(name) AS names FROM children WHERE name IS NOT NULL GROUP BY ALL)
WINDOW polls AS (PARTITION BY feed ORDER BY fetched_at, poll_id)
QUALIFY NOT list_has_any(names, lag(names) OVER polls)
"""

THREAD_TOXICITY = f"""
WITH RECURSIVE {_COMMENTS_CTES}, {TERM_LIST_CTE},
nodes AS MATERIALIZED (
    SELECT name, parent_id, coalesce(len({hit_terms("body")}) > 0, false) AS toxic
    FROM children, term_list WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY fetched_at, poll_id, child_no) = 1
),
threads AS (
    SELECT name AS root_name, name, toxic, false AS exchange, 0 AS depth
    FROM nodes WHERE parent_id IS NULL OR parent_id NOT IN (SELECT name FROM nodes)
    UNION ALL
    SELECT root_name, reply.name, reply.toxic, reply.toxic AND parent.toxic, depth + 1
    FROM threads parent JOIN nodes reply ON reply.parent_id = parent.name
)
SELECT root_name, count(*) AS comments, count(*) FILTER (toxic) AS toxic_comments,
    count(*) FILTER (exchange) AS toxic_exchanges, max(depth) AS max_depth
FROM threads GROUP BY root_name
"""

TEXTS_FROM_BOTH_SENDERS = f"""
WITH {_CELLS_CTES}, {_COMMENTS_CTES},
in_dumps AS (
    SELECT {strip_whitespace("text")} AS text, count(*) AS csv_copies, count(DISTINCT object_key) AS csv_files,
        min(modified_at) AS first_csv_at
    FROM cells GROUP BY 1
),
in_feeds AS (SELECT text, count(DISTINCT feed) AS feeds, min(fetched_at) AS first_feed_at FROM comments GROUP BY 1)
SELECT text, csv_copies, csv_files, feeds, first_csv_at, first_feed_at FROM in_dumps JOIN in_feeds USING (text)
"""

MESSAGES_BY_ROUTE = f"""
WITH {_CELLS_CTES}, {_COMMENTS_CTES}
SELECT source_name, topic, partition_no, fell_back, count(*) AS messages FROM {_ALL_RECORDS} GROUP BY ALL
"""

OFFLINE_VERDICTS = f"""
WITH {_CELLS_CTES}, {_COMMENTS_CTES}, {TERM_LIST_CTE},
consumed AS (
    SELECT topic, partition_no, text, count(*) AS copies
    FROM {_ALL_RECORDS} WHERE topic IN ('s3-source', 'internet-sources') GROUP BY ALL
)
SELECT consumed.*,
    CASE WHEN {is_blank("text")} THEN 'blank' WHEN len({hit_terms("text")}) > 0 THEN 'toxic'
        ELSE 'non_toxic' END AS verdict
FROM consumed, term_list
"""

POLL_HEALTH = f"""
WITH {_COMMENTS_CTES},
polls AS (
    SELECT poll_id, feed, fetched_at, fetch_result, coalesce(new_texts, 0) AS sent,
        count(*) FILTER (fetch_result = 'ok') OVER (PARTITION BY feed ORDER BY fetched_at, poll_id) AS good_polls
    FROM pages LEFT JOIN (SELECT poll_id, count(*) AS new_texts FROM first_arrivals GROUP BY ALL) USING (poll_id)
)
SELECT * EXCLUDE (good_polls), sum(sent) OVER (ORDER BY fetched_at, poll_id)::BIGINT AS total_sent,
    count(*) FILTER (fetch_result <> 'ok') OVER (PARTITION BY feed, good_polls ORDER BY fetched_at, poll_id)
        AS failed_in_row,
    max(fetched_at) FILTER (sent > 0) OVER (PARTITION BY feed ORDER BY fetched_at, poll_id) AS last_sent_at
FROM polls
"""

CHUNKS_AND_EMPTY_DUMPS = f"""
WITH {_CELLS_CTES}
SELECT object_key, chunk_no, source_name, 'sent' AS file_result, count(*) AS messages FROM cells GROUP BY ALL
UNION ALL
SELECT object_key, 0, source_name, if(column_no IS NULL, 'no_column', 'no_cells'), 0
FROM csv_objects LEFT JOIN text_columns USING (object_key) ANTI JOIN cells USING (object_key)
"""

_ORDER_BY_ARRIVAL = "ORDER BY fetched_at, poll_id, table_no, child_no"


def _select_observations(table_no: int) -> str:
    return f"""(
        WITH {_COMMENTS_CTES}
        SELECT comments.*, name, {table_no} AS table_no FROM comments JOIN children USING (poll_id, child_no))"""


COMMENT_EDITS = f"""
WITH {TERM_LIST_CTE},
sightings AS (FROM {_select_observations(0)} UNION ALL FROM (WITH feed_pages AS (FROM feed_revisits) FROM {_select_observations(1)})),
compared AS (
    SELECT *, lag(text) OVER of_name AS old_text, lag(verdict) OVER of_name AS old_verdict,
        row_number() OVER (PARTITION BY text {_ORDER_BY_ARRIVAL}) = 1 AS sent_again
    FROM (
        SELECT sightings.*, if(len({hit_terms("text")}) > 0, 'toxic', 'non_toxic') AS verdict FROM sightings, term_list)
    WINDOW of_name AS (PARTITION BY name {_ORDER_BY_ARRIVAL})
)
SELECT name AS comment_name, row_number() OVER (PARTITION BY name {_ORDER_BY_ARRIVAL})::INT AS edit_no, feed, poll_id,
    fetched_at, old_text, text AS new_text, sent_again, old_verdict, verdict AS new_verdict,
    old_verdict <> verdict AS verdict_changed
FROM compared WHERE name IS NOT NULL AND text <> old_text
"""
