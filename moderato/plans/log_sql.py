"""DuckDB SQL for the queries in `log`. Columns that depend on wall-clock time are omitted."""

from moderato.plans.common_sql import MESSAGES_CTES, RECORDS_CTES, is_blank

DECODED_MESSAGES = f"""
WITH {MESSAGES_CTES}
SELECT topic, partition_no, record_offset, record_ts, source_name, text FROM messages
"""

REJECTED_RECORDS = f"""
WITH {RECORDS_CTES}
SELECT topic, partition_no, record_offset, record_ts,
    CASE WHEN record_value IS NULL OR octet_length(record_value) = 0 THEN 'no_value'
        WHEN document IS NULL THEN 'bad_json'
        WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
        WHEN text IS NULL THEN 'no_text'
        WHEN {is_blank("text")} THEN 'blank' END AS reason,
    octet_length(record_value) AS value_bytes
FROM records WHERE reason IS NOT NULL
"""

TOPIC_PARTITIONS = """
SELECT topic, array_to_string(list_sort(list(DISTINCT partition_no)), ',') AS partition_list,
    count(DISTINCT partition_no)::INT AS partition_count,
    count(DISTINCT (partition_no, record_offset)) AS records
FROM log_records WHERE topic IN ('s3-source', 'internet-sources') GROUP BY topic
"""

OFFSET_GAPS = """
SELECT topic, partition_no, lag(record_offset) OVER by_offset + 1 AS first_missing,
    record_offset - 1 AS last_missing, last_missing - first_missing + 1 AS missing,
    lag(record_ts) OVER by_offset AS before_ts, record_ts AS after_ts
FROM (SELECT DISTINCT topic, partition_no, record_offset, record_ts FROM log_records)
WINDOW by_offset AS (PARTITION BY topic, partition_no ORDER BY record_offset)
QUALIFY missing > 0
"""

UNEXPIRED_RECORDS = """
SELECT DISTINCT topic, partition_no, record_offset, record_ts, sha256(record_value) AS value_sha256
FROM (SELECT *, max(record_ts) OVER () AS as_of FROM log_records) LEFT JOIN broker_topics USING (topic)
WHERE coalesce(retention_ms, -1) < 0 OR epoch_us(as_of) - epoch_us(record_ts) <= retention_ms::HUGEINT * 1000
"""
