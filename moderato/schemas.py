"""Schemas and key columns of the input tables."""

# A record's position in the message log. Rows with the same position are duplicates.
POSITION_COLUMNS = ("topic", "partition_no", "record_offset")

# The same columns, ordered for use as a join or grouping key. Spark's sort compares a prefix of the first
# key before the full key, so the high-cardinality offset resolves most comparisons where the topic would not.
POSITION_KEY = ["record_offset", "topic", "partition_no"]

# Metadata recorded for every classifier call, whether or not it received a response.
CALL_DETAIL_COLUMNS = ("sent_at", "duration_us", "http_status", "transport_error")

# The columns that identify a metric series. Null is a valid label value.
SERIES_COLUMNS = ("metric", "instance_name", "handler", "http_method", "status", "le")

_PAGES_SCHEMA = (
    "poll_id bigint, feed string, fetched_at timestamp, http_status int, payload string"
)

TABLE_SCHEMAS = {
    "log_records": (
        "topic string, partition_no int, record_offset bigint, record_ts timestamp, "
        "record_key binary, record_value binary, "
        "headers array<struct<header_key: string, header_value: binary>>"
    ),
    "classifier_replies": (
        "topic string, partition_no int, record_offset bigint, attempt_no int, sent_at timestamp, "
        "duration_us bigint, http_status int, transport_error string, reply_body string"
    ),
    "csv_objects": "object_key string, source_name string, modified_at timestamp, csv_text string",
    "feed_pages": _PAGES_SCHEMA,
    "feed_revisits": _PAGES_SCHEMA,
    "request_log": (
        "request_id bigint, ts timestamp, logged_at timestamp, instance_name string, handler string, "
        "http_method string, status string, duration_us bigint"
    ),
    "metric_samples": (
        "metric string, instance_name string, handler string, http_method string, status string, "
        "le double, ts timestamp, sample_value double"
    ),
    "request_history": (
        "history_id bigint, ts timestamp, source_name string, model_name string, text_raw string, "
        "prediction_label string, processing_time_ms double"
    ),
    "labelled_texts": "text_id bigint, text_raw string, is_toxic int",
    "source_routes": "source_name string, topic string, partition_no int",
    "broker_topics": "topic string, partition_count int, retention_ms bigint",
    "toxic_terms": "term string",
    "documents": "doc_id bigint, text string, lang string",
    "labels": "doc_id bigint, toxic int",
}
