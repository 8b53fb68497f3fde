"""Default parameters of the moderation system. Each can be overridden through job arguments."""

# Message log: the consumer's subscribed topics and the fallback topic for senders without a valid route.
SUBSCRIBED_TOPICS = ("s3-source", "internet-sources")
FALLBACK_TOPIC = "internet-sources"
UNKNOWN_SOURCE = "unknown"
TRIGGER_INTERVAL_S = 10

# CSV sender.
CSV_SOURCE = "s3-csv"
CSV_TEXT_COLUMN = "text_raw"
CSV_CHUNK_SIZE = 10
CSV_FILES_PER_BATCH = 10_000

# Comment sender. A tombstone is the placeholder body a site shows for a deleted comment.
COMMENT_SOURCE = "forum"
TOMBSTONES = ("[deleted]", "[removed]")
FEED_PAGE_SIZE = 25
FEED_TIMEOUT_S = 15
FEED_POLL_INTERVAL_S = 5

# Classifier service: endpoint, maximum attempts per message (including the first) and per-attempt timeout.
CLASSIFIER_HANDLER = "/forward"
CLASSIFIER_METHOD = "POST"
MAX_ATTEMPTS = 3
CLASSIFIER_TIMEOUT_S = 30

# Table panels: overall and per-source row limits, and text preview length in code points.
RECENT_ROWS = 200
RECENT_ROWS_PER_SOURCE = 50
PREVIEW_LENGTH = 200

# Metric panels: the step between ticks and the trailing window of each panel.
STEP_S = 15
RATE_RANGE_S = 60
LATENCY_RANGE_S = 300
STATUS_RANGE_S = 3600
DASHBOARD_RANGE_S = 3600

# Finite upper bounds of the latency histogram, and mean latency thresholds for the colour bands.
LATENCY_BOUNDS_S = (0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0)
YELLOW_THRESHOLD_S = 0.5
RED_THRESHOLD_S = 1.0

# Metric names exported by the classifier service.
REQUESTS_METRIC = "http_requests_total"
DURATION_BUCKET_METRIC = "http_request_duration_seconds_bucket"
DURATION_SUM_METRIC = "http_request_duration_seconds_sum"
DURATION_COUNT_METRIC = "http_request_duration_seconds_count"
