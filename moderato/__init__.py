"""Text moderation on Spark: ingest messages, classify them and monitor the classifier."""
