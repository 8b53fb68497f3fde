"""Streaming ingestion of decoded messages from a message log into a table."""

from pyspark.sql.streaming import StreamingQuery

from moderato import defaults
from moderato.operators.messages import Topics
from moderato.sinks.batches import BatchTable
from moderato.sources.message_log import MessageLog, decode_log_messages
from moderato.streaming.schedule import Schedule


def start_receiver(
    log: MessageLog,
    sink: BatchTable,
    schedule: Schedule,
    topics: Topics = defaults.SUBSCRIBED_TOPICS,
) -> StreamingQuery:
    """Append new messages from `topics` to `sink` without classifying them."""
    messages = decode_log_messages(log, log.read_message_stream(topics))
    sink.create(messages.schema)
    return schedule.start(messages, sink.append)
