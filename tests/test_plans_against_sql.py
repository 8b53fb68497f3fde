"""Compare every SQL-expressible query with its reference SQL, on the stored tables and on small edge-case tables."""

import pytest

from moderato.plans import (
    classification,
    classification_sql,
    history,
    history_sql,
    log,
    log_sql,
    request_log,
    request_log_sql,
    samples,
    samples_sql,
    senders,
    senders_sql,
    wordlist,
    wordlist_sql,
)
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_matches_sql, run_side_by_side, write_tables

QUERIES = [
    (senders.ingest_csv_objects, senders_sql.SENT_CELLS),
    (senders.stream_csv_ingest, senders_sql.SENT_CELL_COPIES),
    (senders.stream_csv_catch_up, senders_sql.CHUNKS_AND_EMPTY_DUMPS),
    (senders.csv_chunk_counts, senders_sql.CHUNK_COUNTS),
    (senders.land_feed_pages, senders_sql.LANDED_POLLS),
    (senders.clean_comments, senders_sql.CLEAN_COMMENTS),
    (senders.ingest_comment_feeds, senders_sql.SENT_COMMENTS),
    (senders.stream_comment_ingest, senders_sql.SENT_COMMENT_TEXTS),
    (senders.stream_feed_health, senders_sql.POLL_HEALTH),
    (senders.edited_comments, senders_sql.COMMENT_EDITS),
    (senders.stream_dedup_expiring, senders_sql.SENT_TEXTS_WITH_EXPIRY),
    (senders.feed_poll_counts, senders_sql.POLL_COUNTS),
    (senders.feed_ingest_funnel, senders_sql.INGEST_FUNNEL),
    (senders.feed_poll_overflows, senders_sql.POLL_OVERFLOWS),
    (senders.comment_thread_toxicity, senders_sql.THREAD_TOXICITY),
    (senders.cross_source_duplicates, senders_sql.TEXTS_FROM_BOTH_SENDERS),
    (senders.route_messages, senders_sql.MESSAGES_BY_ROUTE),
    (senders.sources_to_predictions, senders_sql.OFFLINE_VERDICTS),
    (log.decode_messages, log_sql.DECODED_MESSAGES),
    (log.quarantine_bad_records, log_sql.REJECTED_RECORDS),
    (log.topic_partitions, log_sql.TOPIC_PARTITIONS),
    (log.log_offset_gaps, log_sql.OFFSET_GAPS),
    (log.compact_and_expire_log, log_sql.UNEXPIRED_RECORDS),
    (classification.classify_log_backfill, classification_sql.ALL_RESULTS),
    (
        classification.redrive_failed_messages,
        classification_sql.RESULTS_AFTER_SECOND_PASS,
    ),
    (
        classification.classify_with_text_cache,
        classification_sql.RESULTS_WITH_TEXT_CACHE,
    ),
    (classification.batch_summary, classification_sql.BATCH_SUMMARY),
    (classification.retry_cost_by_hour, classification_sql.RETRY_COST),
    (classification.classification_lag, classification_sql.CLASSIFICATION_LAG),
    (classification.classifier_outages, classification_sql.OUTAGES),
    (classification.recent_predictions, classification_sql.RECENT_PREDICTIONS),
    (classification.recent_predictions_panel, classification_sql.RECENT_PANEL),
    (classification.export_recent_json, classification_sql.EXPORTED_PREDICTIONS),
    (classification.stream_classify, classification_sql.PREDICTIONS),
    (classification.stream_recent_predictions, classification_sql.RECENT_SNAPSHOT),
    (classification.stream_classify_resume, classification_sql.OUTCOMES),
    (classification.stream_consumer_monitoring, request_log_sql.CONSUMER_CALL_PANELS),
    (classification.stream_unanswered_messages, classification_sql.UNANSWERED_MESSAGES),
    (wordlist.score_messages_wordlist, wordlist_sql.MESSAGE_VERDICTS),
    (wordlist.top_toxic_terms, wordlist_sql.TOP_TERMS),
    (wordlist.wordlist_vs_service, wordlist_sql.WORDLIST_AGAINST_SERVICE),
    (wordlist.evaluate_wordlist_on_documents, wordlist_sql.ACCURACY_BY_LANGUAGE),
    (wordlist.stream_toxicity_by_source, wordlist_sql.TOXICITY_BY_WINDOW),
    (history.request_history_view, history_sql.HISTORY_VIEW),
    (history.recent_by_source, history_sql.RECENT_BY_SOURCE),
    (history.toxicity_by_source_hour, history_sql.HOURLY_TOXICITY),
    (history.toxicity_spikes, history_sql.TOXICITY_SPIKES),
    (history.review_by_text, history_sql.TEXT_REVIEW),
    (history.model_agreement, history_sql.MODEL_AGREEMENT),
    (history.model_accuracy_on_labels, history_sql.MODEL_ACCURACY),
    (history.fit_processing_time, history_sql.PROCESSING_TIME_FIT),
    (history.stream_text_verdicts, history_sql.CURRENT_VERDICTS),
    (request_log.request_rate, request_log_sql.REQUEST_RATE),
    (request_log.mean_latency, request_log_sql.MEAN_LATENCY),
    (request_log.latency_quantiles, request_log_sql.LATENCY_QUANTILES),
    (request_log.latency_heatmap, request_log_sql.LATENCY_HEATMAP),
    (request_log.latency_band_episodes, request_log_sql.BAND_EPISODES),
    (request_log.caller_latency_panels, request_log_sql.CALLER_LATENCY_PANELS),
    (request_log.total_predictions, request_log_sql.TOTAL_REQUESTS),
    (request_log.status_breakdown, request_log_sql.LAST_HOUR_STATUS_SHARES),
    (request_log.rollup_metric_samples, request_log_sql.CUMULATIVE_SAMPLES),
    (request_log.merge_late_requests, request_log_sql.MINUTE_ROLLUP),
    (request_log.stream_request_rate, request_log_sql.REQUEST_RATE),
    (request_log.stream_latency_panels, request_log_sql.LATENCY_PANELS),
    (request_log.stream_status_breakdown, request_log_sql.TRAILING_STATUS_SHARES),
    (request_log.stream_closed_minutes, request_log_sql.CLOSED_MINUTES),
    (samples.select_series, samples_sql.SELECTED_SAMPLES),
    (samples.last_not_null, samples_sql.LAST_VALUES),
    (samples.counter_increase, samples_sql.COUNTER_RATES),
    (samples.series_ratio, samples_sql.MEAN_LATENCY),
    (samples.sampled_latency_quantiles, samples_sql.LATENCY_QUANTILES),
    (samples.sampled_latency_heatmap, samples_sql.LATENCY_HEATMAP),
    (samples.sampled_status_breakdown, samples_sql.HOURLY_STATUS_SHARES),
    (samples.scrape_health, samples_sql.SCRAPE_HEALTH),
    (samples.dashboard_refresh, samples_sql.DASHBOARD),
    (samples.stream_dashboard_refresh, samples_sql.DASHBOARD),
    (samples.stream_counter_increase, samples_sql.GROWTH_BY_MINUTE),
]

# Names and types of columns that SQL cannot reproduce. A query must return exactly these plus the columns of its SQL.
UNCHECKED_COLUMNS = {
    senders.stream_csv_catch_up: [("batch_no", "bigint"), ("total_sent", "bigint")],
    senders.stream_comment_ingest: [("feed", "string"), ("poll_id", "bigint")],
    log.decode_messages: [("processed_at", "timestamp")],
    classification.recent_predictions: [("batch_id", "bigint")],
    classification.recent_predictions_panel: [("batch_id", "bigint")],
    classification.export_recent_json: [("batch_id", "bigint")],
    classification.stream_classify: [("batch_id", "bigint")],
    classification.stream_classify_resume: [("run_no", "int")],
}


@pytest.fixture(scope="module")
def comparisons(spark, request, data_dir, tmp_path_factory):
    data_dirs = {
        "stored": data_dir,
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
        ),
    }

    def compare_with_sql(query, sql, tables):
        result_df = query(spark.newSession(), data_dirs[tables])
        assert_matches_sql(
            result_df, sql, data_dirs[tables], UNCHECKED_COLUMNS.get(query, [])
        )

    with run_side_by_side(request, compare_with_sql) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["stored", "odd"])
@pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)
def test_query_matches_reference_sql(comparisons, request, query, sql, tables):
    comparisons[request.node.name].result()
