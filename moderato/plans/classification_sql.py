"""DuckDB SQL for the queries in `classification`. Batch and run numbers are omitted where nondeterministic."""

from moderato.plans.common_sql import MESSAGES_CTES, RESULTS_CTES, floor_to, turn

_POSITION_COLUMNS = "topic, partition_no, record_offset"
_PREDICTION_COLUMNS = "prediction, prediction_label, processing_time_ms, classified_at"

_RECENT_CTES = f"""{RESULTS_CTES},
predictions AS (SELECT {_POSITION_COLUMNS}, source_name, left(text, 200) AS text, {_PREDICTION_COLUMNS} FROM results WHERE outcome = 'ok'),
recent AS (
    SELECT row_number() OVER (
        ORDER BY classified_at DESC, topic DESC, partition_no DESC, record_offset DESC)::INT AS place, *
    FROM predictions QUALIFY place <= 200
)"""

ALL_RESULTS = f"WITH {RESULTS_CTES} SELECT {_POSITION_COLUMNS}, outcome, attempts, {_PREDICTION_COLUMNS} FROM results"

OUTCOMES = f"WITH {RESULTS_CTES} SELECT {_POSITION_COLUMNS}, outcome, attempts, prediction_label FROM results"

PREDICTIONS = f"WITH {_RECENT_CTES} SELECT * FROM predictions"

RESULTS_AFTER_SECOND_PASS = f"""
WITH {RESULTS_CTES}, {turn("again", 3)}
SELECT {_POSITION_COLUMNS}, outcome, attempts, prediction_label, classified_at, false AS redriven
FROM results WHERE outcome IN ('ok', 'blank')
UNION ALL
SELECT {_POSITION_COLUMNS}, again.outcome, results.attempts + again.attempts, again.prediction_label, again.classified_at, true
FROM results JOIN again USING ({_POSITION_COLUMNS}) WHERE results.outcome NOT IN ('ok', 'blank')
"""

RESULTS_WITH_TEXT_CACHE = f"""
WITH {RESULTS_CTES},
looked_up AS (
    SELECT *, first_value(prediction_label IGNORE NULLS) OVER (
        PARTITION BY text ORDER BY record_ts, {_POSITION_COLUMNS} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS cached_label, cached_label IS NOT NULL AS from_cache
    FROM results WHERE NOT blank
)
SELECT {_POSITION_COLUMNS}, if(from_cache, 'ok', outcome) AS outcome, if(from_cache, 0, attempts) AS attempts,
    coalesce(cached_label, prediction_label) AS prediction_label, from_cache
FROM looked_up
"""

BATCH_SUMMARY = f"""
WITH {RESULTS_CTES}
SELECT floor(epoch(record_ts) / 10)::BIGINT AS batch_id, count(*) AS messages,
    count(*) FILTER (outcome = 'ok') AS successful, count(*) FILTER (outcome <> 'ok') AS failed,
    count(*) FILTER (outcome = 'blank') AS blank
FROM results GROUP BY 1
"""

RETRY_COST = f"""
WITH {RESULTS_CTES},
call_times AS (
    SELECT {_POSITION_COLUMNS}, sum(duration_us) AS spent_us
    FROM results JOIN (SELECT DISTINCT * FROM classifier_replies) USING ({_POSITION_COLUMNS})
    WHERE attempt_no BETWEEN 1 AND attempts GROUP BY ALL
)
SELECT source_name, {floor_to("record_ts", 3600)} AS hour_start, count(*) AS messages,
    sum(attempts)::BIGINT AS calls, count(*) FILTER (outcome = 'ok' AND attempts > 1) AS recovered,
    count(*) FILTER (outcome = 'retries_exhausted') AS exhausted, count(*) FILTER (outcome = 'error') AS errors,
    sum([0, 1, 3][attempts])::BIGINT AS wait_s, coalesce(sum(spent_us), 0)::BIGINT AS call_us
FROM results LEFT JOIN call_times USING ({_POSITION_COLUMNS}) WHERE NOT blank GROUP BY 1, 2
"""

CLASSIFICATION_LAG = f"""
WITH {RESULTS_CTES},
lags AS (
    SELECT topic, partition_no, {floor_to("record_ts", 3600)} AS hour_start,
        list_sort(list(epoch_us(classified_at) - epoch_us(record_ts))) AS sorted, count(*) AS messages
    FROM results WHERE outcome = 'ok' GROUP BY ALL
)
SELECT topic, partition_no, hour_start, messages, sorted[(messages * 50 + 99) // 100] AS p50_us,
    sorted[(messages * 95 + 99) // 100] AS p95_us, sorted[-1] AS max_us,
    len(list_filter(sorted, lambda lag_us: lag_us > retention_ms::HUGEINT * 1000)) AS past_retention
FROM lags LEFT JOIN broker_topics USING (topic)
"""

OUTAGES = f"""
WITH calls AS (
    SELECT DISTINCT *, {floor_to("sent_at", 60)} AS minute_start, coalesce(http_status >= 500, true) AS failed
    FROM classifier_replies
),
bad_minutes AS (
    SELECT minute_start, epoch(minute_start) / 60 - row_number() OVER (ORDER BY minute_start) AS outage
    FROM calls GROUP BY minute_start HAVING count_if(failed) >= 3 AND 2 * count_if(failed) >= count(*)
)
SELECT min(minute_start) AS started_at, max(minute_start) + INTERVAL 1 MINUTE AS ended_at, count(*) AS calls,
    count(*) FILTER (failed) AS failures, count(DISTINCT ({_POSITION_COLUMNS})) FILTER (failed) AS records_hit
FROM calls JOIN bad_minutes USING (minute_start) GROUP BY outage
"""

RECENT_PREDICTIONS = f"WITH {_RECENT_CTES} SELECT * FROM recent"

RECENT_SNAPSHOT = f"WITH {_RECENT_CTES} SELECT * EXCLUDE (prediction) FROM recent"

RECENT_PANEL = f"""
WITH {_RECENT_CTES}
SELECT place, classified_at, source_name, partition_no, text,
    if(prediction_label = 'toxic', 'TOXIC', 'OK') AS shown_label,
    round(processing_time_ms::VARCHAR::DECIMAL(38, 18), 1)::DOUBLE AS shown_ms
FROM recent WHERE source_name = 'forum'
"""

EXPORTED_PREDICTIONS = f"""
WITH {_RECENT_CTES}
SELECT place, text, source_name, topic, partition_no, prediction, prediction_label, processing_time_ms,
    strftime(make_timestamp(epoch_us(classified_at)), '%Y-%m-%dT%H:%M:%S.%f') AS timestamp_text
FROM recent
"""

UNANSWERED_MESSAGES = f"""
WITH {MESSAGES_CTES},
timely AS (
    SELECT {_POSITION_COLUMNS}, count(DISTINCT attempt_no) AS calls, bool_or(http_status BETWEEN 200 AND 299) AS answered
    FROM messages JOIN classifier_replies USING ({_POSITION_COLUMNS})
    WHERE sent_at BETWEEN record_ts AND record_ts + INTERVAL 120 SECOND GROUP BY ALL
)
SELECT {_POSITION_COLUMNS}, record_ts, coalesce(calls, 0) AS timely_calls
FROM messages LEFT JOIN timely USING ({_POSITION_COLUMNS}) WHERE NOT blank AND answered IS NOT TRUE
"""
