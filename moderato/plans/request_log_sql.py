"""DuckDB SQL for the queries in `request_log`."""

from moderato.plans.common_sql import RESULTS_CTES, floor_to

_REQUESTS_CTES = f"""
lines AS (
    SELECT DISTINCT *, {floor_to("ts", 15)} + INTERVAL 15 SECOND AS next_tick,
        CASE WHEN duration_us >= 0 THEN duration_us END AS timed_us
    FROM request_log
),
bounds AS (
    SELECT le, lag(le, 1, 0) OVER (ORDER BY le) AS lower
    FROM unnest([0.05, 0.1, 0.25, 0.5, 1, 2.5, 5, 'infinity'::DOUBLE]) bound(le)
)"""


def _requests_in_trailing_range(seconds: int) -> str:
    """Build a subquery that expands each classifier request to one row per tick whose trailing window contains it."""
    return f"""(
        SELECT lines.*, next_tick + to_seconds(ahead) AS tick
        FROM lines, range(0, {seconds}, 15) steps(ahead) WHERE handler = '/forward')"""


def _quantile(percentile: int) -> str:
    return f"""arg_min(
        if(isinf(le), lower, lower + (le - lower) * (requests * {percentile} / 100 - below) / (through - below)), le
    ) FILTER (through * 100 >= requests * {percentile}) AS p{percentile}_s"""


_LATENCY_CTES = f"""{_REQUESTS_CTES},
buckets AS (
    SELECT http_method, status, tick, le, lower, count(*) AS requests, sum(timed_us) AS total_us,
        count(*) FILTER (timed_us / 1e6 <= le) AS through,
        count(*) FILTER (timed_us / 1e6 <= lower AND lower > 0) AS below
    FROM {_requests_in_trailing_range(300)}, bounds WHERE timed_us IS NOT NULL GROUP BY ALL
),
panel AS (
    SELECT http_method, status, tick, requests, total_us / requests / 1e6 AS mean_s,
        CASE WHEN total_us < 500000 * requests THEN 'green' WHEN total_us < 1000000 * requests THEN 'yellow'
            ELSE 'red' END AS band,
        {_quantile(50)}, {_quantile(95)}, {_quantile(99)},
        string_agg(through - below, ',' ORDER BY le) AS bucket_counts
    FROM buckets GROUP BY http_method, status, tick, requests, total_us
)"""

REQUEST_RATE = f"""
WITH {_REQUESTS_CTES}
SELECT http_method, status, tick, count(*) AS requests, count(*) / 60 AS per_second FROM {_requests_in_trailing_range(60)} GROUP BY ALL
"""

LATENCY_PANELS = f"WITH {_LATENCY_CTES} SELECT * FROM panel"

CALLER_LATENCY_PANELS = f"""
WITH request_log AS (
    SELECT (topic, partition_no, record_offset, attempt_no) AS request_id, sent_at AS ts, '/forward' AS handler,
        'POST' AS http_method, coalesce(http_status::VARCHAR, transport_error) AS status, duration_us
    FROM classifier_replies
), {_LATENCY_CTES}
SELECT * FROM panel
"""

MEAN_LATENCY = f"WITH {_LATENCY_CTES} SELECT http_method, status, tick, requests, mean_s, band FROM panel"

LATENCY_QUANTILES = f"WITH {_LATENCY_CTES} SELECT http_method, status, tick, requests, p50_s, p95_s, p99_s FROM panel"

LATENCY_HEATMAP = f"""
WITH {_LATENCY_CTES}
SELECT http_method, status, tick, le, through - below AS requests, (through - below) / 300 AS per_second
FROM buckets WHERE through > below
"""

BAND_EPISODES = f"""
WITH {_LATENCY_CTES},
slow AS (
    SELECT *, epoch(tick) / 15 - row_number() OVER (PARTITION BY http_method, status ORDER BY tick) AS episode
    FROM panel WHERE band <> 'green'
)
SELECT http_method, status, min(tick) AS first_tick, max(tick) AS last_tick, count(*) AS ticks,
    count(*) FILTER (band = 'red') AS red_ticks, max(mean_s) AS peak_mean_s
FROM slow GROUP BY http_method, status, episode
"""

TOTAL_REQUESTS = """
SELECT status, count(DISTINCT request_id) AS total, max(ts) AS last_ts
FROM request_log WHERE handler = '/forward' AND http_method = 'POST' GROUP BY status
"""

LAST_HOUR_STATUS_SHARES = f"""
WITH {_REQUESTS_CTES}
SELECT status, http_method, as_of, count(*) AS requests, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT *, max(next_tick) OVER () AS as_of FROM lines)
WHERE handler = '/forward' AND ts >= as_of - INTERVAL 1 HOUR GROUP BY 1, 2, 3
"""

TRAILING_STATUS_SHARES = f"""
WITH {_REQUESTS_CTES}
SELECT tick, status, http_method, count(*) AS requests, count(*) / sum(count(*)) OVER (PARTITION BY tick) AS share
FROM {_requests_in_trailing_range(3600)} GROUP BY 1, 2, 3
"""

CUMULATIVE_SAMPLES = f"""
WITH {_REQUESTS_CTES},
metrics AS (
    SELECT 'http_request_duration_seconds_bucket' AS metric, le FROM bounds
    UNION ALL
    SELECT unnest(['http_requests_total', 'http_request_duration_seconds_count',
        'http_request_duration_seconds_sum']), NULL
),
steps AS (
    SELECT metric, handler, http_method, status, le, next_tick AS tick,
        CASE metric WHEN 'http_requests_total' THEN count(*)
            WHEN 'http_request_duration_seconds_count' THEN count(timed_us)
            WHEN 'http_request_duration_seconds_sum' THEN coalesce(sum(timed_us), 0) / 1e6
            ELSE count(*) FILTER (timed_us / 1e6 <= le) END AS growth
    FROM lines, metrics GROUP BY 1, 2, 3, 4, 5, 6
),
opened AS (
    FROM steps UNION ALL
    SELECT metric, handler, http_method, status, le, min(tick) - INTERVAL 15 SECOND, 0 FROM steps GROUP BY ALL
)
SELECT * EXCLUDE (growth),
    sum(growth) OVER (PARTITION BY metric, handler, http_method, status, le ORDER BY tick) AS sample_value
FROM opened
"""

MINUTE_ROLLUP = f"""
WITH {_REQUESTS_CTES}
SELECT {floor_to("ts", 60)} AS minute_start, handler, http_method, status, count(*) AS requests,
    count(timed_us) AS timed, coalesce(sum(timed_us), 0)::BIGINT AS total_us,
    count(DISTINCT {floor_to("logged_at", 3600)}) AS loads, max({floor_to("logged_at", 3600)}) AS last_load
FROM lines GROUP BY ALL
"""

CLOSED_MINUTES = f"""
WITH {_REQUESTS_CTES}
SELECT minute_start, handler, count(*) FILTER (logged_at < minute_start + INTERVAL 3 MINUTE) AS on_time,
    count(*) - on_time AS late
FROM (SELECT *, {floor_to("ts", 60)} AS minute_start FROM lines) GROUP BY 1, 2
"""

CONSUMER_CALL_PANELS = f"""
WITH {RESULTS_CTES},
request_log AS (
    SELECT (topic, partition_no, record_offset, attempt_no) AS request_id, sent_at AS ts, '/forward' AS handler,
        'POST' AS http_method, coalesce(http_status::VARCHAR, 'no_answer') AS status, duration_us
    FROM classifier_replies JOIN results USING (topic, partition_no, record_offset)
    WHERE attempt_no BETWEEN 1 AND attempts
), {_LATENCY_CTES},
hours AS (
    SELECT status, tick, count(*) AS hour_calls, count(*) / sum(count(*)) OVER (PARTITION BY tick) AS share,
        count(*) FILTER (ts >= tick - INTERVAL 1 MINUTE) / 60 AS per_second
    FROM {_requests_in_trailing_range(3600)} GROUP BY 1, 2
),
totals AS (
    SELECT status, next_tick AS tick, sum(count(*)) OVER (PARTITION BY status ORDER BY next_tick)::BIGINT AS total_calls
    FROM lines GROUP BY 1, 2
)
SELECT status, tick, hour_calls, share, total_calls, per_second, mean_s, band, p50_s, p95_s, p99_s
FROM hours ASOF JOIN totals USING (status, tick) LEFT JOIN panel USING (status, tick)
"""
