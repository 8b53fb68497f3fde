"""DuckDB SQL for the queries in `samples`."""

from moderato.plans.common_sql import ceil_to

_SERIES_COLUMNS = "metric, instance_name, handler, http_method, status, le"
_LABEL_COLUMNS = "instance_name, http_method, status"
_IS_COUNTER = "metric = 'http_requests_total' AND handler = '/forward' AND le IS NULL"


def _increases(window_s: int, metric: str, le_filter: str = "le IS NULL") -> str:
    return f"""(
        SELECT {_LABEL_COLUMNS}, le, {ceil_to("ts", 15)} + to_seconds(ahead) AS tick, sum(delta) AS increase
        FROM deltas, range(0, {window_s}, 15) steps(ahead)
        WHERE metric = '{metric}' AND handler = '/forward' AND {le_filter} GROUP BY ALL)"""


def _quantile(percentile: int) -> str:
    return f"""arg_min(
        if(isinf(le), lower, lower + (le - lower) * (requests * {percentile} / 100 - below) / (through - below)), le
    ) FILTER (through * 100 >= requests * {percentile} AND requests > 0 AND has_finite) AS p{percentile}_s"""


def _in_last_hour(ts: str) -> str:
    return f"{ts} > (FROM as_of) - INTERVAL 1 HOUR AND {ts} <= (FROM as_of)"


_SAMPLES_CTES = f"""
samples AS (SELECT DISTINCT * FROM metric_samples),
as_of AS (SELECT {ceil_to("max(ts)", 15)} FROM samples),
deltas AS (
    SELECT *, lag(sample_value) OVER (PARTITION BY {_SERIES_COLUMNS} ORDER BY ts) AS previous,
        sample_value < previous AS is_reset, if(is_reset, sample_value, sample_value - previous) AS delta
    FROM samples WHERE isfinite(sample_value) QUALIFY previous IS NOT NULL
),
last_values AS (
    SELECT {_SERIES_COLUMNS}, ts, sample_value FROM samples WHERE isfinite(sample_value) AND {_in_last_hour("ts")}
    QUALIFY ts = max(ts) OVER (PARTITION BY {_SERIES_COLUMNS})
),
rates AS (
    SELECT {_LABEL_COLUMNS}, tick, increase, increase / 60 AS per_second FROM {_increases(60, "http_requests_total")}
),
means AS (
    SELECT s.instance_name, s.http_method, s.status, s.tick, c.increase AS requests,
        s.increase / nullif(c.increase, 0) AS mean_s,
        CASE WHEN mean_s < 0.5 THEN 'green' WHEN mean_s < 1 THEN 'yellow' WHEN mean_s >= 1 THEN 'red' END AS band
    FROM {_increases(300, "http_request_duration_seconds_sum")} s
        JOIN {_increases(300, "http_request_duration_seconds_count")} c
        ON s.instance_name = c.instance_name AND s.tick = c.tick
            AND s.http_method IS NOT DISTINCT FROM c.http_method AND s.status IS NOT DISTINCT FROM c.status
),
bucket_increases AS (
    SELECT *, max(increase) OVER (PARTITION BY {_LABEL_COLUMNS}, tick ORDER BY le) AS through
    FROM {_increases(300, "http_request_duration_seconds_bucket", "le > 0 AND NOT isnan(le)")}
),
buckets AS (
    SELECT *, lag(through, 1, 0) OVER (histogram ORDER BY le) AS below,
        lag(le, 1, 0) OVER (histogram ORDER BY le) AS lower,
        max(through) FILTER (isinf(le)) OVER histogram AS requests, bool_or(isfinite(le)) OVER histogram AS has_finite
    FROM bucket_increases WINDOW histogram AS (PARTITION BY {_LABEL_COLUMNS}, tick)
),
heatmap AS (SELECT {_LABEL_COLUMNS}, tick, le, (through - below) / 300 AS per_second FROM buckets),
quantiles AS (
    SELECT {_LABEL_COLUMNS}, tick, requests, {_quantile(50)}, {_quantile(95)}, {_quantile(99)} FROM buckets GROUP BY ALL
)"""

SELECTED_SAMPLES = f"""
WITH {_SAMPLES_CTES}
SELECT instance_name, status, ts, CASE WHEN isfinite(sample_value) THEN sample_value END AS sample_value
FROM samples WHERE {_IS_COUNTER} AND http_method = 'POST' AND {_in_last_hour("ts")}
"""

LAST_VALUES = f"WITH {_SAMPLES_CTES} SELECT * FROM last_values"

COUNTER_RATES = f"WITH {_SAMPLES_CTES} SELECT * FROM rates"

MEAN_LATENCY = f"WITH {_SAMPLES_CTES} SELECT * FROM means"

LATENCY_QUANTILES = f"WITH {_SAMPLES_CTES} SELECT * FROM quantiles"

LATENCY_HEATMAP = f"WITH {_SAMPLES_CTES} SELECT * FROM heatmap"

HOURLY_STATUS_SHARES = f"""
WITH {_SAMPLES_CTES}
SELECT *, requests / nullif(sum(requests) OVER (PARTITION BY hour_end), 0) AS share
FROM (
    SELECT {ceil_to("ts", 3600)} AS hour_end, status, http_method, count(DISTINCT instance_name) AS instances,
        sum(delta) AS requests
    FROM deltas WHERE {_IS_COUNTER} GROUP BY ALL)
"""

SCRAPE_HEALTH = f"""
WITH {_SAMPLES_CTES},
scrape_times AS (
    SELECT instance_name, ts, count(*) FILTER (isfinite(sample_value) IS NOT TRUE) AS unusable,
        epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY instance_name ORDER BY ts)) AS gap_us
    FROM samples GROUP BY instance_name, ts
)
SELECT instance_name, count(*) AS scrapes, min(ts) AS first_ts, max(ts) AS last_ts,
    sum(greatest((gap_us + 7500000) // 15000000 - 1, 0))::BIGINT AS missed_scrapes, max(gap_us) AS longest_gap_us,
    count(is_reset) AS restarts, sum(unusable)::BIGINT AS bad_samples
FROM scrape_times
    LEFT JOIN (SELECT DISTINCT instance_name, ts, is_reset FROM deltas WHERE is_reset) USING (instance_name, ts)
GROUP BY instance_name
"""

DASHBOARD = f"""
WITH {_SAMPLES_CTES},
panels AS (
    SELECT 'rate' AS panel, {_LABEL_COLUMNS}, NULL::DOUBLE AS le, tick AS shown_at, per_second AS panel_value,
        NULL::VARCHAR AS band
    FROM rates
    UNION ALL SELECT 'p50', {_LABEL_COLUMNS}, NULL, tick, p50_s, NULL FROM quantiles
    UNION ALL SELECT 'p95', {_LABEL_COLUMNS}, NULL, tick, p95_s, NULL FROM quantiles
    UNION ALL SELECT 'p99', {_LABEL_COLUMNS}, NULL, tick, p99_s, NULL FROM quantiles
    UNION ALL SELECT 'heatmap', {_LABEL_COLUMNS}, le, tick, per_second, NULL FROM heatmap
    UNION ALL SELECT 'mean', {_LABEL_COLUMNS}, NULL, tick, mean_s, band FROM means
    UNION ALL SELECT 'status', {_LABEL_COLUMNS}, NULL, tick, increase, NULL FROM {_increases(3600, "http_requests_total")}
    UNION ALL SELECT 'total', {_LABEL_COLUMNS}, NULL, ts, sample_value, NULL
    FROM last_values WHERE {_IS_COUNTER} AND http_method = 'POST'
)
SELECT * FROM panels WHERE panel_value IS NOT NULL AND {_in_last_hour("shown_at")}
QUALIFY panel NOT IN ('mean', 'status') OR shown_at = max(shown_at) OVER (PARTITION BY panel, {_LABEL_COLUMNS})
"""

GROWTH_BY_MINUTE = f"""
WITH {_SAMPLES_CTES}
SELECT {_SERIES_COLUMNS}, {ceil_to("ts", 60)} AS minute_end, sum(delta) AS increase, count(*) FILTER (is_reset) AS resets
FROM deltas GROUP BY ALL
"""
