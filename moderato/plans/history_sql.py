"""DuckDB SQL for the queries in `history`."""

from moderato.plans.common_sql import floor_to

_HISTORY_CTES = """
history AS (
    SELECT * REPLACE (coalesce(source_name, 'unknown') AS source_name),
        prediction_label = 'toxic' AS said_toxic, prediction_label IN ('toxic', 'non_toxic') AS has_verdict,
        CASE WHEN isfinite(processing_time_ms) THEN processing_time_ms END AS finite_ms
    FROM request_history
),
current_verdicts AS (
    SELECT *, count(*) OVER (PARTITION BY text_raw, model_name) AS verdicts FROM history WHERE has_verdict
    QUALIFY row_number() OVER (PARTITION BY text_raw, model_name ORDER BY ts DESC, history_id DESC) = 1
)"""

HISTORY_VIEW = f"""
WITH {_HISTORY_CTES}
SELECT history_id, ts, source_name, text_raw,
    CASE prediction_label WHEN 'toxic' THEN 'TOXIC' WHEN 'non_toxic' THEN 'OK' ELSE prediction_label END AS shown_label,
    round(finite_ms::VARCHAR::DECIMAL(38, 18), 1)::DOUBLE AS shown_ms, length(text_raw)::INT AS text_length
FROM history
"""

RECENT_BY_SOURCE = f"""
WITH {_HISTORY_CTES}
SELECT source_name, row_number() OVER (PARTITION BY source_name ORDER BY ts DESC, history_id DESC)::INT AS place,
    history_id, ts, text_raw, prediction_label, processing_time_ms
FROM history QUALIFY place <= 50
"""

HOURLY_TOXICITY = f"""
WITH {_HISTORY_CTES}
SELECT source_name, {floor_to("ts", 3600)} AS hour_start, count(*) AS requests, count(*) FILTER (said_toxic) AS toxic,
    count(*) FILTER (prediction_label = 'non_toxic') AS non_toxic, toxic / nullif(toxic + non_toxic, 0) AS toxic_share,
    count(DISTINCT text_raw) FILTER (said_toxic) AS toxic_texts, avg(finite_ms) AS mean_ms
FROM history GROUP BY 1, 2
"""

TOXICITY_SPIKES = f"""
WITH {_HISTORY_CTES},
quarters AS (
    SELECT source_name, {floor_to("ts", 900)} AS window_start, count(*) AS verdicts,
        count(*) FILTER (said_toxic) AS toxic
    FROM history WHERE has_verdict GROUP BY 1, 2
)
SELECT own.*, coalesce(sum(base.verdicts), 0)::BIGINT AS base_verdicts,
    coalesce(sum(base.toxic), 0)::BIGINT AS base_toxic,
    own.verdicts >= 20 AND base_verdicts >= 20 AND own.toxic > 0
        AND own.toxic * base_verdicts >= 2 * base_toxic * own.verdicts AS spike
FROM quarters own LEFT JOIN quarters base ON base.source_name = own.source_name
    AND base.window_start >= own.window_start - INTERVAL 1 HOUR AND base.window_start < own.window_start
GROUP BY 1, 2, 3, 4
"""

TEXT_REVIEW = f"""
WITH {_HISTORY_CTES}
SELECT text_raw, count(*) AS requests, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT model_name) AS models,
    count(*) FILTER (said_toxic) AS toxic, count(*) FILTER (prediction_label = 'non_toxic') AS non_toxic,
    last(prediction_label ORDER BY ts, history_id) FILTER (has_verdict) AS latest_label,
    toxic > 0 AND non_toxic > 0 AS disputed
FROM history GROUP BY text_raw
"""

MODEL_AGREEMENT = f"""
WITH {_HISTORY_CTES},
pairs AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS texts,
        count(*) FILTER (a.said_toxic AND b.said_toxic) AS both_toxic,
        count(*) FILTER (a.said_toxic > b.said_toxic) AS only_a,
        count(*) FILTER (a.said_toxic < b.said_toxic) AS only_b,
        avg((a.said_toxic = b.said_toxic)::INT) AS agreement,
        avg(a.said_toxic::INT) * avg(b.said_toxic::INT)
            + (1 - avg(a.said_toxic::INT)) * (1 - avg(b.said_toxic::INT)) AS by_chance
    FROM current_verdicts a JOIN current_verdicts b ON a.text_raw = b.text_raw AND a.model_name < b.model_name
    GROUP BY 1, 2
)
SELECT * EXCLUDE (by_chance), (agreement - by_chance) / nullif(1 - by_chance, 0) AS kappa FROM pairs
"""

MODEL_ACCURACY = f"""
WITH {_HISTORY_CTES},
truths AS (
    SELECT text_raw, avg(is_toxic) > 0.5 AS truth FROM labelled_texts WHERE is_toxic IN (0, 1)
    GROUP BY text_raw HAVING avg(is_toxic) <> 0.5
)
SELECT model_name, count(*) FILTER (said_toxic AND truth) AS tp, count(*) FILTER (said_toxic AND NOT truth) AS fp,
    count(*) FILTER (NOT said_toxic AND truth) AS fn, count(*) FILTER (NOT said_toxic AND NOT truth) AS tn,
    tp / nullif(tp + fp, 0) AS toxic_precision, tp / nullif(tp + fn, 0) AS toxic_recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM current_verdicts JOIN truths USING (text_raw) WHERE model_name IS NOT NULL GROUP BY model_name
"""

PROCESSING_TIME_FIT = f"""
WITH {_HISTORY_CTES}
SELECT model_name, count(*) AS requests,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS base_ms,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS ms_per_char,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) ** 2 END AS r_squared
FROM (SELECT model_name, length(text_raw) AS x, finite_ms AS y FROM history)
WHERE model_name IS NOT NULL AND y >= 0 GROUP BY model_name
"""

CURRENT_VERDICTS = f"""
WITH {_HISTORY_CTES} SELECT text_raw, model_name, history_id, ts, prediction_label, verdicts FROM current_verdicts
"""
