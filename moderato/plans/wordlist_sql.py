"""DuckDB SQL for the queries in `wordlist`."""

from moderato.classifiers.wordlist import ENGLISH_INSULTS
from moderato.plans.common_sql import (
    RESULTS_CTES,
    TERM_LIST_CTE,
    floor_to,
    hit_terms,
    words,
)

_SCORED_CTES = f"""{RESULTS_CTES}, {TERM_LIST_CTE},
scored AS (
    SELECT messages.*, {hit_terms("text")} AS hit_terms,
        CASE WHEN blank THEN 'blank' WHEN len({hit_terms("text")}) > 0 THEN 'toxic' ELSE 'non_toxic' END AS verdict
    FROM messages, term_list
)"""

MESSAGE_VERDICTS = f"""
WITH {_SCORED_CTES}
SELECT topic, partition_no, record_offset, len({words("text")})::INT AS tokens, len(hit_terms)::INT AS hits, verdict
FROM scored
"""

TOP_TERMS = f"""
WITH {_SCORED_CTES},
counts AS (
    SELECT source_name, term, count(DISTINCT (topic, partition_no, record_offset)) AS messages, count(*) AS hits
    FROM (SELECT *, unnest(hit_terms) AS term FROM scored) GROUP BY ALL
)
SELECT source_name, row_number() OVER (PARTITION BY source_name ORDER BY messages DESC, term)::INT AS place,
    term, messages, hits
FROM counts QUALIFY place <= 20
"""

WORDLIST_AGAINST_SERVICE = f"""
WITH {_SCORED_CTES}
SELECT scored.source_name, if(outcome = 'ok', prediction_label, 'failed') AS service_result,
    verdict AS wordlist_verdict, count(*) AS messages, count(DISTINCT scored.text) AS texts,
    count(*) / sum(count(*)) OVER (PARTITION BY scored.source_name) AS source_share
FROM scored JOIN results USING (topic, partition_no, record_offset) WHERE NOT scored.blank GROUP BY 1, 2, 3
"""

ACCURACY_BY_LANGUAGE = f"""
WITH judged AS (
    SELECT lang, toxic, coalesce(list_has_any({words("text")}, {list(ENGLISH_INSULTS)}), false) AS hit
    FROM documents LEFT JOIN labels USING (doc_id)
)
SELECT lang, count(*) AS docs, count(*) FILTER (hit) AS flagged,
    count(*) FILTER (hit AND toxic = 1) AS tp, count(*) FILTER (hit AND toxic = 0) AS fp,
    count(*) FILTER (NOT hit AND toxic = 1) AS fn, count(*) FILTER (NOT hit AND toxic = 0) AS tn,
    tp / nullif(tp + fp, 0) AS toxic_precision, tp / nullif(tp + fn, 0) AS toxic_recall
FROM judged GROUP BY lang
"""

TOXICITY_BY_WINDOW = f"""
WITH {_SCORED_CTES}
SELECT source_name, {floor_to("record_ts", 300)} AS window_start, count(*) AS messages,
    count(*) FILTER (verdict = 'blank') AS blank, count(*) FILTER (verdict = 'toxic') AS toxic,
    toxic / nullif(count(*) FILTER (verdict <> 'blank'), 0) AS toxic_share
FROM scored GROUP BY 1, 2
"""
