SELECT
    lead_code,
    row_number() OVER history AS seq,
    event_time, channel, result, reached,
    date_sub('second', lag(event_time) OVER history, event_time) AS gap_seconds
FROM {{contacts}}
WINDOW history AS (PARTITION BY lead_code ORDER BY event_time, channel, result NULLS FIRST)
