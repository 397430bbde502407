SELECT DISTINCT
    lead_code,
    event_time AS start_time,
    count(*) OVER (PARTITION BY lead_code, event_time) AS calls_at_time,
    count(*) OVER span AS calls_in_span,
    min(event_time) OVER span AS span_first_call
FROM {{contacts}}
WHERE channel IN ('call', 'bot')
WINDOW span AS (
    PARTITION BY lead_code ORDER BY event_time
    RANGE BETWEEN (INTERVAL 168 HOURS - INTERVAL 1 MICROSECOND) PRECEDING AND CURRENT ROW
)
QUALIFY calls_in_span > 7
