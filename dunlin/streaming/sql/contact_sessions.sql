WITH gaps AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY lead_code ORDER BY event_time) + INTERVAL 6 HOURS AS opens
    FROM {{contacts}}
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY lead_code ORDER BY event_time) AS session_no FROM gaps
)
SELECT
    lead_code,
    min(event_time) AS session_start,
    max(event_time) AS session_end,
    count(*) AS contacts,
    count(*) FILTER (reached) AS reached,
    count(DISTINCT channel)::INT AS channels
FROM numbered
GROUP BY lead_code, session_no
