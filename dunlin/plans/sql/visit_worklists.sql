WITH unreached AS (
    SELECT lead_code, count(*) AS attempts
    FROM {{attempts}}
    WHERE channel IN ('message', 'call', 'bot')
    GROUP BY lead_code
    HAVING count(*) >= 3 AND NOT bool_or(reached)
), latest_visits AS (
    SELECT lead_code, max(visited_at) AS last_visit_time, bool_or(outcome = 'SHIFTED') AS moved
    FROM (SELECT * FROM field_visits QUALIFY visited_at = max(visited_at) OVER (PARTITION BY lead_code))
    GROUP BY lead_code
)
SELECT
    state,
    (row_number() OVER (PARTITION BY state ORDER BY total_due DESC, lead_code))::INT AS place,
    lead_code, total_due, attempts, last_visit_time
FROM leads
JOIN unreached USING (lead_code)
LEFT JOIN latest_visits USING (lead_code)
WHERE state IS NOT NULL AND isfinite(total_due) AND total_due > 0 AND moved IS NOT TRUE
QUALIFY place <= 25
