SELECT
    lead_code,
    first(intent ORDER BY start_time DESC, intent) AS intent,
    max(start_time) AS intent_time,
    count(*) AS tagged_calls,
    max(start_time) FILTER (intent = 'pay') AS last_pay_time,
    max(total_due) FILTER (isfinite(total_due)) AS total_due
FROM {{transcripts}}
LEFT JOIN leads USING (lead_code)
WHERE lead_code IS NOT NULL
    AND start_time IS NOT NULL
    AND intent IN ('pay', 'later', 'dispute', 'refuse', 'wrong_number')
GROUP BY lead_code
