WITH attempts AS {{attempts}}, seen AS (
    SELECT
        lead_code, total_due,
        count(channel) AS log_rows,
        max(event_time) AS last_contact,
        date_sub('day', last_contact, (SELECT max(event_time) FROM attempts)) AS idle_days
    FROM leads
    LEFT JOIN attempts USING (lead_code)
    WHERE isfinite(total_due) AND total_due > 0
    GROUP BY lead_code, total_due
)
SELECT
    lead_code, total_due,
    CASE WHEN log_rows = 0 THEN 'never' WHEN last_contact IS NULL THEN 'undated' ELSE 'idle' END AS reason,
    last_contact, idle_days
FROM seen
WHERE idle_days IS NULL OR idle_days >= 30
