WITH matched AS (
    SELECT
        lead_code, start_time,
        count(*) AS found,
        max({
            'sent_at': sent_at,
            'stage': coalesce(list_position(['sent', 'DELIVERED', 'READ', 'REPLIED'], status), 0)
        }) AS latest
    FROM (SELECT DISTINCT lead_code, start_time FROM placed_calls)
    JOIN messages USING (lead_code)
    WHERE sent_at BETWEEN start_time - INTERVAL 72 HOURS AND start_time
    GROUP BY lead_code, start_time
)
SELECT
    lead_code, start_time, disposition,
    coalesce(found, 0) AS messages_before,
    latest.sent_at AS message_time,
    latest.stage::INT AS message_stage
FROM placed_calls
LEFT JOIN matched USING (lead_code, start_time)
