WITH per_lead AS (
    SELECT
        count(*) FILTER (channel = 'message') > 0 AS has_message,
        count(*) FILTER (channel = 'sms') > 0 AS has_sms,
        count(*) FILTER (channel = 'call') > 0 AS has_call,
        count(*) FILTER (channel = 'bot') > 0 AS has_bot,
        count(*) FILTER (channel = 'visit') > 0 AS has_visit,
        count(channel) AS log_rows,
        total_due
    FROM leads
    LEFT JOIN {{attempts}} USING (lead_code)
    GROUP BY lead_code, total_due
)
SELECT
    has_message, has_sms, has_call, has_bot, has_visit,
    count(*) AS leads,
    sum(log_rows)::BIGINT AS interactions,
    coalesce(sum(total_due) FILTER (isfinite(total_due)), 0) AS total_due
FROM per_lead
GROUP BY has_message, has_sms, has_call, has_bot, has_visit
