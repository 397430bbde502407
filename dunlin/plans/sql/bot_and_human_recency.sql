SELECT
    lead_code,
    count(*) FILTER (channel = 'call') AS human_calls,
    max(start_time) FILTER (channel = 'call') AS last_human_call,
    date_sub('day', last_human_call, (SELECT max(start_time) FROM placed_calls)) AS days_since_last_human_call,
    count(*) FILTER (channel = 'bot') AS bot_calls,
    max(start_time) FILTER (channel = 'bot') AS last_bot_call,
    date_sub('day', last_bot_call, (SELECT max(start_time) FROM callbacks)) AS days_since_last_bot_call
FROM {{call_rows}}
WHERE lead_code IS NOT NULL
GROUP BY lead_code
