WITH dated AS (
    SELECT *
    FROM (
        SELECT lead_code, sent_at AS moment, 'message' AS channel, status FROM messages
        UNION ALL BY NAME
        SELECT lead_code, start_time AS moment, channel, answered, coalesce(seconds, 0) AS seconds FROM {{call_rows}}
    )
    WHERE lead_code IS NOT NULL AND moment IS NOT NULL
)
SELECT
    cutoff, lead_code,
    count(*) FILTER (channel = 'message') AS whatsapp_total_messages,
    count(*) FILTER (status IN ('sent', 'DELIVERED', 'READ', 'REPLIED')) AS whatsapp_sent_messages,
    count(*) FILTER (status IN ('DELIVERED', 'READ', 'REPLIED')) AS whatsapp_delivered_messages,
    count(*) FILTER (status IN ('READ', 'REPLIED')) AS whatsapp_read_messages,
    count(*) FILTER (status = 'REPLIED') AS whatsapp_replied_messages,
    whatsapp_read_messages / greatest(whatsapp_sent_messages, 1) AS whatsapp_read_rate,
    whatsapp_replied_messages / greatest(whatsapp_sent_messages, 1) AS whatsapp_reply_rate,
    count(*) FILTER (channel = 'call') AS call_placed_total_calls,
    count(*) FILTER (channel = 'call' AND answered) AS call_placed_answered_calls,
    coalesce(avg(seconds) FILTER (channel = 'call'), 0) AS call_placed_avg_duration,
    coalesce(max(seconds) FILTER (channel = 'call'), 0) AS call_placed_max_duration,
    call_placed_answered_calls / greatest(call_placed_total_calls, 1) AS call_placed_answer_rate,
    count(*) FILTER (channel = 'bot') AS teleco_total_callbacks,
    count(*) FILTER (channel = 'bot' AND answered) AS teleco_answered_callbacks,
    coalesce(avg(seconds) FILTER (channel = 'bot'), 0) AS teleco_avg_duration,
    coalesce(max(seconds) FILTER (channel = 'bot'), 0) AS teleco_max_duration,
    teleco_answered_callbacks / greatest(teleco_total_callbacks, 1) AS teleco_callback_answer_rate,
    max(moment) AS last_interaction_time,
    date_sub('day', last_interaction_time, cutoff::TIMESTAMP) AS days_before_cutoff
FROM (SELECT DISTINCT last_day(moment) + 1 AS cutoff FROM dated)
JOIN dated ON moment < cutoff
GROUP BY cutoff, lead_code
