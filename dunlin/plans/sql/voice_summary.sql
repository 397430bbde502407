WITH calls AS {{call_rows}}
SELECT
    lead_code,
    count(*) FILTER (channel = 'call') AS call_placed_total_calls,
    count(*) FILTER (channel = 'call' AND answered) AS call_placed_answered_calls,
    coalesce(avg(coalesce(seconds, 0)) FILTER (channel = 'call'), 0) AS call_placed_avg_duration,
    coalesce(max(coalesce(seconds, 0)) FILTER (channel = 'call'), 0) AS call_placed_max_duration,
    call_placed_answered_calls / greatest(call_placed_total_calls, 1) AS call_placed_answer_rate,
    max(start_time) FILTER (channel = 'call') AS call_placed_last_call_date,
    count(*) FILTER (channel = 'bot') AS teleco_total_callbacks,
    count(*) FILTER (channel = 'bot' AND answered) AS teleco_answered_callbacks,
    coalesce(avg(coalesce(seconds, 0)) FILTER (channel = 'bot'), 0) AS teleco_avg_duration,
    coalesce(max(coalesce(seconds, 0)) FILTER (channel = 'bot'), 0) AS teleco_max_duration,
    teleco_answered_callbacks / greatest(teleco_total_callbacks, 1) AS teleco_callback_answer_rate,
    max(start_time) FILTER (channel = 'bot') AS teleco_last_callback_date,
    max(start_time) AS human_calls_last_interaction_date,
    coalesce(date_sub('day', max(start_time), (SELECT max(start_time) FROM calls)), 0)
        AS human_calls_days_since_last_interaction
FROM calls
WHERE lead_code IS NOT NULL
GROUP BY lead_code
