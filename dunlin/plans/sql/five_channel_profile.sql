SELECT
    lead_code,
    coalesce(m.whatsapp_total_messages, 0) AS whatsapp_total_messages,
    coalesce(m.whatsapp_sent_messages, 0) AS whatsapp_sent_messages,
    coalesce(m.whatsapp_delivered_messages, 0) AS whatsapp_delivered_messages,
    coalesce(m.whatsapp_read_messages, 0) AS whatsapp_read_messages,
    coalesce(m.whatsapp_replied_messages, 0) AS whatsapp_replied_messages,
    coalesce(m.whatsapp_read_rate, 0) AS whatsapp_read_rate,
    coalesce(m.whatsapp_reply_rate, 0) AS whatsapp_reply_rate,
    whatsapp_days_since_last_message,
    coalesce(s.sms_delivered_flag, 0) AS sms_delivered_flag,
    coalesce(v.call_placed_total_calls, 0) AS call_placed_total_calls,
    coalesce(v.call_placed_answered_calls, 0) AS call_placed_answered_calls,
    coalesce(v.call_placed_avg_duration, 0) AS call_placed_avg_duration,
    coalesce(v.call_placed_max_duration, 0) AS call_placed_max_duration,
    coalesce(v.call_placed_answer_rate, 0) AS call_placed_answer_rate,
    days_since_last_human_call,
    coalesce(v.teleco_total_callbacks, 0) AS teleco_total_callbacks,
    coalesce(v.teleco_answered_callbacks, 0) AS teleco_answered_callbacks,
    coalesce(v.teleco_avg_duration, 0) AS teleco_avg_duration,
    coalesce(v.teleco_max_duration, 0) AS teleco_max_duration,
    coalesce(v.teleco_callback_answer_rate, 0) AS teleco_callback_answer_rate,
    last_bot_call,
    days_since_last_bot_call,
    coalesce(t.intent_pay, 0) AS intent_pay,
    coalesce(t.intent_later, 0) AS intent_later,
    coalesce(t.intent_dispute, 0) AS intent_dispute,
    coalesce(t.intent_refuse, 0) AS intent_refuse,
    coalesce(t.intent_wrong_number, 0) AS intent_wrong_number,
    mean_sentiment,
    coalesce(f.total_visits, 0) AS total_visits,
    coalesce(f.visits_met, 0) AS visits_met,
    coalesce(f.visits_door_locked, 0) AS visits_door_locked,
    coalesce(f.visits_shifted, 0) AS visits_shifted,
    mean_lat,
    mean_lon,
    last_visit_time,
    days_since_last_visit,
    coalesce(k.remark_promise, 0) AS remark_promise,
    coalesce(k.remark_dispute, 0) AS remark_dispute,
    coalesce(k.remark_moved, 0) AS remark_moved,
    coalesce(k.remark_refused, 0) AS remark_refused,
    coalesce(k.remark_paid, 0) AS remark_paid,
    total_interactions,
    number_of_active_channels,
    date_sub('day', last_interaction_time, log_end) AS days_since_last_interaction,
    last_interaction_time
FROM (
    SELECT
        lead_code,
        count(*) AS total_interactions,
        count(DISTINCT channel) AS number_of_active_channels,
        max(event_time) AS last_interaction_time,
        max(max(event_time)) OVER () AS log_end
    FROM {{attempts}}
    GROUP BY lead_code
)
LEFT JOIN {{message_funnel}} AS m USING (lead_code)
LEFT JOIN {{sms_delivery}} AS s USING (lead_code)
LEFT JOIN {{voice_summary}} AS v USING (lead_code)
LEFT JOIN {{bot_and_human_recency}} AS r USING (lead_code)
LEFT JOIN {{transcript_signals}} AS t USING (lead_code)
LEFT JOIN {{visit_summary}} AS f USING (lead_code)
LEFT JOIN {{remark_flags}} AS k USING (lead_code)
WHERE lead_code IS NOT NULL
