WITH labelled AS (
    SELECT coalesce(state, '(none)') AS state_label, coalesce(dpd_bucket, '(none)') AS bucket_label, *
    FROM leads
    LEFT JOIN {{customer_profile}} USING (lead_code)
)
SELECT
    coalesce(state_label, '(all)') AS state,
    coalesce(bucket_label, '(all)') AS dpd_bucket,
    count(*) AS leads,
    count(total_interactions) AS contacted_leads,
    coalesce(sum(total_due) FILTER (isfinite(total_due)), 0) AS total_due,
    coalesce(sum(total_interactions), 0)::BIGINT AS interactions,
    coalesce(sum(whatsapp_read_messages) / nullif(sum(whatsapp_sent_messages), 0), 0) AS read_rate,
    coalesce(sum(ai_sms_delivered_count) / nullif(sum(ai_sms_total_activities), 0), 0) AS sms_rate,
    coalesce(
        sum(call_placed_answered_calls + teleco_answered_callbacks)
            / nullif(sum(call_placed_total_calls + teleco_total_callbacks), 0),
        0
    ) AS answer_rate,
    median(coalesce(total_interactions, 0)::DOUBLE) AS median_interactions
FROM labelled
GROUP BY ROLLUP (state_label, bucket_label)
