SELECT
    lead_code,
    count(*) AS ai_sms_total_activities,
    count(*) FILTER (status = 'DELIVERED') AS ai_sms_delivered_count,
    ai_sms_delivered_count / ai_sms_total_activities AS ai_sms_delivered_rate,
    (ai_sms_delivered_count > 0)::INT AS sms_delivered_flag
FROM sms_receipts
WHERE lead_code IS NOT NULL
GROUP BY lead_code
