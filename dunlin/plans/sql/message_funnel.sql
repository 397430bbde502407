SELECT
    lead_code,
    count(*) AS whatsapp_total_messages,
    count(*) FILTER (status IN ('sent', 'DELIVERED', 'READ', 'REPLIED')) AS whatsapp_sent_messages,
    count(*) FILTER (status IN ('DELIVERED', 'READ', 'REPLIED')) AS whatsapp_delivered_messages,
    count(*) FILTER (status IN ('READ', 'REPLIED')) AS whatsapp_read_messages,
    count(*) FILTER (status = 'REPLIED') AS whatsapp_replied_messages,
    whatsapp_read_messages / greatest(whatsapp_sent_messages, 1) AS whatsapp_read_rate,
    whatsapp_replied_messages / greatest(whatsapp_sent_messages, 1) AS whatsapp_reply_rate,
    date_sub('day', max(sent_at), (SELECT max(sent_at) FROM messages)) AS whatsapp_days_since_last_message,
    max(sent_at) AS whatsapp_last_message_date
FROM messages
WHERE lead_code IS NOT NULL
GROUP BY lead_code
