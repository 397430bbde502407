SELECT
    date_trunc('hour', sent_at) AS hour_start,
    count(*) AS total,
    count(*) FILTER (status IN ('sent', 'DELIVERED', 'READ', 'REPLIED')) AS sent,
    count(*) FILTER (status IN ('DELIVERED', 'READ', 'REPLIED')) AS delivered,
    count(*) FILTER (status IN ('READ', 'REPLIED')) AS was_read,
    count(*) FILTER (status = 'REPLIED') AS replied,
    was_read / greatest(sent, 1) AS read_rate,
    replied / greatest(sent, 1) AS reply_rate
FROM messages
WHERE sent_at IS NOT NULL
GROUP BY hour_start
