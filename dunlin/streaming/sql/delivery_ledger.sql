SELECT
    file_id, feed, delivered_at,
    count(*) FILTER (verdict = 'ok') AS accepted,
    count(*) FILTER (verdict = 'header') AS bad_header,
    count(*) FILTER (verdict = 'shape') AS bad_shape,
    count(*) FILTER (verdict = 'time') AS bad_time,
    count(*) FILTER (event_time + INTERVAL 24 HOURS < delivered_at) AS late,
    min(event_time) AS first_event,
    max(event_time) AS last_event
FROM (SELECT DISTINCT file_id, feed, delivered_at FROM log_files)
LEFT JOIN {{ingest_log_files}} USING (file_id, feed)
GROUP BY file_id, feed, delivered_at
