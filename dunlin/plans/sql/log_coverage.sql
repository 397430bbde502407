WITH times (table_name, moment) AS (
    SELECT 'messages', sent_at FROM messages
    UNION ALL SELECT 'placed_calls', start_time FROM placed_calls
    UNION ALL SELECT 'callbacks', start_time FROM callbacks
    UNION ALL SELECT 'field_visits', visited_at FROM field_visits
)
SELECT
    table_name,
    count(times.table_name) AS total_rows,
    count(moment) AS dated_rows,
    min(moment) AS first_time,
    max(moment) AS last_time,
    date_sub('second', last_time, (SELECT max(moment) FROM times)) AS seconds_behind
FROM (VALUES ('messages'), ('placed_calls'), ('callbacks'), ('field_visits')) AS logs (table_name)
LEFT JOIN times USING (table_name)
GROUP BY table_name
