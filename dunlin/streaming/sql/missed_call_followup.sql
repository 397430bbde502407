WITH dated AS {{contacts}}, missed AS (
    SELECT lead_code, event_time AS missed_at, count(*) AS missed_calls
    FROM dated
    WHERE channel = 'call' AND NOT reached
    GROUP BY lead_code, event_time
)
SELECT
    missed.*,
    min(event_time) AS answered_at,
    date_sub('second', missed_at, answered_at) AS wait_seconds
FROM missed
LEFT JOIN (SELECT * FROM dated WHERE channel = 'bot' AND reached) AS answers
    ON answers.lead_code = missed.lead_code AND event_time > missed_at AND event_time <= missed_at + INTERVAL 24 HOURS
GROUP BY missed.lead_code, missed_at, missed_calls
