-- The customer profile of the logs with the accepted lines of all deliveries added to them.
WITH accepted AS (
    SELECT * FROM {{ingest_log_files}} WHERE verdict = 'ok'
), logged AS (
    SELECT DISTINCT lead_code FROM {{attempts}} WHERE channel <> 'visit'
), all_messages AS (
    FROM messages UNION ALL SELECT lead_code, status, event_time FROM accepted WHERE feed = 'messages'
), all_receipts AS (
    FROM sms_receipts UNION ALL SELECT lead_code, status FROM accepted WHERE feed = 'sms_receipts'
), all_calls AS (
    FROM placed_calls
    UNION ALL
    SELECT lead_code, event_time, status, duration::VARCHAR FROM accepted WHERE feed = 'placed_calls'
), all_callbacks AS (
    FROM callbacks
    UNION ALL
    SELECT lead_code, event_time, status, duration::VARCHAR, transcript_json FROM accepted WHERE feed = 'callbacks'
), rebuilt AS (
    WITH messages AS (FROM all_messages), sms_receipts AS (FROM all_receipts),
        placed_calls AS (FROM all_calls), callbacks AS (FROM all_callbacks)
    SELECT * FROM {{customer_profile}}
)
SELECT
    *,
    CASE
        WHEN lead_code IN (SELECT lead_code FROM accepted)
        THEN CASE WHEN lead_code IN (SELECT lead_code FROM logged) THEN 'updated' ELSE 'inserted' END
        ELSE 'carried'
    END AS row_state
FROM rebuilt
