WITH used (table_name, lead_code) AS (
    SELECT 'train_examples', lead_code FROM train_examples
    UNION ALL SELECT 'test_examples', lead_code FROM test_examples
    UNION ALL SELECT 'messages', lead_code FROM messages
    UNION ALL SELECT 'sms_receipts', lead_code FROM sms_receipts
    UNION ALL SELECT 'placed_calls', lead_code FROM placed_calls
    UNION ALL SELECT 'callbacks', lead_code FROM callbacks
    UNION ALL SELECT 'field_visits', lead_code FROM field_visits
), unknown AS (
    SELECT table_name, lead_code, count(*) AS affected_rows
    FROM used
    WHERE lead_code NOT IN (SELECT lead_code FROM leads)
    GROUP BY table_name, lead_code
)
SELECT table_name, unknown.lead_code, min(leads.lead_code) AS account_code, affected_rows
FROM unknown
JOIN leads
    ON translate(trim(unknown.lead_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    = translate(trim(leads.lead_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
GROUP BY table_name, unknown.lead_code, affected_rows
HAVING count(*) = 1
