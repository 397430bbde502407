WITH logs (channel, table_name, known) AS (
    VALUES
        ('message', 'messages', ['sent', 'DELIVERED', 'READ', 'REPLIED']),
        ('sms', 'sms_receipts', ['DELIVERED']),
        ('call', 'placed_calls', ['ANSWERED']),
        ('bot', 'callbacks', ['ANSWERED']),
        ('visit', 'field_visits', ['MET', 'DOOR_LOCKED', 'SHIFTED'])
), log_rows AS (
    SELECT * FROM {{attempts}} JOIN logs USING (channel)
), examples AS (
    SELECT 'train_examples' AS table_name, lead_code, suggested_action FROM train_examples
    UNION ALL
    SELECT 'test_examples', lead_code, suggested_action FROM test_examples
), keyed AS (
    SELECT table_name, lead_code FROM log_rows UNION ALL SELECT table_name, lead_code FROM examples
), checked (table_name, check_name, fails) AS (
    SELECT table_name, 'null_lead', lead_code IS NULL FROM keyed
    UNION ALL
    SELECT table_name, 'unknown_lead', lead_code IS NOT NULL AND lead_code NOT IN (SELECT lead_code FROM leads)
    FROM keyed
    UNION ALL
    SELECT
        table_name, 'misspelt_value',
        NOT list_contains(known, result)
            AND strlen(result) = length(result)
            AND list_contains([upper(spelling) FOR spelling IN known], upper(trim(result, ' ')))
    FROM log_rows
    UNION ALL
    SELECT table_name, 'null_time', event_time IS NULL FROM log_rows WHERE channel <> 'sms'
    UNION ALL
    SELECT table_name, 'bad_duration', seconds IS NULL FROM {{call_rows}} JOIN logs USING (channel)
    UNION ALL
    SELECT table_name, 'unknown_action', (suggested_action IN (SELECT suggested_action FROM action_costs)) IS NOT TRUE
    FROM examples
    UNION ALL
    SELECT 'train_examples', 'bad_target', (target BETWEEN 0 AND 1) IS NOT TRUE FROM train_examples
    UNION ALL
    SELECT 'leads', 'bad_due', (isfinite(total_due) AND total_due >= 0) IS NOT TRUE FROM leads
    UNION ALL
    SELECT 'leads', 'repeated_key', row_number() OVER (PARTITION BY lead_code) > 1 FROM leads
    UNION ALL
    SELECT 'messages', 'repeated_row', row_number() OVER (PARTITION BY log) > 1 FROM messages AS log
    UNION ALL
    SELECT 'sms_receipts', 'repeated_row', row_number() OVER (PARTITION BY log) > 1 FROM sms_receipts AS log
    UNION ALL
    SELECT 'placed_calls', 'repeated_row', row_number() OVER (PARTITION BY log) > 1 FROM placed_calls AS log
    UNION ALL
    SELECT 'callbacks', 'repeated_row', row_number() OVER (PARTITION BY log) > 1 FROM callbacks AS log
    UNION ALL
    SELECT 'field_visits', 'repeated_row', row_number() OVER (PARTITION BY log) > 1 FROM field_visits AS log
)
SELECT table_name, check_name, count(*) AS total_rows, count(*) FILTER (fails) AS bad_rows
FROM checked
GROUP BY table_name, check_name
