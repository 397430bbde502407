WITH feeds (feed, declared) AS (
    VALUES
        ('messages', ['lead_code', 'status', 'sent_at']),
        ('sms_receipts', ['lead_code', 'status']),
        ('placed_calls', ['lead_code', 'disposition', 'start_time', 'duration']),
        ('callbacks', ['lead_code', 'disposition', 'start_time', 'duration', 'transcript_json'])
), bound AS (
    SELECT *, [fields[list_position(header, name)] FOR name IN declared] AS texts
    FROM {{delivery_lines}}
    LEFT JOIN feeds USING (feed)
    WHERE line_no > 1
), judged AS (
    SELECT
        file_id, line_no, feed,
        CASE
            WHEN declared IS NULL
                OR list_sort([name FOR name IN header IF list_contains(declared, name)])
                    IS DISTINCT FROM list_sort(declared)
            THEN 'header'
            WHEN len(fields) IS DISTINCT FROM len(header) THEN 'shape'
            WHEN texts[3] IS NOT NULL AND NOT (
                regexp_full_match(texts[3], '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                AND coalesce(year(TRY_CAST(texts[3] AS TIMESTAMP)) > 0, false)
            ) THEN 'time'
            ELSE 'ok'
        END AS verdict,
        CASE WHEN verdict = 'ok' THEN texts END AS kept
    FROM bound
)
SELECT
    file_id, line_no, feed, verdict,
    kept[1] AS lead_code,
    kept[2] AS status,
    kept[3]::TIMESTAMP AS event_time,
    CASE
        WHEN regexp_full_match(kept[4], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(trim(kept[4]) AS DOUBLE))
        THEN TRY_CAST(trim(kept[4]) AS DOUBLE)
        WHEN len(kept) >= 4 THEN 0
    END AS duration,
    kept[5] AS transcript_json
FROM judged
