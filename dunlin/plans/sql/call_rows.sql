-- Both call logs, with the duration as a number where it is a finite decimal one.
SELECT
    channel, lead_code, start_time,
    coalesce(disposition = 'ANSWERED', false) AS answered,
    CASE
        WHEN regexp_full_match(duration, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(trim(duration) AS DOUBLE))
        THEN TRY_CAST(trim(duration) AS DOUBLE)
    END AS seconds
FROM (
    SELECT 'call' AS channel, lead_code, start_time, disposition, duration FROM placed_calls
    UNION ALL
    SELECT 'bot', lead_code, start_time, disposition, duration FROM callbacks
)
