WITH hours AS (
    SELECT lead_code, hour(event_time)::INT AS best_hour, count(*) AS calls, count(*) FILTER (reached) AS answered
    FROM {{contacts}}
    WHERE channel IN ('call', 'bot')
    GROUP BY ALL
)
SELECT
    *,
    answered / calls AS answer_rate,
    sum(answered) OVER (PARTITION BY best_hour) / sum(calls) OVER (PARTITION BY best_hour) AS overall_rate
FROM hours
QUALIFY answered > 0 AND row_number() OVER (PARTITION BY lead_code ORDER BY answered DESC, calls, best_hour) = 1
