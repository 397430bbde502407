WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY lead_code ORDER BY event_time, reached) AS place
    FROM {{contacts}}
    WHERE channel IN ('call', 'bot')
), streaks AS (
    SELECT *, place - coalesce(max(place) FILTER (reached) OVER (PARTITION BY lead_code ORDER BY place), 0) AS streak
    FROM placed
)
SELECT
    lead_code,
    count(*) AS calls,
    min(place) FILTER (reached) AS attempts_to_answer,
    min(event_time) FILTER (reached) AS first_answer_time,
    max(streak) AS longest_miss_streak,
    arg_max(streak, place) AS current_miss_streak
FROM streaks
GROUP BY lead_code
