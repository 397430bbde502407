WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY lead_code ORDER BY event_time, reached) AS place
    FROM {{contacts}}
    WHERE channel IN ('call', 'bot')
), preceded AS (
    SELECT reached, place - 1 - coalesce(max(place) FILTER (reached) OVER earlier, 0) AS misses
    FROM placed
    WINDOW earlier AS (PARTITION BY lead_code ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT
    CASE WHEN misses = 0 THEN 0 ELSE 2 ^ floor(log2(misses)) END::BIGINT AS misses_from,
    greatest(2 * misses_from - 1, 0) AS misses_to,
    count(*) AS calls,
    count(*) FILTER (reached) AS answered,
    avg(reached::INT) AS answer_rate
FROM preceded
GROUP BY misses_from
