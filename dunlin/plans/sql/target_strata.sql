WITH sorted AS (
    SELECT list(target ORDER BY target) AS targets, count(*) AS n FROM train_examples WHERE isfinite(target)
), edges AS (
    SELECT DISTINCT low + (coalesce(high, low) - low) * (fifths % 5 / 5) AS edge
    FROM (
        SELECT fifths, targets[fifths // 5 + 1] AS low, targets[fifths // 5 + 2] AS high
        FROM (SELECT targets, unnest(range(6)) * (n - 1) AS fifths FROM sorted)
    )
), bins AS (
    SELECT
        coalesce(lag(edge) OVER (ORDER BY edge), edge) AS lower_edge,
        edge AS upper_edge,
        min(edge) OVER () AS minimum
    FROM edges
    QUALIFY lower_edge < upper_edge OR count(*) OVER () = 1
)
SELECT
    id,
    coalesce(target > 0.5 AND NOT isnan(target), false)::INT AS label,
    (dense_rank() OVER (ORDER BY upper_edge NULLS LAST) - 1)::INT AS stratum,
    lower_edge, upper_edge
FROM train_examples
LEFT JOIN bins ON isfinite(target) AND target <= upper_edge AND (target > lower_edge OR lower_edge = minimum)
