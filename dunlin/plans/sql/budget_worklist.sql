WITH best AS (
    SELECT lead_code, id, suggested_action, cost, recovery - cost AS net
    FROM {{priced_examples}}
    WHERE cost > 0 AND recovery > cost
    QUALIFY row_number() OVER (PARTITION BY lead_code ORDER BY net DESC, id) = 1
)
SELECT
    *,
    row_number() OVER by_return AS place,
    sum(cost) OVER by_return AS running_cost,
    running_cost <= sum(cost) OVER () / 4 AS funded
FROM best
WINDOW by_return AS (ORDER BY net / cost DESC, id)
