SELECT
    suggested_action,
    count(id) AS examples,
    coalesce(sum(recovery), 0) AS expected_recovery,
    examples * prices.cost AS total_cost,
    CASE WHEN total_cost > 0 THEN (expected_recovery - total_cost) / total_cost ELSE 0 END AS roi,
    count(*) FILTER (recovery < prices.cost) AS loss_making
FROM action_costs AS prices
LEFT JOIN {{priced_examples}} USING (suggested_action)
GROUP BY suggested_action, prices.cost
