-- Training examples with a valid probability and a priced action, and what each is expected to recover.
SELECT
    id, lead_code, suggested_action, cost,
    target * CASE WHEN isfinite(total_due) AND total_due > 0 THEN total_due ELSE 0 END AS recovery
FROM train_examples
JOIN action_costs USING (suggested_action)
LEFT JOIN leads USING (lead_code)
WHERE target BETWEEN 0 AND 1 AND NOT isnan(target)
