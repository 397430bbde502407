-- The examples of both splits with their categories and 27 numeric features.
SELECT
    split, id, suggested_action, dpd_bucket, state,
    coalesce(given > 0.5 AND NOT isnan(given), false) AS positive,
    CASE WHEN isfinite(given) THEN given END AS target,
    CASE WHEN isfinite(leads.total_due) THEN leads.total_due END AS total_due,
    CASE WHEN isfinite(leads.total_due) AND leads.total_due > -1 THEN ln(1 + leads.total_due) END AS log_total_due,
    profile.* EXCLUDE (lead_code, last_interaction_time)
FROM (
    SELECT 'train' AS split, id, lead_code, suggested_action, target AS given FROM train_examples
    UNION ALL
    SELECT 'test', id, lead_code, suggested_action, NULL FROM test_examples
)
LEFT JOIN leads USING (lead_code)
LEFT JOIN {{customer_profile}} AS profile USING (lead_code)
