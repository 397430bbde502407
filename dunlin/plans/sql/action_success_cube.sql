WITH labelled AS (
    SELECT
        coalesce(suggested_action, '(none)') AS action_label,
        coalesce(dpd_bucket, '(none)') AS bucket_label,
        coalesce(state, '(none)') AS state_label,
        lead_code, target
    FROM train_examples
    LEFT JOIN leads USING (lead_code)
)
SELECT
    coalesce(action_label, '(all)') AS suggested_action,
    coalesce(bucket_label, '(all)') AS dpd_bucket,
    coalesce(state_label, '(all)') AS state,
    count(*) AS examples,
    count(DISTINCT lead_code) AS leads,
    count(*) FILTER (target > 0.5 AND NOT isnan(target)) AS positives,
    avg(target) FILTER (isfinite(target)) AS mean_target
FROM labelled
GROUP BY CUBE (action_label, bucket_label, state_label)
