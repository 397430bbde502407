SELECT
    split, id,
    (dense_rank() OVER (ORDER BY suggested_action NULLS LAST) - 1)::INT AS action_code,
    (dense_rank() OVER (ORDER BY dpd_bucket NULLS LAST) - 1)::INT AS bucket_code,
    (dense_rank() OVER (ORDER BY state NULLS LAST) - 1)::INT AS state_code
FROM {{enriched_examples}}
