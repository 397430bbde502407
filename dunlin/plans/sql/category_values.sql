-- One row for each example and each of its three categories.
SELECT
    split, id,
    unnest(['suggested_action', 'dpd_bucket', 'state']) AS source_column,
    unnest([suggested_action, dpd_bucket, state]) AS level
FROM {{enriched_examples}}
