WITH flags AS (
    SELECT split, id, source_column || '_' || level AS feature FROM {{category_values}}
), hot AS (
    SELECT split, id, coalesce(string_agg(feature, '|' ORDER BY feature), '') AS hot_features
    FROM flags
    GROUP BY split, id
)
SELECT
    * EXCLUDE (suggested_action, dpd_bucket, state, positive),
    (SELECT 27 + count(DISTINCT feature) FROM flags)::INT AS feature_count
FROM {{enriched_examples}}
JOIN hot USING (split, id)
