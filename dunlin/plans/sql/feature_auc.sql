-- The AUC from the rank sum of the positives, with tied values sharing their mean rank.
WITH segmented AS (
    SELECT feature, unnest(['(all)', suggested_action]) AS segment, positive, value
    FROM {{feature_values}}
    WHERE split = 'train' AND feature <> 'target'
), ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY feature, segment ORDER BY value NULLS LAST)
            + (count(*) OVER (PARTITION BY feature, segment, value) - 1) / 2 AS mean_rank
    FROM segmented
    WHERE segment IS NOT NULL
)
SELECT
    feature, segment,
    count(value) FILTER (positive) AS positives,
    count(value) FILTER (NOT positive) AS negatives,
    (sum(mean_rank) FILTER (positive AND value IS NOT NULL) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY feature, segment
