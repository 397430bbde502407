WITH train AS (SELECT id, feature, value FROM {{feature_values}} WHERE split = 'train')
SELECT
    a.feature AS feature_a,
    b.feature AS feature_b,
    count(a.value + b.value) AS pairs,
    CASE
        WHEN count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
            AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1
        THEN corr(a.value, b.value)
    END AS correlation
FROM train AS a
JOIN train AS b ON a.id = b.id AND a.feature < b.feature
GROUP BY a.feature, b.feature
