WITH numbers AS (
    SELECT * FROM {{feature_values}} WHERE feature <> 'target'
), cuts AS (
    SELECT feature, list_distinct([sorted[(tenth * len(sorted) + 9) // 10] FOR tenth IN range(1, 10)]) AS cuts
    FROM (
        SELECT feature, list(value ORDER BY value) AS sorted
        FROM numbers
        WHERE split = 'train' AND value IS NOT NULL
        GROUP BY feature
    )
), binned AS (
    SELECT
        feature, split,
        CASE WHEN value IS NOT NULL THEN coalesce(len([cut FOR cut IN cuts IF cut < value]), 0) END::VARCHAR AS bin
    FROM numbers
    LEFT JOIN cuts USING (feature)
    UNION ALL
    SELECT source_column, split, level FROM {{category_values}}
), shares AS (
    SELECT
        feature,
        count(*) FILTER (split = 'train') / (SELECT nullif(count(*), 0) FROM train_examples) AS a,
        count(*) FILTER (split = 'test') / (SELECT nullif(count(*), 0) FROM test_examples) AS b
    FROM binned
    GROUP BY feature, bin
)
SELECT
    feature,
    count(*)::INT AS bins,
    sum((greatest(b, 1e-4) - greatest(a, 1e-4)) * ln(greatest(b, 1e-4) / greatest(a, 1e-4)))
        FILTER (a + b IS NOT NULL) AS psi
FROM shares
GROUP BY feature
