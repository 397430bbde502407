WITH levels AS (
    SELECT
        source_column, level,
        source_column || '_' || level AS feature,
        count(*) FILTER (split = 'train') AS train_rows,
        count(*) FILTER (split = 'test') AS test_rows
    FROM {{category_values}}
    WHERE level IS NOT NULL
    GROUP BY source_column, level
), places AS (
    SELECT feature, (row_number() OVER (ORDER BY feature) - 1)::INT AS feature_index
    FROM (SELECT feature FROM levels UNION SELECT feature FROM {{feature_values}} WHERE feature <> 'target')
)
SELECT source_column, level, feature, feature_index, train_rows, test_rows FROM levels JOIN places USING (feature)
