SELECT
    split, feature,
    count(value) AS present,
    count(*) - count(value) AS missing,
    count(*) FILTER (value = 0) AS zeros,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value,
    median(value) AS median_value,
    stddev_samp(value) AS std_value
FROM {{feature_values}}
WHERE feature <> 'target'
GROUP BY split, feature
