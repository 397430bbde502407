WITH aged AS (
    SELECT *, date_sub('microsecond', event_time, (SELECT max(event_time) FROM {{attempts}})) / 86400e6 AS age
    FROM {{contacts}}
)
SELECT
    lead_code,
    count(*) FILTER (age < 7) AS contacts_7d,
    count(*) FILTER (age < 30) AS contacts_30d,
    count(*) FILTER (age < 90) AS contacts_90d,
    count(*) FILTER (reached AND age < 7) AS reached_7d,
    count(*) FILTER (reached AND age < 30) AS reached_30d,
    count(*) FILTER (reached AND age < 90) AS reached_90d,
    count(DISTINCT event_time::DATE) AS active_days,
    coalesce(sum(pow(0.5, age / 14)) FILTER (reached), 0) AS engagement
FROM aged
GROUP BY lead_code
