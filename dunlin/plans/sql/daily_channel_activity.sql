WITH dated AS (
    SELECT *, event_time::DATE AS day, min(event_time::DATE) OVER (PARTITION BY channel, lead_code) AS first_day
    FROM {{contacts}}
)
SELECT
    channel, contact_date,
    count(*) FILTER (day = contact_date) AS contacts,
    count(*) FILTER (day = contact_date AND dated.reached) AS reached,
    avg(dated.reached::INT) FILTER (day = contact_date) AS reach_rate,
    count(DISTINCT lead_code) FILTER (day = contact_date) AS leads,
    count(DISTINCT lead_code) FILTER (first_day = contact_date) AS new_leads,
    count(DISTINCT lead_code) AS leads_7d
FROM (SELECT DISTINCT channel, day AS contact_date FROM dated)
JOIN dated USING (channel)
WHERE day BETWEEN contact_date - 6 AND contact_date
GROUP BY channel, contact_date
