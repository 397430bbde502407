SELECT
    lead_code,
    count(*) AS total_visits,
    count(*) FILTER (outcome = 'MET') AS visits_met,
    count(*) FILTER (outcome = 'DOOR_LOCKED') AS visits_door_locked,
    count(*) FILTER (outcome = 'SHIFTED') AS visits_shifted,
    avg(lat) FILTER (located) AS mean_lat,
    avg(lon) FILTER (located) AS mean_lon,
    max(visited_at) AS last_visit_time,
    date_sub('day', last_visit_time, (SELECT max(visited_at) FROM field_visits)) AS days_since_last_visit,
    count(*) FILTER (located) AS located_visits
FROM {{visit_rows}}
WHERE lead_code IS NOT NULL
GROUP BY lead_code
