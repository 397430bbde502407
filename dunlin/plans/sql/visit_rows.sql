-- Field visits, and whether the phone had a fix.
SELECT
    *,
    coalesce(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0), false) AS located
FROM field_visits
