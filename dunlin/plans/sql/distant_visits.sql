WITH compared AS (
    SELECT
        lead_code, visited_at, outcome, lat, lon,
        median(lat) OVER same_lead AS usual_lat,
        median(lon) OVER same_lead AS usual_lon
    FROM {{visit_rows}}
    WHERE located AND lead_code IS NOT NULL
    WINDOW same_lead AS (PARTITION BY lead_code)
    QUALIFY count(*) OVER same_lead >= 3
)
SELECT
    *,
    2 * 6371 * asin(sqrt(least(
        1,
        sin(radians(lat - usual_lat) / 2) ^ 2
            + cos(radians(lat)) * cos(radians(usual_lat)) * sin(radians(lon - usual_lon) / 2) ^ 2
    ))) AS distance_km
FROM compared
WHERE distance_km > 5
