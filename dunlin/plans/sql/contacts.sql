-- The attempts that have both a lead and a time.
SELECT * FROM {{attempts}} WHERE lead_code IS NOT NULL AND event_time IS NOT NULL
