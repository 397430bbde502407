WITH timeline AS MATERIALIZED {{contact_timeline}}
SELECT
    earlier.channel AS from_channel,
    earlier.reached AS from_reached,
    later.channel AS to_channel,
    count(*) AS transitions,
    count(DISTINCT later.lead_code) AS leads,
    count(*) FILTER (later.reached) AS reached,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.channel, earlier.reached) AS share,
    median(later.gap_seconds::DOUBLE) AS median_gap_seconds
FROM timeline AS earlier
JOIN timeline AS later ON later.lead_code = earlier.lead_code AND later.seq = earlier.seq + 1
GROUP BY earlier.channel, earlier.reached, later.channel
