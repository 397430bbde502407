SELECT
    lead_code,
    count(document) AS transcripts,
    count(transcript_json) - count(document) AS unreadable,
    count(*) FILTER (intent = 'pay') AS intent_pay,
    count(*) FILTER (intent = 'later') AS intent_later,
    count(*) FILTER (intent = 'dispute') AS intent_dispute,
    count(*) FILTER (intent = 'refuse') AS intent_refuse,
    count(*) FILTER (intent = 'wrong_number') AS intent_wrong_number,
    avg(sentiment) AS mean_sentiment
FROM {{transcripts}}
WHERE lead_code IS NOT NULL
GROUP BY lead_code
