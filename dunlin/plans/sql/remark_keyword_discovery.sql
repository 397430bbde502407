WITH covered AS (
    SELECT lead_code, coalesce(target > 0.5 AND NOT isnan(target), false) AS positive
    FROM train_examples
    WHERE lead_code IN (SELECT lead_code FROM field_visits)
), words AS (
    SELECT DISTINCT lead_code, unnest(regexp_extract_all(
        translate(remarks, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[\p{L}\p{M}\p{Nd}]+'
    )) AS word
    FROM field_visits
    WHERE lead_code IN (SELECT lead_code FROM covered)
), flags AS (
    SELECT vocabulary.word, covered.lead_code, positive, words.word IS NOT NULL AS has_word
    FROM (SELECT DISTINCT word FROM words) AS vocabulary
    CROSS JOIN covered
    LEFT JOIN words ON words.lead_code = covered.lead_code AND words.word = vocabulary.word
)
SELECT
    word,
    count(DISTINCT lead_code) FILTER (has_word) AS leads,
    count(*) FILTER (has_word) AS examples,
    count(*) FILTER (has_word AND positive) AS positives,
    nullif(corr(has_word::INT, positive::INT), 'NaN'::DOUBLE) AS correlation
FROM flags
GROUP BY word
