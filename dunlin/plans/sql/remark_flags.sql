SELECT
    lead_code,
    coalesce(max(list_contains(words, 'promise')::INT), 0) AS remark_promise,
    coalesce(max(list_contains(words, 'dispute')::INT), 0) AS remark_dispute,
    coalesce(max(list_contains(words, 'moved')::INT), 0) AS remark_moved,
    coalesce(max(list_contains(words, 'refused')::INT), 0) AS remark_refused,
    coalesce(max(list_contains(words, 'paid')::INT), 0) AS remark_paid
FROM (
    SELECT
        lead_code,
        regexp_extract_all(
            translate(remarks, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[\p{L}\p{M}\p{Nd}]+'
        ) AS words
    FROM field_visits
)
WHERE lead_code IS NOT NULL
GROUP BY lead_code
