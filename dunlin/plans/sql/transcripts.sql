-- Bot calls with the members of their transcripts. `document` is null unless the text is one JSON object.
SELECT
    *,
    json_extract_string(document, '$.intent') AS intent,
    CASE
        WHEN json_type(document, '$.sentiment') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN json_extract_string(document, '$.sentiment')::DOUBLE
    END AS sentiment
FROM (
    SELECT
        *,
        CASE
            WHEN json_valid(transcript_json) AND regexp_matches(transcript_json, '^\s*[{]') THEN transcript_json
        END AS document
    FROM callbacks
)
