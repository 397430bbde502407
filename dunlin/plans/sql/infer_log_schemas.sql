WITH named AS (
    SELECT *, unnest(list_distinct(header)) AS column_name FROM {{delivery_lines}} WHERE len(fields) = len(header)
), classed AS (
    SELECT
        feed, column_name, file_id,
        fields[list_position(header, column_name)] AS field,
        CASE
            WHEN line_no = 1 THEN NULL
            WHEN field IS NULL THEN 'missing'
            WHEN regexp_full_match(field, ' *[+-]?[0-9]+ *') THEN 'integer'
            WHEN regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(TRY_CAST(trim(field) AS DOUBLE)) THEN 'decimal'
            WHEN regexp_full_match(field, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                AND year(TRY_CAST(field AS TIMESTAMP)) > 0 THEN 'time'
            ELSE 'text'
        END AS kind
    FROM named
)
SELECT
    feed, column_name,
    count(DISTINCT file_id) AS files,
    count(*) FILTER (kind = 'missing') AS missing,
    count(*) FILTER (kind = 'integer') AS integers,
    count(*) FILTER (kind = 'decimal') AS decimals,
    count(*) FILTER (kind = 'time') AS times,
    count(*) FILTER (kind = 'text') AS texts,
    CASE
        WHEN integers > 0 AND decimals + times + texts = 0 THEN 'bigint'
        WHEN decimals > 0 AND times + texts = 0 THEN 'double'
        WHEN times > 0 AND integers + decimals + texts = 0 THEN 'timestamp_ntz'
        ELSE 'string'
    END AS inferred_type
FROM classed
GROUP BY feed, column_name
