-- The header and every nonempty later line of each delivery, cut into fields; null where the quoting is invalid.
WITH files AS (
    SELECT DISTINCT
        file_id, feed, delivered_at,
        string_split(replace(regexp_replace(content, '^\x{FEFF}', ''), chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM log_files
), lines AS (
    SELECT file_id, feed, delivered_at, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no FROM files
), cut AS (
    SELECT
        file_id, feed, delivered_at, line_no,
        CASE WHEN line <> '' AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM lines
    WHERE line_no = 1 OR line <> ''
)
SELECT
    file_id, cut.feed, cut.delivered_at, cut.line_no,
    [trim(name, ' ') FOR name IN top.fields] AS header,
    [CASE WHEN field NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') THEN field END FOR field IN cut.fields] AS fields
FROM cut
JOIN cut AS top USING (file_id)
WHERE top.line_no = 1
