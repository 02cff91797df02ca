WITH feed AS (
    SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS body FROM review_lines
),
valid AS (
    SELECT body FROM feed
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.reviewText') = 'VARCHAR' END
)
SELECT CASE WHEN json_type(body, '$.category') = 'VARCHAR' THEN json_extract_string(body, '$.category') END AS category,
       json_extract_string(body, '$.reviewText') AS reviewText
FROM valid
