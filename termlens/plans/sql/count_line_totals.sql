WITH counts AS (
    -- final counts: every non-blank line is a JSON array key, a tab and a count
    SELECT key[1] AS kind,
           CASE WHEN key[1] IN ('_cat_', '_A_') THEN key[2] END AS category,
           CASE WHEN key[1] = '_w_' THEN key[2] WHEN key[1] = '_A_' THEN key[3] END AS term,
           CAST(sum(docs) AS BIGINT) AS docs
    FROM (
        SELECT CAST(json(split_part(line, chr(9), 1)) AS VARCHAR[]) AS key,
               CAST(trim(split_part(line, chr(9), 2)) AS BIGINT) AS docs
        FROM count_lines
        WHERE trim(line) <> ''
    ) t
    GROUP BY ALL
)
SELECT kind, category, term, docs FROM counts
