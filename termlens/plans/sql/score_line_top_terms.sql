WITH scores AS (
    SELECT CAST(json(split_part(line, chr(9), 1)) AS VARCHAR[])[1] AS category,
           CAST(json(split_part(line, chr(9), 1)) AS VARCHAR[])[2] AS term,
           CAST(json_extract(split_part(line, chr(9), 2), '$.chi2') AS DOUBLE) AS chi2
    FROM score_lines
    WHERE trim(line) <> ''
),
top AS (
    SELECT category,
           CAST(row_number() OVER (PARTITION BY category ORDER BY chi2 DESC, term ASC) AS INTEGER) AS rank,
           term, chi2
    FROM scores
    QUALIFY rank <= 75
)
SELECT category, rank, term, chi2 FROM top
