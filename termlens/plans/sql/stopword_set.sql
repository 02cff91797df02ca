WITH stop AS (
    SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS term
    FROM stopword_lines
    WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
)
SELECT term FROM stop
