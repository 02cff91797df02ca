WITH items AS (
    SELECT run_id, string_split(line, ' ') AS parts
    FROM report_lines
    WHERE contains(line, ':')
),
ranked AS (
    SELECT run_id, parts[1] AS category,
           CAST(generate_subscripts(parts, 1) AS INTEGER) - 1 AS rank,
           unnest(parts) AS item
    FROM items
),
rows AS (
    SELECT run_id, category, rank,
           regexp_extract(item, '^(.*):[^:]*$', 1) AS term,
           CAST(regexp_extract(item, ':([^:]*)$', 1) AS DOUBLE) AS chi2
    FROM ranked
    WHERE rank >= 1
)
SELECT run_id, category, rank, term, chi2 FROM rows
