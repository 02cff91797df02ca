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
),
a AS (SELECT * FROM rows WHERE run_id = 'run-2014-07-25T2240'),
e AS (SELECT * FROM rows WHERE run_id = 'run-2014-07-24T0112')
SELECT coalesce(a.category, e.category) AS category,
       coalesce(a.rank, e.rank) AS rank,
       a.term AS actual_term, a.chi2 AS actual_chi2,
       e.term AS expected_term, e.chi2 AS expected_chi2,
       CASE WHEN a.rank IS NULL THEN 'missing'
            WHEN e.rank IS NULL THEN 'extra'
            WHEN abs(a.chi2 - e.chi2) <= 1e-9
              OR abs(a.chi2 - e.chi2) <= 1e-12 * greatest(abs(a.chi2), abs(e.chi2)) THEN 'match'
            ELSE 'mismatch' END AS status
FROM a FULL OUTER JOIN e ON a.category = e.category AND a.rank = e.rank
