WITH stop AS (
    SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS term
    FROM stopword_lines
    WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
),
doc_terms AS (
    -- one row per review and distinct term: split, then lowercase, then length and stopwords
    SELECT category, term
    FROM (
        SELECT category AS category,
               unnest(list_distinct(list_transform(
                   regexp_split_to_array(coalesce(reviewText, ''), '[^a-zA-Z<>^|]+'),
                   lambda x: lower(x)))) AS term
        FROM reviews
    ) t
    WHERE length(term) >= 2 AND term NOT IN (SELECT term FROM stop)
),
stats AS (
    SELECT p.category, p.term, p.a, w.nt, c.nc, n.n
    FROM (SELECT category, term, count(*)::BIGINT AS a
          FROM doc_terms WHERE category IS NOT NULL GROUP BY 1, 2) p
    JOIN (SELECT term, count(*)::BIGINT AS nt FROM doc_terms GROUP BY 1) w USING (term)
    JOIN (SELECT category AS category, count(*)::BIGINT AS nc
          FROM reviews WHERE category IS NOT NULL GROUP BY 1) c USING (category)
    CROSS JOIN (SELECT count(*)::BIGINT AS n FROM reviews) n
),
scores AS (
    SELECT category, term,
           (CAST(n AS DOUBLE) * (CAST(a * n - nt * nc AS DOUBLE) * CAST(a * n - nt * nc AS DOUBLE)))
           / (CAST(nt * (n - nt) AS DOUBLE) * CAST(nc * (n - nc) AS DOUBLE)) AS chi2
    FROM stats
    WHERE nt < n AND nc < n
),
top AS (
    SELECT category,
           CAST(row_number() OVER (PARTITION BY category ORDER BY chi2 DESC, term ASC) AS INTEGER) AS rank,
           term, chi2
    FROM scores
    QUALIFY rank <= 75
),
items AS (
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
a AS (SELECT * FROM rows WHERE run_id = 'run-devset-0003'),
e AS (SELECT category, rank, term, chi2 FROM top)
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
