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
           CAST(a AS DOUBLE) / nc AS category_share,
           CASE WHEN n - nc > 0 THEN CAST(nt - a AS DOUBLE) / (n - nc) END AS rest_share,
           (CAST(n AS DOUBLE) * (CAST(a * n - nt * nc AS DOUBLE) * CAST(a * n - nt * nc AS DOUBLE)))
           / (CAST(nt * (n - nt) AS DOUBLE) * CAST(nc * (n - nc) AS DOUBLE)) AS chi2
    FROM stats
    WHERE nt < n AND nc < n
),
top AS (
    SELECT category,
           CAST(row_number() OVER (PARTITION BY category ORDER BY chi2 DESC, term ASC) AS INTEGER) AS rank,
           term, chi2, category_share, rest_share
    FROM scores
    QUALIFY rank <= 75
)
SELECT category, rank, term, chi2, category_share, rest_share,
       CASE WHEN rest_share > 0 THEN category_share / rest_share END AS lift
FROM top
