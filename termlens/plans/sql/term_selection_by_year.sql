WITH stop AS (
    SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS term
    FROM stopword_lines
    WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
),
doc_terms AS (
    -- one row per review and distinct term: split, then lowercase, then length and stopwords
    SELECT year, category, term
    FROM (
        SELECT year(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS year,
               category AS category,
               unnest(list_distinct(list_transform(
                   regexp_split_to_array(coalesce(reviewText, ''), '[^a-zA-Z<>^|]+'),
                   lambda x: lower(x)))) AS term
        FROM reviews
    ) t
    WHERE length(term) >= 2 AND term NOT IN (SELECT term FROM stop)
),
years AS (
    SELECT year(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS year, category
    FROM reviews
),
stats AS (
    SELECT p.year, p.category, p.term, p.a, w.nt, c.nc, n.n
    FROM (SELECT year, category, term, count(*)::BIGINT AS a
          FROM doc_terms WHERE category IS NOT NULL GROUP BY 1, 2, 3) p
    JOIN (SELECT year, term, count(*)::BIGINT AS nt FROM doc_terms GROUP BY 1, 2) w USING (year, term)
    JOIN (SELECT year, category, count(*)::BIGINT AS nc
          FROM years WHERE category IS NOT NULL GROUP BY 1, 2) c USING (year, category)
    JOIN (SELECT year, count(*)::BIGINT AS n FROM years GROUP BY 1) n USING (year)
),
scores AS (
    SELECT year, category, term,
           (CAST(n AS DOUBLE) * (CAST(a * n - nt * nc AS DOUBLE) * CAST(a * n - nt * nc AS DOUBLE)))
           / (CAST(nt * (n - nt) AS DOUBLE) * CAST(nc * (n - nc) AS DOUBLE)) AS chi2
    FROM stats
    WHERE nt < n AND nc < n
),
top AS (
    SELECT year, category,
           CAST(row_number() OVER (PARTITION BY year, category ORDER BY chi2 DESC, term ASC) AS INTEGER) AS rank,
           term, chi2
    FROM scores
    QUALIFY rank <= 75
)
SELECT CAST(year AS INTEGER) AS year, category, rank, term, chi2 FROM top
