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
)
SELECT category, term, CAST(count(*) AS BIGINT) AS pair_docs
FROM doc_terms
GROUP BY category, term
