SELECT category, CAST(count(*) AS BIGINT) AS category_docs
FROM reviews
GROUP BY category
