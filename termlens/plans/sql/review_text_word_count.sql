SELECT word, CAST(count(*) AS BIGINT) AS occurrences
FROM (
    SELECT unnest(regexp_split_to_array(reviewText, '[^a-zA-Z<>^|]+')) AS word
    FROM reviews
    WHERE reviewText IS NOT NULL
) t
GROUP BY word
