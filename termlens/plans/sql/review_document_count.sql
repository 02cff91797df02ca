SELECT CAST(count(*) AS BIGINT) AS n_docs FROM reviews
