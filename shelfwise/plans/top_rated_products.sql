-- The ten best-rated records with at least 50 stored ratings.
WITH m AS (SELECT DISTINCT parent_asin, average_rating, rating_number FROM product_meta
           WHERE rating_number >= 50)
SELECT CAST(row_number() OVER (ORDER BY average_rating DESC NULLS LAST,
                                        rating_number DESC NULLS LAST, parent_asin) AS INT) AS rank,
       parent_asin, average_rating, rating_number
FROM m
ORDER BY rank
LIMIT 10
