-- Leaderboard within each main category.
WITH m AS (SELECT DISTINCT parent_asin, main_category, average_rating, rating_number
           FROM product_meta
           WHERE main_category IS NOT NULL AND rating_number >= 50),
r AS (
  SELECT main_category,
         CAST(row_number() OVER (PARTITION BY main_category
                                 ORDER BY average_rating DESC NULLS LAST,
                                          rating_number DESC NULLS LAST, parent_asin) AS INT) AS rank,
         parent_asin, average_rating, rating_number
  FROM m
)
SELECT * FROM r WHERE rank <= 10
