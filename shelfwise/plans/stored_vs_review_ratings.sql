-- Stored catalog average against the mean of distinct valid review stars.
WITH m AS (SELECT DISTINCT parent_asin, average_rating, rating_number FROM product_meta),
r AS (SELECT DISTINCT * FROM reviews WHERE rating BETWEEN 1 AND 5),
s AS (SELECT parent_asin, count(*) AS review_count, avg(rating) AS review_mean
      FROM r GROUP BY parent_asin)
SELECT m.parent_asin, m.average_rating, m.rating_number,
       coalesce(s.review_count, 0) AS review_count, s.review_mean,
       m.average_rating - s.review_mean AS gap
FROM m LEFT JOIN s USING (parent_asin)
