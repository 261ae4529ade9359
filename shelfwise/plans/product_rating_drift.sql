-- Per product and month with reviews, the running mean of its distinct valid stars.
WITH r AS (SELECT DISTINCT * FROM reviews WHERE rating BETWEEN 1 AND 5 AND parent_asin IS NOT NULL),
m AS (SELECT parent_asin, CAST(date_trunc('month', reviewed_at) AS DATE) AS month, count(*) AS n, sum(rating) AS stars
      FROM r GROUP BY ALL),
t AS (SELECT parent_asin, month, sum(n) OVER w AS n, sum(stars) OVER w AS stars
      FROM m WINDOW w AS (PARTITION BY parent_asin ORDER BY month))
SELECT parent_asin, month, CAST(n AS BIGINT) AS review_count, stars / n AS running_mean, average_rating,
       average_rating - stars / n AS gap
FROM t JOIN (SELECT DISTINCT parent_asin, average_rating FROM product_meta) USING (parent_asin)
