-- User and product pairs with more than one review row.
WITH r AS (SELECT * FROM reviews
           WHERE user_id IS NOT NULL AND user_id <> '' AND parent_asin IS NOT NULL),
d AS (SELECT user_id, parent_asin, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM r) GROUP BY user_id, parent_asin)
SELECT r.user_id, r.parent_asin,
       count(*) AS review_rows,
       any_value(d.distinct_rows) AS distinct_rows,
       count(DISTINCT r.rating) AS distinct_ratings,
       min(r.reviewed_at) AS first_review,
       max(r.reviewed_at) AS last_review
FROM r JOIN d USING (user_id, parent_asin)
GROUP BY r.user_id, r.parent_asin
HAVING count(*) > 1
