-- Per product key: rows, distinct reviewers, valid ratings, mean stars and time span.
SELECT parent_asin,
       count(*) AS review_rows,
       count(DISTINCT user_id) AS reviewers,
       count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS rated_rows,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS mean_rating,
       min(reviewed_at) AS first_review,
       max(reviewed_at) AS last_review
FROM reviews
WHERE parent_asin IS NOT NULL
GROUP BY parent_asin
