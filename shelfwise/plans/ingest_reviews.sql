-- Distinct review rows that pass the key and rating checks.
SELECT DISTINCT user_id, parent_asin, asin, rating, title, text, images, helpful_vote,
       verified_purchase, reviewed_at, loaded_at
FROM reviews
WHERE user_id IS NOT NULL AND user_id <> '' AND parent_asin IS NOT NULL AND parent_asin <> ''
  AND rating BETWEEN 1 AND 5
