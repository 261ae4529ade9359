-- Catalog records with at least 50 stored ratings.
SELECT DISTINCT parent_asin, average_rating, rating_number
FROM product_meta
WHERE rating_number >= 50
