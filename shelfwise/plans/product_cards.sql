-- One card per distinct catalog record: key, title, rating and first image URL.
WITH m AS (SELECT DISTINCT ON (parent_asin) * FROM product_meta)
SELECT parent_asin, title, average_rating, images[1].large AS image
FROM m
