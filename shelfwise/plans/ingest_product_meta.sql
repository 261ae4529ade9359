-- Distinct catalog records.
SELECT DISTINCT ON (parent_asin) parent_asin, main_category, title, average_rating, rating_number,
       features, description, price, images, categories, details, store
FROM product_meta
