-- Catalog fields for every product page request whose key is a record.
WITH m AS (SELECT DISTINCT ON (parent_asin) * FROM product_meta)
SELECT a.request_id, m.parent_asin, m.title, m.average_rating, m.rating_number, m.price
FROM app_requests a JOIN m ON a.value = m.parent_asin
WHERE a.kind = 'product'
