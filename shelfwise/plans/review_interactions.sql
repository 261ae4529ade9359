-- Reviews encoded through both dictionaries on parent_asin.
SELECT u.num AS num_id, p.num AS num_product, r.rating
FROM reviews r
JOIN users u ON r.user_id = u.user_id
JOIN products p ON r.parent_asin = p.parent_asin
WHERE r.rating IS NOT NULL
