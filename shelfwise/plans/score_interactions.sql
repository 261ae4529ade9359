-- Predicted rating of every interaction whose user and item have vectors.
SELECT u.num AS num_id, p.num AS num_product, r.rating,
       CAST(list_dot_product(CAST(uf.features AS DOUBLE[]), CAST(itf.features AS DOUBLE[])) AS FLOAT) AS prediction
FROM reviews r
JOIN users u ON r.user_id = u.user_id
JOIN products p ON r.parent_asin = p.parent_asin
JOIN user_factors uf ON uf.id = u.num
JOIN item_factors itf ON itf.id = p.num
WHERE r.rating IS NOT NULL
