-- Products without a vector or with an all-zero one.
SELECT p.parent_asin, p.num,
       CASE WHEN f.id IS NULL THEN 'no_vector' ELSE 'zero_vector' END AS reason
FROM products p LEFT JOIN item_factors f ON f.id = p.num
WHERE f.id IS NULL OR list_bool_and(list_transform(f.features, lambda x: x = 0))
