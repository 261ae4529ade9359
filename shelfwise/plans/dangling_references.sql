-- Counts of references between raw tables that fail to resolve.
SELECT 'reviews_null_user' AS check_name,
       (SELECT count(*) FROM reviews WHERE user_id IS NULL OR user_id = '') AS n
UNION ALL SELECT 'reviews_unknown_user',
       (SELECT count(*) FROM reviews r WHERE r.user_id <> ''
          AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id))
UNION ALL SELECT 'reviews_null_product', (SELECT count(*) FROM reviews WHERE parent_asin IS NULL)
UNION ALL SELECT 'reviews_unknown_product',
       (SELECT count(*) FROM reviews r WHERE r.parent_asin IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM products p WHERE p.parent_asin = r.parent_asin))
UNION ALL SELECT 'reviews_unknown_variant',
       (SELECT count(*) FROM reviews r WHERE r.asin IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM products p WHERE p.parent_asin = r.asin))
UNION ALL SELECT 'products_without_meta',
       (SELECT count(DISTINCT parent_asin) FROM products p
          WHERE NOT EXISTS (SELECT 1 FROM product_meta m WHERE m.parent_asin = p.parent_asin))
UNION ALL SELECT 'meta_without_product',
       (SELECT count(DISTINCT parent_asin) FROM product_meta m
          WHERE NOT EXISTS (SELECT 1 FROM products p WHERE m.parent_asin = p.parent_asin))
UNION ALL SELECT 'users_without_vector',
       (SELECT count(DISTINCT num) FROM users u
          WHERE NOT EXISTS (SELECT 1 FROM user_factors f WHERE f.id = u.num))
UNION ALL SELECT 'products_without_vector',
       (SELECT count(DISTINCT num) FROM products p
          WHERE NOT EXISTS (SELECT 1 FROM item_factors f WHERE f.id = p.num))
UNION ALL SELECT 'user_vectors_without_user',
       (SELECT count(DISTINCT id) FROM user_factors f
          WHERE NOT EXISTS (SELECT 1 FROM users u WHERE f.id = u.num))
UNION ALL SELECT 'item_vectors_without_product',
       (SELECT count(DISTINCT id) FROM item_factors f
          WHERE NOT EXISTS (SELECT 1 FROM products p WHERE f.id = p.num))
